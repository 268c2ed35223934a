"""Column expressions shared by the jobs (all JVM-side built-ins, no Python UDFs)."""

from weft.functions.baskets import basket_items, exact_min_count, raw_item_count
from weft.functions.edges import edge_parts, is_valid_edge_line
from weft.functions.text import doc_name, mean_text, term_array

__all__ = [
    "basket_items",
    "doc_name",
    "edge_parts",
    "exact_min_count",
    "is_valid_edge_line",
    "mean_text",
    "raw_item_count",
    "term_array",
]
