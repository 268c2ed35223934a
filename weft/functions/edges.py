"""Edge-line expressions for ``u v`` lines.

A line is valid when, after trailing spaces (U+0020 only) are removed, it
splits on single spaces into exactly two non-empty ids.  Tabs, doubled
spaces, a leading space, one field or three fields make it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_line(line: Column | str) -> Column:
    """The line without trailing spaces (other blanks are kept)."""
    name = line if isinstance(line, str) else None
    if name is not None:
        return F.expr(f"trim(TRAILING ' ' FROM `{name}`)")
    return F.regexp_replace(line, " +\\z", "")


def is_valid_edge_line(line: Column | str) -> Column:
    """True when the line holds exactly two non-empty space-separated ids.

    Never null: a null line is malformed.
    """
    s = trimmed_line(line)
    parts = F.split(s, " ", -1)
    return F.coalesce(
        (F.size(parts) == 2)
        & (F.substring_index(s, " ", 1) != "")
        & (F.substring_index(s, " ", -1) != ""),
        F.lit(False),
    )


def edge_parts(line: Column | str) -> tuple[Column, Column]:
    """(first id, second id) of a line; meaningful only for valid lines."""
    s = trimmed_line(line)
    return F.substring_index(s, " ", 1), F.substring_index(s, " ", -1)
