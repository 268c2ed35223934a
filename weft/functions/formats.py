"""Which names the text formats can hold, so that written lines read back unchanged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per kind of name, a pattern of what would be taken for a separator; a document name must not be empty either.
UNFIT = {"vertex": "[,\\t\\n\\r]", "document": "[;\\n\\r]|\\A\\z", "item": "[,\\n\\r]"}


def is_unfit(name: Column, kind: str) -> Column:
    return F.rlike(name, F.lit(UNFIT[kind]))


def fit(name: Column, kind: str) -> Column:
    """The name itself; an error that quotes it when its line format cannot hold it."""
    message = F.concat(F.lit(f"the text format cannot hold this {kind} name: "), F.to_json(F.struct(name.alias("name"))))
    return F.when(is_unfit(name, kind), F.raise_error(message)).otherwise(name)
