"""Column expressions that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the line and shingle rules: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
# What stands between words: every ASCII character that is neither a letter nor a digit.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched.

    ``lower`` does just that for pure ASCII text and runs on bytes; other text
    takes the slower character map, as ``lower`` would also change its
    non-ASCII letters.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"),
                  F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs of letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two hashes that tell rows apart by id and text, so repeated ids don't mix."""
    return [F.xxhash64(id_col, text_col).alias("k1"), F.xxhash64(F.lit(1), id_col, text_col).alias("k2")]
