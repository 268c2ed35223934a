"""Text expressions: terms of a line, document names, printed means."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of characters other than the five separators of a
# default java.util.StringTokenizer: space, tab, line feed, carriage return
# and form feed.  Vertical tab, no-break space and ideographic space are not
# separators and stay inside a term.
TERM_PATTERN = "[^ \\t\\n\\r\\f]+"

# Suffix of segmented corpus files, removed from a file name (ignoring case)
# to give the document name.
CORPUS_SUFFIX = ".txt.segmented"
_SUFFIX_PATTERN = "(?i)\\.txt\\.segmented\\z"


def term_array(text: Column | str) -> Column:
    """All terms of ``text`` in order; null text gives null (explodes to nothing)."""
    return F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), 0)


def doc_name(file_name: Column | str, suffix: str = CORPUS_SUFFIX) -> Column:
    """File name minus a final ``suffix`` (default ``.txt.segmented``), ignoring case.

    Names without the suffix are kept whole.  ``\\z`` anchors at the very end,
    so a name ending in a line break is not mistaken for one with the suffix.
    """
    if suffix == CORPUS_SUFFIX:
        return F.regexp_replace(_col(file_name), _SUFFIX_PATTERN, "")
    pattern = "(?i)" + re.escape(suffix) + "\\z"
    return F.regexp_replace(_col(file_name), pattern, "")


def mean_text(value: Column | str) -> Column:
    """A ratio printed as the indexers print it: float32, two decimals, half up.

    Formatting the float (not the double) matters: 41/40 prints as ``1.02``
    from float32 and ``1.03`` from float64.
    """
    return F.format_string("%.2f", _col(value).cast("float"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
