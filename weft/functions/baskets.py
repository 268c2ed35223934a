"""Basket-line expressions and the exact support threshold."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pieces(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.coalesce(c, F.lit("")), " ", -1), lambda x: x != "")


def basket_items(line: Column | str) -> Column:
    """Distinct items of a till line, sorted in binary order.

    The line splits on single spaces; empty pieces (from leading, trailing or
    doubled spaces) are dropped and repeats collapse.  Case is kept.  A null or
    empty line is an empty basket, never null.
    """
    return F.array_sort(F.array_distinct(_pieces(line)))


def raw_item_count(line: Column | str) -> Column:
    """Number of non-empty pieces in a till line before repeats collapse."""
    return F.size(_pieces(line))


def exact_min_count(min_support: float | str, n: int) -> int:
    """``ceil(min_support * n)`` in exact decimal arithmetic.

    ``min_support`` must lie in (0, 1].  Using the decimal text of the value
    keeps 0.07 of 100 baskets at exactly 7 instead of 7.000000000000001.
    """
    frac = Fraction(str(min_support))
    if not (0 < frac <= 1):
        raise ValueError(f"min_support must lie in (0, 1], got {min_support!r}")
    return max(math.ceil(frac * n), 0)


def exact_min_count_col(min_support: float | str, n_column: str) -> Column:
    """Column form of :func:`exact_min_count` over a column of basket counts.

    Integer arithmetic only: ``ceil(p/q * n) == (p * n + q - 1) div q``.
    """
    frac = Fraction(str(min_support))
    if not (0 < frac <= 1):
        raise ValueError(f"min_support must lie in (0, 1], got {min_support!r}")
    p, q = frac.numerator, frac.denominator
    return F.expr(f"cast(({p} * `{n_column}` + {q - 1}) div {q} as bigint)")


def utc_date(moment: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))
