"""Bounded-memory sketches computed per partition and merged by Spark.

``frequent_items`` counts items by lossy counting (Manku and Motwani, VLDB
2002) in each task, with pandas on Arrow batches.  After every batch all counts
are lowered together, by less than ``epsilon`` times the baskets seen, and
items that reach zero are forgotten.  Summed over all tasks an item is thus
undercounted by less than ``epsilon * N``.  Each task also reports how many
baskets it saw, so that one pass over them is enough.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import materialize


def _lossy_counts(epsilon: Fraction):
    def summarize(batches):
        counts, baskets, lowered = pd.Series(dtype="int64"), 0, 0
        for pdf in batches:
            baskets += len(pdf)
            lists = [x for x in pdf["items"] if x is not None and len(x)]
            if lists:
                counts = counts.add(pd.Series(np.concatenate(lists)).value_counts(), fill_value=0).astype("int64")
            cut = max(0, math.ceil(epsilon * baskets) - 1 - lowered)
            counts, lowered = counts[counts > cut] - cut, lowered + cut
        # The row without an item holds the number of baskets.
        yield pd.DataFrame({"item": [None, *counts.index], "est": [baskets, *counts.to_numpy()]})
    return summarize


def frequent_items(baskets: DataFrame, min_support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Items in at least ``min_support * N`` baskets, each with ``est_freq``.

    Guarantees: every item with freq >= min_support * N is reported, none with
    freq < (min_support - epsilon) * N is, and ``freq - epsilon * N < est_freq
    <= freq``.  The counters of a task depend on ``epsilon`` and the size of
    baskets and batches, not on the number of baskets.
    """
    s, eps = Fraction(str(min_support)), Fraction(str(epsilon))
    if not (0 < eps < s <= 1):
        raise ValueError("need 0 < epsilon < min_support <= 1")
    summaries = materialize(baskets.select("items").mapInPandas(_lossy_counts(eps), "item string, est bigint"), "item-counts")
    n = summaries.filter("item IS NULL").agg(F.coalesce(F.sum("est"), F.lit(0))).first()[0]
    return (summaries.filter("item IS NOT NULL").groupBy("item").agg(F.sum("est").alias("est_freq"))
            .filter(F.col("est_freq") >= math.ceil((s - eps) * n))
            .select("item", "est_freq", F.lit(n).cast("bigint").alias("baskets")))
