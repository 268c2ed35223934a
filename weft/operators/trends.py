"""Periods in which terms arrive unusually often."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.baskets import utc_date
from weft.functions.text import term_array
from weft.session import materialize

BURSTS_SCHEMA = "term string, first_day date, last_day date, freq bigint, weight double"
_TERMS = 1000        # terms that are solved together


def burst_days(counts: np.ndarray, totals: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burst days of each term (rows) over all days (columns), and each day's gain from being one.

    The cheapest way through a two-state automaton: a burst day doubles the
    term's share, and entering a burst costs the logarithm of the number of
    days.  Of equally cheap ways the one with fewest burst days is taken.
    """
    gain = counts * math.log(2) - (totals - counts) * np.log((1 - shares) / (1 - 2 * shares))[:, None]
    terms, days = counts.shape
    enter = math.log(days)
    quiet, burst = np.zeros((terms, 2)), np.full((terms, 2), np.inf)       # cost, burst days so far
    from_burst, stayed = np.zeros(counts.shape, bool), np.zeros(counts.shape, bool)

    def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a[:, 0] < b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] < b[:, 1]))

    for day in range(days):
        entered = quiet + [enter, 0]
        from_burst[:, day], stayed[:, day] = less(burst, quiet), less(burst, entered)
        quiet, burst = (np.where(from_burst[:, day, None], burst, quiet), np.where(stayed[:, day, None], burst, entered)
                        + np.column_stack([-gain[:, day], np.ones(terms)]))
    state = less(burst, quiet)
    found = np.zeros(counts.shape, bool)
    for day in range(days - 1, -1, -1):
        found[:, day] = state
        state = np.where(state, stayed[:, day], from_burst[:, day])
    return found, gain


def term_bursts(corpus: DataFrame) -> DataFrame:
    """``(term, first_day, last_day, freq, weight)`` of every burst of every term (see ``burst_days``).

    ``corpus`` holds ``text`` and ``ingest_ts``.  Days are UTC dates with any
    term.  ``weight`` is what the burst gains over quiet days, without the cost
    of entering it.  A term with half of all occurrences never bursts.  A task
    takes one row per term, as long as there are days.
    """
    daily = materialize(corpus.select(utc_date("ingest_ts").alias("day"), F.explode(term_array("text")).alias("term"))
                        .groupBy("term", "day").agg(F.count(F.lit(1)).alias("n")), "daily-terms")
    # One row per day.
    days = daily.groupBy("day").agg(F.sum("n").alias("n")).orderBy("day").toPandas()
    totals, at = days["n"].to_numpy(dtype=float), {day: i for i, day in enumerate(days["day"])}
    dates, everything = days["day"].to_numpy(), float(totals.sum())
    # Even with all its occurrences on burst days, a rarer term gains less than entering a burst costs.
    enough = math.log(max(len(days), 1)) / math.log(2)
    terms = (daily.groupBy("term").agg(F.sum("n").alias("total"), F.collect_list("day").alias("days"), F.collect_list("n").alias("counts"))
             .filter((F.col("total") >= enough) & (F.col("total") * 2 < everything)))

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _TERMS):
                part = batch.iloc[start:start + _TERMS]
                counts = np.zeros((len(part), len(totals)))
                for row, (when, n) in enumerate(zip(part["days"], part["counts"])):
                    counts[row, [at[day] for day in when]] = n
                found, gain = burst_days(counts, totals, part["total"].to_numpy() / everything)
                edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (row, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
                yield pd.DataFrame({"term": part["term"].to_numpy()[row], "first_day": dates[first], "last_day": dates[end - 1],
                                    "freq": [int(counts[r, a:b].sum()) for r, a, b in zip(row, first, end)],
                                    "weight": [float(gain[r, a:b].sum()) for r, a, b in zip(row, first, end)]})

    return terms.mapInPandas(solve, BURSTS_SCHEMA)
