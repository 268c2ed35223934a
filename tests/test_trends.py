"""Bursts of terms against a search through all ways to choose burst days."""

from __future__ import annotations

import datetime as dt
import math
from itertools import product

import numpy as np

from weft.operators import trends


def cheapest(counts, totals, share):
    def cost(burst):
        total, before = 0.0, False
        for r, d, now in zip(counts, totals, burst):
            q = share * 2 if now else share
            total += -r * math.log(q) - (d - r) * math.log(1 - q) + (math.log(len(totals)) if now and not before else 0)
            before = now
        return round(total, 9), sum(burst)

    return min(product([False, True], repeat=len(totals)), key=cost)


def test_burst_days_are_the_cheapest_choice():
    rng = np.random.default_rng(3)
    totals = rng.integers(30, 90, 9).astype(float)
    counts = np.minimum(rng.poisson(rng.choice([1, 2, 14], (40, 9), p=[.5, .3, .2])), totals)
    shares = counts.sum(axis=1) / totals.sum()
    found, _ = trends.burst_days(counts, totals, shares)
    assert [tuple(row) for row in found.tolist()] == [cheapest(c, totals, p) for c, p in zip(counts, shares)]
    assert 10 < found.sum() < 300


def test_planted_bursts_are_found(spark):
    """Made-up lines: a new name arrives often on three days, in two stretches; the other terms come evenly."""
    rows = []
    for day in range(1, 29):
        at = dt.datetime(2025, 2, day, 23, 30)
        rows += [("one two three four five six", at)] * 20 + [("name", at)] * (30 if day in (5, 6, 20) else 1)
    rows += [(None, dt.datetime(2025, 3, 1)), (" ", dt.datetime(2025, 3, 2))]
    found = trends.term_bursts(spark.createDataFrame(rows, "text string, ingest_ts timestamp")).collect()
    assert sorted((r.term, r.first_day.day, r.last_day.day, r.freq) for r in found) == [("name", 5, 6, 60), ("name", 20, 20, 30)]
    assert all(r.weight > math.log(28) for r in found)
    assert trends.term_bursts(spark.createDataFrame([], "text string, ingest_ts timestamp")).count() == 0
