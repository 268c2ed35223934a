"""Itemset mining on the six-basket fixture and on threshold edge cases."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weft.functions.baskets import exact_min_count
from weft.operators import itemsets as I
from weft.operators.sketches import frequent_items

FIXTURE = ["a h b c", "c d a b", "e d i c b a", "f j k g a c b", "e f g a b c", "b d a"]


def baskets_of(spark, lines, stores=None):
    rows = [(i + 1, (stores or [100] * len(lines))[i], line) for i, line in enumerate(lines)]
    txn = spark.createDataFrame(rows, "txn_id bigint, store_id int, line string")
    return I.read_baskets(txn, keep=("store_id",))


def brute_frequent(lines, min_support):
    baskets = [frozenset(x for x in (line or "").split(" ") if x) for line in lines]
    mc = exact_min_count(min_support, len(baskets))
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] += 1
    return {s: c for s, c in counts.items() if c >= mc}


def as_dict(df):
    return {tuple(r["itemset"]): r["freq"] for r in df.collect()}


@pytest.mark.parametrize("support,sizes", [(1.0, [2, 1]), (0.8, [3, 3, 1]), (0.5, [4, 5, 2]), (0.3, [7, 16, 16, 7, 1])])
def test_fixture_levels(spark, support, sizes):
    b = baskets_of(spark, FIXTURE)
    fp = as_dict(I.frequent_itemsets(b, support))
    assert fp == brute_frequent(FIXTURE, support)
    by_size = Counter(len(s) for s in fp)
    assert [by_size[k] for k in range(1, len(sizes) + 1)] == sizes
    assert as_dict(I.level_wise(b, support)) == fp


def test_largest_maximal_closed(spark):
    b = baskets_of(spark, FIXTURE)
    fi = I.frequent_itemsets(b, 0.3)
    assert as_dict(I.largest_itemsets(fi)) == {("a", "b", "c", "f", "g"): 2}
    assert as_dict(I.maximal_itemsets(fi)) == {("a", "b", "c", "d"): 2, ("a", "b", "c", "e"): 2,
                                               ("a", "b", "c", "f", "g"): 2}
    closed = as_dict(I.closed_itemsets(fi))
    full = brute_frequent(FIXTURE, 0.3)
    expect = {s: c for s, c in full.items()
              if not any(set(s) < set(t) and c == ct for t, ct in full.items())}
    assert closed == expect
    assert as_dict(I.largest_itemsets(I.frequent_itemsets(b, 0.8))) == {("a", "b", "c"): 5}


def test_threshold_is_exact(spark):
    lines = ["x"] * 7 + ["y"] * 93
    assert exact_min_count(0.07, 100) == 7
    assert as_dict(I.frequent_itemsets(baskets_of(spark, lines), 0.07)) == {("x",): 7, ("y",): 93}
    with pytest.raises(ValueError):
        I.frequent_itemsets(baskets_of(spark, lines), 0.0)
    with pytest.raises(ValueError):
        exact_min_count(1.5, 10)


def test_dirty_baskets(spark):
    lines = ["a a b", "", None, " a  b ", "A b", "a b"]
    b = baskets_of(spark, lines)
    assert b.count() == 6
    items = sorted(tuple(r["items"]) for r in b.collect())
    assert items == sorted([("a", "b"), (), (), ("a", "b"), ("A", "b"), ("a", "b")])
    assert as_dict(I.frequent_itemsets(b, 0.5)) == {("a",): 3, ("b",): 4, ("a", "b"): 3}


def test_candidates_and_support(spark):
    b = baskets_of(spark, FIXTURE)
    pairs = I.frequent_itemsets(b, 0.5).filter(F.col("size") == 2).select("itemset")
    cands = sorted(tuple(r["itemset"]) for r in I.extend_candidates(pairs).collect())
    assert cands == [("a", "b", "c"), ("a", "b", "d"), ("a", "c", "d"), ("b", "c", "d")]
    cset = I.extend_candidates(pairs).unionByName(
        b.sparkSession.createDataFrame([(["never", "a"],)], "itemset array<string>"))
    sup = as_dict(I.itemset_support(b, cset.select(F.array_sort("itemset").alias("itemset"))))
    assert sup == {("a", "b", "c"): 5, ("a", "b", "d"): 3, ("a", "c", "d"): 2, ("b", "c", "d"): 2, ("a", "never"): 0}
    kept = as_dict(I.filter_frequent(b, I.extend_candidates(pairs).unionAll(I.extend_candidates(pairs)), 0.5))
    assert kept == {("a", "b", "c"): 5, ("a", "b", "d"): 3}


def test_rules_pairs_and_topk(spark):
    b = baskets_of(spark, FIXTURE)
    fi = I.frequent_itemsets(b, 0.5)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in I.association_rules(fi, 6, 0.9).collect()}
    assert rules[(("c",), "a")] == 1.0 and (("a",), "d") not in rules
    pairs = {(r["item_a"], r["item_b"]): r["freq"] for r in I.item_pair_support(b).collect()}
    assert pairs[("a", "b")] == 6 and pairs[("a", "h")] == 1 and ("b", "a") not in pairs
    top = I.top_k_itemsets(b, k=3, min_size=2).orderBy("rank").collect()
    assert [tuple(r["itemset"]) for r in top] == [("a", "b"), ("a", "b", "c"), ("a", "c")]


def test_grouped_level_wise(spark):
    lines = FIXTURE + ["x y", "x y", "x y z"]
    stores = [1] * 6 + [2] * 3
    b = baskets_of(spark, lines, stores)
    out = I.level_wise(b, 0.6, group_cols=["store_id"])
    got = {(r["store_id"], tuple(r["itemset"])): r["freq"] for r in out.collect()}
    want = {(1, s): c for s, c in brute_frequent(FIXTURE, 0.6).items()}
    want.update({(2, s): c for s, c in brute_frequent(lines[6:], 0.6).items()})
    assert got == want


def test_frequent_item_bounds(spark):
    lines = [" ".join(f"i{(j * k) % 37}" for k in range(1, 1 + j % 9)) for j in range(3000)]
    b = baskets_of(spark, lines).repartition(5)
    truth = Counter()
    for line in lines:
        for x in set(line.split()):
            truth[x] += 1
    n, s, eps = len(lines), 0.05, 0.01
    got = {r["item"]: r["est_freq"] for r in frequent_items(b, s, eps).collect()}
    for item, f in truth.items():
        if f >= s * n:
            assert item in got
        if item in got:
            assert f - eps * n < got[item] <= f
            assert f >= (s - eps) * n
