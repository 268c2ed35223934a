"""Approximate and search queries against exact answers on the test tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from tests.conftest import data_root
from weft.plans import baskets, corpus, graph

FOLDERS = ["sf0.01", "odd"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def test_vocabulary_size_within_five_percent(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(r"""
        WITH l AS (SELECT DISTINCT ON (line_id) l.line_id, l.text, f.collection
                   FROM doc_lines l JOIN doc_files f USING (file_id)),
             t AS (SELECT collection, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM l)
        SELECT coalesce(collection, '<null>'), count(DISTINCT term) FROM t GROUP BY 1
        UNION ALL SELECT '*', count(DISTINCT term) FROM t""").fetchall())
    lines = dict(con.execute("""
        WITH l AS (SELECT DISTINCT ON (line_id) l.line_id, f.collection
                   FROM doc_lines l JOIN doc_files f USING (file_id))
        SELECT coalesce(collection, '<null>'), count(*) FROM l GROUP BY 1
        UNION ALL SELECT '*', count(*) FROM l""").fetchall())
    rows = corpus.approx_vocabulary_size(spark, folder).collect()
    got = {(r["collection"] if r["collection"] is not None else "<null>"): r["distinct_terms"] for r in rows}
    got_lines = {(r["collection"] if r["collection"] is not None else "<null>"): r["lines"] for r in rows}
    assert got_lines == lines
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value, key


def test_quantiles_rank_within_one_percent(spark, folder):
    stats = corpus.term_stats(spark, folder).select("total_tf", "doc_freq").collect()
    n = len(stats)
    tf = sorted(r[0] for r in stats)
    df = sorted(r[1] for r in stats)
    for row in corpus.approx_term_frequency_quantiles(spark, folder).collect():
        assert row["terms"] == n
        for values, q in ((tf, row["tf_q"]), (df, row["df_q"])):
            lo = next(i for i, v in enumerate(values) if v == q)
            hi = max(i for i, v in enumerate(values) if v == q)
            target = row["p"] * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_triangle_estimate_within_ten_percent(spark, folder):
    exact = graph.triangle_count(spark, folder).first()[0]
    r = graph.approx_triangle_count(spark, folder).first()
    assert abs(r["triangles_est"] - exact) <= 0.1 * exact
    assert r["edges"] == graph.global_transitivity(spark, folder).first()["edges"]
    assert 0 < r["sampled_edges"] < r["edges"]


def test_frequent_items_bounds(spark, folder):
    con = duck(folder)
    rows = con.execute("""
        WITH b AS (SELECT DISTINCT ON (txn_id) txn_id, line FROM txn_lines),
             i AS (SELECT DISTINCT txn_id, unnest(string_split(coalesce(line, ''), ' ')) AS item FROM b)
        SELECT item, count(*) FROM i WHERE item <> '' GROUP BY item""").fetchall()
    n = con.execute("SELECT count(DISTINCT txn_id) FROM txn_lines").fetchone()[0]
    truth = dict(rows)
    got = {r["item"]: (r["est_freq"], r["baskets"]) for r in baskets.approx_frequent_items(spark, folder).collect()}
    s, eps = 0.01, 0.001
    for item, f in truth.items():
        if f >= s * n:
            assert item in got
    for item, (est, nb) in got.items():
        assert nb == n
        assert truth[item] >= (s - eps) * n
        assert truth[item] - eps * n <= est <= truth[item]


def test_level_stats_match_brute_force(spark, folder):
    con = duck(folder)
    lines = [r[0] for r in con.execute("SELECT line FROM (SELECT DISTINCT ON (txn_id) txn_id, line FROM txn_lines)").fetchall()]
    sets = [frozenset(x for x in (line or "").split(" ") if x) for line in lines]
    min_count = math.ceil(len(sets) * 2 / 100)
    level = {frozenset([x]) for s in sets for x in s}
    want, k = [], 1
    while True:
        counts = Counter()
        for s in sets:
            for c in level:
                if c <= s:
                    counts[c] += 1
        frequent = {c for c in level if counts[c] >= min_count}
        want.append((k, len(level), len(frequent), max((counts[c] for c in frequent), default=None)))
        if not frequent:
            break
        universe = {x for c in frequent for x in c}
        level = {c | {x} for c in frequent for x in universe if x not in c}
        k += 1
    got = sorted(tuple(r) for r in baskets.apriori_level_stats(spark, folder).collect())
    assert got == want
