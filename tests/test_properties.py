"""Property tests on random small inputs, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from weft.functions.baskets import exact_min_count
from weft.operators import graph as G
from weft.operators import itemsets as I
from weft.operators import text as T

FEW = settings(max_examples=6, deadline=None)
VERTICES = st.sampled_from(["a", "b", "c", "d", "e", "f", "10", "9"])


@FEW
@given(st.lists(st.tuples(VERTICES, VERTICES), max_size=30), st.integers(1, 4))
def test_triangle_count_matches_brute_force(spark, pairs, parts):
    lines = [f"{u} {v}" for u, v in pairs]
    t = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "edge_id bigint, line string").repartition(parts)
    simple = G.simple_edges(G.valid_edges(t))
    adj = {}
    for u, v in pairs:
        if u != v:
            adj.setdefault(u, set()).add(v)
            adj.setdefault(v, set()).add(u)
    want = sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
               if b in adj[a] and c in adj[a] and c in adj[b])
    assert G.triangle_count(simple).first()[0] == want
    assert G.edge_triangles(simple).count() == 3 * want


@FEW
@given(st.lists(st.lists(st.sampled_from(list("abcdef")), max_size=6), min_size=1, max_size=25),
       st.sampled_from([0.1, 0.25, 0.5]))
def test_frequent_itemsets_match_brute_force(spark, baskets, support):
    rows = [(i, 1, " ".join(b)) for i, b in enumerate(baskets)]
    b = I.read_baskets(spark.createDataFrame(rows, "txn_id bigint, store_id int, line string"))
    mc = exact_min_count(support, len(baskets))
    counts = Counter()
    for items in baskets:
        s = sorted(set(items))
        for k in range(1, len(s) + 1):
            for sub in itertools.combinations(s, k):
                counts[sub] += 1
    want = {s: c for s, c in counts.items() if c >= mc}
    got = {tuple(r["itemset"]): r["freq"] for r in I.frequent_itemsets(b, support).collect()}
    assert got == want
    assert {tuple(r["itemset"]): r["freq"] for r in I.level_wise(b, support).collect()} == want


@FEW
@given(st.lists(st.text(alphabet="ab \t\x0b　", max_size=12), min_size=1, max_size=12), st.integers(1, 4))
def test_index_laws(spark, texts, parts):
    files = spark.createDataFrame([(1, "x.txt.segmented", None, dt.datetime(2025, 1, 1)),
                                   (2, "y", None, dt.datetime(2025, 1, 1))],
                                  "file_id bigint, file_name string, collection string, added_at timestamp")
    lines = spark.createDataFrame([(i, 1 + i % 2, i, t, dt.datetime(2025, 1, 1)) for i, t in enumerate(texts)],
                                  "line_id bigint, file_id bigint, line_no int, text string, ingest_ts timestamp")
    corpus = T.corpus_lines(files, lines.repartition(parts))
    index = T.inverted_index(T.term_frequencies(corpus)).collect()
    tokens = [w for t in texts for w in re.findall(r"[^ \t\n\r\f]+", t)]
    assert sum(r["total_tf"] for r in index) == len(tokens)
    for r in index:
        assert len(r["postings"]) == r["doc_freq"] and sum(p["tf"] for p in r["postings"]) == r["total_tf"]
        assert [p["doc"] for p in r["postings"]] == sorted(p["doc"] for p in r["postings"])
