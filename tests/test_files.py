"""Text writers and readers: formats, shard counts, modes and round trips."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.plans import jobs
from weft.sinks import text as sinks
from weft.sources import text as sources


def index_df(spark):
    return spark.createDataFrame(
        [("sword", 3, 2, 1.5, [("alpha", 2), ("be:ta", 1)]), ("echo", 9, 8, 9 / 8, [("g", 9)]),
         ("c#", 41, 40, 41 / 40, [("x", 41)])],
        "term string, total_tf bigint, doc_freq bigint, avg_tf double, postings array<struct<doc:string,tf:bigint>>")


def test_write_index_shards_and_mode(spark, scratch):
    out = os.path.join(scratch, "index")
    lines = sinks.write_index(index_df(spark), out, shards=5)
    got = sorted(r["line"] for r in lines.collect())
    assert got == sorted(["sword\t\t1.50,alpha:2;be:ta:1", "echo\t\t1.13,g:9", "c#\t\t1.02,x:41"])
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 5
    assert {r["shard"] for r in lines.collect()} <= set(range(5))
    with pytest.raises(Exception):
        sinks.write_index(index_df(spark), out, shards=5)
    sinks.write_index(index_df(spark), out, shards=2, mode="overwrite")


def test_write_index_fails_before_the_index_is_built(spark, scratch):
    index = index_df(spark).withColumn("avg_tf", F.raise_error(F.lit("built")).cast("double"))
    with pytest.raises(FileExistsError):
        sinks.write_index(index, scratch)


def test_a_shard_is_written_by_one_task_that_reads_few_bytes(spark, scratch, monkeypatch):
    stored = []

    def size(folder):
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)

    monkeypatch.setattr(sinks.fs, "delete", lambda _, path: stored.append(size(path.removeprefix("file:"))))
    postings = F.transform(F.sequence(F.lit(100), F.lit(400)), lambda i: F.struct(F.concat(F.lit("chapter_"), i).alias("doc"), F.lit(2).alias("tf")))
    index = spark.range(1000).select(F.concat(F.lit("t"), "id").alias("term"), F.lit(2.0).alias("avg_tf"), postings.alias("postings"))
    out = os.path.join(scratch, "index")
    lines = sinks.write_index(index, out, shards=2)
    counts = {r["shard"]: r["count"] for r in lines.groupBy("shard").count().collect()}
    assert sorted(counts) == [0, 1] and min(counts.values()) > 400 and sum(counts.values()) == 1000
    assert stored and stored[0] < size(out) / 10


def test_index_text_round_trip_and_bad_lines(spark, scratch):
    rows = [(1, "t1\t\t1.50,a:2;b:1"), (2, "t2\t2.00,a:1;a:3"), (3, "no tab here"), (4, "t4\t\t1.0"),
            (5, "t5\t1.0,"), (6, "t6\t1.0,a=3"), (7, "t7\t1.0,:3"), (8, "t8\t1.0,a:0"), (9, "t9\t1.0,a:x"),
            (10, "t#,:\t3.00,d:o:c:3")]
    lines = spark.createDataFrame(rows, "entry_id bigint, line string")
    parsed = sources.parse_index_lines(lines)
    entries = {r["entry_id"]: (r["term"], r["stored_mean"], r["total_tf"], r["doc_freq"],
                               [(p["doc"], p["tf"]) for p in r["postings"]])
               for r in sources.index_entries(parsed).collect()}
    assert entries == {1: ("t1", 1.5, 3, 2, [("a", 2), ("b", 1)]), 2: ("t2", 2.0, 4, 1, [("a", 4)]),
                       10: ("t#,:", 3.0, 3, 1, [("d:o:c", 3)])}
    assert sorted(r["entry_id"] for r in sources.bad_index_lines(parsed).collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_sorted_index_is_one_ordered_file(spark, scratch):
    out = os.path.join(scratch, "sorted")
    entries = index_df(spark).withColumn("entry_id", F.lit(1))
    back = sinks.write_sorted_index(entries, out, order=[F.col("avg_tf"), F.col("term")])
    assert [r["line"] for r in back.orderBy("pos").collect()] == [
        "c#\t1.02,x:41", "echo\t1.13,g:9", "sword\t1.50,alpha:2;be:ta:1"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_adjacency_and_triangle_round_trip(spark, scratch):
    t = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c a"), (4, "d d")], "edge_id bigint, line string")
    e = G.valid_edges(t)
    adj_path = os.path.join(scratch, "adj")
    lines = sorted(r["line"] for r in sinks.write_adjacency(G.adjacency_lists(e), adj_path, shards=3).collect())
    assert lines == ["a\tb,c", "b\ta,c", "c\ta,b", "d\td"]
    back = {r["vertex"]: list(r["neighbors"]) for r in sources.read_adjacency(spark, adj_path).collect()}
    assert back == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"], "d": ["d"]}
    tri_path = os.path.join(scratch, "tri")
    tri = sinks.write_edge_triangles(G.edge_triangles(G.simple_edges(e)), tri_path, shards=10)
    assert sorted(r["line"] for r in tri.collect()) == ["b,a,c\t1", "c,a,b\t1", "c,b,a\t1"]
    assert len([f for f in os.listdir(tri_path) if f.startswith("part-")]) == 10
    count = G.count_edge_triangles(spark.read.text(tri_path))
    assert [r["line"] for r in sinks.write_triangle_count(count, os.path.join(scratch, "n")).collect()] == ["count\t1"]


def test_adjacency_reader_rejects_missing_tab(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000"), "w") as f:
        f.write("a\tb\nno-tab-here\n")
    with pytest.raises(Exception, match="without a tab"):
        sources.read_adjacency(spark, path).count()


def test_itemset_lines_and_zero_count(spark, scratch):
    sets = spark.createDataFrame([(["a", "b"], 5, 5 / 6), (["c"], 1, 41 / 40 / 2)],
                                 "itemset array<string>, freq bigint, support double")
    got = sorted(r["line"] for r in sinks.write_itemsets(sets, os.path.join(scratch, "sets")).collect())
    assert got == ["[a,b]: 0.83", "[c]: 0.51"]
    zero = spark.createDataFrame([(0,)], "triangles bigint")
    assert sinks.write_triangle_count(zero, os.path.join(scratch, "z")).first()["line"] == "count\t0"


def test_read_corpus_names(spark, scratch):
    root = os.path.join(scratch, "corpus")
    for fid, name, body in [(1, "a b+c%20d.txt.segmented", "x y\r\nz"), (2, "江湖.TXT.SEGMENTED", "w"), (3, "plain", "p")]:
        os.makedirs(os.path.join(root, str(fid)))
        with open(os.path.join(root, str(fid), name), "w", encoding="utf-8") as f:
            f.write(body)
    got = sorted(tuple(r) for r in sources.read_corpus(spark, root).collect())
    assert got == sorted([("a b+c%20d", "x y"), ("a b+c%20d", "z"), ("江湖", "w"), ("plain", "p")])


def test_path_readers(spark, scratch):
    edges = os.path.join(scratch, "edges")
    os.makedirs(edges)
    with open(os.path.join(edges, "part-0"), "w") as f:
        f.write("a b \nb c\nc a\n")
    assert sorted(tuple(r) for r in sources.read_edges(spark, edges).collect()) == [("a", "b"), ("b", "c"), ("c", "a")]
    with open(os.path.join(edges, "part-1"), "w") as f:
        f.write("a\tb\n")
    with pytest.raises(Exception, match="malformed edge line"):
        sources.read_edges(spark, edges).count()
    assert sources.read_edges(spark, edges, on_bad="skip").count() == 3
    baskets = os.path.join(scratch, "baskets")
    os.makedirs(baskets)
    with open(os.path.join(baskets, "part-0"), "w") as f:
        f.write("b a a\n\n c  d\n")
    assert sorted(tuple(r["items"]) for r in sources.read_baskets(spark, baskets).collect()) == [(), ("a", "b"), ("c", "d")]
    index = os.path.join(scratch, "index")
    os.makedirs(index)
    with open(os.path.join(index, "part-0"), "w") as f:
        f.write("x\t\t1.50,a:2;b:1\ny\t2.00,a:2\nbad line\n")
    got = sorted((r["term"], r["total_tf"], r["doc_freq"]) for r in sources.read_index(spark, index).collect())
    assert got == [("x", 3, 2), ("y", 2, 1)]


def test_triangles_from_adjacency_and_sort_orders(spark):
    from weft.operators import text as T

    adj = spark.createDataFrame([("a", ["b", "c"]), ("b", ["a", "c", "d"]), ("c", ["a", "b", "d"]),
                                 ("d", ["b", "c", "d", "e"]), ("e", ["d"])], "vertex string, neighbors array<string>")
    rows = sorted(tuple(r) for r in G.edge_triangles_from_adjacency(adj).collect())
    assert rows == [("b", "a", "c"), ("c", "a", "b"), ("c", "b", "a"), ("c", "b", "d"), ("d", "b", "c"), ("d", "c", "b")]
    stats = spark.createDataFrame([("w", 2, 1, 2.0), ("e", 10, 1, 10.0), ("s", 3, 2, 1.5)],
                                  "term string, total_tf bigint, doc_freq bigint, avg_tf double")
    num = [r["term"] for r in T.sort_index(stats, "numeric").orderBy("position").collect()]
    txt = [r["term"] for r in T.sort_index(stats, "text").orderBy("position").collect()]
    assert num == ["s", "w", "e"] and txt == ["s", "e", "w"]


TXNS = [(1, "a b c"), (2, "a b"), (3, "a b c"), (4, "a b  d"), (5, None), (6, "c"), (7, "a d a")]


def test_recommendations_equal_a_rule_by_rule_search(spark, scratch):
    """Rules are found here by trying every antecedent of up to three items."""
    baskets = {i: set((line or "").split()) for i, line in TXNS}

    def freq(items):
        return sum(set(items) <= b for b in baskets.values())

    rules = [(x, y, freq([*x, y]) / freq(x)) for n in (1, 2, 3) for x in combinations("abcd", n) for y in "abcd"
             if y not in x and freq([*x, y]) >= 2 and freq([*x, y]) / freq(x) >= 0.5]
    expected = set()
    for i, b in baskets.items():
        sure = {}
        for x, y, confidence in rules:
            if set(x) <= b and y not in b:
                sure[y] = max(confidence, sure.get(y, 0))
        expected |= {(i, rank, y, sure[y]) for rank, y in enumerate(sorted(sure, key=lambda y: (-sure[y], y))[:1], 1)}
    lines = spark.createDataFrame([*TXNS, TXNS[0]], "txn_id long, line string")
    got = jobs.recommend_items(lines, f"{scratch}/rules", f"{scratch}/out", 0.2, 0.5, k=1)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) == got.count() > 3
    assert spark.read.parquet(f"{scratch}/rules").count() == len(rules)
    for support, confidence in ((0, 0.5), (1.1, 0.5), (0.1, 0), (0.1, 1.5)):
        with pytest.raises(ValueError):
            jobs.recommend_items(lines, f"{scratch}/x", f"{scratch}/y", support, confidence)


def test_export_check_lists_what_the_writers_refuse(spark, scratch):
    edges = spark.createDataFrame([("a b",), ("c,d b ",), ("e\tf b",), ("too many ids",), (None,)], "line string")
    files = spark.createDataFrame([(".txt.segmented",), ("a;b.TXT.segmented",), ("c,d:e",)], "file_name string")
    txns = spark.createDataFrame([(1, "x y,z"), (2, None)], "txn_id long, line string")
    found = {r.kind: tuple(r)[1:] for r in jobs.check_text_export(edges, files, txns, f"{scratch}/unfit").collect()}
    assert found == {"vertex": (4, 2, "c,d"), "document": (3, 2, ""), "item": (2, 1, "y,z")}
    unfit = sorted(map(tuple, spark.read.parquet(f"{scratch}/unfit").collect()))
    assert unfit == [("document", ""), ("document", "a;b"), ("item", "y,z"), ("vertex", "c,d"), ("vertex", "e\tf")]
    with pytest.raises(Exception, match="y,z"):
        sinks.write_itemsets(spark.createDataFrame([(["x", "y,z"], 0.5)], "itemset array<string>, support double"), f"{scratch}/sets")
    none = jobs.check_text_export(edges.limit(0), files.limit(0), txns.limit(0), f"{scratch}/unfit")
    assert sorted(map(tuple, none.collect())) == [("document", 0, 0, None), ("item", 0, 0, None), ("vertex", 0, 0, None)]
