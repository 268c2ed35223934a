"""Streaming and restartable jobs over several input files, with replays and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from weft import session
from weft.operators import itemsets as I
from weft.operators import text as T
from weft.streaming import jobs as S
from weft.streaming import resumable as R
from weft.streaming.tables import KeyedTable

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, text string, ingest_ts timestamp"
FILE_SCHEMA = "file_id bigint, file_name string, collection string, added_at timestamp"
TXN_SCHEMA = "txn_id bigint, store_id int, line string, txn_ts timestamp"
EDGE_SCHEMA = "edge_id bigint, line string, source_file string, ingest_ts timestamp"


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def write_parts(spark, folder, parts, schema):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return folder


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def doc_files(spark):
    return spark.createDataFrame([(1, "a.txt.segmented", "x", ts(1)), (2, "b.txt.segmented", "x", ts(2))], FILE_SCHEMA)


LINE_PARTS = [
    [(1, 1, 1, "x y x", ts(1)), (2, 2, 1, "y z", ts(1))],
    [(1, 1, 1, "x y x", ts(1)), (3, 1, 2, "z", ts(2)), (9, 7, 1, "unknown file", ts(2))],
    [(4, 2, 2, "x", ts(3)), (2, 2, 1, "y z", ts(1))],
]


def batch_index(spark):
    lines = spark.createDataFrame([r for part in LINE_PARTS for r in part], LINE_SCHEMA)
    return {r["term"]: (r["total_tf"], [(p["doc"], p["tf"]) for p in r["postings"]])
            for r in T.inverted_index(T.term_frequencies(T.corpus_lines(doc_files(spark), lines))).collect()}


def test_streaming_index_counts_copies_once_and_resumes(spark, scratch):
    src = write_parts(spark, f"{scratch}/lines", LINE_PARTS[:2], LINE_SCHEMA)
    table, cp = f"{scratch}/index", f"{scratch}/cp"
    S.start_inverted_index(stream(spark, src, LINE_SCHEMA), doc_files(spark), table, cp).awaitTermination()
    write_parts(spark, f"{scratch}/lines_more", [LINE_PARTS[2]], LINE_SCHEMA)
    os.rename(f"{scratch}/lines_more/part0", f"{src}/part2")
    # A new query on the same checkpoint resumes with the third file only.
    S.start_inverted_index(stream(spark, src, LINE_SCHEMA), doc_files(spark), table, cp).awaitTermination()
    got = {r["term"]: (r["total_tf"], [(p["doc"], p["tf"]) for p in r["postings"]])
           for r in S.read_streamed_index(spark, table).collect()}
    assert got == batch_index(spark)


KV = "k string, part long, v long"


def kv(spark, *rows):
    return spark.createDataFrame(rows, KV)


def test_newer_rows_replace_those_of_their_key(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/t", KV, ["k"], fan=3)
    assert t.read().count() == 0 and t.latest() is None
    assert t.append(kv(spark, ("a", 1, 1), ("a", 2, 2), ("b", 1, 1), (None, 1, 1)), 0)
    assert t.append(kv(spark, ("a", 3, 5)), 4) and not t.append(kv(spark, ("a", 3, 99)), 4)
    assert sorted(map(str, t.read().collect())) == sorted(map(str, kv(spark, ("a", 3, 5), ("b", 1, 1), (None, 1, 1)).collect()))
    t.append(kv(spark, (None, 7, 7), (None, 8, 8)), 5)      # the third part merges all
    assert len(t.parts()) == 1
    # Another run goes on where this one stopped.
    again = KeyedTable(spark, f"{scratch}/t", KV, ["k"], fan=3)
    again.append(kv(spark, ("b", 2, 2)), 6)
    assert sorted(map(str, again.read().collect())) == sorted(map(str, kv(
        spark, ("a", 3, 5), ("b", 2, 2), (None, 7, 7), (None, 8, 8)).collect()))


def test_combined_rows_add_up_whatever_the_batches(spark, scratch):
    rows = [(f"k{i % 7}", i % 3, i) for i in range(60)]
    want = sorted((k, p, sum(v for k2, p2, v in rows if (k, p) == (k2, p2))) for k, p in {r[:2] for r in rows})
    for size in (1, 9, 60):
        t = KeyedTable(spark, f"{scratch}/t{size}", KV, ["k", "part"], {"v": F.sum}, fan=2)
        for version, start in enumerate(range(0, 60 if size > 1 else 11, size)):
            t.append(kv(spark, *(rows[start:start + size] if size > 1 or version < 10 else rows[10:])), version)
        assert sorted(map(tuple, t.read().collect())) == want


def test_an_update_writes_in_proportion_to_its_own_size(spark, scratch):
    """Also when its rows are spread over the keys of the whole table."""
    t = KeyedTable(spark, f"{scratch}/t", KV, ["k"])
    t.append(spark.range(200_000).selectExpr("cast(id as string) k", "0L part", "id v"), 0)

    def written():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/t") for f in names)

    before = written()
    for version in range(1, 6):
        t.append(spark.range(0, 200_000, 10_000).selectExpr("cast(id as string) k", "1L part", "-id v"), version)
    assert written() - before < before / 20
    assert t.read().filter("part = 1").count() == 20 and t.read().count() == 200_000


def test_a_stop_between_the_commit_of_the_table_and_of_the_stream(spark, scratch):
    """The stream dies after its table has taken in a batch, and replays that batch when it starts again."""
    src = write_parts(spark, f"{scratch}/lines", LINE_PARTS, LINE_SCHEMA)
    table, cp = f"{scratch}/index", f"{scratch}/cp"
    inner = S.postings_table(spark, table)
    files = doc_files(spark).selectExpr("file_id", "replace(file_name, '.txt.segmented') doc")

    def fail_after_second(batch, batch_id):
        inner.append(T.term_frequencies(batch), batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped here by the test")

    broken = (stream(spark, src, LINE_SCHEMA).dropDuplicates(["line_id"]).join(files, "file_id").writeStream
              .foreachBatch(fail_after_second).option("checkpointLocation", cp).trigger(availableNow=True).start())
    with pytest.raises(Exception, match="stopped here"):
        broken.awaitTermination()
    assert inner.latest() == 1
    S.start_inverted_index(stream(spark, src, LINE_SCHEMA), doc_files(spark), table, cp).awaitTermination()
    got = {r["term"]: (r["total_tf"], [(p["doc"], p["tf"]) for p in r["postings"]])
           for r in S.read_streamed_index(spark, table).collect()}
    assert got == batch_index(spark)


def test_term_stats_stay_current_across_restarts(spark, scratch):
    src = write_parts(spark, f"{scratch}/lines", LINE_PARTS[:2], LINE_SCHEMA)
    table, cp = f"{scratch}/stats", f"{scratch}/cp"
    for q in S.start_term_stats(stream(spark, src, LINE_SCHEMA), doc_files(spark), table, cp):
        q.awaitTermination()
    write_parts(spark, f"{scratch}/lines_more", [LINE_PARTS[2]], LINE_SCHEMA)
    os.rename(f"{scratch}/lines_more/part0", f"{src}/part2")
    for q in S.start_term_stats(stream(spark, src, LINE_SCHEMA), doc_files(spark), table, cp):
        q.awaitTermination()
    got = {r.term: (r.total_tf, r.doc_freq) for r in S.read_term_stats(spark, table).collect()}
    assert got == {term: (total, len(docs)) for term, (total, docs) in batch_index(spark).items()}


def test_item_counts_and_daily_stats(spark, scratch):
    parts = [
        [(1, 100, "a b", ts(1, 5)), (2, 100, "", ts(1, 6))],
        [(1, 100, "a b", ts(1, 5)), (3, 101, "b c c", ts(2))],
        [(4, 100, "a", ts(1, 1))],   # late basket for day 1
    ]
    src = write_parts(spark, f"{scratch}/txn", parts, TXN_SCHEMA)
    S.start_item_counts(stream(spark, src, TXN_SCHEMA), f"{scratch}/items", f"{scratch}/cp1").awaitTermination()
    items = {r["item"]: (r["baskets"], r["first_ts"], r["last_ts"])
             for r in KeyedTable(spark, f"{scratch}/items", S.ITEM_COUNT_SCHEMA, ["item"]).read().collect()}
    assert items == {"a": (2, ts(1, 1), ts(1, 5)), "b": (2, ts(1, 5), ts(2)), "c": (1, ts(2), ts(2))}
    S.start_daily_basket_stats(stream(spark, src, TXN_SCHEMA), f"{scratch}/daily", f"{scratch}/cp2").awaitTermination()
    daily = {(r["store_id"], r["day"]): (r["baskets"], r["empty_baskets"], r["items"])
             for r in KeyedTable(spark, f"{scratch}/daily", S.DAILY_SCHEMA, ["store_id", "day"]).read().collect()}
    assert daily == {(100, dt.date(2025, 1, 1)): (3, 1, 3), (101, dt.date(2025, 1, 2)): (1, 0, 2)}


EDGE_PARTS = [
    [(1, "a b", "f", ts(1)), (2, "b c", "f", ts(1)), (3, "bad  line", "f", ts(1))],
    [(4, "c a", "f", ts(2)), (5, "b a", "f", ts(2)), (6, "c d", "f", ts(2))],
    [(7, "d b", "f", ts(3)), (8, "d d", "f", ts(3)), (9, "", "f", ts(3))],
]


def test_triangle_adjacency_and_quarantine_streams(spark, scratch):
    src = write_parts(spark, f"{scratch}/edges", EDGE_PARTS, EDGE_SCHEMA)
    S.start_triangle_count(stream(spark, src, EDGE_SCHEMA), f"{scratch}/tri", f"{scratch}/cp1").awaitTermination()
    state = KeyedTable(spark, f"{scratch}/tri/count", S.TRIANGLE_STATE_SCHEMA, []).read().first()
    assert (state["triangles"], state["edges"], state["lines"]) == (2, 5, 9)
    S.start_adjacency_upsert(stream(spark, src, EDGE_SCHEMA), f"{scratch}/adj", f"{scratch}/cp2").awaitTermination()
    adj = {r["vertex"]: (list(r["neighbors"]), r["degree"], r["last_ts"])
           for r in S.read_streamed_adjacency(spark, f"{scratch}/adj").collect()}
    assert adj["d"] == (["b", "c", "d"], 3, ts(3)) and adj["a"] == (["b", "c"], 2, ts(2))
    clean, bad = S.start_edge_quarantine(stream(spark, src, EDGE_SCHEMA), f"{scratch}/clean",
                                         f"{scratch}/quarantine", f"{scratch}/cp3")
    clean.awaitTermination()
    bad.awaitTermination()
    assert sorted(r["edge_id"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [3, 9]
    assert spark.read.parquet(f"{scratch}/clean").count() == 7


def test_term_trends_drop_late_lines(spark, scratch):
    parts = [[(1, 1, 1, "x y", ts(10, 1)), (2, 1, 2, "x", ts(10, 1))],
             [(3, 1, 3, "x", ts(12, 2))],
             [(4, 1, 4, "x late", ts(1, 1)), (5, 1, 5, "x", ts(12, 3))],
             [(6, 1, 6, "flush", ts(20, 0))]]
    src = write_parts(spark, f"{scratch}/lines", parts, LINE_SCHEMA)
    S.start_term_trends(stream(spark, src, LINE_SCHEMA), doc_files(spark), f"{scratch}/out", f"{scratch}/cp",
                        delay="1 day").awaitTermination()
    got = {(r["window_start"], r["term"]): r["occurrences"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got[(ts(10, 1), "x")] == 2 and got[(ts(12, 2), "x")] == 1
    assert all(term != "late" for _, term in got)


def test_resume_index_build_after_stop(spark, scratch):
    files = spark.createDataFrame([(i, f"f{i}.txt.segmented", None, ts(i)) for i in range(1, 8)], FILE_SCHEMA)
    lines = spark.createDataFrame([(i * 10 + j, i, j, f"w{j} w{i} w{j}", ts(i)) for i in range(1, 8) for j in range(3)],
                                  LINE_SCHEMA)
    root = f"{scratch}/resume"
    assert R.resume_index_build(files, lines, root, batch_chars=48, stop_after=2) is None
    done = R.resume_index_build(files, lines, root, batch_chars=48)
    want = T.inverted_index(T.term_frequencies(T.corpus_lines(files, lines)))
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, want.collect()))


def test_resumable_itemsets_after_stop(spark, scratch):
    lines = ["a h b c", "c d a b", "e d i c b a", "f j k g a c b", "e f g a b c", "b d a"]
    txn = spark.createDataFrame([(i, 1, x, ts(1)) for i, x in enumerate(lines)], TXN_SCHEMA)
    b = I.read_baskets(txn)
    root = f"{scratch}/levels"
    assert R.resumable_frequent_itemsets(b, 0.3, root, stop_after=2) is None
    done = R.resumable_frequent_itemsets(b, 0.3, root)
    full = I.frequent_itemsets(b, 0.3)
    def key(r):
        return tuple(r["itemset"]), r["freq"]
    assert sorted(map(key, done.collect())) == sorted(map(key, full.collect()))


def test_documents_indexed_again_lose_their_old_postings(spark, scratch):
    idx = spark.createDataFrame([(1, "x\t\t1.00,a:1;old:2"), (2, "y\t1.00,old:5;a:3"), (3, "x\t1.00,a:4")],
                                "entry_id bigint, line string")
    table = R.document_table(spark, f"{scratch}/idx")
    R.replace_documents(table, R.archived_postings(idx))
    fresh = spark.createDataFrame([("x", "a", 7), ("z", "a", 1)], "term string, doc string, tf bigint")
    for _ in range(2):      # the second time changes nothing
        R.replace_documents(table, fresh)
        got = {r.term: (r.total_tf, [(p.doc, p.tf) for p in r.postings]) for r in T.inverted_index(table.read()).collect()}
        assert got == {"x": (9, [("a", 7), ("old", 2)]), "y": (5, [("old", 5)]), "z": (1, [("a", 1)])}


def test_recent_pairs_across_batches_and_a_restart(spark, scratch):
    """Old baskets leave the table, late ones count by their till time, copies count once."""
    rows = [(i, 1, line, ts(1 + i // 2, i % 24)) for i, line in enumerate(["a b", "b c a", "", None, "a c", "a b b"] * 9)]
    parts = [[r] for r in rows[:20]] + [rows[10:40], [rows[3], (900, 1, "x y", ts(1)), (901, 1, "x y", ts(24))], rows[40:]]
    src = write_parts(spark, f"{scratch}/txn", parts[:12], TXN_SCHEMA)
    table, cp = f"{scratch}/recent", f"{scratch}/cp"
    S.start_recent_baskets(stream(spark, src, TXN_SCHEMA), table, cp, days=5).awaitTermination()
    for i, part in enumerate(parts[12:], 12):
        write_parts(spark, f"{scratch}/more{i}", [part], TXN_SCHEMA)
        os.rename(f"{scratch}/more{i}/part0", f"{src}/part{i}")
    S.start_recent_baskets(stream(spark, src, TXN_SCHEMA), table, cp, days=5).awaitTermination()
    newest = max(r[3] for r in rows)
    window = {r[0]: set((r[2] or "").split()) for r in [*rows, (901, 1, "x y", ts(24))] if r[3] > newest - dt.timedelta(days=5)}
    want = {}
    for items in window.values():
        for pair in {(a, b) for a in items for b in items if a < b}:
            want[pair] = want.get(pair, 0) + 1
    got = S.read_recent_pairs(spark, table, 5, 0.1).collect()
    assert {(r.item_a, r.item_b): r.freq for r in got} == {p: n for p, n in want.items() if n >= len(window) / 10}
    assert all(abs(r.support - r.freq / len(window)) < 1e-12 for r in got)
    assert S.recent_baskets(spark, table, 5).read().count() < len(rows)


def test_growing_an_index_stops_and_goes_on(spark, scratch):
    lines = spark.createDataFrame([(1, 1, 1, "x y x", ts(5)), (2, 2, 1, "y", ts(31, 23)), (3, 1, 2, "x z", dt.datetime(2025, 3, 1)),
                                   (3, 1, 2, "x z", dt.datetime(2025, 3, 1)), (4, 2, 2, None, dt.datetime(2025, 4, 9)),
                                   (5, 8, 1, "unknown file", ts(1))], LINE_SCHEMA)
    root = f"{scratch}/grow"
    assert R.grow_index(doc_files(spark), lines, root, stop_after=1).count() == 1
    got = sorted(tuple(r) for r in R.grow_index(doc_files(spark), lines, root).collect())
    assert got == [(dt.date(2025, 1, 1), 2, 2, 3, 0, 2, 3), (dt.date(2025, 3, 1), 1, 1, 1, 1, 3, 4), (dt.date(2025, 4, 1), 1, 0, 0, 0, 3, 4)]
    index = T.inverted_index(S.postings_table(spark, f"{root}/postings").read())
    want = T.inverted_index(T.term_frequencies(T.corpus_lines(doc_files(spark), lines)))
    assert sorted(map(tuple, index.collect())) == sorted(map(tuple, want.collect()))


def test_growing_an_index_compares_without_merging_it(spark, scratch, monkeypatch):
    merged, merge = [], KeyedTable._merged

    def noted(self, parts):
        merged.extend([self.root] if len(parts) > 1 else [])
        return merge(self, parts)

    monkeypatch.setattr(KeyedTable, "_merged", noted)
    lines = spark.createDataFrame([(m, 1, m, f"x w{m}", dt.datetime(2025, m, 3)) for m in range(1, 4)], LINE_SCHEMA)
    assert [tuple(r)[2:] for r in R.grow_index(doc_files(spark), lines, f"{scratch}/grow").orderBy("month").collect()] == [
        (2, 2, 0, 2, 2), (1, 1, 1, 3, 3), (1, 1, 1, 4, 4)]
    assert f"{scratch}/grow/postings" not in merged


def test_saved_batches_are_counted_in_small_ranges(spark, scratch, monkeypatch):
    ranges = []

    def noted(df, *args):
        ranges.append((dealt := session.ranged(df, *args)).rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(session, "RANGE_BYTES", 20)
    monkeypatch.setattr(R, "ranged", noted)
    lines = spark.createDataFrame([(i, 1, i, f"x w{i}", ts(1)) for i in range(200)], LINE_SCHEMA)
    assert R.resume_index_build(doc_files(spark), lines, f"{scratch}/resume").count() == 201
    assert len(ranges) == 2 and min(ranges) > 30
