"""Phrase search against a scan of the text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from weft import session
from weft.operators import phrases as P
from weft.plans import corpus


def test_phrases_equal_a_scan(spark, scratch):
    rng = random.Random(1)
    lines = [(i, f"d{i % 5}", " ".join(rng.choices(["a", "b", "c", "d,", "的"], k=rng.randint(0, 30)))) for i in range(200)]
    lines += [(200, "d0", None), (201, "d1", "a\ta  a\x0ba a")]
    wanted = ["a a", " a \t a", "a b a", "的", "a a a a", "b c d, 的 a", "x a", "", " "]
    P.write_positional_index(spark.createDataFrame(lines, "line_id long, doc string, text string"), f"{scratch}/positions")
    index = P.read_positional_index(spark, f"{scratch}/positions")
    expected = {}
    for phrase in {" ".join(w.split()) for w in wanted} - {""}:
        terms = phrase.split(" ")
        for _, doc, text in lines:
            t = [x for x in (text or "").replace("\t", " ").split(" ") if x]
            n = sum(t[i:i + len(terms)] == terms for i in range(len(t)))
            if n:
                expected[phrase, doc] = expected.get((phrase, doc), 0) + n
    got = [tuple(r) for r in P.search_phrases(index, wanted).collect()]
    assert {(p, d): n for p, d, n in got} == expected and len(got) == len(expected) > 15
    assert P.search_phrases(index, [" "]).count() == 0


def test_a_search_reads_only_files_that_can_hold_its_terms(spark, scratch):
    lines = spark.createDataFrame([(i, "d", f"t{i:04d}") for i in range(3000)], "line_id long, doc string, text string")
    P.write_positional_index(lines, f"{scratch}/positions")
    found = P.search_phrases(P.read_positional_index(spark, f"{scratch}/positions"), ["t0042"])
    assert re.search(r"PushedFilters: \[[^\]]*term,", found._jdf.queryExecution().toString())
    assert [tuple(r) for r in found.collect()] == [("t0042", "d", 1)]


def test_positions_are_gathered_where_the_lines_are(spark, sf0001):
    plan = P.positional_index(corpus.corpus(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(line_id" in plan and "hashpartitioning" not in plan


def test_the_index_is_stored_where_the_lines_are(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(session, "RANGE_BYTES", 10000)
    P.write_positional_index(corpus.corpus(spark, sf0001), f"{scratch}/positions")
    stored = P.read_positional_index(spark, f"{scratch}/positions").withColumn("file", F.input_file_name())
    assert stored.select("file").distinct().count() > 4
    assert stored.groupBy("line_id").agg(F.count_distinct("file").alias("files")).filter("files > 1").count() == 0
    for path in stored.select("file").distinct().limit(3).collect():
        terms = [r.term.encode() for r in spark.read.parquet(path.file).select("term").collect()]
        assert terms == sorted(terms)
