"""Behaviour at the edges: long graphs, time zones, replays and refused arguments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weft.functions.baskets import utc_date
from weft.operators.graph_iterative import star_components
from weft.operators.search import ranked_search
from weft.plans import corpus, files
from weft.sinks.text import write_adjacency
from weft.streaming.tables import KeyedTable


def test_components_of_a_long_path(spark):
    path = spark.range(700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = star_components(path.unionByName(spark.createDataFrame([(9000, 9001), (5, 5), (None, 1)], "a long, b long")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 701), (9000, 2)}


def test_utc_date_ignores_the_session_time_zone(spark):
    moments = spark.sql("select timestamp '2025-01-01 01:00:00 UTC' as t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert moments.select(utc_date("t")).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_replayed_batch_is_computed_again_but_not_stored(spark, scratch):
    table = KeyedTable(spark, scratch, "k long, v long", ["k"])
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    batch = spark.createDataFrame([(1, 1)], "k long, v long").mapInPandas(count, "k long, v long")
    assert table.append(batch, 0)
    before = seen.value
    assert not table.append(batch, 0)
    assert seen.value > before and table.read().count() == 1


def test_searching_for_no_terms_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        corpus.conjunctive_term_search(spark, sf0001, [])


def test_ingest_counts_the_lines_it_drops(spark, sf0001, scratch):
    kept = corpus.ingest_corpus(spark, sf0001, f"{scratch}/dropped").count()
    dropped = spark.read.parquet(f"{scratch}/dropped").first().lines
    assert dropped == files.unknown_file_lines(spark, sf0001).count()
    assert kept + dropped == spark.read.parquet(f"{sf0001}/doc_lines.parquet").select("line_id").distinct().count()


def test_bad_index_lines_are_set_aside(spark, sf0001, scratch):
    files.read_index(spark, sf0001, f"{scratch}/bad")
    aside = spark.read.parquet(f"{scratch}/bad")
    assert aside.columns == ["entry_id", "line"] and aside.count() == files.bad_index_lines(spark, sf0001).count() > 0


@pytest.mark.parametrize("name", ["a,b", "a\tb", "a\nb"])
def test_writers_refuse_ids_that_would_not_read_back(spark, scratch, name):
    lists = spark.createDataFrame([("u", ["v", name])], "vertex string, neighbors array<string>")
    with pytest.raises(Exception, match="cannot hold this vertex name"):
        write_adjacency(lists, f"{scratch}/lists")


def test_ranked_search_on_small_and_empty_corpora(spark):
    names = spark.createDataFrame([(1, "a.txt.segmented"), (2, "b.txt.segmented")], "file_id long, file_name string")
    rows = [(1, 1, "x y"), (1, 1, "x y"), (2, 2, "y y z"), (3, 2, None), (4, 9, "x")]
    lines = spark.createDataFrame(rows, "line_id long, file_id long, text string")
    assert [(r["rank"], r.doc) for r in ranked_search(names, lines, "x x", 5).collect()] == [(1, "a")]
    assert ranked_search(names, lines.limit(0), "x", 5).collect() == []
    with pytest.raises(ValueError):
        ranked_search(names, lines, " ")
