"""Lines are counted in ranges that stay small when the corpus grows."""

from __future__ import annotations

import os

import pytest

from weft import session
from weft.operators import text
from weft.plans import corpus, streams

QUERIES = {
    "term_frequencies": corpus.term_frequencies,
    "approx_term_frequency_quantiles": corpus.approx_term_frequency_quantiles,
    "sort_index": corpus.sort_index,
    "sort_index_text_order": corpus.sort_index_text_order,
    "term_stats": corpus.term_stats,
    "top_terms_by_doc_freq": corpus.top_terms_by_doc_freq,
    "inverted_index": corpus.inverted_index,
    "tf_idf": corpus.tf_idf,
    "doc_lengths": corpus.doc_lengths,
    "upsert_index_postings": streams.upsert_index_postings,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_ranges_follow_the_size_of_the_lines(spark, sf0001, monkeypatch, name):
    ranges = []

    def noted(df, *args):
        ranges.append((dealt := session.ranged(df, *args)).rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(session, "RANGE_BYTES", 2000)
    monkeypatch.setattr(text, "ranged", noted)
    QUERIES[name](spark, sf0001)
    assert ranges and min(ranges) > os.path.getsize(f"{sf0001}/doc_lines.parquet") / 2000 > 20


COUNTED = ["term_stats", "doc_lengths", "upsert_index_postings", "inverted_index", "tf_idf",
           "top_terms_by_doc_freq", "sort_index_text_order", "sort_index", "approx_term_frequency_quantiles"]


@pytest.mark.parametrize("name", COUNTED)
def test_terms_are_counted_in_tasks_that_follow_the_size_of_the_lines(spark, sf0001, monkeypatch, name):
    tasks = []

    def noted(df, *args):
        tasks.append((dealt := session.dealt(df, *args)).rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(session, "RANGE_BYTES", 2000)
    monkeypatch.setattr(text, "dealt", noted)
    QUERIES[name](spark, sf0001)
    assert tasks and min(tasks) > os.path.getsize(f"{sf0001}/doc_lines.parquet") / 2000 > 20


@pytest.mark.parametrize("name", ["inverted_index", "upsert_index_postings"])
def test_postings_are_gathered_in_tasks_that_follow_the_size_of_the_files(spark, sf0001, monkeypatch, name):
    tasks = []

    def noted(df, table, *keys):
        dealt = session.dealt(df, table, *keys)
        if keys == ("term",):
            tasks.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(session, "RANGE_BYTES", 2000)
    monkeypatch.setattr(text, "dealt", noted)
    QUERIES[name](spark, sf0001)
    assert tasks and min(tasks) > 20


def test_tf_idf_holds_only_counts_per_term_in_memory(spark, sf0001):
    plan = corpus.tf_idf(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
