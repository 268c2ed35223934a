"""Inverted index on small hand-built corpora."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weft.functions.text import doc_name, mean_text
from weft.operators import text as T

TS = dt.datetime(2025, 1, 1)


def corpus_tables(spark, files, lines):
    doc_files = spark.createDataFrame(
        [(fid, name, "c", TS) for fid, name in files], "file_id bigint, file_name string, collection string, added_at timestamp")
    doc_lines = spark.createDataFrame(
        [(lid, fid, no, text, TS) for lid, fid, no, text in lines],
        "line_id bigint, file_id bigint, line_no int, text string, ingest_ts timestamp")
    return doc_files, doc_lines


def small_corpus(spark):
    files = [(1, "alpha.txt.segmented"), (2, "beta.TXT.Segmented"), (3, "gamma.txt.segmented")]
    lines = [
        (10, 1, 1, "sword wind sword"), (11, 1, 2, "wind 江湖"),
        (20, 2, 1, "sword\tSword  rain"), (21, 2, 2, ""), (22, 2, 3, "江湖 江湖"),
        (30, 3, 1, "echo " * 10 + "c#"),
        (30, 3, 1, "echo " * 10 + "c#"),  # a re-delivered copy of line 30
        (40, 9, 1, "orphan line"),          # file 9 is unknown
        (50, 3, 2, None),
    ]
    return corpus_tables(spark, files, lines)


def test_index_golden(spark):
    files, lines = small_corpus(spark)
    index = T.inverted_index(T.term_frequencies(T.corpus_lines(files, lines)))
    got = {r["term"]: (r["total_tf"], r["doc_freq"], [(p["doc"], p["tf"]) for p in r["postings"]])
           for r in index.collect()}
    assert got == {
        "Sword": (1, 1, [("beta", 1)]),
        "c#": (1, 1, [("gamma", 1)]),
        "rain": (1, 1, [("beta", 1)]),
        "sword": (3, 2, [("alpha", 2), ("beta", 1)]),
        "江湖": (3, 2, [("alpha", 1), ("beta", 2)]),
        "wind": (2, 1, [("alpha", 2)]),
        "echo": (10, 1, [("gamma", 10)]),
    }


def test_separators_and_suffix(spark):
    """Vertical tab, no-break and ideographic spaces stay inside terms."""
    files = [(1, "a b+c%d.txt.segmented"), (2, "plain"), (3, "x.txt.segmented.bak")]
    lines = [(1, 1, 1, "a\x0bb c d e　f\fg\rh"), (2, 2, 1, "z"), (3, 3, 1, "y")]
    f, ln = corpus_tables(spark, files, lines)
    toks = T.tokenize(T.corpus_lines(f, ln))
    got = sorted((r["doc"], r["term"]) for r in toks.collect())
    assert got == sorted([("a b+c%d", "a\x0bb"), ("a b+c%d", "c d"), ("a b+c%d", "e　f"),
                          ("a b+c%d", "g"), ("a b+c%d", "h"), ("plain", "z"), ("x.txt.segmented.bak", "y")])


def test_float_rendering(spark):
    df = spark.createDataFrame([(9 / 8,), (41 / 40,), (10.0,), (1.5,)], "x double")
    assert [r[0] for r in df.select(mean_text("x")).collect()] == ["1.13", "1.02", "10.00", "1.50"]


def test_doc_name_only_strips_a_final_suffix(spark):
    df = spark.createDataFrame([("a.txt.segmented",), ("B.TXT.SEGMENTED",), ("c.txt",), ("d.txt.segmented\n",)], "n string")
    assert [r[0] for r in df.select(doc_name("n")).collect()] == ["a", "B", "c.txt", "d.txt.segmented\n"]


def test_token_law_and_doc_lengths(spark):
    files, lines = small_corpus(spark)
    corpus = T.corpus_lines(files, lines)
    tf = T.term_frequencies(corpus)
    assert tf.agg(F.sum("tf")).first()[0] == T.tokenize(corpus).count() == 21
    lengths = {r["doc"]: (r["lines"], r["tokens"], r["distinct_terms"]) for r in T.doc_lengths(files, corpus).collect()}
    assert lengths == {"alpha": (2, 5, 3), "beta": (3, 5, 4), "gamma": (2, 11, 2)}


def test_tf_idf_and_search(spark):
    files, lines = small_corpus(spark)
    corpus = T.corpus_lines(files, lines)
    tf = T.term_frequencies(corpus)
    rows = {(r["term"], r["doc"]): r["tf_idf"] for r in T.tf_idf(tf, T.documents_with_lines(files, lines)).collect()}
    import math
    assert abs(rows[("sword", "alpha")] - 2 * math.log(3 / 2)) < 1e-12
    hits = {r["doc"]: (list(r["tfs"]), r["score"]) for r in T.conjunctive_search(tf, ["sword", "江湖", "sword"]).collect()}
    assert hits == {"alpha": ([2, 1], 3), "beta": ([1, 2], 3)}
