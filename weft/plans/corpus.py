"""Named corpus queries over a folder holding ``doc_files`` and ``doc_lines``.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import term_array
from weft.operators import phrases as P
from weft.operators import search, spelling
from weft.operators import text as T
from weft.operators import trends
from weft.session import materialize, run_folder
from weft.sources.tables import load_table


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of known files with their document name (indexing columns)."""
    return T.corpus_text(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"))


def ingest_corpus(spark: SparkSession, folder: str, dropped_out: str | None = None) -> DataFrame:
    """The clean line table: one row per distinct line of a known file.

    The number of lines that are dropped because their file is unknown goes to
    a one-row table (``lines``) at ``dropped_out``, by default a folder of this run.
    """
    files, lines = load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines")
    dropped = lines.select("line_id", "file_id").join(files.select("file_id"), "file_id", "left_anti")
    dropped.agg(F.count_distinct("line_id").alias("lines")).write.parquet(dropped_out or run_folder(spark, "dropped-lines"))
    return T.corpus_lines(files, lines)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return T.tokenize(corpus(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return T.term_frequencies(corpus(spark, folder))


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return T.term_stats(T.term_frequencies(corpus(spark, folder)))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return T.inverted_index(T.term_frequencies(corpus(spark, folder)))


def sort_index(spark: SparkSession, folder: str) -> DataFrame:
    """Term statistics numbered 1..n by avg_tf ascending, ties by term."""
    ranked = T.sort_index(term_stats(spark, folder), "numeric")
    return ranked.select("position", "term", "total_tf", "doc_freq", "avg_tf")


def sort_index_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered by the printed mean compared as text ('10.00' < '2.00'), then term."""
    ranked = T.sort_index(term_stats(spark, folder), "text")
    return ranked.select("position", "term", "mean_text", "avg_tf")


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines")
    return T.tf_idf(T.term_frequencies(T.corpus_text(files, lines)), T.documents_with_lines(files, lines))


def top_terms_by_doc_freq(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return T.top_terms_by_doc_freq(term_stats(spark, folder), k)


def doc_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return T.doc_lengths(load_table(spark, folder, "doc_files"), corpus(spark, folder))


def conjunctive_term_search(spark: SparkSession, folder: str, terms: list[str] | None = None) -> DataFrame:
    """Documents that hold every one of ``terms``; an empty list is an error."""
    terms = ["的", "是"] if terms is None else terms
    if not terms:
        raise ValueError("terms must not be empty")
    # Lines without any of the terms are left out before lines are compared and moved.
    lines = load_table(spark, folder, "doc_lines").filter(F.arrays_overlap(term_array("text"), F.array(*map(F.lit, terms))))
    return T.conjunctive_search(T.term_frequencies(T.corpus_text(load_table(spark, folder, "doc_files"), lines)), terms)


def ranked_document_search(spark: SparkSession, folder: str, query: str = "的 c# 1024", k: int = 10) -> DataFrame:
    """The k documents that match a free-text query best."""
    return search.ranked_search(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"), query, k)


def collocations(spark: SparkSession, folder: str, min_freq: int = 5) -> DataFrame:
    """Neighbouring terms that meet more often than by chance."""
    return search.collocations(corpus(spark, folder), min_freq)


def phrase_search(spark: SparkSession, folder: str, phrases: Sequence[str] = ("， 的", "， ，", "， 。 的")) -> DataFrame:
    """Documents that contain exact phrases, found in a positional index stored for this and later searches."""
    path = run_folder(spark, "positions")
    P.write_positional_index(corpus(spark, folder), path)
    return P.search_phrases(P.read_positional_index(spark, path), phrases)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """For every term those spelled almost like it, so that searches also find misspelled and variant forms."""
    counts = T.tokenize(corpus(spark, folder)).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
    # Stored, since terms are looked up in four ways.
    return spelling.spelling_variants(materialize(counts, "vocabulary"))


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a term arrived unusually often."""
    lines = T.corpus_lines(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"),
                           ("line_id", "file_id", "text", "ingest_ts"))
    return trends.term_bursts(lines)


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-term estimate per collection and for '*' (all).

    One pass: each line explodes into its terms (a blank line into one null
    row, which the estimate ignores) and its first row counts the line, so one
    rollup yields exact line counts and the estimates; ``grouping_id`` tells
    the total apart from a null collection.
    """
    files = load_table(spark, folder, "doc_files").select("file_id", "collection")
    lines = T.distinct_lines(load_table(spark, folder, "doc_lines"), ("line_id", "file_id", "text")).join(files, "file_id")
    rows = lines.select("collection", F.posexplode_outer(term_array("text")).alias("pos", "term"))
    starts = (F.col("pos").isNull() | (F.col("pos") == 0)).cast("long")
    agg = rows.rollup("collection").agg(F.sum(starts).alias("lines"),
                                        F.approx_count_distinct("term", rsd).alias("distinct_terms"),
                                        F.grouping_id().alias("gid"))
    return agg.select(F.when(F.col("gid") == 1, F.lit("*")).otherwise(F.col("collection")).alias("collection"),
                      F.col("distinct_terms").cast("bigint"), F.col("lines").cast("bigint"))


def approx_term_frequency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna style sketch) of total_tf and doc_freq."""
    probs = [0.5, 0.9, 0.99, 0.999]
    stats = term_stats(spark, folder)
    q = stats.agg(
        F.percentile_approx("total_tf", probs, accuracy).alias("tf_q"),
        F.percentile_approx("doc_freq", probs, accuracy).alias("df_q"),
        F.count(F.lit(1)).alias("terms"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                              F.col("tf_q").alias("tf_q"), F.col("df_q").alias("df_q"))),
        "terms",
    ).select(F.col("p").cast("double"), F.col("tf_q").cast("bigint"),
             F.col("df_q").cast("bigint"), F.col("terms").cast("bigint"))
