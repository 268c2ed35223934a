"""Named streaming and restartable queries over a table folder.

Each runs its stream over the table's files to completion
(``availableNow``), then returns the durable result.  State, checkpoints and
tables live in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import itemsets as I
from weft.operators import text as T
from weft.session import run_folder
from weft.sources.tables import load_table
from weft.streaming import jobs as S
from weft.streaming import resumable as R
from weft.streaming.tables import KeyedTable, stream_of_table


def streaming_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-index")
    q = S.start_inverted_index(stream_of_table(spark, folder, "doc_lines"), load_table(spark, folder, "doc_files"),
                               f"{root}/index", f"{root}/checkpoint")
    q.awaitTermination()
    return S.read_streamed_index(spark, f"{root}/index")


def streaming_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-term-stats")
    for q in S.start_term_stats(stream_of_table(spark, folder, "doc_lines"), load_table(spark, folder, "doc_files"),
                                f"{root}/stats", f"{root}/checkpoint"):
        q.awaitTermination()
    return S.read_term_stats(spark, f"{root}/stats")


def watermarked_term_trends(spark: SparkSession, folder: str, delay: str = "1 day") -> DataFrame:
    root = run_folder(spark, "term-trends")
    q = S.start_term_trends(stream_of_table(spark, folder, "doc_lines"), load_table(spark, folder, "doc_files"),
                            f"{root}/trends", f"{root}/checkpoint", delay=delay)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/trends")


def streaming_adjacency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-adjacency")
    q = S.start_adjacency_upsert(stream_of_table(spark, folder, "edge_lines"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return S.read_streamed_adjacency(spark, f"{root}/table")


def streaming_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-triangles")
    q = S.start_triangle_count(stream_of_table(spark, folder, "edge_lines"), f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{root}/state/count", S.TRIANGLE_STATE_SCHEMA, []).read()


def streaming_edge_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-quarantine")
    clean, bad = S.start_edge_quarantine(stream_of_table(spark, folder, "edge_lines"), f"{root}/clean",
                                         f"{root}/quarantine", f"{root}/checkpoint")
    clean.awaitTermination()
    bad.awaitTermination()
    return spark.read.schema(S.QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


def streaming_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-items")
    q = S.start_item_counts(stream_of_table(spark, folder, "txn_lines"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{root}/table", S.ITEM_COUNT_SCHEMA, ["item"]).read()


def streaming_daily_basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-daily")
    q = S.start_daily_basket_stats(stream_of_table(spark, folder, "txn_lines"), f"{root}/table",
                                   f"{root}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{root}/table", S.DAILY_SCHEMA, ["store_id", "day"]).read()


def resume_index_build(spark: SparkSession, folder: str, batch_chars: int = 1 << 36) -> DataFrame:
    return R.resume_index_build(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"),
                                run_folder(spark, "resumable-index"), batch_chars)


def resumable_frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    baskets = I.read_baskets(load_table(spark, folder, "txn_lines"))
    return R.resumable_frequent_itemsets(baskets, min_support, run_folder(spark, "resumable-itemsets"))


def upsert_index_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Archived index updated with the corpus' fresh per-document counts."""
    table = R.document_table(spark, run_folder(spark, "index-table"))
    R.replace_documents(table, R.archived_postings(load_table(spark, folder, "index_lines")))
    R.replace_documents(table, T.term_frequencies(T.corpus_lines(load_table(spark, folder, "doc_files"),
                                                                 load_table(spark, folder, "doc_lines"))))
    return T.inverted_index(table.read())


def streaming_recent_item_pairs(spark: SparkSession, folder: str, days: int = 30, min_support: float = 0.01) -> DataFrame:
    """Items often bought together during the last days, kept current while baskets stream in."""
    root = run_folder(spark, "stream-pairs")
    q = S.start_recent_baskets(stream_of_table(spark, folder, "txn_lines"), f"{root}/baskets", f"{root}/checkpoint", days)
    q.awaitTermination()
    return S.read_recent_pairs(spark, f"{root}/baskets", days, min_support)


def incremental_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each month of arrivals adds to the stored index."""
    return R.grow_index(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"),
                        run_folder(spark, "growing-index"))
