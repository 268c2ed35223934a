"""Named queries that write text and return it, and the whole jobs, over a table folder.

Outputs go to a fresh folder under the session's checkpoint folder (the
shared location a cluster names in ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.operators import itemsets as I
from weft.operators import text as T
from weft.plans import baskets as B
from weft.plans import corpus as C
from weft.plans import jobs
from weft.session import run_folder
from weft.sinks import text as sinks
from weft.sources import text as sources
from weft.sources.tables import load_table


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.valid_edges(load_table(spark, folder, "edge_lines"))


def read_index(spark: SparkSession, folder: str, bad_out: str | None = None) -> DataFrame:
    """The archived index lines as typed entries.

    Bad lines give no row; they are set aside with entry_id and line in a new
    table at ``bad_out``, by default a folder of this run.
    """
    parsed = sources.parse_index_lines(load_table(spark, folder, "index_lines"))
    sources.bad_index_lines(parsed).write.parquet(bad_out or run_folder(spark, "bad-index-lines"))
    return sources.index_entries(parsed)


def bad_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sources.bad_index_lines(sources.parse_index_lines(load_table(spark, folder, "index_lines")))


def count_edge_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return G.count_edge_triangles(G.edge_triangles(G.stored_simple_edges(_edges(spark, folder))))


def extend_candidates(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    """Next-level candidates from the frequent pairs."""
    pairs = B.frequent_itemsets(spark, folder, min_support).filter(F.col("size") == 2)
    return I.extend_candidates(pairs)


def write_index(spark: SparkSession, folder: str, shards: int = 2) -> DataFrame:
    index = C.inverted_index(spark, folder)
    return sinks.write_index(index, run_folder(spark, "index"), shards=shards)


def write_sorted_index(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_index(spark, folder)
    order = [F.col("avg_tf").asc(), F.col("term").asc(), F.col("entry_id").asc()]
    return sinks.write_sorted_index(entries, run_folder(spark, "sorted-index"), order=order)


def write_adjacency(spark: SparkSession, folder: str, shards: int = 10) -> DataFrame:
    adjacency = G.adjacency_lists(_edges(spark, folder))
    return sinks.write_adjacency(adjacency, run_folder(spark, "adjacency"), shards=shards)


def write_edge_triangles(spark: SparkSession, folder: str, shards: int = 10) -> DataFrame:
    rows = G.edge_triangles(G.stored_simple_edges(_edges(spark, folder)))
    return sinks.write_edge_triangles(rows, run_folder(spark, "triangles"), shards=shards)


def write_itemsets(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    largest = B.largest_itemsets(spark, folder, min_support)
    return sinks.write_itemsets(largest, run_folder(spark, "itemsets"))


def write_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    count = G.triangle_count(G.stored_simple_edges(_edges(spark, folder)))
    return sinks.write_triangle_count(count, run_folder(spark, "triangle-count"))


# ---------------------------------------------------------------- whole jobs

def build_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_inverted_index(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines"),
                                     run_folder(spark, "index"))


def sort_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "sorted-index")
    return jobs.sort_stored_index(load_table(spark, folder, "index_lines"), f"{root}/index", f"{root}/bad")


def group_adjacency_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "adjacency")
    return jobs.group_adjacency(load_table(spark, folder, "edge_lines"), f"{root}/lists", f"{root}/quarantine")


def count_triangles_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "triangles")
    return jobs.count_triangles(load_table(spark, folder, "edge_lines"), f"{root}/adjacency",
                                f"{root}/triangles", f"{root}/count", f"{root}/quarantine")


def mine_largest_itemsets_job(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    return jobs.mine_largest_itemsets(load_table(spark, folder, "txn_lines"), run_folder(spark, "itemsets"),
                                      min_support)


def recommend_items_job(spark: SparkSession, folder: str, min_support: float = 0.02, min_confidence: float = 0.5,
                        k: int = 5) -> DataFrame:
    """The best items that each till basket lacks, by association rules mined from all baskets."""
    root = run_folder(spark, "recommendations")
    return jobs.recommend_items(load_table(spark, folder, "txn_lines"), f"{root}/rules", f"{root}/items",
                                min_support, min_confidence, k)


def text_export_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of name, how many the stored text formats cannot hold."""
    return jobs.check_text_export(load_table(spark, folder, "edge_lines"), load_table(spark, folder, "doc_files"),
                                  load_table(spark, folder, "txn_lines"), run_folder(spark, "unfit-names"))


def unknown_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct corpus lines whose file is not in ``doc_files`` (dropped by ingest)."""
    return T.unknown_file_lines(load_table(spark, folder, "doc_files"), load_table(spark, folder, "doc_lines")) \
        .select("line_id", "file_id", "line_no", "text", "ingest_ts")
