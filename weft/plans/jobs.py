"""Whole file-to-file jobs: read raw input, compute, write text, return the result.

Every job takes its output locations as arguments.  Results that feed
several outputs are checkpointed once (into the session's checkpoint folder)
so no output recomputes the pipeline.  Each job returns the DataFrame a
caller would inspect; the files are its side effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.baskets import exact_min_count
from weft.functions.edges import edge_parts, is_valid_edge_line
from weft.functions.formats import is_unfit
from weft.functions.text import doc_name
from weft.operators import graph as G
from weft.operators import itemsets as I
from weft.operators import text as T
from weft.operators import recommend
from weft.operators.ordering import with_global_position
from weft.session import checkpoint_root
from weft.sinks import text as sinks
from weft.sources import text as sources


def build_inverted_index(doc_files: DataFrame, doc_lines: DataFrame, out: str, shards: int = 2) -> DataFrame:
    """Tag lines with document names, index them and write ``shards`` text shards.

    Fails if ``out`` exists.  Returns the typed index.
    """
    checkpoint_root(doc_lines.sparkSession)
    index = T.inverted_index(T.term_frequencies(T.corpus_text(doc_files, doc_lines))).checkpoint(eager=True)
    sinks.write_index(index, out, shards=shards, mode="errorifexists")
    return index


def sort_stored_index(index_lines: DataFrame, out: str, bad_out: str, shards: int = 1) -> DataFrame:
    """Parse stored index lines, recompute statistics and write them in mean order.

    Bad lines go to ``bad_out`` (parquet, ``entry_id, line``).  The sorted
    text is one file by default; ``out`` must not exist.  Returns the typed,
    numbered entries.
    """
    parsed = sources.parse_index_lines(index_lines)
    sources.bad_index_lines(parsed).write.mode("errorifexists").parquet(bad_out)
    entries = sources.index_entries(parsed)
    ranked = with_global_position(entries, [F.col("avg_tf").asc(), F.col("term").asc(), F.col("entry_id").asc()])
    sinks.write_sorted_index(ranked, out, order=[F.col("position")], shards=shards, mode="errorifexists")
    return ranked.select("position", "entry_id", "term", "total_tf", "doc_freq", "avg_tf", "postings")


def group_adjacency(edge_lines: DataFrame, out: str, quarantine_out: str, shards: int = 10) -> DataFrame:
    """Write each vertex's distinct neighbours as ``u<TAB>v1,v2`` (overwriting).

    Malformed lines go to ``quarantine_out`` (parquet, ``edge_id, line``).
    """
    checkpoint_root(edge_lines.sparkSession)
    G.malformed_edges(edge_lines).write.mode("overwrite").parquet(quarantine_out)
    adjacency = G.adjacency_lists(G.valid_edges(edge_lines)).checkpoint(eager=True)
    sinks.write_adjacency(adjacency, out, shards=shards, mode="overwrite")
    return adjacency


def count_triangles(edge_lines: DataFrame, adjacency_out: str, triangles_out: str, count_out: str,
                    quarantine_out: str, shards: int = 10) -> DataFrame:
    """The whole triangle job: quarantine, neighbour lists, per-edge triangles, count.

    Listing uses degree ordering (see ``weft.operators.graph``), never the
    full neighbour list of a hub.  The count is the written triangle lines
    divided by three.
    """
    spark = edge_lines.sparkSession
    checkpoint_root(spark)
    G.malformed_edges(edge_lines).write.mode("overwrite").parquet(quarantine_out)
    edges = G.valid_edges(edge_lines).checkpoint(eager=True)
    sinks.write_adjacency(G.adjacency_lists(edges), adjacency_out, shards=shards, mode="overwrite")
    sinks.write_edge_triangles(G.edge_triangles(G.stored_simple_edges(edges)), triangles_out,
                               shards=shards, mode="overwrite")
    count = G.count_edge_triangles(spark.read.text(triangles_out)).checkpoint(eager=True)
    sinks.write_triangle_count(count, count_out, mode="overwrite")
    return count


def list_edge_triangles(spark: SparkSession, adjacency_path: str, out: str, shards: int = 10) -> DataFrame:
    """Read neighbour-list text and write ``hi,lo,apex<TAB>1`` for every triangle edge.

    A line without a tab fails the read.  The simple edges are recovered from
    the lists and triangles are listed with degree ordering.
    """
    adjacency = sources.read_adjacency(spark, adjacency_path, on_bad="fail")
    rows = G.edge_triangles_from_adjacency(adjacency)
    sinks.write_edge_triangles(rows, out, shards=shards, mode="overwrite")
    return sources.read_edge_triangles(spark, out)


def sum_triangles(spark: SparkSession, triangles_path: str, out: str) -> DataFrame:
    """Count stored triangle lines, divide by three and write ``count<TAB>n``."""
    checkpoint_root(spark)
    count = G.count_edge_triangles(spark.read.text(triangles_path)).checkpoint(eager=True)
    sinks.write_triangle_count(count, out, mode="overwrite")
    return count


def mine_largest_itemsets(txn_lines: DataFrame, out: str, min_support: float = 0.02) -> DataFrame:
    """Largest frequent itemsets of the till baskets, written as ``[a,b]: 0.83``.

    ``min_support`` outside (0, 1] is rejected before any work; ``out`` must
    not exist.
    """
    exact_min_count(min_support, 0)
    checkpoint_root(txn_lines.sparkSession)
    baskets = I.read_baskets(txn_lines).checkpoint(eager=True)
    largest = I.largest_itemsets(I.frequent_itemsets(baskets, min_support)).checkpoint(eager=True)
    sinks.write_itemsets(largest, out, mode="errorifexists")
    return largest


def recommend_items(txn_lines: DataFrame, rules_out: str, out: str, min_support: float = 0.02,
                    min_confidence: float = 0.5, k: int = 5) -> DataFrame:
    """Mine association rules and name the k best items that each basket lacks.

    The rules go to ``rules_out`` and the recommendations to ``out`` (parquet,
    neither may exist).  ``min_support`` and ``min_confidence`` outside (0, 1]
    are rejected before any work.
    """
    spark = txn_lines.sparkSession
    exact_min_count(min_support, 0)
    if not 0 < min_confidence <= 1:
        raise ValueError(f"min_confidence must lie in (0, 1], got {min_confidence!r}")
    checkpoint_root(spark)
    baskets = I.read_baskets(txn_lines).checkpoint(eager=True)
    itemsets = I.frequent_itemsets(baskets, min_support)
    I.association_rules(itemsets, baskets.count(), min_confidence).write.mode("errorifexists").parquet(rules_out)
    index = recommend.rule_index(spark.read.parquet(rules_out), itemsets)
    recommend.recommend_items(baskets, index, k).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def check_text_export(edge_lines: DataFrame, doc_files: DataFrame, txn_lines: DataFrame, unfit_out: str) -> DataFrame:
    """``(kind, names, unfit, first_unfit)``: whether the text formats can hold every vertex, document and item name.

    Every name that a format would not read back unchanged goes to
    ``unfit_out`` (parquet, ``kind, name``, overwriting).  The text writers
    refuse the same names.
    """
    def named(kind: str, name: F.Column, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), name.alias("name")).distinct().withColumn("bad", is_unfit(F.col("name"), kind))

    spark = edge_lines.sparkSession
    checkpoint_root(spark)
    names = (named("vertex", F.explode(F.array(*edge_parts("line"))), edge_lines.filter(is_valid_edge_line("line")))
             .unionByName(named("document", doc_name("file_name"), doc_files))
             .unionByName(named("item", F.explode("items"), I.read_baskets(txn_lines))))
    names.filter("bad").select("kind", "name").write.mode("overwrite").parquet(unfit_out)
    counts = names.groupBy("kind").agg(F.count(F.lit(1)).alias("names"))
    unfit = (spark.read.schema("kind string, name string").parquet(unfit_out)
             .groupBy("kind").agg(F.count(F.lit(1)).alias("unfit"), F.min("name").alias("first_unfit")))
    kinds = spark.createDataFrame([("vertex",), ("document",), ("item",)], "kind string")
    return kinds.join(counts, "kind", "left").join(unfit, "kind", "left").select(
        "kind", F.coalesce("names", F.lit(0)).alias("names"), F.coalesce("unfit", F.lit(0)).alias("unfit"), "first_unfit")
