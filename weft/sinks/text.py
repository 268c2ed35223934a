"""Writers for the plain-text formats the jobs exchange.

Every writer is a Spark ``write.text`` over a column built with built-in
string functions.  Sharded writers deal lines out by the hash of their key, so
each key lands in exactly one shard and the shards are written in parallel.
Spark skips empty partitions, so a sharded writer tops the folder up with empty
part files until it holds exactly ``shards`` of them.

Each ``write_*`` returns the lines read back from what it wrote, so a reader
can never mask a writer fault.  Names that would not read back unchanged, such
as an id with a comma, are refused with an error that quotes them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.formats import fit
from weft.functions.text import mean_text
from weft.operators.ordering import with_global_position
from weft.session import checkpoint_root, run_folder
from weft.sinks import fs

TAB = "\t"
_PART = re.compile(r"part-(\d{5})")


# ---------------------------------------------------------------- lines

def index_line(term: Column, mean: Column, postings: Column, tabs: int) -> Column:
    """``term`` + tabs + ``mean,doc:tf;doc:tf``."""
    joined = F.array_join(F.transform(postings, lambda p: F.concat(fit(p["doc"], "document"), F.lit(":"), p["tf"].cast("string"))), ";")
    return F.concat(term, F.lit(TAB * tabs), mean, F.lit(","), joined)


def adjacency_line(vertex: Column, neighbors: Column) -> Column:
    return F.concat(fit(vertex, "vertex"), F.lit(TAB),
                    F.array_join(F.transform(neighbors, lambda v: fit(v, "vertex")), ","))


def edge_triangle_line(hi: Column, lo: Column, apex: Column) -> Column:
    ids = [fit(v, "vertex") for v in (hi, lo, apex)]
    return F.concat(ids[0], F.lit(","), ids[1], F.lit(","), ids[2], F.lit(TAB + "1"))


def itemset_line(itemset: Column, support: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(itemset, lambda x: fit(x, "item")), ","), F.lit("]: "), mean_text(support))


# ---------------------------------------------------------------- helpers

def _hadoop_fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark, path: str) -> bool:
    return fs.exists(spark, path)


def _top_up_shards(spark, path: str, shards: int) -> None:
    """Add empty ``part-NNNNN`` files for shard numbers Spark left unwritten."""
    files, jpath = _hadoop_fs(spark, path)
    present = set()
    for status in files.listStatus(jpath):
        m = _PART.match(status.getPath().getName())
        if m:
            present.add(int(m.group(1)))
    jvm = spark.sparkContext._jvm
    for shard in range(shards):
        if shard not in present:
            files.create(jvm.org.apache.hadoop.fs.Path(jpath, f"part-{shard:05d}-empty.txt"), False).close()


def _write_sharded(lines: DataFrame, key: list[str], path: str, shards: int, mode: str) -> None:
    """``shards`` part files, each written by one task.

    That task reads its whole shard.  So the lines are first stored by shard in
    compressed columns, which take far fewer bytes than rows sent from task to task.
    """
    spark = lines.sparkSession
    if mode == "errorifexists" and path_exists(spark, path):
        raise FileExistsError(f"{path} exists")
    stored = run_folder(spark, "shards")
    (lines.select("value", F.pmod(F.hash(*key), F.lit(shards)).alias("shard")).write.partitionBy("shard")
     .options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": 9}).parquet(stored))
    # A session of its own, where a union keeps a partition per shard and doesn't merge them into one.
    writer = spark.newSession()
    writer.conf.set("spark.sql.unionOutputPartitioning", "false")
    table = writer.read.schema("value string, shard int").parquet(stored)
    parts = [table.filter(F.col("shard") == shard).select("value").coalesce(1) for shard in range(shards)]
    reduce(DataFrame.unionAll, parts).write.mode(mode).text(path)
    fs.delete(spark, stored)
    _top_up_shards(spark, path, shards)


def read_lines(spark, path: str) -> DataFrame:
    """``(line, shard)``: every line of a written folder with its part number."""
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int").alias("shard"))


def read_lines_in_order(spark, path: str) -> DataFrame:
    """``(pos, line)``: lines numbered 1..n in file-name, then file, order."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"))
    numbered = with_global_position(raw, [F.col("_f"), F.col("_b"), F.col("_m")], "pos")
    return numbered.select("pos", "line")


# ---------------------------------------------------------------- writers

def write_index(index: DataFrame, path: str, shards: int = 2, mode: str = "errorifexists") -> DataFrame:
    """``term<TAB><TAB>mean,doc:tf;...`` in ``shards`` part files keyed by term.

    mean is avg_tf printed from float32 with two decimals, half up.  Fails
    when ``path`` exists unless ``mode`` is ``overwrite``.
    """
    lines = index.select("term", index_line(F.col("term"), mean_text("avg_tf"), F.col("postings"), 2).alias("value"))
    _write_sharded(lines, ["term"], path, shards, mode)
    return read_lines(index.sparkSession, path)


def write_sorted_index(entries: DataFrame, path: str, order: list[Column], shards: int = 1,
                       mode: str = "errorifexists") -> DataFrame:
    """``term<TAB>mean,postings`` in global ``order`` as ``shards`` ordered files.

    The sort runs range-partitioned in parallel; for one shard the sorted
    partitions are then concatenated in order by a single writer.
    """
    lines = entries.withColumn(
        "value", index_line(F.col("term"), mean_text("avg_tf"), F.col("postings"), 1))
    if shards > 1:
        ordered = lines.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    else:
        # Sort in parallel and materialise, then let one task concatenate the
        # sorted partitions in order (coalesce keeps partition order).
        checkpoint_root(entries.sparkSession)
        ordered = lines.orderBy(*order).checkpoint(eager=True).coalesce(1)
    ordered.select("value").write.mode(mode).text(path)
    _top_up_shards(entries.sparkSession, path, shards)
    return read_lines_in_order(entries.sparkSession, path)


def write_adjacency(adjacency: DataFrame, path: str, shards: int = 10, mode: str = "overwrite") -> DataFrame:
    """``u<TAB>v1,v2`` per vertex in ``shards`` part files keyed by vertex."""
    lines = adjacency.select("vertex", adjacency_line(F.col("vertex"), F.col("neighbors")).alias("value"))
    _write_sharded(lines, ["vertex"], path, shards, mode)
    return read_lines(adjacency.sparkSession, path).select("line")


def write_edge_triangles(rows: DataFrame, path: str, shards: int = 10, mode: str = "overwrite") -> DataFrame:
    """``hi,lo,apex<TAB>1`` per row in ``shards`` part files keyed by edge."""
    lines = rows.select("hi", "lo", edge_triangle_line(F.col("hi"), F.col("lo"), F.col("apex")).alias("value"))
    _write_sharded(lines, ["hi", "lo"], path, shards, mode)
    return read_lines(rows.sparkSession, path).select("line")


def write_itemsets(itemsets: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """``[a,b]: 0.83`` per itemset (support as float32, two decimals, half up)."""
    itemsets.select(itemset_line(F.col("itemset"), F.col("support")).alias("value")).write.mode(mode).text(path)
    return read_lines(itemsets.sparkSession, path).select("line")


def write_triangle_count(count: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """One line ``count<TAB>n`` (n in plain digits, also when 0)."""
    (count.select(F.concat(F.lit("count" + TAB), F.col("triangles").cast("string")).alias("value"))
     .coalesce(1).write.mode(mode).text(path))
    return read_lines(count.sparkSession, path).select("line")
