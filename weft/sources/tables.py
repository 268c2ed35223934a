"""Loading the raw parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs: corpus files and their lines, an archived index, the follower
# graph's edge lines, the product catalogue and till basket lines.
TABLES = ("doc_files", "doc_lines", "index_lines", "edge_lines", "item_catalog", "txn_lines")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns pruned lazily by Spark)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
