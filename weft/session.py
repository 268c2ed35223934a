"""Session settings and per-run scratch folders.

Jobs never create their own session: callers hand one in.  ``build_session``
is a convenience for scripts and tests that want the settings the jobs were
tuned with (adaptive execution with skew-join splitting, UTC time zone, no web
UI).  On a cluster, pass the same settings through ``spark-submit --conf``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from weft.sinks import fs

# Settings the jobs rely on for skew handling and small-partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every seen key; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

RANGE_BYTES = 8 << 20    # of stored text for one task; its terms take about 50 times as much memory when they are counted


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "weft", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without either gets a private temporary folder; on a
    cluster, where such a folder would not be shared, it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="weft-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def range_count(table: DataFrame) -> int | None:
    """How many ranges of ``RANGE_BYTES`` the files of ``table`` fill; None when its rows don't come from files."""
    files = table.inputFiles()
    if not files:
        return None
    return max(fs.size(table.sparkSession, files) // RANGE_BYTES + 1, table.sparkSession.sparkContext.defaultParallelism)


def ranged(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``df``, read from the files of ``table``, in ranges of ``keys`` that stay small however large the table is.

    The number of ranges follows the size of the files, so what a task holds in
    memory doesn't grow with the table.  Rows with equal keys are in one range.
    Rows that come from elsewhere get as many ranges as the session's shuffles have.
    """
    parts = range_count(table)
    return df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)


def dealt(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Like ``ranged``, but dealt out by the hash of ``keys``, which needs no look at the rows beforehand."""
    parts = range_count(table)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint root and read it back.

    Unlike ``checkpoint()``, the re-read table carries fresh size statistics,
    so a loop that feeds a join's output into the next join does not compound
    the planner's size estimates from round to round.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, deleted as soon as no later step reads them.

    ``store`` writes a table and reads it back; ``drop_all_but`` deletes every
    table this object wrote except the ones given.  It never touches a folder
    that it did not create itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = run_folder(self.spark, self.name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop_all_but(self, *kept: DataFrame) -> None:
        left = []
        for table, path in self._tables:
            if any(table is k for k in kept):
                left.append((table, path))
            else:
                fs.delete(self.spark, path)
        self._tables = left
