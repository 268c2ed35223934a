"""Durable tables for incremental jobs, built from plain parquet folders.

``KeyedTable`` is a keyed table kept as a log.  An update appends a part with
the changed rows and then a commit file that lists all parts; readers merge the
parts of the newest commit.  When the last few parts are of one level, they are
merged into a part of the next level.  So an update writes in proportion to its
own size, a row is written again once per level, and the number of parts grows
with the logarithm of the number of updates.  A version that is already
committed (a replayed micro-batch) is skipped, so updates are exactly-once per
version number.  Parts that no later version uses are deleted by the run that
wrote them; what an earlier run wrote stays.

``BatchLog`` is an append-only table of per-batch parts with one commit
marker each: a batch is either wholly present or absent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.sinks import fs

_COMMITS = "_commits"
_VERSION, _KEY = "_version", "_key"      # columns of stored rows, not of the table


def _name(n: int) -> str:
    return f"{n:012d}"


def _run_through(batch: DataFrame) -> None:
    """Compute a replayed micro-batch without storing it.

    A stream that stopped between the table's commit and its own replays the
    batch; its stateful operators must run again to commit their state.
    """
    batch.write.format("noop").mode("overwrite").save()


class KeyedTable:
    """A keyed parquet table that takes in changes by appending them (see module notes).

    Rows of a newer commit replace all rows that older ones have for the same
    ``keys``.  With ``combine``, an aggregate per other column, rows of a key
    are combined instead, for instance ``{"tf": F.sum}``.  Without keys every
    commit replaces the whole table.  ``keep`` picks the rows that still matter
    among those of some commits; a table with it merges all its parts at every
    ``fan``-th commit, so it forgets the others soon and stays as large as what
    it keeps.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str],
                 combine: dict[str, Callable[[str], Column]] | None = None, fan: int = 8,
                 keep: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self.combine, self.fan, self.keep = combine, fan, keep
        self.columns = StructType.fromDDL(schema).names
        self._written: set[str] = set()
        self._outdated: list[str] = []

    def latest(self) -> int | None:
        """The newest committed version."""
        versions = [int(n) for n in fs.list_names(self.spark, f"{self.root}/{_COMMITS}") if n.isdigit()]
        return max(versions, default=None)

    def is_committed(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/{_COMMITS}/{_name(version)}")

    def parts(self) -> list[tuple[str, int]]:
        """Folder and level of each part of the newest committed version, oldest first."""
        version = self.latest()
        if version is None:
            return []
        return [tuple(part) for part in json.loads(fs.read_text(self.spark, f"{self.root}/{_COMMITS}/{_name(version)}"))]

    def _merged(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        """The rows that count among those of some neighbouring parts, with the version they came with."""
        rows = self.spark.read.schema(f"{self.schema}, {_VERSION} bigint").parquet(*[f"{self.root}/{folder}" for folder, _ in parts])
        if len(parts) == 1:
            return rows
        if self.combine:
            return rows.groupBy(*self.keys).agg(F.max(_VERSION).alias(_VERSION), *[f(c).alias(c) for c, f in self.combine.items()])
        # As a struct, so that a key with a null part matches too.
        keyed = rows.withColumn(_KEY, F.struct(*self.keys) if self.keys else F.lit(0))
        newest = keyed.groupBy(_KEY).agg(F.max(_VERSION).alias(_VERSION))
        return keyed.join(newest, [_KEY, _VERSION], "left_semi").drop(_KEY)

    def read(self) -> DataFrame:
        """The newest committed version; readable until two more versions are committed."""
        parts = self.parts()
        return self._merged(parts).select(*self.columns) if parts else self.spark.createDataFrame([], self.schema)

    def read_keys(self) -> DataFrame:
        """The keys of the newest committed version, without merging its parts: a key that several parts have comes as often."""
        folders = [f"{self.root}/{folder}" for folder, _ in self.parts()]
        return (self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)).select(*self.keys)

    def _write(self, rows: DataFrame, version: int) -> str:
        # A fresh folder per attempt: what a stopped attempt left is never read.
        folder = f"part-{_name(version)}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/{folder}")
        self._written.add(folder)
        return folder

    def append(self, changes: DataFrame, version: int) -> bool:
        """Commit ``changes`` as ``version``; False (and no write) when that version is already committed.

        Versions grow from commit to commit.  Writes the changes only, but for
        every ``fan``-th commit, which merges what the last ones wrote.
        """
        if self.is_committed(version):
            _run_through(changes)
            return False
        if self.combine:
            changes = changes.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.combine.items()])
        before = self.parts()
        changes = changes.select(*self.columns, F.lit(version).cast("bigint").alias(_VERSION))
        parts = [*before, (self._write(changes, version), 0)]
        if self.keep and len(parts) >= self.fan:
            parts = [(self._write(self.keep(self._merged(parts)), version), 0)]
        while not self.keep and len(last := parts[-self.fan:]) == self.fan and len({level for _, level in last}) == 1:
            parts[-self.fan:] = [(self._write(self._merged(last), version), last[0][1] + 1)]
        fs.write_text(self.spark, f"{self.root}/{_COMMITS}/{_name(version)}", json.dumps(parts))
        for folder in self._outdated:
            fs.delete(self.spark, f"{self.root}/{folder}")
        self._outdated = [folder for folder, _ in before if folder in self._written and folder not in dict(parts)]
        return True


class BatchLog:
    """Append-only per-batch parts, each visible only once its marker exists."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def batches(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/{_COMMITS}") if n.isdigit())

    def is_committed(self, batch: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/{_COMMITS}/{_name(batch)}")

    def append(self, df: DataFrame, batch: int) -> bool:
        if self.is_committed(batch):
            _run_through(df)
            return False
        df.write.mode("overwrite").parquet(f"{self.root}/batch-{_name(batch)}")
        fs.touch(self.spark, f"{self.root}/{_COMMITS}/{_name(batch)}")
        return True

    def read_batch(self, batch: int) -> DataFrame:
        """One committed batch's part (empty when not committed)."""
        if not self.is_committed(batch):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch-{_name(batch)}")

    def read(self) -> DataFrame:
        paths = [f"{self.root}/batch-{_name(b)}" for b in self.batches()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def stream_of_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet`` (a file or a folder of files).

    The path is given as a one-character glob so a single file is accepted as
    a source without a base-path folder of its own.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[t]")
