"""Small file-system helpers through Hadoop's FileSystem (any scheme Spark reads)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included), replacing any old one."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears only with its whole content."""
    fs, jpath = _fs(spark, path)
    partial = jpath.suffix(f".{uuid.uuid4().hex[:8]}.partial")
    out = fs.create(partial, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(partial, jpath):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def size(spark: SparkSession, paths: Sequence[str]) -> int:
    """Bytes of some files together."""
    return sum(fs.getFileStatus(jpath).getLen() for fs, jpath in (_fs(spark, path) for path in paths))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller created during this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
