"""Removal of lines that repeat across documents.

Lines are compared by a normalised key (outer white space stripped, A-Z
lower-cased) through a 128-bit hash.  A key found in many documents loses its
lines everywhere but in one document, and each document is put together again
from the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.words import BLANKS, ascii_lower
from weft.session import materialize


def _lines(body: Column) -> Column:
    return F.split(F.coalesce(body, F.lit("")), "\n", -1)


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Per line long enough to be compared: its document, position and key hash."""
    lines = (docs.select("doc", "body_hash", F.posexplode(_lines(F.col("body"))).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS))).filter(F.length("line") >= min_chars)
             .withColumn("key", ascii_lower(F.col("line"))))
    # Two hashes with different seeds act as one of 128 bits.
    return lines.select("doc", "body_hash", "pos", F.xxhash64("key").alias("h1"),
                        F.xxhash64(F.lit(1), "key").alias("h2"))


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id",
                text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """Per document: id, n_lines, n_dropped and the kept text.

    Texts are split at line feeds; a null or empty text is one empty line.  A
    key of at least ``min_chars`` characters found in at least ``min_docs``
    different documents loses all its lines except those in the largest
    document id that holds it.  A line repeated inside one document counts
    once.  Rows that share an id count as one document and stay separate rows;
    rows without an id neither count nor lose lines.  Other columns are carried
    along only with ``keep_columns``.
    """
    others = [c for c in docs.columns if keep_columns and c not in (id_col, text_col)]
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"),
                       F.xxhash64(text_col).alias("body_hash"), F.struct(F.lit(0), *others).alias("others"))
    keyed = _keyed_lines(docs.filter("doc is not null"), min_chars)
    repeated = (keyed.select("h1", "h2", "doc").distinct().groupBy("h1", "h2")
                .agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
                .filter(F.col("n") >= min_docs).select("h1", "h2", "keeper"))
    # Stored: the planner then knows its size, and a very frequent line's rows can be split in the join.
    repeated = materialize(repeated, "repeated-lines")
    dropped = (keyed.join(repeated, ["h1", "h2"]).filter(F.col("doc") != F.col("keeper"))
               .groupBy("doc", "body_hash").agg(F.collect_set("pos").alias("dropped")))
    split = docs.select("doc", "body_hash", "others", _lines(F.col("body")).alias("lines"))
    # array_except hashes its input, so a document with many dropped lines stays linear.
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"),
                       lambda i: F.col("lines")[i])
    return split.join(dropped, ["doc", "body_hash"], "left").select(
        F.col("doc").alias(id_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias(text_col),
        *[F.col("others")[c].alias(c) for c in others])
