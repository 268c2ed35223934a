"""Cleaning a corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that its predecessor kept and is written as a
Parquet table before the next one starts, so a stopped run loses one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import decontamination, line_dedup, queries, sentencepiece, shingle_join, toxicity
from weft.session import materialize
from weft.sources.tables import load_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose id is not among those found.

    The ids are stored first.  The planner then knows their number, and moves
    them to the texts while they are few.
    """
    ids = materialize(found.select("doc_id").distinct(), "dropped-documents")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are rather clean than toxic."""
    model = toxicity.learn_toxicity(docs, load_table(spark, folder, "labels"))
    return _without(docs, toxicity.score_toxicity(docs, model).filter("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its lines that don't repeat elsewhere; documents left without text go."""
    # The other columns travel as one, so that none can clash with the counts.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))
    kept = line_dedup.dedup_lines(packed, keep_columns=True).filter("n_dropped = 0 or trim(text) != ''")
    return kept.select([F.length("text").cast("long").alias(c) if c == "n_chars" else F.col("others")[c].alias(c) if c in others
                        else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies: texts that share 80% of their 5-grams."""
    return _without(docs, shingle_join.join_documents(docs, length=5, similarity=0.8).filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that don't repeat benchmark items."""
    found = decontamination.find_contamination(docs, load_table(spark, folder, "benchmark"))
    return _without(docs, found.filter(decontamination.is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece.encode_pieces(docs, queries.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
