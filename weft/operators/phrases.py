"""Phrase search over a stored positional index."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import TERM_PATTERN, term_array
from weft.session import ranged

POSITIONS_SCHEMA = "term string, line_id bigint, doc string, position int"


def positional_index(corpus: DataFrame) -> DataFrame:
    """``(term, line_id, doc, position)``: every place where a term stands in a line, from 0."""
    return corpus.select("line_id", "doc", F.posexplode(term_array("text")).alias("position", "term")).select("term", "line_id", "doc", "position")


def write_positional_index(corpus: DataFrame, path: str) -> None:
    """Store the index in one file per range of lines, each sorted by term.

    All terms of a line are stored where the line is, so only lines are moved,
    not their many more positions. A search reads from each file the parts
    that can hold its terms.
    """
    positional_index(corpus).sortWithinPartitions("term", "line_id").write.parquet(path)


def read_positional_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSITIONS_SCHEMA).parquet(path)


def search_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, doc, freq)``: how often each phrase occurs in each document that holds it.

    A phrase occurs where its terms stand in a row within one line; occurrences
    may overlap.  Phrases of the same terms are one, and a phrase without terms
    is found nowhere.
    """
    spark = index.sparkSession
    split = dict.fromkeys(tuple(re.findall(TERM_PATTERN, phrase)) for phrase in phrases)
    parts = [(" ".join(terms), len(terms), place, term) for terms in split for place, term in enumerate(terms)]
    if not parts:
        return spark.createDataFrame([], "phrase string, doc string, freq bigint")
    # As small as the query itself.
    wanted = F.broadcast(spark.createDataFrame(parts, "phrase string, terms int, place int, term string"))
    # Shifted back by its place in the phrase, every term of an occurrence gives the same start.
    starts = (index.filter(F.col("term").isin(sorted({p[3] for p in parts}))).join(wanted, "term")
              .select("phrase", "terms", "doc", "line_id", "place", (F.col("position") - F.col("place")).alias("start")))
    # In ranges of lines that follow the size of the index, so that common terms don't fill a task's memory.
    found = (ranged(starts, index, "line_id").groupBy("phrase", "terms", "doc", "line_id", "start")
             .agg(F.count_distinct("place").alias("places")).filter("places = terms"))
    return found.groupBy("phrase", "doc").agg(F.count(F.lit(1)).alias("freq"))
