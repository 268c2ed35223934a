"""Restartable batch jobs: work is split into steps whose results are saved.

A stopped run (``stop_after``, an executor or driver loss, a kill) starts
again where it stopped: finished steps are found by their commit markers and
skipped, and the final result is published only after the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.baskets import utc_date
from weft.functions.text import doc_name
from weft.operators import itemsets as I
from weft.operators import text as T
from weft.operators.ordering import with_global_position
from weft.session import Scratch, dealt, ranged
from weft.sinks import fs
from weft.sources import text as sources
from weft.streaming.jobs import INDEX_SCHEMA, postings_table
from weft.streaming.tables import BatchLog, KeyedTable

TF_SCHEMA = "term string, doc string, tf bigint"
GROWTH_SCHEMA = ("month date, lines bigint, new_terms bigint, new_postings bigint, grown_postings bigint, "
                 "terms bigint, postings bigint")


class Stopped(Exception):
    """Raised inside a run to stop it after a saved step (used by ``stop_after``)."""


def staged_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts of the lines that were staged in one folder, which is missing when there are none."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], TF_SCHEMA)
    lines = spark.read.schema("line_id bigint, doc string, text string").parquet(folder)
    return T.term_frequencies(ranged(lines, lines, "line_id"))


def resume_index_build(doc_files: DataFrame, doc_lines: DataFrame, root: str, batch_chars: int = 1 << 36,
                       stop_after: int | None = None) -> DataFrame | None:
    """Build the inverted index in batches of files ordered by (added_at, file_id).

    A batch takes as many files as hold ``batch_chars`` characters on average,
    so the number of batches follows the text's volume, not the file count.

    Steps, each saved under ``root``: the batch plan, the lines staged by batch
    (one pass, partitioned so a batch reads only its own files), one term-count
    part per batch, and the published index.  Returns the index, or None when
    stopped early by ``stop_after`` (number of batches to run this time).
    """
    spark = doc_lines.sparkSession
    plan_path, lines_path = f"{root}/plan", f"{root}/lines"
    if not fs.exists(spark, f"{root}/_plan_done"):
        files = doc_files.select("file_id", "added_at", "file_name")
        numbered = with_global_position(files, [F.col("added_at"), F.col("file_id")], "position")
        chars = doc_lines.agg(F.sum(F.length("text"))).first()[0] or 0
        files_per_batch = max(1, round(numbered.count() * batch_chars / max(chars, 1)))
        plan = numbered.select("file_id", doc_name("file_name").alias("doc"), ((F.col("position") - 1) / files_per_batch)
                               .cast("long").alias("batch"))
        plan.write.mode("overwrite").parquet(plan_path)
        fs.touch(spark, f"{root}/_plan_done")
    plan = spark.read.parquet(plan_path)
    if not fs.exists(spark, f"{root}/_lines_done"):
        staged = T.distinct_lines(doc_lines, ("line_id", "file_id", "text")).join(plan, "file_id").select("batch", "line_id", "doc", "text")
        staged.write.mode("overwrite").partitionBy("batch").parquet(lines_path)
        fs.touch(spark, f"{root}/_lines_done")
    batches = [r["batch"] for r in plan.select("batch").distinct().orderBy("batch").collect()]
    parts = BatchLog(spark, f"{root}/term_counts", TF_SCHEMA)
    published = f"{root}/index"
    if fs.exists(spark, f"{root}/_published"):
        return spark.read.schema(INDEX_SCHEMA).parquet(published)
    ran = 0
    for b in batches:
        if parts.is_committed(b):
            continue
        if stop_after is not None and ran >= stop_after:
            return None
        parts.append(staged_counts(spark, f"{lines_path}/batch={b}"), b)
        ran += 1
    counts = parts.read()
    totals = ranged(counts, counts, "term", "doc").groupBy("term", "doc").agg(F.sum("tf").alias("tf"))
    T.inverted_index(totals).write.mode("overwrite").parquet(published)
    fs.touch(spark, f"{root}/_published")
    return spark.read.schema(INDEX_SCHEMA).parquet(published)


def resumable_frequent_itemsets(baskets: DataFrame, min_support: float, root: str,
                                stop_after: int | None = None) -> DataFrame | None:
    """Level-wise mining that saves every finished level under ``root``.

    A restart continues after the last saved level.  The union of the levels
    is published only when a level comes out empty; an error propagates and
    publishes nothing.  Returns None when stopped by ``stop_after`` levels.
    """
    spark = baskets.sparkSession
    schema = I.ITEMSET_SCHEMA
    published = f"{root}/result"
    if fs.exists(spark, f"{root}/_published"):
        return spark.read.schema(schema).parquet(published)
    saved = sorted(int(n.split("-")[1]) for n in fs.list_names(spark, f"{root}/_levels") if n.startswith("level-"))
    ran = {"n": 0}

    def save(k: int, level: DataFrame) -> DataFrame:
        path = f"{root}/level-{k:04d}"
        level.select("itemset", "size", "freq", "support").write.mode("overwrite").parquet(path)
        fs.touch(spark, f"{root}/_levels/level-{k:04d}")
        ran["n"] += 1
        if stop_after is not None and ran["n"] >= stop_after:
            raise Stopped()
        return spark.read.schema(schema).parquet(path)

    start = None
    if saved:
        k = saved[-1]
        start = (k, spark.read.schema(schema).parquet(f"{root}/level-{k:04d}"))
    try:
        I.level_wise(baskets, min_support, on_level=save, start=start)
    except Stopped:
        return None
    levels = sorted(int(n.split("-")[1]) for n in fs.list_names(spark, f"{root}/_levels") if n.startswith("level-"))
    paths = [f"{root}/level-{k:04d}" for k in levels]
    spark.read.schema(schema).parquet(*paths).write.mode("overwrite").parquet(published)
    fs.touch(spark, f"{root}/_published")
    return spark.read.schema(schema).parquet(published)


def archived_postings(index_lines: DataFrame) -> DataFrame:
    """``(term, doc, tf)`` of the good archived entries, summing a document's counts across lines."""
    entries = sources.index_entries(sources.parse_index_lines(index_lines))
    return dealt(entries.select("term", F.inline("postings")), index_lines, "term", "doc").groupBy("term", "doc").agg(F.sum("tf").alias("tf"))


def document_table(spark: SparkSession, root: str) -> KeyedTable:
    """Postings by document: indexing a document again replaces all its postings."""
    return KeyedTable(spark, root, TF_SCHEMA, ["doc"])


def replace_documents(table: KeyedTable, fresh_tf: DataFrame) -> int:
    """Take in freshly indexed documents, given as ``(term, doc, tf)``; their old postings no longer count.

    Writes the fresh postings only.  Taking in the same documents twice gives
    the same index.  Returns the committed version.
    """
    latest = table.latest()
    version = 0 if latest is None else latest + 1
    table.append(fresh_tf, version)
    return version


def grow_index(doc_files: DataFrame, doc_lines: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Bring a stored index up to date one month of arrivals at a time; returns what each month changed.

    The postings under ``{root}/postings`` (``postings_table``) gain each
    month's counts, written in proportion to the month.  A month's report is
    stored before its postings, whose commit ends the month: a run that stops
    in between does the month again and comes to the same report.
    ``stop_after`` ends the run after so many months.
    """
    spark = doc_lines.sparkSession
    months_path = f"{root}/lines"
    if not fs.exists(spark, f"{root}/_lines_done"):
        lines = T.corpus_lines(doc_files, doc_lines, ("line_id", "file_id", "text", "ingest_ts"))
        (lines.select("line_id", "doc", "text", F.trunc(utc_date("ingest_ts"), "month").alias("month"))
         .write.mode("overwrite").partitionBy("month").parquet(months_path))
        fs.touch(spark, f"{root}/_lines_done")
    lines = spark.read.schema("doc string, text string, month date").parquet(months_path)
    index = postings_table(spark, f"{root}/postings")
    growth = KeyedTable(spark, f"{root}/growth", GROWTH_SCHEMA, ["month"])
    ran = 0
    for month in [r.month for r in lines.select("month").distinct().orderBy("month").collect()]:
        version = 12 * month.year + month.month
        if index.is_committed(version):
            continue
        if stop_after is not None and ran >= stop_after:
            break
        scratch = Scratch(spark, "month")
        arrived = lines.filter(F.col("month") == F.lit(month))
        fresh, old = scratch.store(staged_counts(spark, f"{months_path}/month={month}")), index.read_keys()
        # Most documents arrive within a month or two, so few of the old postings are compared.
        near = old.join(scratch.store(fresh.select("doc").distinct()), "doc", "left_semi")
        new = fresh.join(near, ["term", "doc"], "left_anti").count()
        new_terms = fresh.select("term").distinct().join(old.select("term").distinct(), "term", "left_anti").count()
        before = growth.read().agg(F.sum("new_terms"), F.sum("new_postings")).first() if growth.latest() else (0, 0)
        row = (month, arrived.count(), new_terms, new, fresh.count() - new, before[0] + new_terms, before[1] + new)
        growth.append(spark.createDataFrame([row], GROWTH_SCHEMA), version)
        index.append(fresh, version)
        scratch.drop_all_but()
        ran += 1
    return growth.read()
