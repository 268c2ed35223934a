"""Inverted-index operators over a corpus of ``(doc, text)`` lines.

Plan shape (what ``explain`` shows for ``inverted_index``): ranges of lines,
as many as their volume asks for, a hash aggregate on whole lines in each to
drop re-delivered copies, a join to the file
table (broadcast when the planner's size check allows, else sort-merge),
tokenising inside whole-stage codegen, a hash aggregate on ``(term, doc)`` in
as many tasks as the volume asks for and a second aggregate on ``term``.  Statistics never collect postings; only the index itself builds the
posting array, whose length is the term's document count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import doc_name, mean_text, term_array
from weft.session import dealt, materialize, ranged

LINE_COLUMNS = ("line_id", "file_id", "line_no", "text", "ingest_ts")


def distinct_lines(doc_lines: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """One row per ``line_id``: re-delivered copies are identical rows.

    A whole-row ``distinct`` over the needed columns equals de-duplicating by
    ``line_id`` under that guarantee, and it plans as a hash aggregate; a
    ``dropDuplicates`` keyed on the id alone would keep ``first(text)``
    buffers, which forces a sort of every line before the shuffle.

    Lines are dealt out by ranges of ``line_id``.  That keeps most lines of a
    document together, so that its terms are counted before they are moved.
    """
    return ranged(doc_lines.select(*columns), doc_lines, "line_id").distinct()


def corpus_lines(doc_files: DataFrame, doc_lines: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """One row per distinct line whose file is known, tagged with ``doc``.

    Files that share a name form one document.  Columns: ``doc`` plus
    ``columns`` (by default line_id, file_id, line_no, text, ingest_ts).
    """
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    cols = list(dict.fromkeys(["line_id", "file_id", *columns]))
    lines = distinct_lines(doc_lines, cols)
    out = ["line_id", "file_id", "doc"] + [c for c in cols if c not in ("line_id", "file_id")]
    return lines.join(files, "file_id").select(*out)


def corpus_text(doc_files: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """``corpus_lines`` with only what indexing needs: line_id, file_id, doc, text."""
    return corpus_lines(doc_files, doc_lines, ("line_id", "file_id", "text"))


def unknown_file_lines(doc_files: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Distinct lines whose ``file_id`` is not in the file table (dropped by ingest)."""
    return distinct_lines(doc_lines).join(doc_files.select("file_id"), "file_id", "left_anti")


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per term occurrence: ``(doc, term)``.  Null or blank text gives none."""
    return corpus.select("doc", F.explode(term_array("text")).alias("term"))


def term_frequencies(corpus: DataFrame) -> DataFrame:
    """``(term, doc, tf)``: occurrences of each term in each document.

    Terms are dealt out to as many tasks as the volume of the corpus asks for
    and counted there, so the counts that a task holds don't grow with the corpus.
    """
    return (dealt(tokenize(corpus), corpus, "term", "doc").groupBy("term", "doc")
            .agg(F.count(F.lit(1)).alias("tf")))


def term_stats(tf: DataFrame) -> DataFrame:
    """Per term: total_tf, doc_freq (documents containing it) and avg_tf."""
    return (tf.groupBy("term")
            .agg(F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("doc_freq"))
            .withColumn("avg_tf", F.col("total_tf") / F.col("doc_freq")))


def inverted_index(tf: DataFrame) -> DataFrame:
    """Term statistics plus the posting list sorted by ``doc`` (binary order).

    Postings are gathered in as many tasks as the files behind ``tf`` ask for.
    """
    return (dealt(tf, tf, "term").groupBy("term")
            .agg(F.sum("tf").alias("total_tf"),
                 F.count(F.lit(1)).alias("doc_freq"),
                 F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"))
            .select("term", "total_tf", "doc_freq",
                    (F.col("total_tf") / F.col("doc_freq")).alias("avg_tf"), "postings"))


def documents_with_lines(doc_files: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Distinct document names of files that have at least one line.

    Reads only ``file_id`` from the lines: a document has a kept line exactly
    when one of its files appears there (blank lines included).
    """
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    return doc_lines.select("file_id").distinct().join(files, "file_id").select("doc").distinct()


def tf_idf(tf: DataFrame, documents: DataFrame) -> DataFrame:
    """``tf * ln(N / doc_freq)`` per (term, doc); N = rows of ``documents``.

    The term frequencies are stored once and their counts per term joined
    back: unlike a window over the term, adaptive execution can split that join
    where a term occurs in very many documents.  Only the counts, a row per
    term, are held in memory; the term frequencies pass by them unsorted.
    """
    n_docs = documents.select(F.count(F.lit(1))).scalar()
    tf = materialize(tf.select("term", "doc", "tf"), "term-frequencies")
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return (tf.join(doc_freq.hint("shuffle_hash"), "term")
            .select("term", "doc", "tf", "doc_freq",
                    (F.col("tf") * F.log(n_docs / F.col("doc_freq"))).alias("tf_idf")))


def doc_lengths(doc_files: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per document of the file table: lines, tokens and distinct terms (0 when empty).

    One pass over the lines: each line explodes into its terms (a blank line
    into one null row) and its first row marks the line, so lines, tokens and
    distinct terms all come out of the same (doc, term) aggregate.
    """
    docs = doc_files.select(doc_name("file_name").alias("doc")).distinct()
    rows = (corpus.select("doc", F.posexplode_outer(term_array("text")).alias("pos", "term"))
            .select("doc", "term", (F.col("pos").isNull() | (F.col("pos") == 0)).cast("long").alias("start")))
    per_term = dealt(rows, corpus, "term", "doc").groupBy("doc", "term").agg(F.count("term").alias("n"), F.sum("start").alias("starts"))
    per_doc = per_term.groupBy("doc").agg(F.sum("starts").alias("lines"), F.sum("n").alias("tokens"),
                                          F.count("term").alias("distinct_terms"))
    return (docs.join(per_doc, "doc", "left")
            .select("doc",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms")))


def top_terms_by_doc_freq(stats: DataFrame, k: int = 100) -> DataFrame:
    """The k terms in the most documents; ties by total_tf desc, then term.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject),
    so only k rows per partition reach the final merge.
    """
    from pyspark.sql import Window

    order = [F.desc("doc_freq"), F.desc("total_tf"), F.asc("term")]
    top = stats.orderBy(*order).limit(k)
    # The window only ranks the k rows kept by the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "doc_freq", "total_tf")


def conjunctive_search(tf: DataFrame, terms: list[str]) -> DataFrame:
    """Documents containing every query term, with each term's count and their sum.

    ``tf`` may hold other terms too; they are left out.
    """
    wanted = sorted(set(terms))
    if not wanted:
        raise ValueError("terms must be a non-empty list")
    hits = tf.filter(F.col("term").isin(wanted))
    return (hits.groupBy("doc")
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("pairs"))
            .filter(F.col("matched") == len(wanted))
            .select("doc", F.transform("pairs", lambda p: p["tf"]).alias("tfs"))
            .select("doc", "tfs",
                    F.aggregate("tfs", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("score")))


def with_mean_text(stats: DataFrame) -> DataFrame:
    """Adds ``mean_text``: avg_tf printed as the indexer prints it."""
    return stats.withColumn("mean_text", mean_text("avg_tf"))


def sort_index(stats: DataFrame, order: str = "numeric") -> DataFrame:
    """Term statistics with a gap-free global ``position``.

    ``order="numeric"`` ranks by avg_tf as a number; ``order="text"`` by the
    printed mean compared as text (``10.00`` before ``2.00``), the order of a
    stored sorted index.  Ties break by term.
    """
    from weft.operators.ordering import with_global_position

    if order == "numeric":
        return with_global_position(stats, [F.col("avg_tf").asc(), F.col("term").asc()])
    if order == "text":
        printed = with_mean_text(stats)
        return with_global_position(printed, [F.col("mean_text").asc(), F.col("term").asc()])
    raise ValueError(f"order must be 'numeric' or 'text', got {order!r}")
