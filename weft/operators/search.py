"""Ranked search and collocations over corpus lines."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.text import doc_name, term_array
from weft.session import materialize


def _occurrences(terms: str, term: str) -> Column:
    return F.size(F.filter(terms, lambda t: t == F.lit(term)))


def ranked_search(doc_files: DataFrame, doc_lines: DataFrame, query: str, k: int = 10) -> DataFrame:
    """``(rank, doc, score)``: the k best documents for a query by BM25 (k1 = 1.2, b = 0.75).

    Each line is reduced to its term count and the counts of the query's terms
    before anything is shuffled, so no text leaves the scan.  Ranks follow the
    score rounded to six decimals, ties by document name.
    """
    wanted = sorted(set(re.findall(r"[^ \t\n\r\f]+", query)))
    if not wanted or k < 1:
        raise ValueError("the query must hold a term, and k must be at least 1")
    terms = F.coalesce(term_array("text"), F.array().cast("array<string>"))
    hits = [f"tf{i}" for i in range(len(wanted))]
    counted = doc_lines.select("line_id", "file_id", terms.alias("terms")).select(
        "line_id", "file_id", F.size("terms").alias("length"),
        *[_occurrences("terms", w).alias(h) for w, h in zip(wanted, hits)]).distinct()
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    docs = materialize(counted.join(files, "file_id").groupBy("doc").agg(
        F.sum("length").alias("length"), *[F.sum(h).alias(h) for h in hits]), "search")
    # One row of totals.
    totals = docs.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"),
                      *[F.count_if(F.col(h) > 0).alias(h) for h in hits]).first()
    score = F.lit(0.0)
    for h in hits:
        weight = math.log(1 + (totals["n"] - totals[h] + 0.5) / (totals[h] + 0.5))
        score += weight * 2.2 * F.col(h) / (F.col(h) + 0.3 + 0.9 * F.col("length") / (totals["mean"] or 1.0))
    order = [F.desc(F.round("score", 6)), F.asc("doc")]
    best = docs.filter(F.greatest(*hits, F.lit(0)) > 0).select("doc", score.alias("score")).orderBy(*order).limit(k)
    # The window only ranks the k rows kept by the distributed top-k.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "doc", "score")


def collocations(corpus: DataFrame, min_freq: int = 5) -> DataFrame:
    """``(first, second, freq, lift)``: neighbouring terms that meet more often than by chance.

    ``lift`` is the pair's frequency over the one expected if terms were
    placed independently.  Pairs are counted once and stored; the totals of
    their first and second terms are sums over that table.
    """
    terms = corpus.select(term_array("text").alias("t")).filter(F.size("t") > 1)
    pairs = terms.select(F.inline(F.zip_with(
        F.slice("t", F.lit(1), F.size("t") - 1), F.slice("t", F.lit(2), F.size("t") - 1),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")))))
    counts = materialize(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("freq")), "pairs")
    total = counts.agg(F.coalesce(F.sum("freq"), F.lit(0))).first()[0]

    def whole(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    met = whole(F.col("freq")) * whole(F.lit(total))
    expected = whole(F.col("firsts")) * whole(F.col("seconds"))
    return (counts.filter(F.col("freq") >= min_freq)
            .join(counts.groupBy("first").agg(F.sum("freq").alias("firsts")), "first")
            .join(counts.groupBy("second").agg(F.sum("freq").alias("seconds")), "second")
            .filter(met > expected)
            .select("first", "second", "freq", (met.cast("double") / expected.cast("double")).alias("lift")))
