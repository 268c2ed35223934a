"""Benchmark decontamination by winnowed word n-grams.

Each text keeps the minimum 8-gram hash of every window of six consecutive
8-grams.  Such a window spans 13 words, so any 13-word passage that a document
shares with a benchmark item leaves at least one common fingerprint.
Documents that share one are then compared word window by word window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.words import row_key, words_of
from weft.session import materialize

SPAN = 13   # words a shared passage needs
GRAM = 8    # words of a fingerprint; SPAN - GRAM + 1 of them make a winnowing window


def _joined(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _smaller(a: Column, b: Column) -> Column:
    return F.least(a, b)


def _neighbours(grams: str, offset: int, merge) -> Column:
    """``merge(grams[i], grams[i + offset])`` for every i that has both."""
    n = F.greatest(F.size(grams) - offset, F.lit(0))
    return F.zip_with(F.slice(grams, 1, n), F.slice(grams, offset + 1, n), merge)


def _with_grams(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``g<n>``, the hashes of all runs of n words, for each wanted n, from the word hashes ``g1``.

    Runs of 2, 4 and 8 words come from two halves; any other length from two
    overlapping runs that cover it.
    """
    for n in (2, 4, 8):
        if max(lengths) >= n:
            df = df.withColumn(f"g{n}", _neighbours(f"g{n // 2}", n // 2, _joined))
    for n in lengths:
        if f"g{n}" not in df.columns:
            part = max(p for p in (1, 2, 4, 8) if p < n)
            df = df.withColumn(f"g{n}", _neighbours(f"g{part}", n - part, _joined))
    return df


def _winnowed(df: DataFrame) -> DataFrame:
    """Add ``winnowed``: the minimum of every six consecutive 8-gram hashes."""
    return (df.withColumn("m2", _neighbours(f"g{GRAM}", 1, _smaller))
            .withColumn("m4", _neighbours("m2", 2, _smaller))
            .withColumn("winnowed", _neighbours("m4", SPAN - GRAM + 1 - 4, _smaller)))


def _placed(n: int) -> Column:
    """All runs of n words with their length and first word's position."""
    return F.transform(f"g{n}", lambda window, start: F.struct(
        F.lit(n).alias("n"), start.alias("start"), window.alias("window")))


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda word: F.xxhash64(word))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id") -> DataFrame:
    """Per document: id, n_words, n_hit and the sorted ids ``items`` of the benchmark items found in it.

    A window is 13 consecutive words of an item, or the whole item where it
    has fewer words.  A document word inside any occurrence of a window is hit.
    Texts that are null or hold no word have no windows.  Items without an id
    count towards n_hit only.  Every input row gives one row; rows that repeat
    an id are judged each by its own text.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(text_col)).alias("g1"))
    items = items.withColumn("n", F.least(F.size("g1"), F.lit(SPAN))).filter("n > 0")
    # At most 13 lengths, whatever the size of the benchmark.
    lengths = sorted({SPAN} | {r.n for r in items.select("n").distinct().collect()})
    short = lengths[:-1]
    items = _winnowed(_with_grams(items, lengths))
    windows = F.element_at(F.create_map(*[c for n in lengths for c in (F.lit(n), F.col(f"g{n}"))]), F.col("n"))
    windows = materialize(items.select("item", "n", F.explode(windows).alias("window")).distinct(), "item-windows")
    prints = materialize(items.select(F.explode(F.when(F.col("n") == SPAN, F.col("winnowed"))
                                                .otherwise(F.array())).alias("print"))
                         .unionByName(windows.filter(F.col("n") < SPAN).select(F.col("window").alias("print")))
                         .distinct(), "item-fingerprints")

    # A row is known by its id and text, so repeated ids don't mix.
    key = row_key(id_col, text_col)
    hashed = docs.select(*key, _word_hashes(F.col(text_col)).alias("g1"))
    own = _winnowed(_with_grams(hashed, [GRAM, *short])).select(
        "k1", "k2", F.explode(F.array_distinct(F.concat("winnowed", *[f"g{n}" for n in short]))).alias("print"))
    suspects = materialize(own.join(prints, "print").select("k1", "k2").distinct(), "suspects")

    near = _with_grams(hashed.join(suspects, ["k1", "k2"], "left_semi"), lengths)
    spans = near.select("k1", "k2", F.inline(F.concat(*[_placed(n) for n in lengths])))
    known = windows.select("n", "window").distinct()
    hits = materialize(spans.join(known, ["n", "window"]), "item-hits")
    before = F.max(F.col("start") + F.col("n")).over(
        Window.partitionBy("k1", "k2").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("start") + F.col("n") - F.greatest("start", F.coalesce(before, F.lit(0)))
    covered = (hits.select("k1", "k2", F.greatest(fresh, F.lit(0)).alias("fresh"))
               .groupBy("k1", "k2").agg(F.sum("fresh").alias("n_hit")))
    found = (hits.select("k1", "k2", "n", "window").distinct().join(windows, ["n", "window"])
             .groupBy("k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("items")))
    sizes = docs.select(F.col(id_col), *key, F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return (sizes.join(covered.join(found, ["k1", "k2"]), ["k1", "k2"], "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated() -> Column:
    """True where at least a twentieth of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
