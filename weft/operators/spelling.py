"""Terms that are spelled almost alike.

Comparing every term with every other is out of reach for a large vocabulary.
Terms are joined on keys instead, of which any two variants share at least one:

* Short terms: what remains when up to two characters are left out.
* Long terms: two of the four pieces of the shorter term.  Two edits touch at
  most two pieces, so the other two stand unchanged in the longer term, moved
  by no more places than there are edits.  The number of keys is the same for
  every length.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2      # most edits between variants
PIECES = 4     # of a long term
SHORT = 12     # longest term that is looked up by leaving characters out


def _one_less(word: Column) -> Column:
    """All ways to leave one character out."""
    return F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        word.substr(F.lit(1), i - 1), word.substr(i + 1, F.char_length(word))))


def _remains(terms: DataFrame) -> DataFrame:
    """Keys of short terms.  Below five characters variants are one edit apart, so one character less is enough."""
    once = F.array_distinct(_one_less(F.col("term")))
    twice = F.when(F.col("n") > 2 * EDITS, F.flatten(F.transform(once, _one_less))).otherwise(F.array().cast("array<string>"))
    return (terms.select("*", F.explode(F.array_distinct(F.concat(F.array("term"), once, twice))).alias("rest"))
            .withColumn("key", F.xxhash64("rest")).drop("rest"))


def _moves() -> list[tuple[int, int, int, int, int]]:
    """How two unchanged pieces can stand in a term that is ``longer`` by so many characters.

    Rows are (longer, first piece, second piece, places the first one moved, places the second one moved).
    Each place that text moves by, forth or back, costs an edit.
    """
    shifts = range(-EDITS, EDITS + 1)
    return [(longer, i, j, x, y) for longer in range(EDITS + 1) for i, j in combinations(range(PIECES), 2)
            for x, y in product(shifts, shifts) if abs(x) + abs(y - x) + abs(longer - y) <= EDITS]


def _piece_keys(terms: DataFrame, moves: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """One key per row of ``moves``: the two pieces as they would stand in this term."""
    names = ("longer", "i", "j", "x", "y")
    rows = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(names, move)]) for move in moves])
    size = F.col("n") - F.col("m.longer")

    def piece(number: Column, moved: Column) -> Column:
        start, end = [F.floor(size * k / PIECES).cast("int") for k in (number, number + 1)]
        return F.col("term").substr(start + moved + 1, end - start)

    return (terms.select("*", F.explode(rows).alias("m")).filter(size > SHORT)
            .withColumn("key", F.xxhash64(size, "m.i", "m.j", piece(F.col("m.i"), F.col("m.x")), piece(F.col("m.j"), F.col("m.y"))))
            .drop("m"))


def _variants(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Variants that share a key.  Each pair is compared in the join, so only true ones are passed on."""
    other = longer.select("key", F.col("term").alias("variant"), F.col("tf").alias("variant_tf"), F.col("n").alias("variant_n"))
    in_order = (F.col("n") < F.col("variant_n")) | ((F.col("n") == F.col("variant_n")) & (F.col("term") < F.col("variant")))
    return (shorter.join(other, "key").filter(in_order)
            .withColumn("distance", F.levenshtein("term", "variant", EDITS)).filter("distance > 0 and 2 * distance < n")
            .select("term", "variant", "distance", F.col("tf").alias("term_tf"), "variant_tf"))


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """``(term, variant, distance, term_tf, variant_tf)`` from distinct terms and their counts ``(term, tf)``.

    ``distance`` counts the characters to insert, delete or replace.  Variants
    are at most two apart, and less than half the length of the shorter term.
    Each pair gives two rows; terms without variants give none.
    """
    terms = vocabulary.select("term", "tf", F.char_length("term").alias("n")).filter("n > 2")
    short = _remains(terms.filter(F.col("n") <= SHORT + EDITS))
    long = terms.filter(F.col("n") > SHORT)
    unmoved = [(0, i, j, 0, 0) for i, j in combinations(range(PIECES), 2)]
    found = (_variants(short.filter(F.col("n") <= SHORT), short)
             .unionByName(_variants(_piece_keys(long, unmoved), _piece_keys(long, _moves()))).distinct())
    return found.select(F.inline(F.array(
        F.struct("term", "variant", "distance", "term_tf", "variant_tf"),
        F.struct(F.col("variant").alias("term"), F.col("term").alias("variant"), "distance",
                 F.col("variant_tf").alias("term_tf"), F.col("term_tf").alias("variant_tf")))))
