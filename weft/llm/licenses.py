"""License scan: ordered signature patterns with overlap resolution.

Texts are reduced to lower-cased words.  Only texts that hold a keyword meet
the patterns, and each pattern is tried only where one of its gates occurs.  A
finding that lies inside another one is dropped, so "Affero General Public
License" is not also reported as the plain General Public License.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.license_rules import KEYWORDS, signature_rules
from weft.llm.words import row_key, words_of

# Phrases that are reported wherever they stand, whatever encloses them.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rules(rules: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(rules)), "array<struct<rule int, label string, kind string, pattern string, "
                                                 "certainty double, gates array<string>>>")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every finding: the row's key (k1, k2), label, kind, certainty, first and last word, and ``kept``.

    ``kind`` is ``phrase`` for the fixed phrases, which are always kept.  Other
    findings are kept unless an earlier-starting or longer finding encloses
    them; over the same words the rule listed first wins.  Words count from 0.
    """
    body = F.concat(F.lit(" "), F.array_join(words_of(F.col(text_col)), " "), F.lit(" "))
    # Exploding a one-element array computes the body once; a plain column would be
    # worked out again in each of the filter's conditions.
    texts = docs.select(*row_key(id_col, text_col), F.explode(F.array(body)).alias("body"))
    may_match = F.lit(False)
    for word in KEYWORDS:
        may_match = may_match | F.contains(F.col("body"), F.lit(word))
    phrases = [dict(rule=-1 - i, label=label, kind="phrase", pattern=f"(?<= ){phrase}(?= )", certainty=0.6, gates=[phrase])
               for i, (phrase, label) in enumerate(PHRASES.items())]
    rules = F.filter(_rules(phrases + signature_rules()),
                     lambda r: F.exists(r["gates"], lambda g: F.contains(F.col("body"), g)) & F.rlike(F.col("body"), r["pattern"]))
    # One row for each pattern that a text matches: few, as most texts match none.
    matched = texts.filter(may_match).select("k1", "k2", "body", F.explode(rules).alias("r"))
    pattern = F.col("r.pattern")
    between = F.split("body", pattern, -1)
    found = F.regexp_extract_all("body", pattern, F.lit(0))
    parts = matched.select("k1", "k2", "r", F.posexplode(F.zip_with(between, found, lambda gap, hit: F.struct(
        _blanks(gap).alias("gap"), _blanks(hit).alias("inner"), hit.isNotNull().alias("is_hit")))).alias("i", "p"))
    # Blanks before a finding, less the leading one, are the words before it.
    in_order = Window.partitionBy("k1", "k2", "r.rule").orderBy("i")
    first = F.sum(F.col("p.gap") + F.coalesce("p.inner", F.lit(0))).over(in_order) - F.coalesce("p.inner", F.lit(0)) - 1
    spans = parts.withColumn("first_word", first).filter("p.is_hit").select(
        "k1", "k2", "r.rule", "r.label", "r.kind", "r.certainty", "first_word",
        (F.col("first_word") + F.col("p.inner")).alias("last_word"))
    is_phrase = F.col("kind") == "phrase"
    earlier = (Window.partitionBy("k1", "k2", is_phrase).orderBy("first_word", F.desc("last_word"), "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    enclosed = F.coalesce(F.max("last_word").over(earlier) >= F.col("last_word"), F.lit(False))
    return spans.withColumn("kept", is_phrase | ~enclosed)


def _labels(condition: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the fixed phrases found and the labels of all kept findings.

    ``score`` is the highest certainty of a kept finding, 0 without one.  Null
    or empty texts have no words and no findings.  Every input row gives one row.
    """
    is_phrase = F.col("kind") == "phrase"
    distinct = ["k1", "k2", "rule", "label", "kind", "certainty", "first_word", "kept"]
    found = (find_licenses(docs, id_col, text_col).select(*distinct).distinct().groupBy("k1", "k2").agg(
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(is_phrase, F.col("first_word"))).cast("long").alias("last_word"),
        _labels(is_phrase).alias("base_labels"), _labels(F.col("kept")).alias("labels"),
        F.max(F.when(F.col("kept"), F.col("certainty"))).alias("score")))
    sizes = docs.select(id_col, *row_key(id_col, text_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return sizes.join(found, ["k1", "k2"], "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
