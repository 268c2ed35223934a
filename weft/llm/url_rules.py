"""URL filter: a curated rule list, and association rules mined from its verdicts.

The curated rules decide the addresses they cover.  Those addresses serve as
labelled baskets of host and path tokens, from which FP-growth mines token
combinations that predict a verdict; the rules that keep enough support and
confidence decide the rest, found through one token of each rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.words import ascii_lower
from weft.session import materialize

# (verdict, host and path): a rule fits its host with all subdomains and paths that start with its path.
CURATED = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
_VERDICTS = {"block": "=block", "allow": "=allow"}


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = CURATED) -> Column:
    """The longest fitting rule as a struct of verdict and rule, or null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at = rule.index("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule[:at])) & F.startswith(path, F.lit(rule[at:]))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path parts, each marked with where it stands."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("h:"), t))
    parts = F.transform(F.split(path, r"[/._-]+"), lambda t: F.concat(F.lit("p:"), ascii_lower(t)))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda t: F.length(t) > 2))


def mine_url_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                   min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from rows (tokens, verdict): tokens, verdict, confidence and support.

    Tokens below the support can't be in a rule; they are dropped first, so
    each basket holds at most 1 / min_support different tokens.
    """
    n = labelled.count()
    frequent = (labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
                .filter(F.col("count") >= min_support * n).select("token"))
    kept = frequent.agg(F.collect_list("token").alias("kept"))
    marks = F.create_map(*[F.lit(x) for pair in _VERDICTS.items() for x in pair])
    baskets = labelled.select(F.array_append(F.array_intersect(F.col("tokens"), kept.scalar()),
                                             marks[F.col("verdict")]).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    return (mined.associationRules.filter(verdict.isin(*_VERDICTS.values()))
            .filter(~F.arrays_overlap("antecedent", F.array(*map(F.lit, _VERDICTS.values()))))
            .select(F.sort_array("antecedent").alias("rule_tokens"), F.substring(verdict, 2, 9).alias("verdict"),
                    "confidence", "support"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = CURATED, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row: id, host, path, the curated ``rule`` that decided (or null) and the ``verdict``.

    Addresses that no curated rule covers take the verdict of the mined rule of
    highest confidence, then most tokens, then most support; without one they
    are allowed, as are null addresses and those without ``://``.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    parsed = parsed.withColumn("known", curated_rule(F.col("host"), F.col("path"), rules))
    baskets = parsed.select("*", _tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = baskets.filter("known is not null").select("tokens", F.col("known.verdict").alias("verdict"))
    mined = materialize(mine_url_rules(labelled), "url-rules")
    # Inverted index: a rule is looked up by its last token; the other tokens are checked where that one occurs.
    indexed = mined.withColumn("token", F.element_at("rule_tokens", -1))
    open_urls = baskets.filter("known is null").select("host", "path", "tokens").distinct()
    hits = (open_urls.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(indexed, "token")
            .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0))
    rank = F.struct("confidence", F.size("rule_tokens"), "support", "verdict")
    learned = hits.groupBy("host", "path").agg(F.max_by("verdict", rank).alias("learned"))
    return parsed.join(learned, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("known.rule").alias("rule"),
        F.coalesce("known.verdict", "learned", F.lit("allow")).alias("verdict"))
