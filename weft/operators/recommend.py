"""Recommendations from association rules.

The rules are turned into an index from one item of each antecedent to the
antecedents it stands for.  Every antecedent is filed under its rarest item,
so a popular item meets few of them, and a basket is only tested against
antecedents whose rarest item it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import Scratch


def rule_index(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``(key, antecedent, offers)``: per antecedent its rarest item, and the items it recommends with their confidence.

    ``itemsets`` holds the frequent single items that the rules are made of.
    """
    freq = itemsets.filter("size = 1").select(F.col("itemset")[0].alias("item"), "freq")
    rarest = (rules.select("antecedent", F.explode("antecedent").alias("item")).distinct().join(freq, "item")
              .groupBy("antecedent").agg(F.min_by("item", F.struct("freq", "item")).alias("key")))
    return (rules.groupBy("antecedent").agg(F.collect_list(F.struct(F.col("consequent").alias("item"), "confidence")).alias("offers"))
            .join(rarest, "antecedent").select("key", "antecedent", "offers"))


def recommend_items(baskets: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """``(txn_id, rank, item, confidence)``: the k best items that a basket lacks.

    An item is as good as the surest rule that leads to it from items of the
    basket; ties go to the smaller item.  Baskets without a matching rule give
    no row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scratch = Scratch(baskets.sparkSession, "rule-index")
    index = scratch.store(index)       # with known size, so that the planner broadcasts it only when small
    met = (baskets.select("txn_id", "items", F.explode("items").alias("key")).join(index, "key")
           .filter(F.forall("antecedent", lambda x: F.array_contains("items", x))))
    offered = (met.select("txn_id", "items", F.inline("offers")).filter(~F.array_contains("items", F.col("item")))
               .groupBy("txn_id", "item").agg(F.max("confidence").alias("confidence")))
    # A basket has at most one offer per frequent item.
    best = offered.groupBy("txn_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("confidence")).alias("minus"), "item"))), 1, k).alias("best"))
    return (best.select("txn_id", F.posexplode("best").alias("at", "offer"))
            .select("txn_id", (F.col("at") + 1).alias("rank"), "offer.item", (-F.col("offer.minus")).alias("confidence")))
