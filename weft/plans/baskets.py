"""Named basket queries over a folder holding ``txn_lines`` and ``item_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.baskets import basket_items, utc_date
from weft.operators import itemsets as I
from weft.sources.tables import load_table

DEFAULT_MIN_SUPPORT = 0.02


def baskets(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return I.read_baskets(load_table(spark, folder, "txn_lines"), keep)


def read_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets(spark, folder)


def basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of baskets, told by their keys alone."""
    return load_table(spark, folder, "txn_lines").agg(F.count_distinct("txn_id").alias("baskets"))


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of any basket; repeated lines need no removal for this."""
    return I.distinct_items(load_table(spark, folder, "txn_lines").select(basket_items("line").alias("items")))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return I.basket_size_histogram(load_table(spark, folder, "txn_lines"))


def item_pair_support(spark: SparkSession, folder: str) -> DataFrame:
    return I.item_pair_support(baskets(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return I.frequent_itemsets(baskets(spark, folder), min_support)


def largest_itemsets(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return I.largest_itemsets(frequent_itemsets(spark, folder, min_support))


def maximal_itemsets(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return I.maximal_itemsets(frequent_itemsets(spark, folder, min_support))


def closed_itemsets(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return I.closed_itemsets(frequent_itemsets(spark, folder, min_support))


def association_rules(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT,
                      min_confidence: float = 0.5) -> DataFrame:
    b = baskets(spark, folder)
    n = b.count()
    return I.association_rules(I.frequent_itemsets(b, min_support), n, min_confidence)


def top_k_itemsets(spark: SparkSession, folder: str, k: int = 50, min_size: int = 2) -> DataFrame:
    return I.top_k_itemsets(baskets(spark, folder), k, min_size)


def frequent_itemsets_by_store(spark: SparkSession, folder: str, min_support: float = 0.05,
                               floor: int = 30) -> DataFrame:
    """Per shop: itemsets in at least max(ceil(s * N_shop), 30) of its baskets."""
    b = baskets(spark, folder, keep=("store_id",))
    out = I.level_wise(b, min_support, group_cols=["store_id"], floor=floor)
    return out.select("store_id", "itemset", "freq", "support")


def monthly_frequent_itemsets(spark: SparkSession, folder: str,
                              min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Per calendar month (UTC) of till time: itemsets frequent within the month."""
    b = baskets(spark, folder, keep=("txn_ts",)).select(
        "txn_id", F.trunc(utc_date("txn_ts"), "month").alias("month"), "items")
    out = I.level_wise(b, min_support, group_cols=["month"])
    return out.select("month", "itemset", "freq", "support")


def apriori_level_stats(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Per level of the level-wise search: candidates tried, frequent kept, top freq."""
    stats: list = []
    I.level_wise(baskets(spark, folder), min_support, stats=stats)
    return spark.createDataFrame(stats, "level int, candidates bigint, frequent bigint, max_freq bigint")


def unknown_item_codes(spark: SparkSession, folder: str) -> DataFrame:
    return I.unknown_item_codes(baskets(spark, folder), load_table(spark, folder, "item_catalog"))


def category_itemsets(spark: SparkSession, folder: str, min_support: float = 0.05) -> DataFrame:
    cats = I.category_baskets(baskets(spark, folder), load_table(spark, folder, "item_catalog"))
    return I.frequent_itemsets(cats, min_support).select(
        F.col("itemset").alias("categories"), "freq", "support")


def approx_frequent_items(spark: SparkSession, folder: str, min_support: float = 0.01,
                          epsilon: float = 0.001) -> DataFrame:
    from weft.operators.sketches import frequent_items
    return frequent_items(baskets(spark, folder), min_support, epsilon)
