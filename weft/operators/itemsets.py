"""Frequent-itemset operators over baskets ``(txn_id, items array<string>)``.

Two engines, both distributed:

* ``frequent_itemsets`` uses MLlib's parallel FP-growth (Li et al., RecSys
  2008), which never materialises candidates.  Its threshold is a fraction, so
  it is given ``(min_count - 0.5) / N`` to land exactly on the integer
  ``min_count = ceil(min_support * N)`` (a plain 0.07 loses an item found in 7
  of 100 baskets to floating point).
* ``level_wise`` is the candidate-generate-and-count search, keyed by optional
  group columns (shop, month).  Candidates of level k+1 extend each frequent
  k-set by one item of that level's universe (no subset pruning).  Support is
  counted by joining candidates, keyed by their first item, to baskets
  exploded by item, then testing containment - an equi-join, not a nested
  loop.  Baskets are first cut down to the level's universe, whose size is
  bounded by ``avg basket size / min_support`` items per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.baskets import basket_items, exact_min_count, exact_min_count_col, raw_item_count
from weft.session import checkpoint_root

ITEMSET_SCHEMA = "itemset array<string>, size int, freq bigint, support double"


# ---------------------------------------------------------------- baskets

def read_baskets(txn_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``txn_id`` with its sorted distinct ``items``.

    Re-delivered copies are identical rows, so a whole-row ``distinct`` over
    the needed columns de-duplicates by ``txn_id`` as a hash aggregate.
    ``keep`` names extra columns to carry along (``store_id``, ``txn_ts``).
    """
    return (txn_lines.select("txn_id", *keep, "line").distinct()
            .select("txn_id", *keep, basket_items("line").alias("items")))


def basket_count(baskets: DataFrame) -> DataFrame:
    """One row: the number of baskets N, empty ones included."""
    return baskets.agg(F.count(F.lit(1)).alias("baskets"))


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Every item of any basket as a one-item set."""
    return (baskets.select(F.explode("items").alias("item")).distinct()
            .select(F.array("item").alias("itemset")))


def basket_size_histogram(txn_lines: DataFrame) -> DataFrame:
    """Per distinct-item count: baskets having it and their raw piece total."""
    b = txn_lines.select("txn_id", "line").distinct().select(
        F.size(basket_items("line")).alias("size"), raw_item_count("line").alias("raw"))
    return (b.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"),
                                  F.sum("raw").cast("bigint").alias("raw_items"))
            .select(F.col("size").cast("int"), "baskets", "raw_items"))


def item_pair_support(baskets: DataFrame) -> DataFrame:
    """Every co-occurring pair ``item_a < item_b`` with freq and support.

    Pairs are generated inside each basket row by two chained generators
    (codegen'd) and combined by a partial aggregate before the shuffle, so the
    shuffle carries at most one row per pair and partition.
    """
    n = baskets.select(F.count(F.lit(1))).scalar()
    pos = baskets.select(F.posexplode("items").alias("i", "item_a"), "items")
    pairs = pos.select("item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("freq"))
            .select("item_a", "item_b", "freq", (F.col("freq") / n).alias("support")))


# ---------------------------------------------------------------- FP-growth

def frequent_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """All itemsets in at least ``ceil(min_support * N)`` baskets, every size.

    Columns: itemset (sorted), size, freq, support.  N counts empty baskets.
    """
    spark = baskets.sparkSession
    items = baskets.select(F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    n = items.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    min_count = exact_min_count(min_support, n)
    return frequent_itemsets_at(items, min_count, n, num_partitions)


def frequent_itemsets_at(items: DataFrame, min_count: int, n: int,
                         num_partitions: int | None = None) -> DataFrame:
    """FP-growth at an exact integer threshold over ``items`` rows (N = n)."""
    from pyspark.ml.fpm import FPGrowth

    spark = items.sparkSession
    if n == 0 or min_count > n:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if items.rdd.getNumPartitions() < cores:
        # Small inputs arrive coalesced into few partitions; spread them so
        # the conditional-transaction pass runs on every core.
        items = items.repartition(cores)
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n,
                  minConfidence=1.0, numPartitions=parts)
    model = fp.fit(items)
    # The mined sets come from a lazily computed RDD; materialise them once so
    # consumers that read them several times (largest, maximal, closed, rules)
    # do not mine again.
    checkpoint_root(spark)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support")).checkpoint(eager=True)


def largest_itemsets(itemsets: DataFrame) -> DataFrame:
    """The frequent itemsets of the largest size present (none when empty)."""
    top = itemsets.select(F.max("size")).scalar()
    return itemsets.filter(F.col("size") == top).select("itemset", "freq", "support")


def _drop_one_subsets(itemsets: DataFrame) -> DataFrame:
    """Per itemset of size >= 2: each subset missing one item, with its freq."""
    return itemsets.filter(F.col("size") >= 2).select(
        F.col("freq").alias("super_freq"),
        F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("itemset"))


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent superset (one item more suffices)."""
    covered = _drop_one_subsets(itemsets).select("itemset")
    return itemsets.join(covered, "itemset", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets whose every one-larger superset is less frequent.

    A superset as frequent as S is itself frequent, so looking only among the
    frequent sets of the next size is exact.
    """
    subs = _drop_one_subsets(itemsets)
    not_closed = (subs.join(itemsets.select("itemset", "freq"), "itemset")
                  .filter(F.col("super_freq") == F.col("freq")).select("itemset"))
    return itemsets.join(not_closed, "itemset", "left_anti")


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``X -> y`` from each frequent set S (|S| >= 2) and y in S.

    confidence = freq(S) / freq(X); lift = confidence / (freq({y}) / N).
    Both X and {y} are frequent subsets of S, so plain joins find them.
    """
    s = itemsets.filter(F.col("size") >= 2).select(
        F.col("itemset").alias("s"), F.col("freq"), F.explode("itemset").alias("consequent"))
    s = s.select("s", "freq", "consequent", F.array_remove("s", F.col("consequent")).alias("antecedent"))
    ante = itemsets.select(F.col("itemset").alias("antecedent"), F.col("freq").alias("freq_x"))
    single = itemsets.filter(F.col("size") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("freq").alias("freq_y"))
    rules = (s.join(ante, "antecedent").join(single, "consequent")
             .select("antecedent", "consequent", "freq",
                     (F.col("freq") / F.lit(n_baskets)).alias("support"),
                     (F.col("freq") / F.col("freq_x")).alias("confidence"),
                     "freq_y"))
    return (rules.filter(F.col("confidence") >= F.lit(min_confidence))
            .withColumn("lift", F.col("confidence") / (F.col("freq_y") / F.lit(n_baskets)))
            .drop("freq_y"))


def top_k_itemsets(baskets: DataFrame, k: int = 50, min_size: int = 2) -> DataFrame:
    """The k most frequent itemsets of at least ``min_size`` items.

    Ties: larger first, then itemset ascending.  Support is anti-monotone, so
    once some threshold t yields k or more qualifying sets, every one of the
    top k has freq >= t and mining at t is exact.  The first t tried is the
    k-th best count among single items or pairs; it halves until enough sets
    qualify.
    """
    spark = baskets.sparkSession
    items = baskets.select(F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    n = items.count()
    schema = "rank int, itemset array<string>, freq bigint, support double"
    if n == 0:
        return spark.createDataFrame([], schema)
    if min_size <= 1:
        seed = items.select(F.explode("items").alias("x")).groupBy("x").agg(F.count(F.lit(1)).alias("freq"))
    else:
        seed = item_pair_support(items)
    t = seed.orderBy(F.desc("freq")).limit(k).agg(F.min("freq")).first()[0]
    if t is None:
        return spark.createDataFrame([], schema)
    while True:
        found = frequent_itemsets_at(items, int(t), n).filter(F.col("size") >= min_size)
        found = found.checkpoint(eager=True)
        if found.count() >= k or t <= 1:
            break
        t = max(1, t // 2)
    order = [F.desc("freq"), F.desc("size"), F.asc("itemset")]
    top = found.orderBy(*order).limit(k)
    # Ranks only the k rows kept by the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "itemset", "freq", "support")


# ---------------------------------------------------------------- candidates

def extend_candidates(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each k-set extended by one item found in any input set (per group).

    The universe per group is at most ``avg basket size / min_support`` items
    for frequent sets, so it travels as one broadcast array per group.
    """
    g = list(group_cols)
    universe = (itemsets.select(*g, F.explode("itemset").alias("x")).distinct()
                .groupBy(*g).agg(F.collect_list("x").alias("universe")))
    base = itemsets.select(*g, "itemset")
    joined = base.join(F.broadcast(universe), g) if g else base.withColumn(
        "universe", universe.select("universe").scalar())
    return (joined.select(*g, "itemset", F.explode(F.array_except("universe", "itemset")).alias("x"))
            .select(*g, F.array_sort(F.array_append("itemset", F.col("x"))).alias("itemset"))
            .distinct())


def itemset_support(baskets: DataFrame, candidates: DataFrame, group_cols: Sequence[str] = (),
                    keep_zero: bool = True) -> DataFrame:
    """freq = baskets (of the same group) containing every item of a candidate.

    Candidates are keyed by their rarest item and equi-joined to baskets
    exploded by item, so a popular item brings baskets together only with
    candidates of equally popular ones; the containment test runs on the joined rows.  With
    ``keep_zero`` candidates never seen get freq 0.
    """
    g = list(group_cols)
    cands = candidates.select(*g, "itemset").distinct()
    counts = baskets.select(*g, F.explode("items").alias("x")).groupBy(*g, "x").agg(F.count(F.lit(1)).alias("n"))
    keyed = (cands.select(*g, "itemset", F.explode("itemset").alias("x")).join(counts, g + ["x"], "left")
             .groupBy(*g, "itemset").agg(F.min_by("x", F.struct(F.coalesce("n", F.lit(0)), "x")).alias("rarest")))
    exploded = baskets.select(*g, F.explode("items").alias("rarest"), "items")
    hits = (exploded.join(keyed, g + ["rarest"])
            .filter(F.forall("itemset", lambda x: F.array_contains(F.col("items"), x)))
            .groupBy(*g, "itemset").agg(F.count(F.lit(1)).alias("freq")))
    if not keep_zero:
        return hits
    return (cands.join(hits, g + ["itemset"], "left")
            .select(*g, "itemset", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq")))


def filter_frequent(baskets: DataFrame, candidates: DataFrame, min_support: float) -> DataFrame:
    """Distinct candidates in at least ``ceil(min_support * N)`` baskets."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "itemset array<string>, freq bigint, support double")
    min_count = exact_min_count(min_support, n)
    counted = itemset_support(baskets, candidates.select(F.array_sort("itemset").alias("itemset")),
                              keep_zero=False)
    return (counted.filter(F.col("freq") >= min_count)
            .select("itemset", "freq", (F.col("freq") / F.lit(n)).alias("support")))


# ---------------------------------------------------------------- level-wise

LevelHook = Callable[[int, DataFrame], DataFrame]


def group_thresholds(baskets: DataFrame, min_support: float, group_cols: Sequence[str] = (),
                     floor: int = 0) -> DataFrame:
    """Per group: N (baskets, empty included) and min_count = max(ceil(s*N), floor)."""
    g = list(group_cols)
    n = baskets.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    return n.select(*g, "n", F.greatest(exact_min_count_col(min_support, "n"), F.lit(floor)).alias("min_count"))


def level_wise(baskets: DataFrame, min_support: float, group_cols: Sequence[str] = (),
               floor: int = 0, on_level: LevelHook | None = None, start: tuple[int, DataFrame] | None = None,
               stats: list | None = None) -> DataFrame:
    """Frequent itemsets of every size by level-wise search, per group.

    Returns ``group_cols + (itemset, size, freq, support)``.  ``on_level(k,
    frequent_k)`` may persist each finished level and must return the
    DataFrame to continue from (a checkpoint or a re-read table).  ``start =
    (k, frequent_k)`` resumes after a saved level k.  ``stats``, when given,
    receives ``(level, candidates, frequent, max_freq)`` per level tried.
    """
    g = list(group_cols)
    checkpoint_root(baskets.sparkSession)
    # Every level scans the baskets: de-duplicate and parse them once.
    basket_rows = baskets.select(*g, "items").checkpoint(eager=True)
    thresholds = group_thresholds(basket_rows, min_support, g, floor).checkpoint(eager=True)
    # One row per group (shops, months): small and bounded by the group count.
    thr = F.broadcast(thresholds)

    if g:
        def attach(df: DataFrame) -> DataFrame:
            return df.join(thr, g)
    else:
        row = thresholds.first()
        n_all, mc_all = (row["n"], row["min_count"]) if row else (0, 1)

        def attach(df: DataFrame) -> DataFrame:
            return df.select("*", F.lit(n_all).alias("n"), F.lit(mc_all).alias("min_count"))

    def finish(counted: DataFrame, k: int) -> DataFrame:
        return (attach(counted).filter(F.col("freq") >= F.col("min_count"))
                .select(*g, "itemset", F.lit(k).alias("size"), "freq",
                        (F.col("freq") / F.col("n")).alias("support")))

    levels: list[DataFrame] = []
    if start is None:
        ones = (basket_rows.select(*g, F.explode("items").alias("x"))
                .groupBy(*g, "x").agg(F.count(F.lit(1)).alias("freq"))
                .select(*g, F.array("x").alias("itemset"), "freq"))
        ones = ones.checkpoint(eager=True)
        current = finish(ones, 1).checkpoint(eager=True)
        _record(stats, 1, ones, current)
        k = 1
        if on_level is not None:
            current = on_level(1, current)
    else:
        k, current = start
    levels.append(current)
    while current.take(1):
        universe = (current.select(*g, F.explode("itemset").alias("x")).distinct()
                    .groupBy(*g).agg(F.collect_list("x").alias("universe")))
        cands = extend_candidates(current.select(*g, "itemset"), g).checkpoint(eager=True)
        # Cut each basket down to the level's universe; baskets too small to
        # hold a candidate drop out before the join.
        trimmed = ((basket_rows.join(F.broadcast(universe), g) if g
                    else basket_rows.withColumn("universe", universe.select("universe").scalar()))
                   .select(*g, F.array_intersect("items", "universe").alias("items"))
                   .filter(F.size("items") >= k + 1))
        counted = itemset_support(trimmed, cands, g, keep_zero=False)
        k += 1
        current = finish(counted, k).checkpoint(eager=True)
        _record(stats, k, cands, current)
        if on_level is not None:
            current = on_level(k, current)
        levels.append(current)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    if not g:
        return out.select("itemset", F.col("size").cast("int"), "freq", "support")
    return out.select(*g, "itemset", F.col("size").cast("int"), "freq", "support")


def _record(stats: list | None, level: int, candidates: DataFrame, frequent: DataFrame) -> None:
    if stats is None:
        return
    row = frequent.agg(F.count(F.lit(1)).alias("n"), F.max("freq").alias("m")).first()
    stats.append((level, candidates.count(), row["n"], row["m"]))


# ---------------------------------------------------------------- catalogue

def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The row count is checked (one cheap action) before the hint is given, so a
    catalogue that outgrows the bound falls back to a shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def unknown_item_codes(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Basket items missing from the catalogue, with basket counts and the
    catalogue code equal ignoring case (smallest when several)."""
    codes = broadcast_if_small(catalog.select(F.col("item_code").alias("item")))
    by_lower = broadcast_if_small(
        catalog.groupBy(F.lower("item_code").alias("lower"))
        .agg(F.min("item_code").alias("catalog_code")))
    counts = (baskets.select(F.explode("items").alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).alias("baskets")))
    unknown = counts.join(codes, "item", "left_anti")
    return (unknown.join(by_lower, F.lower(unknown["item"]) == by_lower["lower"], "left")
            .select("item", "baskets", "catalog_code"))


def category_baskets(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each basket reduced to the distinct categories of its catalogued items.

    Baskets with no categorised item keep an empty set, so N is unchanged.
    """
    cat = broadcast_if_small(catalog.filter(F.col("category").isNotNull())
                             .select(F.col("item_code").alias("item"), "category"))
    hits = (baskets.select("txn_id", F.explode("items").alias("item"))
            .join(cat, "item")
            .groupBy("txn_id").agg(F.array_sort(F.collect_set("category")).alias("cats")))
    return (baskets.select("txn_id").join(hits, "txn_id", "left")
            .select("txn_id", F.coalesce("cats", F.array().cast("array<string>")).alias("items")))
