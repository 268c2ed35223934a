"""Near-duplicate embeddings through a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the middle of a
random direction until the leaves are small.  Vectors near a cut go to both
sides, so close pairs seldom part, and seldom in every tree.  Vectors are
compared inside leaves, which gives the components; all links inside a
component are then counted block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.graph_iterative import star_components
from weft.session import Scratch

TREES = 6
LEAF = 512          # vectors up to which a node isn't split, unless told otherwise
OVERLAP = 0.05      # share of a node on either side of the middle that goes to both halves
LEVELS = 32         # directions per tree, enough to split billions of vectors
BLOCK = 1024        # vectors of a component that are compared with as many others in one task

_GROUP = ["label", "dim"]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _leaves(vectors: DataFrame, scratch: Scratch, leaf_size: int) -> DataFrame:
    """The leaf (tree, node) of every vector in every tree; several where it lies near a cut."""
    def project(batches):
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                directions = np.random.default_rng([7, int(dim)]).standard_normal((int(dim), TREES * LEVELS))
                found = (_unit(part["vector"]) @ directions).astype(np.float32)
                for tree in range(TREES):
                    yield pd.DataFrame({"id": part["id"], "label": part["label"], "dim": part["dim"], "tree": tree,
                                        "node": 1, "at": list(found[:, tree * LEVELS:(tree + 1) * LEVELS])})

    key = [*_GROUP, "tree", "node"]
    state = scratch.store(vectors.mapInPandas(
        project, "id long, label int, dim int, tree int, node long, at array<float>"))
    for level in range(LEVELS):
        here = F.col("at")[level]
        cuts = scratch.store(
            state.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
                here, F.array(F.lit(0.5 - OVERLAP), F.lit(0.5 + OVERLAP)), F.lit(1000)).alias("cut"))
            .filter(F.col("n") > leaf_size).select(*key, F.col("cut")[0].alias("low"), F.col("cut")[1].alias("high")))
        if cuts.isEmpty():
            break
        left, right = F.col("node") * 2, F.col("node") * 2 + 1
        # Where many vectors share the middle value, only one side takes them.
        is_right = F.when(F.col("low") < F.col("high"), here >= F.col("low")).otherwise(here > F.col("high"))
        sides = F.when(F.col("low").isNull(), F.array(left)).otherwise(F.array_compact(
            F.array(F.when(here <= F.col("high"), left), F.when(is_right, right))))
        state = scratch.store(state.join(cuts, key, "left").select(
            "id", *_GROUP, "tree", F.explode(sides).alias("node"), "at"))
        scratch.drop_all_but(vectors, state)
    return state.select("id", *_GROUP, "tree", "node")


def _stars(similar: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """One link from every vector to the smallest id that it reaches inside the leaf."""
    order = np.argsort(ids)
    similar, ids = similar[np.ix_(order, order)], ids[order]
    root = np.arange(len(ids))
    while True:
        lower = np.where(similar, root[None, :], len(ids)).min(axis=1)
        lower = np.minimum(lower, root)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def link_embeddings(rows: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", leaf_size: int = LEAF) -> DataFrame:
    """Per row: id, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id reachable).

    Only vectors of equal label and length are compared, by cosine in double
    precision.  Null, empty and zero vectors, vectors with null or non-finite
    components, and rows without a label link with nothing.  Equal vectors
    link with each other and count one by one.  ``n_links`` covers all pairs of
    a component; a component itself rests on the pairs that the forest finds.
    Trees split nodes of more than ``leaf_size`` vectors.
    """
    scratch = Scratch(rows.sparkSession, "embeddings")
    base = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                       F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    copy = [*_GROUP, "h1", "h2"]
    keyed = base.filter(usable).select("*", F.size("vector").alias("dim"), F.xxhash64("vector").alias("h1"),
                                       F.xxhash64(F.lit(1), "vector").alias("h2"))
    vectors = scratch.store(keyed.groupBy(*copy).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                                     F.any_value("vector").alias("vector"))
                            .withColumnRenamed("first", "id"))
    leaves = _leaves(vectors, scratch, leaf_size)

    def compare(key: tuple, leaf: pd.DataFrame) -> pd.DataFrame:
        x = _unit(leaf["vector"])
        return _stars(x @ x.T >= min_cosine, leaf["id"].to_numpy())

    links = scratch.store(leaves.join(vectors.select("id", "vector"), "id").groupBy(*_GROUP, "tree", "node")
                          .applyInPandas(compare, "a long, b long").distinct())
    members = scratch.store(star_components(links).join(vectors.select("id", "copies", "vector"), F.col("node") == F.col("id"))
                            .select("id", "component", "copies", "vector"))

    # A component of n blocks is compared in n * (n + 1) / 2 tasks, each holding two blocks.
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").withColumn("own", own).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = placed.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                          "own", "id", "copies", "vector")

    def count(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        x, copies, at = _unit(tile["vector"]), tile["copies"].to_numpy(), tile["own"].to_numpy()
        similar = x @ x.T >= min_cosine
        np.fill_diagonal(similar, False)
        if i != j:   # pairs within one block belong to that block's own tile
            similar &= at[:, None] != at[None, :]
        return pd.DataFrame({"id": tile["id"], "links": similar @ copies})

    counted = (tiles.groupBy("component", "i", "j").applyInPandas(count, "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))
    known = scratch.store(vectors.drop("vector").join(members.select("id", "component"), "id", "left")
                          .join(counted, "id", "left")
                          .select(*copy, F.coalesce("component", "id").alias("component"),
                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    scratch.drop_all_but(known)
    all_rows = base.select("id", "label", F.size("vector").alias("dim"), F.xxhash64("vector").alias("h1"),
                           F.xxhash64(F.lit(1), "vector").alias("h2"))
    return all_rows.join(known, copy, "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), "id").alias("component_id"))
