"""Hard negatives for contrastive training, by exact integer scores from lookup tables.

Vectors are scored in fixed point with the Four-Russians method.  For every
eight dimensions an anchor has a table of the sums of all 256 subsets of its
components.  The other rows are kept as bit planes: one bit of every component
per plane, eight dimensions to a byte.  A byte thus looks up the anchor's
share of that plane, and shifting and adding the planes gives the full inner
product without a multiplication.

Anchors and rows meet in tiles of bounded size, so no task holds more than one
block of each, whatever the size of a label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import Scratch

ANCHOR_BLOCK = 256       # anchors of a tile, about
ROW_BLOCK = 8192         # rows of a tile, about
LARGEST = 1 << 26        # fixed-point components from here on can't be scored exactly
_CHUNK = 1024            # rows that are scored at a time
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def pack_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """Two's-complement bit planes of integer vectors, highest first: (rows, planes, bytes)."""
    bits = x[:, None, :] >> np.arange(planes - 1, -1, -1)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2)


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The integer vectors of ``pack_planes``, padded with zeros to whole bytes."""
    weights = 1 << np.arange(packed.shape[1] - 1, -1, -1)
    weights[0] = -weights[0]
    return np.einsum("p,npd->nd", weights, np.unpackbits(packed, axis=2).astype(np.int64))


def score_rows(anchors: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of packed rows with packed anchors: (rows, anchors)."""
    x = unpack_planes(anchors)
    limit = x.shape[1] << 2 * (packed.shape[1] - 1)      # no score is larger
    kind = np.int32 if limit < 1 << 31 else np.int64
    sums = [(_BITS.astype(np.int64) @ x[:, d:d + 8].T).astype(kind) for d in range(0, x.shape[1], 8)]
    out = np.zeros((len(packed), len(x)), kind)
    found = np.empty((min(_CHUNK, len(packed)), len(x)), kind)
    for start in range(0, len(packed), _CHUNK):
        rows, score = packed[start:start + _CHUNK], out[start:start + _CHUNK]
        for plane in range(packed.shape[1]):
            score <<= 1
            for group, table in enumerate(sums):
                score += np.take(table, rows[:, plane, group], axis=0, out=found[:len(rows)], mode="clip")
            if plane == 0:      # the sign plane counts negative
                np.negative(score, out=score)
    return out


def _planes_of(column: pd.Series, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), planes, -1)


def _tiles(anchors: DataFrame, rows: DataFrame, group: Sequence[str], scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Anchors and rows of a group, dealt to the tiles (i, j) that bring each anchor block to each row block."""
    blocks = scratch.store(rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ROW_BLOCK).cast("int").alias("row_blocks"))
                           .join(anchors.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ANCHOR_BLOCK).cast("int").alias("anchor_blocks")),
                                 list(group)))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def others(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    return tuple(side.join(blocks, list(group)).withColumn("i", i).withColumn("j", j).drop("row_blocks", "anchor_blocks")
                 for side, i, j in ((anchors, own("anchor_blocks"), others("row_blocks")),
                                    (rows, others("anchor_blocks"), own("row_blocks"))))


def _first(found: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """The ``count`` best rows of each key with their ``rank``: higher scores first, then smaller ids."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        share: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a bit lower.

    A component c counts as floor(scale * c), and a row's score is its exact
    inner product with the anchor.  An anchor's positives are the ``positives``
    best other rows of its label.  A negative has another label and scores
    between ``share[0]`` and ``share[1]`` percent of the positive; the best
    ``negatives`` of them are returned with ``rank``.  Ties go to smaller ids.

    Rows take part when id, label and vector are not null and all components
    are finite (and below ``LARGEST`` in fixed point).  Only vectors of equal
    length are compared.  Of rows that share an id one counts.  Anchors without
    positives, and positives without negatives, give no row.
    """
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    sound = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST - 1)) & (F.size("vector") > 0)
    base = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
            .withColumn("vector", F.transform("vector", lambda c: F.floor(c * scale))))
    base = scratch.store(base.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                         .select("id", "row.*", F.size("row.vector").alias("dim")))
    reach = base.select(F.max(F.array_max(F.transform("vector", lambda c: F.abs(c))))).first()[0]
    planes = int(reach or 0).bit_length() + 1
    label = base.schema["label"].dataType.simpleString()

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("dim"):
                packed = pack_planes(np.array(part["vector"].tolist(), dtype=np.int64), planes)
                yield part.drop(columns="vector").assign(planes=[p.tobytes() for p in packed])

    packed = scratch.store(base.mapInPandas(pack, f"id long, label {label}, anchor boolean, dim int, planes binary"))
    anchors = packed.filter("anchor").drop("anchor").toDF("id", "label", "dim", "planes")     # columns of its own
    others = packed.drop("anchor")

    def nearest(key: tuple, own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        """The best rows of the tile for each anchor, without the anchor itself."""
        other = other.sort_values("id")
        score = score_rows(_planes_of(own["planes"], planes), _planes_of(other["planes"], planes)).T.astype(np.int64)
        ids = other["id"].to_numpy()
        best = np.argsort(-score, axis=1, kind="stable")[:, :positives + 1]
        found = pd.DataFrame({"anchor": np.repeat(own["id"].to_numpy(), best.shape[1]), "id": ids[best].ravel(),
                              "score": np.take_along_axis(score, best, axis=1).ravel()})
        return found[found["anchor"] != found["id"]]

    group = ["dim", "label"]
    left, right = _tiles(anchors, others, group, scratch)
    near = (left.groupBy(*group, "i", "j").cogroup(right.groupBy(*group, "i", "j"))
            .applyInPandas(nearest, "anchor long, id long, score long"))
    chosen = scratch.store(_first(near, ["anchor"], positives).groupBy("anchor")
                           .agg(F.collect_list("id").alias("near_ids"), F.collect_list("score").alias("near_scores")))

    def harder(key: tuple, own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        """The best rows of the tile below each positive of each anchor."""
        other = other.sort_values("id", ascending=False)
        score = score_rows(_planes_of(own["planes"], planes), _planes_of(other["planes"], planes)).T.astype(np.int64)
        ids, labels = other["id"].to_numpy(), other["label"].to_numpy()
        found = []
        for at, row in enumerate(own.itertuples()):
            foreign = np.flatnonzero(labels != row.label)
            # Ascending by score and, as ids fall, descending by id: the best rows stand last.
            order = foreign[np.argsort(score[at, foreign], kind="stable")]
            ranked = score[at, order]
            for positive, reached in zip(row.near_ids, row.near_scores):
                low = np.searchsorted(ranked, -(-share[0] * reached // 100), "left")
                high = np.searchsorted(ranked, share[1] * reached // 100, "right")
                for n in range(high - 1, max(low, high - negatives) - 1, -1):
                    found.append((row.id, positive, reached, ids[order[n]], ranked[n]))
        return pd.DataFrame(found, columns=["anchor", "positive", "reached", "id", "score"])

    left, right = _tiles(anchors.join(chosen, F.col("id") == F.col("anchor")).drop("anchor"), others, ["dim"], scratch)
    hard = (left.groupBy("dim", "i", "j").cogroup(right.groupBy("dim", "i", "j"))
            .applyInPandas(harder, "anchor long, positive long, reached long, id long, score long"))
    mined = scratch.store(_first(hard, ["anchor", "positive"], negatives))
    scratch.drop_all_but(mined)
    return mined.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
                        F.col("id").alias("negative_id"), F.col("reached").alias("positive_score"),
                        F.col("score").alias("negative_score"))
