"""Quality grades by ordinal cumulative-link regression.

All grades share one weight per hashed text feature; ordered thresholds cut the
resulting score into grades: P(grade <= k) = sigmoid(threshold_k - score).
Features are the words of a text and their shapes (letters reduced to ``a``,
capitals to ``A``, digits to ``0``), so that symbol noise, shouting, tables and
repetition show whatever the language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.caches import Memo

BUCKETS = 1 << 16         # hash buckets of the features
TRAINING_ROWS = 10_000    # at most this many rated documents train the model
_LOWER, _UPPER, _DIGIT = re.compile(r"[^\W\d_A-Z]+"), re.compile("[A-Z]+"), re.compile(r"\d+")
_REPEATED = 0             # bucket of words that repeat their predecessor


def _features(token: str) -> tuple[int, int]:
    shape = _DIGIT.sub("0", _UPPER.sub("A", _LOWER.sub("a", token)))
    return (zlib.crc32(b"shape " + shape.encode("utf-8", "replace")) % (BUCKETS - 1) + 1,
            zlib.crc32(token.lower().encode("utf-8", "replace")) % (BUCKETS - 1) + 1)


def text_features(text: str, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their values, the square roots of their shares of the words."""
    tokens = text.split()
    if not tokens:
        return np.empty(0, np.int64), np.empty(0)
    pairs = np.array(list(map(memo.__getitem__, tokens)), dtype=np.int64)
    repeated = int((pairs[1:, 1] == pairs[:-1, 1]).sum())
    buckets, counts = np.unique(pairs, return_counts=True)
    if repeated:
        buckets, counts = np.append(buckets, _REPEATED), np.append(counts, repeated)
    return buckets, np.sqrt(counts / len(tokens))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds between the sorted ``grades``."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > grades[k]) for each score and each k but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(score)[:, None], -30, 30)))


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], ratings: np.ndarray, steps: int = 300,
               rate: float = 0.3, penalty: float = 1e-4) -> GradeModel:
    """Maximum likelihood by full-batch Adam steps; thresholds stay ordered as a first one plus positive gaps."""
    grades, level = np.unique(ratings, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return GradeModel([float(g) for g in grades] or [0.0], np.zeros(BUCKETS), np.empty(0))
    doc = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    bucket, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    share = np.clip(np.cumsum(np.bincount(level))[:-1] / len(level), 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    free = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(free), np.zeros_like(free)
    index = np.arange(len(level))
    for step in range(1, steps + 1):
        w, gaps = free[:BUCKETS], np.exp(free[BUCKETS + 1:])
        cut = free[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(doc, w[bucket] * value, len(rows))
        below = 1 / (1 + np.exp(-np.clip(cut[None, :] - score[:, None], -30, 30)))
        cdf = np.column_stack([np.zeros(len(rows)), below, np.ones(len(rows))])
        p = np.maximum(cdf[index, level + 1] - cdf[index, level], 1e-9)
        slope = cdf * (1 - cdf)
        upper, lower = slope[index, level + 1] / p, slope[index, level] / p
        by_cut = np.zeros(cuts + 2)
        np.add.at(by_cut, level + 1, -upper)
        np.add.at(by_cut, level, lower)
        tail = np.cumsum(by_cut[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(bucket, (upper - lower)[doc] * value, BUCKETS), tail[:1],
                                   tail[1:] * gaps]) / len(rows)
        gradient[:BUCKETS] += penalty * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        free -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    cut = free[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(free[BUCKETS + 1:]))])
    return GradeModel([float(g) for g in grades], free[:BUCKETS], cut)


def learn_grades(docs: DataFrame, ratings: DataFrame, rating_col: str = "quality", id_col: str = "doc_id",
                 text_col: str = "text", training_rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit on at most ``training_rows`` rated documents, picked by a hash of the id.

    Documents without a text or rating teach nothing; with fewer than two
    grades every document gets the one there is.
    """
    picked = (ratings.select(F.col(id_col).alias("id"), F.col(rating_col).cast("double").alias("rating")).dropna()
              .orderBy(F.xxhash64("id"), "rating").limit(training_rows))
    # Bounded by training_rows, so safe to send to every task.
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).dropna()
             .join(F.broadcast(picked), "id").select("body", "rating"))

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(_features)
        for batch in batches:
            rows = [text_features(text, memo) for text in batch["body"]]
            yield pd.DataFrame({"buckets": [b for b, _ in rows], "counts": [v for _, v in rows],
                                "rating": batch["rating"]})

    rows = known.mapInPandas(extract, "buckets array<int>, counts array<float>, rating double").toPandas()
    return fit_grades([(np.asarray(b, np.int64), np.asarray(c, float)) for b, c in zip(rows["buckets"], rows["counts"])],
                      rows["rating"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, at_least: float | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail is the chance of a grade of at least ``at_least`` (the highest
    grade by default); a document is selected where it reaches one half.  Null
    and empty texts have no features and take the thresholds' own chances.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    floor = model.grades[-1] if at_least is None else at_least

    def grade(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, memo = shared.value, Memo(_features)
        steps = np.diff(model.grades)
        reached = int(np.searchsorted(model.grades, floor))   # grades below the floor
        for batch in batches:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch["body"]):
                buckets, values = text_features(text, memo)
                scores[i] = model.weights[buckets] @ values
            tails = model.tails(scores)
            tail = (np.ones(len(batch)) if reached == 0 else np.zeros(len(batch)) if reached > len(steps)
                    else tails[:, reached - 1])
            yield pd.DataFrame({id_col: batch[id_col], "expected_grade": model.grades[0] + tails @ steps,
                                "tail_probability": tail, "selected": tail >= 0.5})

    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("body"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(grade, f"`{id_col}` {kind}, expected_grade double, tail_probability double, selected boolean")
