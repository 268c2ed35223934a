"""Toxic passages by maximum-scoring segments.

Each word carries the log-odds of occurring in a toxic text, estimated from
labelled documents with a chain of Dirichlet priors: a word leans on its
five-letter stem, that on its four-letter stem, and that on the overall rate,
so unseen inflections of a toxic stem still count.  A linear scan (Ruzzo and
Tompa, 1999) finds every maximal segment of positive evidence.  The best
segment of clean text of n words follows an extreme-value distribution; what
exceeds it is summed up and turned into a probability.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.caches import Memo
from weft.session import materialize

BUCKETS = 1 << 19            # hash buckets of the word and stem counts, the same at every corpus size
PRIOR = 4.0                  # documents that a prior is worth
CAUTION = 1.5                # standard deviations taken from a toxic count
DRIFT = 0.5                  # taken from every word's evidence, so that clean text drifts down
TRAINING_ROWS = 40_000       # at most this many labelled documents teach the model, a quarter of them its calibration
_OUTER = ".,;:!?\"'()[]{}<>*_-&$%#|/\\"


def _levels(token: str) -> tuple[int, int, int]:
    """Buckets of a token's four-byte stem, five-byte stem and whole word."""
    word = token.strip(_OUTER).lower().encode("utf-8", "replace")
    short = zlib.crc32(word[:4])
    stem = zlib.crc32(word[4:5], short)
    return short % BUCKETS, (stem ^ 0x5BD1E995) % BUCKETS, (zlib.crc32(word[5:], stem) ^ 0x27D4EB2F) % BUCKETS


def _count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per bucket, the clean and the toxic documents of this task that hold it."""
    memo = Memo(_levels)
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["body"], batch["toxic"]):
            held = {b for token in set(text.split()) for b in memo[token]}
            counts[int(toxic)][np.fromiter(held, np.int64, len(held))] += 1
    used = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"bucket": used, "clean": counts[0][used], "toxic": counts[1][used]})


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, score), in linear time."""
    total = np.cumsum(scores)
    found: list[list] = []   # first, last, sum before the segment, sum at its end
    for i in np.flatnonzero(scores > 0).tolist():
        new = [i, i, total[i] - scores[i], total[i]]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                found.append(new + [j])
                break
            new = [found[j][0], i, found[j][2], new[3]]
            del found[j:]
    return [(first, last, float(end - before)) for first, last, before, end, _ in found]


@dataclass
class ToxicityModel:
    """Word evidence and calibration; its size doesn't depend on the corpus."""

    clean: np.ndarray
    toxic: np.ndarray
    rate: float
    scale: float = 1.0       # of the extreme-value distribution, as its lambda
    offset: float = 0.0      # ln K of that distribution
    intercept: float = -2.0
    slope: float = 1.0

    def evidence(self) -> Callable[[str], float]:
        """A function from a token to its log-odds of toxic against clean text."""
        # Less its standard deviation, so that a word of one toxic text or a few copies proves nothing.
        toxic = np.maximum(self.toxic - CAUTION * np.sqrt(self.toxic), 0.0)
        numerator, total = array("d", toxic), array("d", toxic + self.clean + PRIOR)
        rate, log = self.rate, math.log
        level = log(rate / (1 - rate)) + DRIFT

        def of(token: str) -> float:
            a, b, c = _levels(token)
            q = (numerator[a] + PRIOR * rate) / total[a]
            q = (numerator[b] + PRIOR * q) / total[b]
            q = (numerator[c] + PRIOR * q) / total[c]
            return log(q / (1 - q)) - level

        return of

    def excess(self, found: list[tuple[int, int, float]], n: int) -> list[float]:
        """By how much each segment exceeds what clean text of n words shows."""
        level = self.offset + np.log(max(n, 1))
        return [max(0.0, self.scale * score - level) for _, _, score in found]

    def probability(self, excess: float) -> float:
        """Chance of a toxic label, given the summed excess of a text's segments."""
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(excess)))))

    def calibrate(self, scanned: list[tuple[int, list[tuple[int, int, float]], int]]) -> None:
        """Fit the extreme-value distribution to clean texts, then the probability to all: (words, segments, label)."""
        best = np.array([max((s for _, _, s in found), default=0.0) for n, found, y in scanned if not y and n])
        sizes = np.log([n for n, _, y in scanned if not y and n])
        if len(best) > 1 and best.std() > 0:
            self.scale = float(np.pi / (best.std() * np.sqrt(6)))
            self.offset = float(self.scale * best.mean() - np.euler_gamma - sizes.mean())
        y = np.array([y for _, _, y in scanned], dtype=float)
        if not 0 < y.sum() < len(y):
            return
        x = np.log1p([sum(self.excess(found, n)) for n, found, _ in scanned])
        xs, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-xs @ w))
            hessian = (xs * (p * (1 - p))[:, None]).T @ xs + 0.1 * np.eye(2)
            w += np.linalg.solve(hessian, xs.T @ (y - p) - 0.1 * w)
        self.intercept, self.slope = float(w[0]), max(float(w[1]), 0.0)


def _scan(text: str, memo: Memo) -> tuple[int, list[tuple[int, int, float]]]:
    tokens = text.split()
    return len(tokens), segments(np.fromiter(map(memo.__getitem__, tokens), float, len(tokens)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled documents; ``labels`` holds the id and ``toxic`` (0 or 1).

    At most ``training_rows`` labels are taken, picked by a hash of the id.  A
    quarter of their documents calibrates the scores; all others are counted.
    Rows without an id, text or label teach nothing.  Without both kinds of
    label the model gives every text a low score.
    """
    marks = materialize(
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
        .dropna().orderBy(F.xxhash64("id"), "toxic").limit(training_rows), "toxic-labels")
    # The labels are bounded by training_rows, so they go to the texts and no text is moved.
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).dropna()
             .join(F.broadcast(marks), "id").withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4))))
    counts = (known.filter("part > 0").select("body", "toxic")
              .mapInPandas(_count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    clean[counts["bucket"]], toxic[counts["bucket"]] = counts["clean"], counts["toxic"]
    totals = marks.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    positives, negatives = totals.get(1, 0), totals.get(0, 0)
    model = ToxicityModel(clean, toxic, float((positives + 0.5) / (positives + negatives + 5)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(shared.value.evidence())
        for batch in batches:
            rows = [_scan(text, memo) for text in batch["body"]]
            yield pd.DataFrame({"n": [n for n, _ in rows], "scores": [[s for *_, s in found] for _, found in rows],
                                "toxic": batch["toxic"]})

    scanned = known.filter("part = 0").select("body", "toxic").mapInPandas(scan, "n long, scores array<double>, toxic int").toPandas()
    model.calibrate([(n, [(0, 0, s) for s in scores], y)
                     for n, scores, y in zip(scanned["n"], scanned["scores"], scanned["toxic"])])
    shared.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``score`` (0 to 1) and ``passages``, the significant ones as first word, last word and excess.

    Words are what stands between white space and count from 0.  Null and
    empty texts get the score of a text without any passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        memo = Memo(model.evidence())
        for batch in batches:
            scores, passages = [], []
            for text in batch["body"]:
                n, found = _scan(text or "", memo)
                excess = model.excess(found, n)
                scores.append(model.probability(sum(excess)))
                passages.append([{"first_word": f, "last_word": t, "excess": e}
                                 for (f, t, _), e in zip(found, excess) if e > 0])
            yield pd.DataFrame({id_col: batch[id_col], "score": scores, "passages": passages})

    rows = docs.select(id_col, F.col(text_col).alias("body"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(score, f"`{id_col}` {kind}, score double, "
                                   "passages array<struct<first_word: long, last_word: long, excess: double>>")
