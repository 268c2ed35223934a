"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

The components come from spectral divide and conquer.  The polar factor of the
covariance, shifted by the mean of its eigenvalues, has eigenvalue +1 where the
covariance lies above the shift and -1 below, which gives a projector on either
side.  Each side is split again until single directions are left.  The polar
factor is computed by the dynamically weighted Halley iteration in its QR form
(QDWH), which inverts nothing and so keeps full precision.

The covariance is summed where the rows are; the driver only ever holds square
matrices as wide as a vector is long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))      # no singular value is smaller
    except np.linalg.LinAlgError:
        low = _EPS
    low = min(max(low, _EPS), 1.0)
    for _ in range(50):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d)), 0))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x, low = step, min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        if moved <= 10 * _EPS ** (1 / 3) and 1 - low < 1e-8:     # the next step would be cubically smaller
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces above and below a shift inside the spectrum."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    random = np.random.default_rng(0)
    best = None
    # The mean lies inside the spectrum; if it hits an eigenvalue, a place near it does not.
    for shift in (0.0, 0.05, -0.05, 0.11, -0.11, 0.23, -0.23):
        above = (polar_factor(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < n:
            continue
        basis = np.hstack([above @ random.standard_normal((n, rank)), random.standard_normal((n, n - rank))])
        basis = np.linalg.qr(basis)[0]
        basis = np.linalg.qr(np.hstack([above @ basis[:, :rank], basis[:, rank:] - above @ basis[:, rank:]]))[0]
        rest = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or rest < best[0]:
            best = rest, basis[:, :rank], basis[:, rank:]
        if rest <= 100 * n * _EPS * np.linalg.norm(a):
            break
    if best is None:
        return np.eye(n)[:, :1], np.eye(n)[:, 1:]
    return best[1], best[2]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    whole = np.linalg.norm(a)

    def descend(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        n = len(part)
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= n * _EPS * whole:
            return list(basis.T[:wanted])       # one direction, or any directions of one eigenvalue
        upper, lower = _split(part)
        found = []
        for side in (upper, lower):             # what lies below is split only if directions are still wanted
            if len(found) < wanted:
                inner = side.T @ part @ side
                found += descend((inner + inner.T) / 2, basis @ side, wanted - len(found))
        return found

    vectors = np.array(descend(a, np.eye(len(a)), min(count, len(a)))).reshape(-1, len(a)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Fit over ``n`` vectors: their ``sums`` per dimension, and the leading components with their variances."""

    n: int
    sums: list
    variances: np.ndarray
    components: np.ndarray      # unit vectors as columns
    total_variance: float


def _sound(vector_col: str) -> F.Column:
    return F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))


def learn_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Leading components of all vectors of a table; repeated rows count each time.

    Null and empty vectors and those with null or non-finite entries take no
    part, nor do vectors of another length than the most frequent one (the
    greater of equally frequent).  Without any vector there is no whitening.
    Sums of integer vectors are exact.
    """
    vectors = rows.select(F.col(vector_col).alias("vector")).filter(_sound("vector"))
    sums = (vectors.select(F.size("vector").alias("dim"), F.posexplode("vector").alias("place", "value"))
            .groupBy("dim", "place").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).collect())
    if not sums:
        return None
    n, dim = max((r["n"], r["dim"]) for r in sums)
    totals = [r["total"] for r in sorted(sums, key=lambda r: r["place"]) if r["dim"] == dim]
    mean = np.array([t / n for t in totals])
    i, j = np.triu_indices(dim)

    def products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summed = np.zeros((dim, dim))
        for batch in batches:
            x = np.array(batch["vector"].tolist(), dtype=float).reshape(-1, dim) - mean
            summed += x.T @ x
        yield pd.DataFrame({"i": i, "j": j, "product": summed[i, j]})

    covariance = np.zeros((dim, dim))
    for r in (vectors.filter(F.size("vector") == dim).mapInPandas(products, "i int, j int, product double")
              .groupBy("i", "j").agg(F.sum("product").alias("product")).collect()):
        covariance[r["i"], r["j"]] = covariance[r["j"], r["i"]] = r["product"] / n
    values, directions = leading_components(covariance, components)
    return Whitening(n, totals, values, directions, float(np.trace(covariance)))


def whiten(rows: DataFrame, whitening: Whitening, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Id, vector and ``whitened`` (one number per component) of every row that the fit would take.

    A component without variance is 0 in every row.
    """
    shared = rows.sparkSession.sparkContext.broadcast(whitening)     # a few vectors

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        mean = np.array([t / fit.n for t in fit.sums])
        varied = fit.variances > len(mean) * _EPS * fit.total_variance
        weights = np.where(varied, fit.components / np.sqrt(np.where(varied, fit.variances, 1)), 0)
        for batch in batches:
            x = np.array(batch["vector"].to_pylist(), dtype=float).reshape(-1, len(mean)) - mean
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(list(x @ weights), pa.list_(pa.float64()))],
                                             ["id", "vector", "whitened"])

    taken = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(
        _sound("vector") & (F.size("vector") == len(whitening.sums)))
    id_kind, kind = (taken.schema[c].dataType.simpleString() for c in ("id", "vector"))
    return (taken.mapInArrow(project, f"id {id_kind}, vector {kind}, whitened array<double>")
            .withColumnsRenamed({"id": id_col, "vector": vector_col}))


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float:
    """How far the covariance of whitened rows is from the identity: its largest absolute difference in any entry."""
    width = whitened.select(F.max(F.size(whitened_col))).first()[0] or 0
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col(whitened_col)[i], F.col(whitened_col)[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
