"""Whitening of embeddings along their main components.

The covariance of the distinct vectors is gathered in two passes, mean first.
Its pivoted Cholesky factor is then turned by one-sided Jacobi rotations until
its columns are orthogonal: their squared norms are the eigenvalues and their
directions the components, found without squaring the factor again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.llm.tables import stored

#: Pivots and norms below this share of the largest are rounding errors.
NOTHING = 1e-13


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, a column for each pivot, largest first, as far as the rank goes."""
    rest, columns = matrix.copy(), []
    least = NOTHING * matrix.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot, :] = rest[:, pivot] = 0
    return np.stack(columns, axis=1) if columns else np.empty((len(matrix), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated against each other, pair by pair, until all are orthogonal; largest first."""
    turned, changed = factor.copy(), True
    while changed:
        changed = False
        for i in range(turned.shape[1]):
            for j in range(i + 1, turned.shape[1]):
                a, b = turned[:, i], turned[:, j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                changed = True
                zeta = (bb - aa) / (2 * ab)
                tangent = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                turned[:, i], turned[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return turned[:, np.argsort(-(turned**2).sum(axis=0), kind="stable")]


def _sums(map_rows: Callable[[np.ndarray], np.ndarray], vectors: DataFrame) -> np.ndarray:
    """Sum over all vectors of what ``map_rows`` gives per batch: one small table per task reaches the driver."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = map_rows(np.stack(batch["vector"]))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "amount": total.ravel()})

    rows = vectors.select("vector").mapInPandas(partial, "place int, amount double").groupBy("place").agg(F.sum("amount")).orderBy("place")
    return np.array([r[1] for r in rows.collect()])


class Whitening:
    """The fit: number and sums of the distinct vectors, components and their eigenvalues."""

    def __init__(self, vectors: DataFrame, k: int) -> None:
        """``vectors`` has distinct whole-number vectors of one length under ``vector``."""
        first = vectors.select(F.size("vector")).first()
        size = first[0] if first else 0
        totals = vectors.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(size)]).first()
        self.n, self.sums = totals[0], np.array(totals[1:], np.int64)
        self.mean = self.sums / max(self.n, 1)

        def scatter(rows: np.ndarray, mean: np.ndarray = self.mean) -> np.ndarray:
            centred = rows - mean
            return centred.T @ centred

        covariance = _sums(scatter, vectors).reshape(size, size) / self.n if size else np.empty((0, 0))
        factor = orthogonal_columns(pivoted_cholesky(covariance))
        norms = np.sqrt((factor**2).sum(axis=0))
        kept = norms[:k] ** 2 > NOTHING * covariance.trace()
        self.values = norms[:k][kept] ** 2
        self.components = factor[:, :k][:, kept] / norms[:k][kept]
        self.explained = self.values / covariance.trace() if size else self.values
        self.error = self._identity_error(vectors)

    def _identity_error(self, vectors: DataFrame) -> float:
        """Largest entry by which the whitened vectors' covariance misses the identity."""
        if not len(self.values):
            return 0.0
        project, k = self.projection(), len(self.values)
        centre = _sums(lambda rows: project(rows).sum(axis=0), vectors) / self.n

        def scatter(rows: np.ndarray) -> np.ndarray:
            centred = project(rows) - centre
            return centred.T @ centred

        return float(np.abs(_sums(scatter, vectors).reshape(k, k) / self.n - np.eye(k)).max())

    def projection(self) -> Callable[[np.ndarray], np.ndarray]:
        """Whitened values of vectors, a column per component."""
        mean, scaled = self.mean, self.components / np.sqrt(self.values)
        return lambda rows: (rows - mean) @ scaled


def whiten(vectors: DataFrame, k: int) -> DataFrame:
    """Each vector on the ``k`` main components of all distinct ones, with unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); other columns
    are left out.  Returns a row per vector and component: ``vec_id,
    component`` (from 1, largest variance first), ``n`` distinct vectors,
    ``deviation`` (squared distance from the mean times ``n**2``, exact),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the whitened vectors' covariance is from the identity at most).

    Null vectors take no part, nor do those of another length than most (of
    equally common lengths the longest counts).  Repeated rows are returned as
    often as they occur but fitted once.  Directions without variance are no
    components, so fewer than two distinct vectors give no rows.
    """
    usable = vectors.where("vector IS NOT NULL AND size(vector) > 0").select("vec_id", "vector")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usable = usable.where(F.size("vector") == (common.size if common else 0))
    fit = Whitening(stored(usable.select("vector").distinct(), "distinct-vectors"), k)
    project, n, numbers = fit.projection(), fit.n, np.arange(1, len(fit.values) + 1)
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(numbers):
                yield pd.DataFrame({
                    "vec_id": np.repeat(batch["vec_id"].to_numpy(), len(numbers)), "component": np.tile(numbers, len(batch)),
                    "n": n, "deviation": np.repeat(batch["deviation"].to_numpy(), len(numbers)),
                    "whitened": project(np.stack(batch["vector"])).ravel(),
                    "explained": np.tile(fit_explained, len(batch)), "identity_error": error})

    fit_explained, error = fit.explained, fit.error
    off = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, x: total + x)
    return usable.select("vec_id", "vector", deviation.alias("deviation")).mapInPandas(
        rows, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
