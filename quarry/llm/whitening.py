"""Whitening of embeddings by an incremental eigendecomposition.

Each task holds the eigenvalues and eigenvectors of the scatter of the vectors
it has seen. A further vector changes that scatter by a rank-one matrix, whose
effect on the spectrum follows from the roots of a secular equation. The tasks'
spectra are combined in a tree, again by rank-one updates. One more pass over
the data projects it on the basis found and solves the small problem that is
left (Rayleigh-Ritz), which brings the components to full precision.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import store

EPS = np.finfo(float).eps

#: States merged by one task in a step of the tree.
FAN_IN = 8

#: Largest step a vector's entry can have; larger entries count as this.
MOST_STEPS = (1 << 31) - 1

#: Vectors whose spectrum one task builds; each takes about a millisecond at 64 dimensions.
SPECTRUM_ROWS = 4000

#: Vectors that a task projects at once.
ROWS = 4096


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` for ascending poles and positive weights.

    A root lies between each pole and the next, and the last one beyond the
    last pole by at most the sum of the weights. Returns the roots and the
    matrix of ``poles - root`` (a row for each root), which is exact to a few
    units in the last place because roots are held by their distance from the
    nearest pole.
    """
    k = len(poles)
    own = np.arange(k)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    at_middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(1)
    left = at_middle >= 0
    nearest = np.where(left, own, own + 1)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    if not left[-1]:
        nearest[-1], low[-1], high[-1] = k - 1, half[-1], 2 * half[-1]
    apart = poles - poles[nearest][:, None]
    last = ends[-1] - poles[nearest[-1]]
    below = own <= own[:, None]
    at = (low + high) / 2
    for _ in range(80):
        distance = apart - at[:, None]
        terms = weights / distance
        slopes = terms / distance
        value = 1 + terms.sum(1)
        found = np.abs(value) <= 4 * EPS * k * (1 + np.abs(terms).sum(1))
        if found.all():
            break
        low, high = np.where(value <= 0, at, low), np.where(value > 0, at, high)
        # A fraction with the two neighbouring poles takes the place of the whole sum.
        slope = slopes.sum(1)
        slope_below = np.where(below, slopes, 0).sum(1)
        to_pole, to_next = distance[own, own], np.append(distance[own[:-1], own[1:]], last - at[-1])
        c = value - to_pole * slope_below - to_next * (slope - slope_below)
        a = (to_pole + to_next) * value - to_pole * to_next * slope
        b = to_pole * to_next * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = to_pole[-1] * value[-1] / c[-1]  # no pole follows the last root
            step += at
        at = np.where(found, at, np.where((step > low) & (step < high), step, (low + high) / 2))
    return poles[nearest] + at, apart - at[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and the eigenvectors of a matrix after ``outer(added, added)`` joins it.

    Deflation: eigenvectors that the new vector has no share in stay as they
    are, and those of one eigenvalue are turned so that only one has a share.
    """
    shares = added @ vectors
    tolerance = 8 * EPS * max(values[-1], shares @ shares)
    equal = np.diff(values) <= tolerance
    if equal.any():
        vectors = vectors.copy()
        bounds = np.flatnonzero(np.concatenate([[True], ~equal, [True]]))
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin > 1:
                group = slice(begin, end)
                mirror = shares[group].copy()
                length = np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
                mirror[-1] += length
                if length:
                    vectors[:, group] -= np.outer(vectors[:, group] @ mirror, mirror * (2 / (mirror @ mirror)))
                shares[group] = 0
                shares[end - 1] = -length
    moved = np.flatnonzero(np.abs(shares) * np.sqrt(shares @ shares) > tolerance)
    if not len(moved):
        return values, vectors
    poles, k = values[moved], len(moved)
    roots, distance = secular_roots(poles, shares[moved] ** 2)
    # Shares for which the computed roots are exact make the new eigenvectors orthogonal.
    gaps = (poles - poles[:, None]).ravel()[1:].reshape(k - 1, k + 1)[:, :-1].reshape(k, k - 1)
    fitted = -distance[-1] * np.prod(-distance[:-1].T / gaps, axis=1)
    turned = np.copysign(np.sqrt(np.abs(fitted)), shares[moved])[:, None] / distance.T
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[moved], vectors[:, moved] = roots, vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


#: Number of vectors, their sums (exact), and the eigenvalues and eigenvectors of their scatter.
Spectrum = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def merge_spectra(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors together."""
    if one[0] < other[0]:
        one, other = other, one
    (n, total, values, vectors), (m, added, sizes, axes) = one, other
    values, vectors = rank_one_update(values, vectors, (added / m - total / n) * np.sqrt(n * m / (n + m)))
    for size, axis in zip(sizes, axes.T, strict=True):
        if size > 0:
            values, vectors = rank_one_update(values, vectors, axis * np.sqrt(size))
    return n + m, total + added, values, vectors


def _matrix(steps: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Integer arrays of one length as a matrix."""
    if isinstance(steps, pa.ChunkedArray):
        steps = steps.combine_chunks()
    return steps.flatten().to_numpy().astype(np.int64).reshape(len(steps), -1)


STATE = "node int, state binary"


def _state(node: int, state) -> dict:
    return {"node": pa.array([node], pa.int32()), "state": pa.array([pickle.dumps(state)])}


def _spectrum(rows: np.ndarray) -> Spectrum:
    n, total = 1, rows[0]
    values, vectors = np.zeros(len(total)), np.eye(len(total))
    for row in rows[1:]:
        values, vectors = rank_one_update(values, vectors, (row - total / n) * np.sqrt(n / (n + 1)))
        n, total = n + 1, total + row
    return n, total, values, vectors


def _spectra(key: tuple[pa.Scalar], vectors: pa.Table) -> pa.Table:
    return pa.table(_state(key[0].as_py(), _spectrum(_matrix(vectors["steps"]))))


def _products(n: int, total: np.ndarray, axes: np.ndarray) -> Callable:
    """Sums of products of the centred vectors' coordinates on ``axes``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                own = (_matrix(batch.column(0).slice(at, ROWS)) * n - total) / n @ axes
                sums += own.T @ own
        yield pa.RecordBatch.from_pydict(_state(TaskContext.get().partitionId(), sums))

    return products


def _merged(states: DataFrame, merge: Callable):
    """All states in one, merged in a tree."""

    def join(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return pa.table(_state(key[0].as_py(), reduce(merge, map(pickle.loads, rows.sort_by("node")["state"].to_pylist()))))

    states = store(states, "states")
    while states.agg(F.max("node")).first()[0] >= FAN_IN:
        states = store(states.groupBy(F.floor(F.col("node") / FAN_IN).cast("int")).applyInArrow(join, STATE), "states")
    return reduce(merge, (pickle.loads(row.state) for row in states.orderBy("node").collect()))


def _deviations(rows: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Exact sums of squares of ``n * row - total``; null where a 64-bit integer can't hold them."""
    apart = rows * n - total
    if (apart.astype(float) ** 2).sum(1).max() < 2.0**62:
        return (apart * apart).sum(1).tolist()
    exact = (apart.astype(object) ** 2).sum(1)
    return [d if d < 1 << 63 else None for d in exact]


def _project(n: int, total: np.ndarray, axes: np.ndarray, shared: dict[str, np.ndarray]) -> Callable:
    """A row for each vector and component, with the component's ``shared`` figures."""
    count = axes.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows, copies = _matrix(part.column(1)), np.repeat(np.arange(part.num_rows), count)
                own = {
                    "vec_id": part.column(0).take(pa.array(copies)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(copies), n)),
                    "deviation": pa.array(_deviations(rows, n, total), pa.int64()).take(pa.array(copies)),
                    "whitened": pa.array(((rows * n - total) / n @ axes).ravel()),
                }
                yield pa.RecordBatch.from_pydict(own | {name: pa.array(np.tile(figures, len(rows))) for name, figures in shared.items()})

    return project


def _steps(embedding: Column, scale: int) -> Column:
    """Entries in whole steps of ``1 / scale``; null for a vector that is null or not finite throughout."""
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    step = lambda c: F.greatest(F.least(F.floor(c * scale), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)).cast("int")
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, step))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to unit variance.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are rounded down to steps of ``1 / scale`` (beyond 2**31 steps they
    count as that many), and each distinct rounded vector counts once in the
    means and covariances, so copies don't weigh more. Vectors that are null,
    empty, shorter than the longest or not finite throughout are left out.

    Returns a row for each vector and component: ``vec_id, component`` (from 1,
    by falling variance), ``n`` distinct vectors, ``deviation`` (exact squared
    distance from the mean in steps, times ``n`` squared; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    Directions without variance are no components: a table with one distinct
    vector, or none, gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), _steps(F.col("embedding").cast("array<double>"), scale).alias("steps"))
    distinct = store(rows.where("steps is not null").select("steps").distinct(), "distinct_vectors")
    length, number = distinct.agg(F.max(F.size("steps")), F.count(F.lit(1))).first()
    none = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], none)
    fitted = distinct.where(F.size("steps") == length)
    parts = math.ceil(number / SPECTRUM_ROWS)
    spectra = (
        fitted.withColumn("part", F.pmod(F.xxhash64("steps"), F.lit(parts)).cast("int"))
        .repartition(parts, "part").groupBy("part").applyInArrow(_spectra, STATE)
    )
    n, total, _, basis = _merged(spectra, merge_spectra)
    moments = lambda axes: _merged(fitted.mapInArrow(_products(n, total, axes), STATE), np.add) / n
    basis = np.linalg.qr(basis)[0]
    variances, turned = np.linalg.eigh(moments(basis))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > EPS * length * max(variances.max(), 1)]
    if not len(order):
        return vectors.sparkSession.createDataFrame([], none)
    axes = basis @ turned[:, order] / np.sqrt(variances[order])
    error = np.abs(moments(axes) - np.eye(len(order))).max()
    shared = {"explained": variances[order] / variances.sum(), "identity_error": np.full(len(order), error)}
    return rows.where(F.size("steps") == length).mapInArrow(_project(n, total, axes, shared), none)
