"""Near-duplicate vectors by an exact metric range join over pivot cells.

On unit vectors, cosine similarity of at least s means a Euclidean distance of
at most r = sqrt(2 - 2 s). Each vector lives in the cell of its nearest pivot
and visits every cell that may hold a vector within r of it: by the triangle
inequality that needs d(x, q) - d(x, home) <= 2 r, and, as the vectors lie in a
Euclidean space, that the border plane between the two pivots is within r. All
neighbours of a vector thus meet it in its home cell, and cells are joined
independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import store


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vector (double precision) and digest of each row; none where a row can't have neighbours."""
    for batch in batches:
        units, digests = [], []
        for label, vector in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            values = np.array([np.nan if v is None else v for v in vector or []], float)
            norm = np.linalg.norm(values / m) * m if len(values) and np.isfinite(m := np.abs(values).max()) and m > 0 else 0.0
            good = label is not None and norm > 0
            units.append((values / norm).tobytes() if good else None)
            digests.append(hashlib.sha256(repr(label).encode() + units[-1]).digest()[:16] if good else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(units, pa.binary())],
            ["vec_id", "label", "digest", "unit"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), float).reshape(len(data), -1)


def _to_cells(pivots: dict[tuple, np.ndarray], radius: float) -> Callable:
    """A row for the home cell of each vector and one for each cell that it visits."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            rows, cell, home = [], [], []
            for key in set(keys):
                own = np.flatnonzero([k == key for k in keys])
                centres = pivots[key]
                distance = np.sqrt(np.maximum(0, 2 - 2 * _matrix(batch.column(4).take(pa.array(own))) @ centres.T))
                nearest = distance.argmin(1)
                least = distance[np.arange(len(own)), nearest][:, None]
                between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[nearest]
                visits = (distance - least <= 2 * radius) & (distance**2 - least**2 <= 2 * radius * between + 1e-9)
                visits[np.arange(len(own)), nearest] = True
                at, to = np.nonzero(visits)
                rows.append(own[at]), cell.append(to), home.append(to == nearest[at])
            take = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(take) for k in range(5)),
                 pa.array(np.concatenate(cell).astype(np.int32)) if rows else pa.array([], pa.int32()),
                 pa.array(np.concatenate(home)) if rows else pa.array([], pa.bool_())],
                ["label", "dim", "id", "copies", "unit", "cell", "home"],
            )

    return cells


def _components(linked: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the labels of rows that share a column of the boolean matrix ``linked``."""
    far = np.iinfo(labels.dtype).max
    while True:
        columns = np.where(linked, labels[:, None], far).min(0)
        new = np.minimum(labels, np.where(linked, columns[None, :], far).min(1))
        # follow the labels, so that earlier merges move along
        if (new == labels).all():
            return labels
        for old, low in {(o, n) for o, n in zip(labels.tolist(), new.tolist(), strict=True) if n < o}:
            new[new == old] = np.minimum(new[new == old], low)
        labels = new


def _join_cell(similarity: float) -> Callable:
    """Links of the home vectors of each (cell, chunk); rows arrive by chunk, its home vectors first."""

    def finish(ids, links, labels):
        if ids is None:
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(ids[labels]), pa.array(links, pa.int64())], ["a", "b", "n_links"]
        )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, units, links, labels = None, None, None, None, None
        for batch in batches:
            keys = np.array([hash(k) for k in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)])
            guest = ~batch.column(7).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(keys) | np.diff(guest)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                own, matrix = part.column(4).to_numpy(), _matrix(part.column(6))
                if keys[begin] != current:
                    yield from finish(ids, links, labels)
                    current, ids, units = keys[begin], own[:0], matrix[:0]
                    links, labels = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if not guest[begin]:  # home vectors: keep them, and count a vector's own copies
                    ids, units = np.concatenate([ids, own]), np.concatenate([units, matrix])
                    links = np.concatenate([links, part.column(5).to_numpy() - 1])
                    labels = np.arange(len(ids))
                    continue
                for at in range(0, len(own), 2048):
                    some = own[at : at + 2048]
                    linked = (units @ matrix[at : at + 2048].T >= similarity) & (ids[:, None] != some[None, :])
                    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
                    if len(rows):
                        links += linked @ part.column(5).to_numpy()[at : at + 2048]
                        small = linked[np.ix_(rows, columns)]
                        merged = _components(small, labels[rows])
                        moves = np.unique(np.stack([labels[rows], merged])[:, labels[rows] != merged], axis=1)
                        for old, new in moves.T.tolist():
                            labels[labels == old] = new
                        # A class can meet several others here but takes one label, so each meeting is a link too.
                        first = ids[rows[small.argmax(0)]]
                        a, b = np.concatenate([some[columns], ids[moves[0]]]), np.concatenate([first, ids[moves[1]]])
                        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "n_links"])
        yield from finish(ids, links, labels)

    return join


def link_vectors(vectors: DataFrame, similarity: float = 0.98, cell_rows: int = 4096, most_pivots: int = 64) -> DataFrame:
    """Links between vectors of one label with cosine similarity of at least ``similarity``.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Vectors that are null, empty, zero, hold null or non-finite
    components or have a null label have no links; neither do vectors of
    different length. Returns one row per row: ``vec_id, n_links,
    component_id, kept`` (smallest ``vec_id`` within reach, and whether it is
    the vector itself). Repeated rows are copies that link with each other.

    Equal vectors are joined once, with their number. Each label has a pivot
    for every ``cell_rows`` distinct vectors, at most ``most_pivots``, drawn by
    hash; the choice changes only the work. A cell's home vectors are split into chunks of about
    ``cell_rows``, which every vector of the cell passes as a stream, so
    neither a crowded cell nor a common vector needs a large task.
    """
    ids = F.col("vec_id").cast("bigint").alias("vec_id")
    rows = vectors.select(ids, F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = store(rows.mapInArrow(_unit_vectors, "vec_id bigint, label string, digest binary, unit binary"), "unit_vectors")
    distinct = store(
        rows.where("digest is not null").groupBy("label", F.length("unit").alias("dim"), "digest")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")).drop("digest"),
        "distinct_vectors",
    )
    group = ["label", "dim"]
    sizes = distinct.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    drawn = (
        distinct.join(sizes, group).where(F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.floor(F.col("n") / (4 * most_pivots)))) == 0)
        .withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")))
        .where(F.col("place") <= F.least(F.lit(most_pivots), F.ceil(F.col("n") / cell_rows)))
    )
    pivots: dict[tuple, list] = {}
    for row in drawn.select(*group, "unit").toLocalIterator():
        pivots.setdefault((row.label, row.dim), []).append(np.frombuffer(row.unit))
    radius = float(np.sqrt(2 - 2 * similarity)) + 1e-7
    columns = "label string, dim int, id bigint, copies bigint, unit binary, cell int, home boolean"
    placed = store(
        distinct.select(*group, "id", "copies", "unit").mapInArrow(_to_cells({k: np.array(v) for k, v in pivots.items()}, radius), columns),
        "vector_cells",
    )
    cell = [*group, "cell"]
    chunks = placed.where("home").groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("chunks"))
    placed = placed.join(chunks, cell)
    homes = placed.where("home").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    guests = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("home", F.lit(False))
    pairs = (
        homes.unionByName(guests).select(*cell, "chunk", "id", "copies", "unit", "home")
        .repartition(*cell, "chunk").sortWithinPartitions(*cell, "chunk", F.desc("home"))
        .mapInArrow(_join_cell(similarity), "a bigint, b bigint, n_links bigint")
    )
    pairs = store(pairs, "vector_links")
    components = connected_components(pairs.select("a", "b"))
    groups = (
        pairs.where("n_links is not null").select(F.col("a").alias("id"), "n_links")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("id", "n_links", F.coalesce("component", "id").alias("component_id"))
    )
    named = store(
        rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id")).join(groups, "id"), "vector_groups"
    )
    return rows.join(named.drop("id"), "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
