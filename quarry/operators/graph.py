"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from quarry.session import store


def _finish(schema: pa.Schema) -> Callable:
    """The place of every node of a small graph: one node for each component."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                parent[root(a)] = root(b)
        nodes = list(parent)
        for at in range(0, len(nodes), 10_000):
            some = nodes[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(some, schema.types[0]), pa.array([root(n) for n in some], schema.types[0])], ["node", "place"])

    return finish


def connected_components(edges: DataFrame, small: int = 0) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a`` and ``b``, of one type).

    Returns ``node, component``, the component being its smallest node. Loops,
    repeated edges and either direction are fine; edges with a null end are
    left out.

    In each round every node moves to its neighbour (or itself) of least
    priority, and the edges are redrawn between the places reached. Two such
    rounds turn any star into one node. Priorities are the nodes' own order at
    first and random ones, new for every two rounds, later; so long chains
    shrink by a constant factor on average, too. Rounds are written out, and no
    node's neighbours are ever gathered. Once at most ``small`` edges are left,
    one task finishes them, holding about 500 bytes for each.
    """
    edges = store(edges.select("a", "b").where("a != b").distinct(), "graph_edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        if small and edges.count() <= small:
            node = edges.schema["a"].dataType
            finish = _finish(to_arrow_schema(edges.schema))
            moves.append(edges.coalesce(1).mapInArrow(finish, StructType([StructField("node", node), StructField("place", node)])))
            break
        turn = len(moves) // 2
        priority = lambda node: F.struct((F.xxhash64(F.lit(turn), node) if turn else F.lit(0)).alias("drawn"), node.alias("node"))
        ends = edges.union(edges.select("b", "a"))
        best = ends.groupBy("a").agg(F.min(priority(F.col("b"))).alias("best"))
        place = F.when(F.col("best") < priority(F.col("a")), F.col("best.node")).otherwise(F.col("a"))
        move = store(best.select(F.col("a").alias("node"), place.alias("place")), "graph_moves")
        moved = edges
        for end in ("a", "b"):
            to = move.select(F.col("node").alias(end), F.col("place").alias(f"{end}_place"))
            moved = moved.join(to, end)
        edges = store(
            moved.select(F.least("a_place", "b_place").alias("a"), F.greatest("a_place", "b_place").alias("b"))
            .where("a != b").distinct(),
            "graph_edges",
        )
        moves.append(move)
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = moves.pop()
    while moves:
        later = places.select(F.col("node").alias("place"), F.col("place").alias("last"))
        places = moves.pop().join(later, "place", "left").select("node", F.coalesce("last", "place").alias("place"))
    places = store(places, "graph_places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
