"""What was known before: values carried forward in time, without sorting a busy key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_latest_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str], known: Column, name: str, cell: int = HOUR_MS) -> DataFrame:
    """Adds ``name``: the last value of ``known`` that is not null among the earlier rows of the same ``keys``.

    ``order`` names ascending columns, the first of them whole numbers, that put
    the rows of a key in one order; with negated numbers the result is the next
    later value. ``keys`` must not be null.

    Rows are sorted within cells of ``cell`` units of the first ``order``
    column, so a key with very many rows is spread over many tasks. What a cell
    passes on to later ones is a single value, found by an aggregate that tasks
    combine before the shuffle.
    """
    rows = rows.withColumn("_cell", F.floor(F.col(order[0]) / cell)).withColumn("_known", known)
    last = F.max_by("_known", F.when(F.col("_known").isNotNull(), F.struct(*order)))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*keys, "_cell").agg(last.alias("_last"))
    cells = cells.withColumn("_carried", F.last("_last", ignorenulls=True).over(before(*keys).orderBy("_cell"))).drop("_last")
    own = F.last("_known", ignorenulls=True).over(before(*keys, "_cell").orderBy(*order))
    return rows.join(cells, [*keys, "_cell"]).withColumn(name, F.coalesce(own, "_carried")).drop("_cell", "_known", "_carried")


def as_of(rows: DataFrame, known: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Each of ``rows`` with the ``value`` that ``known`` last gave for its ``key`` at or before its time.

    Both sides have ``key`` and ``at`` (epoch milliseconds), neither null. Adds
    ``value`` and ``known_at``, both null where nothing was known yet. Of values
    given at one time the least counts. Both sides are merged in time order, so
    the work doesn't grow with the number of values a key had.
    """
    known = known.groupBy(key, at).agg(F.min(value).alias(value)).select(key, at, F.struct(F.col(at).alias("at"), F.col(value).alias("value")).alias("_given"))
    merged = rows.withColumn("_row", F.lit(True)).unionByName(known.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    found = with_latest_earlier(merged, [key], [at, "_row"], F.col("_given"), "_found")
    return found.where("_row").select(*rows.columns, F.col("_found.value").alias(value), F.col("_found.at").alias("known_at"))
