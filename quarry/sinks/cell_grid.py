"""Cells stored in a grid of writers and times, so that lookups by either read few files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cells import CELL_KEY

GRID_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint, writer string, at bigint"


def _writer_slice(writer: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(writer), F.lit(slices)).cast("int")


def write_cell_grid(cells: DataFrame, path: str, slices: int = 16) -> None:
    """Write ``cells`` (cell key, value, version, ``writer``, ``written_at``) in ``slices`` times ``slices`` folders.

    One side of the grid is a hash of the writer, the other a span of time.
    Spans hold about equally many cells, and their ends are stored beside the
    cells. A lookup by writer reads one row of the grid, one by time as many
    columns as its span meets; both skip the other folders unopened. A busy
    writer's cells are spread over all spans.
    """
    cells = cells.select(*CELL_KEY, "value", "version", "writer", F.unix_micros("written_at").alias("at"))
    shares = [k / slices for k in range(1, slices)]
    ends = cells.agg(F.percentile_approx("at", shares, 10_000).alias("ends")).first().ends or []
    cells.sparkSession.createDataFrame([(end,) for end in sorted(set(ends))], "until bigint").coalesce(1).write.parquet(f"{path}/spans")
    span = sum((F.when(F.col("at") > end, 1).otherwise(0) for end in sorted(set(ends))), F.lit(0))
    place = ["writer_slice", "time_slice"]
    (
        cells.withColumn("writer_slice", _writer_slice(F.col("writer"), slices)).withColumn("time_slice", span)
        .repartitionByRange(*place, "at").sortWithinPartitions(*place, "at").write.partitionBy(*place).parquet(f"{path}/cells")
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{GRID_SCHEMA}, writer_slice int, time_slice int").parquet(f"{path}/cells")


def cells_of_writer(spark: SparkSession, path: str, writer: str, slices: int = 16) -> DataFrame:
    """All stored cells of one writer. ``slices`` is that of the written grid."""
    found = _stored(spark, path).where(F.col("writer_slice") == spark.range(1).select(_writer_slice(F.lit(writer), slices)).first()[0])
    return found.where(F.col("writer") == writer).select(*CELL_KEY, "value", "version")


def cells_of_time(spark: SparkSession, path: str, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """All stored cells written from ``since`` to ``until``, both included."""
    low, high = spark.createDataFrame([(since, until)], "a timestamp, b timestamp").select(F.unix_micros("a"), F.unix_micros("b")).first()
    ends = [row.until for row in spark.read.schema("until bigint").parquet(f"{path}/spans").collect()]  # fewer than ``slices``
    first, last = (sum(at > end for end in ends) for at in (low, high))
    found = _stored(spark, path).where(F.col("time_slice").between(first, last))
    return found.where(F.col("at").between(low, high)).select(*CELL_KEY, "value", "version")
