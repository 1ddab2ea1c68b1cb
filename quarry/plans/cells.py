"""Wide-column cell jobs over put records (table ``put_log``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as ops
from quarry.session import fresh_dir, read_table, store
from quarry.sinks.cell_grid import cells_of_time, cells_of_writer, write_cell_grid
from quarry.sinks.cells import CELL_SCHEMA, sink_cells

PUTS = "put_log"


def cell_bulk_load_job(puts: DataFrame, output: str, num_partitions: int | None = None) -> None:
    """Latest version of every cell, written range-split and sorted by cell key."""
    cells = ops.rows_to_cells(ops.with_row_key(puts))
    sink_cells(ops.latest_cells(cells, num_partitions), output, presorted=True)


def cell_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cells keyed by writer and millisecond, last write wins, as written and read back."""
    out = fresh_dir(spark, "cell_bulk_load")
    cell_bulk_load_job(read_table(spark, folder, PUTS), out)
    return spark.read.schema(CELL_SCHEMA).parquet(out)


def cells_by_writer_or_time(spark: SparkSession, folder: str, writer: str = "pool-1-thread-3", minutes: int = 60) -> DataFrame:
    """The latest cells of one writer, and those of the last ``minutes``, both looked up in one stored table."""
    grid = fresh_dir(spark, "cell_grid")
    puts = read_table(spark, folder, PUTS)
    cells = store(ops.latest_cells(ops.rows_to_cells(ops.with_row_key(puts))), "latest_cells")
    write_cell_grid(cells.withColumns({
        "writer": F.regexp_extract("row_key", "(?s)^(.*):", 1),
        "written_at": F.timestamp_millis(F.substring_index("row_key", ":", -1).cast("bigint")),
    }), grid)
    last = puts.agg(F.max("written_at")).first()[0]
    found = cells_of_writer(spark, grid, writer).withColumn("lookup", F.lit("writer"))
    if last:
        found = found.union(cells_of_time(spark, grid, last - dt.timedelta(minutes=minutes), last).withColumn("lookup", F.lit("time")))
    return found.select("lookup", *ops.CELL_KEY, "value", "version")


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null cell of every put, versions not yet resolved."""
    return ops.rows_to_cells(ops.with_row_key(read_table(spark, folder, PUTS)))


def with_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each put's row key: writer and write time in epoch milliseconds."""
    return ops.with_row_key(read_table(spark, folder, PUTS)).select("put_id", "row_key")


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys written by two or more puts, where later writes hide earlier ones."""
    return ops.row_key_collisions(ops.with_row_key(read_table(spark, folder, PUTS)))


_KEYED = r"""
WITH keyed AS (
  SELECT put_id, writer || ':' || CAST(epoch_ms(written_at) AS VARCHAR) AS row_key, info, name, address
  FROM put_log
),
cells AS (
  SELECT row_key, 'data' AS family, 'info' AS qualifier, info AS value, put_id AS version
  FROM keyed WHERE info IS NOT NULL
  UNION ALL
  SELECT row_key, 'base', 'name', name, put_id FROM keyed WHERE name IS NOT NULL
  UNION ALL
  SELECT row_key, 'base', 'address', address, put_id FROM keyed WHERE address IS NOT NULL
)
"""

WITH_ROW_KEY_SQL = _KEYED + "SELECT put_id, row_key FROM keyed"

ROWS_TO_CELLS_SQL = _KEYED + "SELECT row_key, family, qualifier, value, version FROM cells"

CELL_BULK_LOAD_SQL = _KEYED + r"""
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cells GROUP BY row_key, family, qualifier
"""

ROW_KEY_COLLISIONS_SQL = _KEYED + r"""
SELECT row_key, count(*) AS n_puts, min(put_id) AS first_version, max(put_id) AS last_version
FROM keyed GROUP BY row_key HAVING count(*) >= 2
"""
