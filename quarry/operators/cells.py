"""Wide-column cells from put records: row keys, reshaping, last-write-wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.cells import row_key

CELL_KEY = ("row_key", "family", "qualifier")

# The cells each put record gives: (family, qualifier, source column).
PUT_CELLS = (("data", "info", "info"), ("base", "name", "name"), ("base", "address", "address"))


def with_row_key(puts: DataFrame, writer: str = "writer", written_at: str = "written_at") -> DataFrame:
    """Adds ``row_key`` = ``<writer>:<epoch millis>``."""
    return puts.withColumn("row_key", row_key(F.col(writer), F.col(written_at)))


def rows_to_cells(
    df: DataFrame,
    row_key_col: str = "row_key",
    version: str = "put_id",
    mapping: Sequence[tuple[str, str, str]] = PUT_CELLS,
) -> DataFrame:
    """One row per non-null cell: ``row_key, family, qualifier, value, version``.

    Each input row becomes up to ``len(mapping)`` cells in the same task (no
    shuffle); a null value gives no cell, an empty string is a cell.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(fam).alias("family"),
                F.lit(qual).alias("qualifier"),
                F.col(src).cast("string").alias("value"),
            )
            for fam, qual, src in mapping
        ]
    )
    return (
        df.select(F.col(row_key_col).alias("row_key"), F.col(version).cast("bigint").alias("version"), F.inline(cells))
        .where(F.col("value").isNotNull())
        .select(*CELL_KEY, "value", "version")
    )


def latest_cells(cells: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Last write wins: per cell, the value of its highest version.

    The cells are range-partitioned on the cell key first; the aggregate then
    needs no second shuffle, and the output is already split in key ranges,
    ready for a sorted bulk write.
    """
    cols = [F.col(c) for c in CELL_KEY]
    ranged = cells.repartitionByRange(num_partitions, *cols) if num_partitions else cells.repartitionByRange(*cols)
    return (
        ranged.groupBy(*CELL_KEY)
        .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
        .sortWithinPartitions(*CELL_KEY)
    )


def row_key_collisions(puts_with_key: DataFrame, version: str = "put_id") -> DataFrame:
    """Row keys shared by two or more puts, with their first and last version."""
    return (
        puts_with_key.groupBy("row_key")
        .agg(
            F.count(F.lit(1)).alias("n_puts"),
            F.min(version).alias("first_version"),
            F.max(version).alias("last_version"),
        )
        .where(F.col("n_puts") >= 2)
    )
