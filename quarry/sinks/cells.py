"""Bulk export of wide-column cells as a key-ordered table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.cells import CELL_KEY

CELL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*CELL_KEY, "value")] + [T.StructField("version", T.LongType())]
)


def sink_cells(
    cells: DataFrame,
    path: str,
    mode: str = "errorifexists",
    presorted: bool = False,
    num_partitions: int | None = None,
) -> None:
    """Write cells range-split and sorted by (row_key, family, qualifier).

    Part files follow key order, each file holding one contiguous key range,
    which is the layout a bulk load into a sorted store expects. Cells that
    are already range-partitioned and sorted on the cell key (as
    ``latest_cells`` returns them) are written as they are; others are
    range-partitioned and sorted first.
    """
    out = cells
    if not presorted:
        keys = [F.col(c) for c in CELL_KEY]
        out = cells.repartitionByRange(num_partitions, *keys) if num_partitions else cells.repartitionByRange(*keys)
        out = out.sortWithinPartitions(*keys)
    out.select(*CELL_KEY, "value", "version").write.mode(mode).parquet(path)
