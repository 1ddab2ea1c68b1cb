"""Relational-table jobs over ``source_rows``.

The JDBC reader and writers live in ``quarry.sources.jdbc``. The queries here
run the same steps on the table as stored in the folder: how a range-split
read would divide it, an equality filter pushed into the scan, and a row
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.relational import filter_column_equals, limit_rows as limit_op
from quarry.session import read_table
from quarry.sources.jdbc import split_balance

SOURCE = "source_rows"

# Range-split read used by the table copy: key column, bounds and split count.
SPLIT_COLUMN = "id"
LOWER_BOUND = 1
UPPER_BOUND = 5_000_000
NUM_SPLITS = 4

FILTER_COLUMN = "test2"
FILTER_VALUE = "Bob"
LIMIT_COLUMNS = ["test1", "test2", "test3"]
LIMIT_N = 10_000


def jdbc_partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each of the four id-range read splits would receive."""
    return split_balance(read_table(spark, folder, SOURCE), SPLIT_COLUMN, LOWER_BOUND, UPPER_BOUND, NUM_SPLITS)


def jdbc_filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose ``test2`` is exactly 'Bob'; the comparison is pushed into the scan."""
    return filter_column_equals(read_table(spark, folder, SOURCE), FILTER_COLUMN, FILTER_VALUE).select(
        "id", "test1", "test2", "test3"
    )


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any 10,000 rows of three columns."""
    return limit_op(read_table(spark, folder, SOURCE), LIMIT_COLUMNS, LIMIT_N)


JDBC_PARTITION_BALANCE_SQL = r"""
WITH s AS (
  SELECT CASE WHEN id IS NULL OR id < 1250001 THEN 0
              WHEN id < 2500001 THEN 1
              WHEN id < 3750001 THEN 2
              ELSE 3 END AS split
  FROM source_rows
)
SELECT CAST(r.split AS INTEGER) AS split, count(s.split) AS n_rows
FROM range(4) AS r(split) LEFT JOIN s ON s.split = r.split
GROUP BY r.split
"""

JDBC_FILTER_EQUALS_SQL = "SELECT id, test1, test2, test3 FROM source_rows WHERE test2 = 'Bob'"
