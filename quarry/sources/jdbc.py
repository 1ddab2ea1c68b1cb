"""Relational tables over JDBC: parallel range reads and database-side queries.

A range read splits ``[lower, upper)`` of a numeric column into equal strides,
one query per split. The bounds only set the stride: the first split also
takes everything below it and null keys, the last everything above, so no row
is filtered. Bounds far from the real key range put all rows in one split;
``split_balance`` shows how the rows of a table would fall.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stride_bounds(lower: int, upper: int, num_partitions: int) -> tuple[int, list[int]]:
    """Split count and the inner boundaries of a JDBC range read.

    The stride is ``upper // n - lower // n``; split ``i`` covers
    ``[lower + i*stride, lower + (i+1)*stride)``, open-ended at both ends.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if lower > upper:
        raise ValueError("lower bound must not exceed upper bound")
    n = num_partitions
    if upper - lower < n:
        n = max(1, upper - lower)
    stride = upper // n - lower // n
    return n, [lower + stride * i for i in range(1, n)]


def split_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """The WHERE clause of each split, as the partitioned read sends them."""
    n, edges = stride_bounds(lower, upper, num_partitions)
    if n == 1:
        return ["1=1"]
    preds = [f"{column} < {edges[0]} or {column} is null"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(edges, edges[1:])]
    preds.append(f"{column} >= {edges[-1]}")
    return preds


def split_of(key: Column, lower: int, upper: int, num_partitions: int) -> Column:
    """Index of the split that reads a row with this key (nulls go to split 0)."""
    n, edges = stride_bounds(lower, upper, num_partitions)
    out = F.lit(n - 1)
    for i in range(len(edges) - 1, -1, -1):
        out = F.when(key < F.lit(edges[i]), F.lit(i)).otherwise(out)
    return F.when(key.isNull(), F.lit(0)).otherwise(out).cast("int")


def split_balance(df: DataFrame, key: str, lower: int, upper: int, num_partitions: int) -> DataFrame:
    """``split, n_rows`` for every split of a range read, empty splits included."""
    n, _ = stride_bounds(lower, upper, num_partitions)
    counts = df.select(split_of(F.col(key), lower, upper, num_partitions).alias("split")).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    splits = df.sparkSession.range(n).select(F.col("id").cast("int").alias("split"))
    return splits.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def scan_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with one query per id range; ``table`` may be an aliased subquery."""
    return (
        spark.read.format("jdbc")
        .options(**dict(properties or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def scan_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """The result of a query the database runs (projection, filter, limit)."""
    return spark.read.format("jdbc").options(**dict(properties or {})).option("url", url).option("query", query).load()


def sink_jdbc_overwrite(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, truncate: bool = False
) -> None:
    """Replace ``table`` (drop and create, or truncate when asked); not atomic."""
    (
        df.write.format("jdbc")
        .options(**dict(properties or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true" if truncate else "false")
        .mode("overwrite")
        .save()
    )


def sink_jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    columns: list[str],
    batch_size: int = 1000,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert ``columns`` in batches of ``batch_size``; each write task commits once."""
    (
        df.select(*columns)
        .write.format("jdbc")
        .options(**dict(properties or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )


def jdbc_table_copy(
    spark: SparkSession,
    url: str,
    source: str,
    target: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    target_url: str | None = None,
) -> None:
    """Copy ``source`` to ``target`` through a range-split parallel read, replacing the target.

    Copying a table onto itself is refused: the overwrite would empty the
    source before the lazy read runs.
    """
    if (target_url or url) == url and source.strip().lower() == target.strip().lower():
        raise ValueError(f"refusing to copy table {source!r} onto itself")
    df = scan_jdbc_partitioned(spark, url, source, column, lower, upper, num_partitions, properties)
    sink_jdbc_overwrite(df, target_url or url, target, properties)
