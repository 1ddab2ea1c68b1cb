"""Heaviest keys of a stream, found with a summary of bounded size (Misra-Gries)."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry.streaming.common import with_trigger

SUMMARY = "item string, n bigint, total bigint"


def read_summary(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """``item, n, total`` as of the latest batch, or the last one before ``before``."""
    try:
        batches = spark.read.schema(f"{SUMMARY}, batch bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY)  # no batch has come yet
    if before is not None:
        batches = batches.where(F.col("batch") < before)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(last).cast("bigint")).drop("batch")


def add_to_summary(summary: DataFrame, items: DataFrame, error: float) -> DataFrame:
    """The summary after more ``items`` (one column, no nulls).

    It counts at most ``1 / error`` items. When more compete, each count falls
    by the greatest that finds no place, and items that reach 0 leave (but for
    one, which holds the ``total``). Every fall takes as much from all kept items and one more, so no count is short
    by more than ``error`` of the ``total``, however the stream was cut.
    """
    most = math.ceil(1 / error)
    counts = items.toDF("item").groupBy("item").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = (counts.agg(F.sum("n")).first()[0] or 0) + (summary.agg(F.max("total")).first()[0] or 0)
        merged = counts.union(summary.select("item", "n")).groupBy("item").agg(F.sum("n").alias("n"))
        top = merged.orderBy(F.desc("n"), "item").limit(most + 1).collect()
    finally:
        counts.unpersist()
    fall = top[most].n if len(top) > most else 0
    return items.sparkSession.createDataFrame([(row["item"], row.n - fall, total) for row in top if row.n > fall or row is top[0]], SUMMARY)


def start_heavy_items(items: DataFrame, path: str, checkpoint: str, error: float = 0.0005, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep a summary of the stream ``items`` (one column, no nulls) at ``path``, for ``read_heavy_items``.

    Each batch writes its own summary, made from the one before it, so a batch
    that runs again replaces what it wrote.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        summary = add_to_summary(read_summary(batch.sparkSession, path, batch_id), batch, error)
        summary.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return with_trigger(items.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def read_heavy_items(spark: SparkSession, path: str, share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """``item, n`` of every item with at least ``share`` of the stream, and of none with less than ``share - error``.

    ``error`` is the one the summary was kept with; ``n`` is short by at most that share of the stream.
    """
    return read_summary(spark, path).where(F.col("n") >= (share - error) * F.col("total")).select("item", "n")
