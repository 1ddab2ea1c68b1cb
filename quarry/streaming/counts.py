"""Running counts over a stream of click messages.

Counts are kept in the streaming state store (checkpointed) and emitted in
update mode: each micro-batch writes only the keys it changed, under its own
``batch_id`` folder. The current count of a key is the one from its latest
batch. Key sets here are small and bounded (app versions, app keys), so the
state needs no watermark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.common import message_events, with_trigger


def _start_updates(counts: DataFrame, path: str, checkpoint: str, trigger, query_name) -> StreamingQuery:
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def _latest(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame:
    updates = spark.read.schema(schema).parquet(path)
    return updates.groupBy(key).agg(F.max_by("n_events", "batch_id").alias("n_events"))


def count_schema(key: str) -> T.StructType:
    """Schema of the per-batch count updates keyed by ``key``."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("n_events", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def start_counts_by_version(
    messages: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Running count of events per app version (null version is one key)."""
    counts = message_events(messages, ["av"]).groupBy("av").agg(F.count(F.lit(1)).alias("n_events"))
    return _start_updates(counts, path, checkpoint, trigger, query_name)


def read_counts_by_version(spark: SparkSession, path: str) -> DataFrame:
    """Current running count per app version: each version's count from its latest batch."""
    return _latest(spark, path, "av", count_schema("av"))


def start_click_app_counts(
    messages: DataFrame,
    app_keys: Sequence[str],
    path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Running count of events per chosen app key."""
    counts = (
        message_events(messages, ["ak"])
        .where(F.col("ak").isin(*app_keys))
        .groupBy("ak")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    return _start_updates(counts, path, checkpoint, trigger, query_name)


def read_click_app_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row: qualifying events and how many of the app keys occur."""
    per_key = _latest(spark, path, "ak", count_schema("ak"))
    return per_key.agg(
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("n_events") > 0, F.lit(1))).alias("n_groups"),
    )
