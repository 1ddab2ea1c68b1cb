"""Restartable audit of a message stream: records and offset ranges per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.topic import key_load
from quarry.streaming.common import with_trigger

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
COUNT_SCHEMA = T.StructType([T.StructField("n_records", T.LongType()), T.StructField("batch_id", T.LongType())])


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Per topic partition of one batch: records read and the offsets they span.

    ``until_offset`` is exclusive. Ranges come from the rows seen, so a
    compacted topic can give narrower ranges than the source asked for.
    """
    return batch.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def start_stream_audit(
    messages: DataFrame,
    ranges_path: str,
    counts_path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Write offset ranges per batch and partition, and records per batch.

    Each batch writes ``<path>/batch_id=<n>`` in overwrite mode, so a batch
    re-run after a restart replaces its own rows. The per-batch count is
    summed from the ranges just written, not from a second pass over the batch.
    Idle batches and partitions give no row.
    """

    def audit_batch(batch: DataFrame, batch_id: int) -> None:
        ranges_out = f"{ranges_path}/batch_id={batch_id}"
        offset_ranges(batch).write.mode("overwrite").parquet(ranges_out)
        written = batch.sparkSession.read.schema(T.StructType(RANGE_SCHEMA.fields[:5])).parquet(ranges_out)
        total = written.agg(F.sum("n_records").cast("bigint").alias("n_records"))
        counts_out = f"{counts_path}/batch_id={batch_id}"
        total.where(F.col("n_records").isNotNull()).write.mode("overwrite").parquet(counts_out)

    writer = messages.writeStream.foreachBatch(audit_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_offset_ranges(spark: SparkSession, ranges_path: str) -> DataFrame:
    """``batch_id, topic, partition, n_records, from_offset, until_offset`` of all batches."""
    return spark.read.schema(RANGE_SCHEMA).parquet(ranges_path).select(
        "batch_id", "topic", "partition", "n_records", "from_offset", "until_offset"
    )


def read_batch_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``batch_id, n_records`` of all non-idle batches."""
    return spark.read.schema(COUNT_SCHEMA).parquet(counts_path).select("batch_id", "n_records")


SKEW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_keys", T.LongType()),
        T.StructField("n_null_keys", T.LongType()),
        T.StructField("top_key_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_key_skew_audit(
    messages: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Per micro-batch and topic partition: records, distinct keys, null keys and the hottest key's rows.

    Shows how skew from a hot message key develops over time. Each batch
    overwrites its own ``batch_id=<n>`` folder, so a replayed batch replaces
    its rows.
    """

    def skew_batch(batch: DataFrame, batch_id: int) -> None:
        key_load(batch).withColumnRenamed("n_rows", "n_records").write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    writer = messages.writeStream.foreachBatch(skew_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_key_skew(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, topic, partition, n_records, n_keys, n_null_keys, top_key_rows, top_key_share``."""
    skew = spark.read.schema(SKEW_SCHEMA).parquet(path)
    return skew.select(
        "batch_id",
        "topic",
        "partition",
        "n_records",
        "n_keys",
        "n_null_keys",
        "top_key_rows",
        (F.col("top_key_rows") / F.col("n_records")).alias("top_key_share"),
    )
