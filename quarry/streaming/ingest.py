"""Landing message streams in tables: raw, de-duplicated, decoded, rejects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import events as ev
from quarry.operators.events import key_by
from quarry.sources.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from quarry.streaming.common import decode_messages, message_events, with_trigger

MESSAGE_ID = ["topic", "partition", "offset"]


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger, query_name, partition_by=()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start(path)


def start_land_messages(
    messages: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Land every message row unchanged (repeats included) in a Parquet table.

    The file sink records each committed batch in the table's metadata log and
    the source offsets in the checkpoint, so a restart neither loses nor
    repeats rows. Cap records per trigger on the source.
    """
    return _file_sink(messages.select(*MESSAGE_COLUMNS), path, checkpoint, trigger, query_name)


def start_dedup_ingest(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    watermark_delay: str | None = "1 day",
    query_name: str | None = None,
) -> StreamingQuery:
    """Land each (topic, partition, offset) once, dropping replays of it.

    Replays repeat the whole row, broker timestamp included, so the state of
    seen message ids is kept for ``watermark_delay`` of broker time and then
    evicted: state stays bounded however long the stream runs. A replay older
    than the watermark is dropped as late, which is also right for a replay.
    A message first seen that far behind the newest broker time would be
    dropped too; choose a delay longer than any consumer lag. With
    ``watermark_delay=None`` every message id is kept in state forever: exact
    for any lag, at the price of state that grows with the stream (use the
    RocksDB state store). Producer retries (same key and value at a new
    offset) are distinct messages and stay.
    """
    rows = messages.select(*MESSAGE_COLUMNS)
    if watermark_delay is None:
        deduped = rows.dropDuplicates(MESSAGE_ID)
    else:
        deduped = rows.withWatermark("timestamp", watermark_delay).dropDuplicatesWithinWatermark(MESSAGE_ID)
    return _file_sink(deduped, path, checkpoint, trigger, query_name)


INGEST_COLUMNS = ["key", *ev.ENVELOPE_FIELDS, "topic", "partition", "offset"]


def events_by_version(messages: DataFrame) -> DataFrame:
    """``key, event``: each decoded click event keyed by its app version (stateless).

    Works on a streaming or a static DataFrame of messages; null and malformed
    values are left out, events without a version get a null key.
    """
    return key_by(message_events(messages).drop("key"), "av")
REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def start_click_ingest(
    messages: DataFrame,
    path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Decode click messages, key each event by app version, land it partitioned by key.

    Null and malformed values go to the rejects table. Each batch is decoded
    once, kept while both tables are written, and written with dynamic
    partition overwrite under a ``batch_id`` partition, so a replayed batch
    replaces exactly its own files. The folders are named by a copy of the
    key (``key_partition``) while the key itself is stored in the rows:
    folder names cannot tell an empty key from a null one, the rows can.
    Null keys land in their own partition.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = decoded.where(~F.col("malformed")).withColumn("key", F.col("av"))
            (
                events.select(*INGEST_COLUMNS, F.col("key").alias("key_partition"), "batch_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("key_partition", "batch_id")
                .parquet(path)
            )
            (
                decoded.where(F.col("malformed"))
                .select(*REJECT_COLUMNS, "batch_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(rejects_path)
            )
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


_EVENT_FIELDS = [T.StructField(n, ev.PARAM_TYPE if n == "param" else T.StringType()) for n in ev.ENVELOPE_FIELDS]
INGEST_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType())]
    + [f for f in _EVENT_FIELDS]
    + [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key_partition", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields] + [T.StructField("batch_id", T.LongType())])


def read_click_ingest(spark: SparkSession, path: str) -> DataFrame:
    """The landed events; ``key`` reads back as text (``1.0`` stays ``1.0``, ``""`` stays ``""``)."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).select(*INGEST_COLUMNS)


def read_click_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected messages of the click ingest with their position."""
    return spark.read.schema(REJECT_SCHEMA).parquet(path).select(*REJECT_COLUMNS)


BAD_PAYLOAD_COLUMNS = ["topic", "partition", "offset", "ak", "udid", "op", "ts", "param"]
BAD_PAYLOAD_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA[c] for c in ("topic", "partition", "offset")]
    + [T.StructField(c, ev.PARAM_TYPE if c == "param" else T.StringType()) for c in ("ak", "udid", "op", "ts", "param")]
)


def start_bad_payloads(
    messages: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Rejects table of events whose DATA payload is present but not an array (stateless)."""
    events = message_events(messages, ["ak", "udid", "op", "ts", "param"])
    bad = events.where(ev.is_bad_payload(F.col("param"))).select(*BAD_PAYLOAD_COLUMNS)
    return _file_sink(bad, path, checkpoint, trigger, query_name)
