"""Streaming jobs over the tables ``topic_messages`` and ``session_log``, read as streams.

The message table is the stream source (a file source over the table, be it
one file or a folder of part files), so the same jobs run on a live Kafka
topic by swapping in ``quarry.sources.messages.kafka_message_stream``. Each
query runs its stream
until it has caught up (``availableNow``), into a fresh folder with its own
checkpoint, and returns the landed table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.progress import delay_report, read_progress_json
from quarry.session import fresh_dir, table_path
from quarry.sources.messages import MESSAGE_SCHEMA, file_line_stream, file_message_stream
from quarry.streaming import AVAILABLE_NOW
from quarry.streaming import audit, carts, counts, heavy, history, ingest, payments
from quarry.streaming.common import finish, message_events
from quarry.streaming.progress import ProgressRecorder, save_progress

MESSAGES = "topic_messages"
LOG_LINES = "session_log"
APP_KEYS = ("shoply_ios", "shoply_android")
# Files per trigger when landing raw messages (the record cap of a file source).
MAX_FILES_PER_TRIGGER = 1


def _messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(folder, MESSAGES)
    return file_message_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records and offset range per micro-batch, topic and partition."""
    work = fresh_dir(spark, "stream_audit")
    finish(
        audit.start_stream_audit(
            _messages(spark, folder), f"{work}/ranges", f"{work}/counts", f"{work}/checkpoint", AVAILABLE_NOW
        )
    )
    return audit.read_offset_ranges(spark, f"{work}/ranges")


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records read by each non-idle micro-batch of the audit stream."""
    work = fresh_dir(spark, "stream_batch_counts")
    finish(
        audit.start_stream_audit(
            _messages(spark, folder), f"{work}/ranges", f"{work}/counts", f"{work}/checkpoint", AVAILABLE_NOW
        )
    )
    return audit.read_batch_counts(spark, f"{work}/counts")


def stream_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch and topic partition: records, keys and the hottest key's share."""
    work = fresh_dir(spark, "stream_key_skew")
    finish(audit.start_key_skew_audit(_messages(spark, folder), f"{work}/skew", f"{work}/checkpoint", AVAILABLE_NOW))
    return audit.read_key_skew(spark, f"{work}/skew")


def stream_land_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message landed unchanged in a restartable table."""
    work = fresh_dir(spark, "stream_land_messages")
    messages = _messages(spark, folder, MAX_FILES_PER_TRIGGER)
    finish(ingest.start_land_messages(messages, f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/table")


def stream_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each message landed once, replays dropped, however late a message first arrives."""
    work = fresh_dir(spark, "stream_dedup_ingest")
    messages = _messages(spark, folder)
    finish(ingest.start_dedup_ingest(messages, f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW, watermark_delay=None))
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/table")
    return landed.select("topic", "partition", "offset", "key", "value", "timestamp")


def stream_click_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded click events keyed by app version, landed partitioned by key.

    Rejects go to their own table and every trigger's progress record is kept
    next to them.
    """
    work = fresh_dir(spark, "stream_click_ingest")
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        query = finish(
            ingest.start_click_ingest(
                _messages(spark, folder), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint", AVAILABLE_NOW
            )
        )
    finally:
        spark.streams.removeListener(recorder)
    save_progress(spark, recorder.take(query), f"{work}/progress")
    return ingest.read_click_ingest(spark, f"{work}/events")


def stream_click_ingest_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Total and processing delay of each micro-batch of the click ingest, from its own progress log.

    Runs the ingest with a progress recorder, stores every trigger's progress
    record as JSON, and reports the delays of its non-idle triggers. Timings
    vary from run to run; the batches reported do not.
    """
    work = fresh_dir(spark, "stream_click_ingest_delays")
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        query = finish(
            ingest.start_click_ingest(
                _messages(spark, folder), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint", AVAILABLE_NOW
            )
        )
    finally:
        spark.streams.removeListener(recorder)
    save_progress(spark, recorder.take(query), f"{work}/progress")
    return delay_report(read_progress_json(spark, f"{work}/progress"))


def stream_click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the click ingest rejected: null values and values that are not an envelope."""
    work = fresh_dir(spark, "stream_click_rejects")
    finish(
        ingest.start_click_ingest(
            _messages(spark, folder), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint", AVAILABLE_NOW
        )
    )
    return ingest.read_click_rejects(spark, f"{work}/rejects")


def stream_counts_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of click events per app version, as of the end of the stream."""
    work = fresh_dir(spark, "stream_counts_by_version")
    finish(
        counts.start_counts_by_version(
            _messages(spark, folder), f"{work}/updates", f"{work}/checkpoint", AVAILABLE_NOW
        )
    )
    return counts.read_counts_by_version(spark, f"{work}/updates")


def stream_click_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of events of the two app keys and how many of them occur."""
    work = fresh_dir(spark, "stream_click_app_counts")
    finish(
        counts.start_click_app_counts(
            _messages(spark, folder), list(APP_KEYS), f"{work}/updates", f"{work}/checkpoint", AVAILABLE_NOW
        )
    )
    return counts.read_click_app_counts(spark, f"{work}/updates")


def stream_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming rejects table of events whose DATA is not an array."""
    work = fresh_dir(spark, "stream_bad_payloads")
    finish(ingest.start_bad_payloads(_messages(spark, folder), f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(ingest.BAD_PAYLOAD_SCHEMA).parquet(f"{work}/table")


def stream_revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per app key and hour of payment, each payment counted once."""
    work = fresh_dir(spark, "stream_revenue_by_hour")
    finish(payments.start_payments(_messages(spark, folder), f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW))
    return payments.revenue_by_hour(spark, f"{work}/table")


def stream_cart_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each cart addition with its first payment within an hour, null where the cart was left."""
    work = fresh_dir(spark, "stream_cart_payments")
    lines = file_line_stream(spark, table_path(folder, LOG_LINES))
    for query in carts.start_cart_payments(lines, f"{work}/table", f"{work}/checkpoint", trigger=AVAILABLE_NOW):
        finish(query)
    return carts.read_cart_payments(spark, f"{work}/table")


def stream_idle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each device, ended by 30 minutes without events."""
    work = fresh_dir(spark, "stream_idle_sessions")
    lines = file_line_stream(spark, table_path(folder, LOG_LINES))
    finish(history.start_idle_sessions(lines, f"{work}/table", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return history.read_idle_sessions(spark, f"{work}/table")


def stream_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each message key had each of its values."""
    work = fresh_dir(spark, "stream_key_history")
    finish(history.start_key_history(_messages(spark, folder), f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW))
    return history.read_key_history(spark, f"{work}/table")


def stream_heavy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Network addresses that send at least 0.5% of the click events, with their number of events."""
    work = fresh_dir(spark, "stream_heavy_addresses")
    addresses = message_events(_messages(spark, folder), ["ip"]).where("ip != ''").select("ip")
    finish(heavy.start_heavy_items(addresses, f"{work}/summary", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return heavy.read_heavy_items(spark, f"{work}/summary").toDF("ip", "n_events")


STREAM_LAND_MESSAGES_SQL = 'SELECT key, value, topic, partition, "offset", timestamp FROM topic_messages'

STREAM_DEDUP_INGEST_SQL = 'SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_messages'
