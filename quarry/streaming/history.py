"""Tables kept up to date by a stream: each key's value over time, and each device's sessions.

Both accept events in any order and however late: a late event changes the
stored rows of its own key and no others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.events import click_events
from quarry.operators.ordered import HOUR_MS, with_latest_earlier
from quarry.operators.sessions import filled, timed
from quarry.streaming.merged_table import read_merged, start_merging

MESSAGE_HISTORY = "topic string, key string, at bigint, partition int, offset bigint, value string"
SESSIONS = "udid string, started_at bigint, ended_at bigint, n_events bigint"


def _last_at_each_time(messages: DataFrame) -> DataFrame:
    last = F.max(F.struct("partition", "offset", "value")).alias("last")
    return messages.groupBy("topic", "key", "at").agg(last).select("topic", "key", "at", "last.*")


def start_key_history(messages: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep the messages that decide each key's value at ``path``, for ``read_key_history``.

    Messages without a key are left out. Within a topic and key they are ordered
    by timestamp, partition and offset, and the last of each timestamp is kept,
    even if it repeats the value in force: an earlier message may still arrive
    in between.
    """
    prepare = lambda batch: _last_at_each_time(
        batch.where("key is not null").select("topic", "key", F.unix_micros("timestamp").alias("at"), "partition", "offset", "value")
    )
    return start_merging(messages, ["topic", "key"], prepare, _last_at_each_time, MESSAGE_HISTORY, path, checkpoint, trigger, buckets)


def read_key_history(spark: SparkSession, path: str) -> DataFrame:
    """``topic, key, valid_from, valid_to, value``: a row for each period in which a key had one value.

    ``valid_to`` is null for the value in force. A null message ends a period; a
    message that repeats the value changes nothing.
    """
    keys, cell = ["topic", "key"], HOUR_MS * 1000
    kept = read_merged(spark, path, MESSAGE_HISTORY).select(*keys, "at", "value")
    seen = with_latest_earlier(kept, keys, ["at"], F.struct("value"), "before", cell)
    changes = seen.where(~F.col("value").eqNullSafe(F.col("before.value"))).withColumn("back", -F.col("at")).drop("before")
    periods = with_latest_earlier(changes, keys, ["back"], F.col("at"), "until", cell)
    return periods.where("value is not null").select(
        *keys, F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"), "value"
    )


def start_idle_sessions(
    lines: DataFrame, path: str, checkpoint: str, gap_ms: int = HOUR_MS // 2, trigger: Mapping | None = None, buckets: int = 64
) -> StreamingQuery:
    """Keep the sessions of each device at ``path``: runs of events less than ``gap_ms`` apart.

    ``lines`` holds click events as JSON lines; events without a device or a time
    don't count. Events of one device within one stretch of ``gap_ms`` are in one
    session for sure, so they are combined before any are put in order, and a
    device with very many events needs no large task.
    """

    def prepare(batch: DataFrame) -> DataFrame:
        events = click_events(batch, keep=(), fields=("udid", "ts")).where(filled("udid") & timed())
        at = F.col("ts").cast("bigint")
        return events.groupBy("udid", F.floor(at / gap_ms)).agg(
            F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("n_events")
        ).select("udid", "started_at", "ended_at", "n_events")

    def merge(sessions: DataFrame) -> DataFrame:
        order = Window.partitionBy("udid").orderBy("started_at", "ended_at")
        last_end = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("started_at") - last_end >= gap_ms, F.lit(True)).cast("int")
        return (
            sessions.withColumn("begins", begins).withColumn("no", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("udid", "no").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events"))
            .drop("no")
        )

    return start_merging(lines, ["udid"], prepare, merge, SESSIONS, path, checkpoint, trigger, buckets)


def read_idle_sessions(spark: SparkSession, path: str) -> DataFrame:
    """``udid, started_at, ended_at, n_events`` of every session so far."""
    return read_merged(spark, path, SESSIONS).select(
        "udid", F.timestamp_millis("started_at").alias("started_at"), F.timestamp_millis("ended_at").alias("ended_at"), "n_events"
    )
