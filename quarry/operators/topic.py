"""Batch analytics over consumed messages: partition load and offset gaps.

A message is identified by (topic, partition, offset); rows sharing it are
replays of the same message. One hot key can make one partition far larger
than the rest, so nothing here gathers a whole partition into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.events import click_events

MESSAGE_ID = ("topic", "partition", "offset")

# Offsets are examined in buckets of this many consecutive offsets, so that
# the sort that finds neighbours is bounded per task however large a
# partition grows.
GAP_BUCKET = 1 << 20


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, keys, null-key rows, top key rows.

    Key counts are pre-aggregated per (partition, key) before summarising, and
    distinct offsets are counted by a separate (partition, offset) aggregate, so
    a hot key or a hot partition is spread over many tasks.
    """
    tp = ["topic", "partition"]
    keys = key_load(messages)
    offsets = messages.select(*MESSAGE_ID).distinct().groupBy(*tp).agg(F.count(F.lit(1)).alias("n_messages"))
    return keys.join(offsets, tp).select(*tp, "n_rows", "n_messages", "n_keys", "n_null_keys", "top_key_rows")


def key_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: ``n_rows``, ``n_keys`` (distinct non-null), ``n_null_keys``, ``top_key_rows``.

    Rows are counted per (partition, key) first, with partial counts per task,
    so a hot key reaches the final step as a handful of numbers.
    """
    tp = ["topic", "partition"]
    per_key = messages.groupBy(*tp, "key").agg(F.count(F.lit(1)).alias("rows"))
    null_key = F.col("key").isNull()
    return per_key.groupBy(*tp).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count("key").alias("n_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("rows"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.coalesce(F.max(F.when(~null_key, F.col("rows"))), F.lit(0)).cast("bigint").alias("top_key_rows"),
    )


def offset_gaps(messages: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each topic partition.

    ``gap_from`` is the first absent offset, ``gap_until`` the next present one.
    Neighbours are found inside fixed offset buckets (bounded sorts), and
    gaps across bucket edges from one summary row per non-empty bucket.
    """
    tp = ["topic", "partition"]
    present = (
        messages.select(*MESSAGE_ID)
        .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket)).cast("bigint"))
        .repartition(*tp, "bucket")
        .distinct()
    )
    within = Window.partitionBy(*tp, "bucket").orderBy("offset")
    inner = (
        present.withColumn("next", F.lead("offset").over(within))
        .where(F.col("next") > F.col("offset") + 1)
        .select(*tp, (F.col("offset") + 1).alias("gap_from"), F.col("next").alias("gap_until"))
    )
    edges = present.groupBy(*tp, "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy(*tp).orderBy("bucket")
    outer = (
        edges.withColumn("next_lo", F.lead("lo").over(across))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*tp, (F.col("hi") + 1).alias("gap_from"), F.col("next_lo").alias("gap_until"))
    )
    return inner.unionByName(outer)


# Lateness thresholds of the report, in milliseconds: a minute, an hour, a day.
MINUTE_MS, HOUR_MS, DAY_MS = 60_000, 3_600_000, 86_400_000


def event_lateness(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How far event time trails broker time, per topic partition.

    Event time is the envelope's ``ts`` (epoch milliseconds, as text); broker
    time is the message ``timestamp``. Null and malformed values are not
    events. Per topic partition: ``n_events``, ``n_timed`` (events whose ts is
    an integer and yields a lateness without overflow), events later than a
    minute, an hour and a day, the greatest
    lateness and an approximate 99th percentile. This is what a stream's
    watermark delay has to cover.
    """
    events = click_events(messages, keep=("topic", "partition", "timestamp"), fields=["ts"])
    # An absurd event time must not overflow the subtraction and fail the job.
    late = F.try_subtract(F.unix_millis("timestamp"), F.col("ts").try_cast("bigint"))
    return events.withColumn("_late", late).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("_late").alias("n_timed"),
        F.count(F.when(F.col("_late") > MINUTE_MS, F.lit(1))).alias("n_late_minute"),
        F.count(F.when(F.col("_late") > HOUR_MS, F.lit(1))).alias("n_late_hour"),
        F.count(F.when(F.col("_late") > DAY_MS, F.lit(1))).alias("n_late_day"),
        F.max("_late").alias("max_late_ms"),
        F.percentile_approx("_late", 0.99, accuracy).cast("bigint").alias("p99_late_ms"),
    )
