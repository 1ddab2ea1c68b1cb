"""Batch analytics over consumed messages (table ``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import topic as ops
from quarry.session import read_table

MESSAGES = "topic_messages"


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, keys, null keys and the hottest key's rows per topic partition."""
    return ops.partition_load(read_table(spark, folder, MESSAGES))


def stream_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return ops.offset_gaps(read_table(spark, folder, MESSAGES))


def stream_event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, how late event times arrive relative to broker time."""
    return ops.event_lateness(read_table(spark, folder, MESSAGES, spread=True))


PARTITION_LOAD_SQL = r"""
WITH per_key AS (
  SELECT topic, partition, key, count(*) AS rows FROM topic_messages GROUP BY topic, partition, key
),
keys AS (
  SELECT topic, partition,
         CAST(sum(rows) AS BIGINT) AS n_rows,
         count(key) AS n_keys,
         CAST(coalesce(sum(rows) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS n_null_keys,
         CAST(coalesce(max(rows) FILTER (WHERE key IS NOT NULL), 0) AS BIGINT) AS top_key_rows
  FROM per_key GROUP BY topic, partition
),
offsets AS (
  SELECT topic, partition, count(DISTINCT "offset") AS n_messages FROM topic_messages GROUP BY topic, partition
)
SELECT k.topic, k.partition, k.n_rows, o.n_messages, k.n_keys, k.n_null_keys, k.top_key_rows
FROM keys k JOIN offsets o USING (topic, partition)
"""

STREAM_OFFSET_GAPS_SQL = r"""
SELECT topic, partition, "offset" + 1 AS gap_from, nxt AS gap_until
FROM (
  SELECT topic, partition, "offset", lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_messages)
)
WHERE nxt > "offset" + 1
"""
