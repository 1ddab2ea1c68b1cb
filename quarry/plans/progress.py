"""Delay and restart reports over stored progress records (table ``progress_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import progress as ops
from quarry.session import read_table

PROGRESS = "progress_log"


def stream_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total and processing delay of each non-idle trigger, exact repeats once."""
    return ops.delay_report(read_table(spark, folder, PROGRESS))


def stream_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming query: batches, worst and mean delays, input rows."""
    return ops.delay_summary(read_table(spark, folder, PROGRESS))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming query: approximate median, 95th and 99th percentile of total delay."""
    return ops.delay_percentiles(read_table(spark, folder, PROGRESS))


def stream_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run of each streaming query: its span, batches and idle triggers."""
    return ops.run_history(read_table(spark, folder, PROGRESS))


def stream_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that ran in more than one run of a query, i.e. replays after restarts."""
    return ops.replayed_batches(read_table(spark, folder, PROGRESS))


def stream_delay_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of batches that took over 20 seconds."""
    return ops.delay_alarms(read_table(spark, folder, PROGRESS))


_BUSY = "WITH busy AS (SELECT * FROM (SELECT DISTINCT * FROM progress_log) WHERE duration_ms.add_batch IS NOT NULL)\n"

STREAM_DELAY_REPORT_SQL = _BUSY + r"""
SELECT query_id, run_id, batch_id, logged_at,
       duration_ms.trigger_execution AS total_ms, duration_ms.add_batch AS processing_ms
FROM busy
"""

STREAM_DELAY_SUMMARY_SQL = _BUSY + r"""
SELECT query_id, count(*) AS n_batches,
       max(duration_ms.trigger_execution) AS max_total_ms, avg(duration_ms.trigger_execution) AS mean_total_ms,
       max(duration_ms.add_batch) AS max_processing_ms, avg(duration_ms.add_batch) AS mean_processing_ms,
       CAST(sum(num_input_rows) AS BIGINT) AS n_input_rows
FROM busy GROUP BY query_id
"""

STREAM_RUN_HISTORY_SQL = r"""
SELECT query_id, run_id, max(query_name) AS query_name,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       min(batch_id) FILTER (WHERE duration_ms.add_batch IS NOT NULL) AS first_batch_id,
       max(batch_id) FILTER (WHERE duration_ms.add_batch IS NOT NULL) AS last_batch_id,
       count(*) FILTER (WHERE duration_ms.add_batch IS NOT NULL) AS n_batches,
       count(*) FILTER (WHERE duration_ms.add_batch IS NULL) AS n_idle
FROM (SELECT DISTINCT * FROM progress_log)
GROUP BY query_id, run_id
"""

STREAM_REPLAYED_BATCHES_SQL = _BUSY + r"""
SELECT query_id, batch_id, count(DISTINCT run_id) AS n_runs,
       first(num_input_rows ORDER BY logged_at, run_id, num_input_rows) AS rows_first,
       first(num_input_rows ORDER BY logged_at DESC, run_id DESC, num_input_rows DESC) AS rows_last
FROM busy GROUP BY query_id, batch_id
HAVING count(DISTINCT run_id) >= 2
"""
