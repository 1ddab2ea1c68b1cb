"""Reports over stored progress records of streaming queries.

The records have one row per trigger: ``query_id, run_id, query_name,
batch_id, logged_at, num_input_rows, input_rows_per_second,
processed_rows_per_second, duration_ms (add_batch, get_batch, latest_offset,
query_planning, trigger_execution, wal_commit, commit_offsets),
start_offset, end_offset``. Idle triggers read nothing and have a null
``duration_ms.add_batch``. ``progress_records`` turns the JSON that Spark
emits for each trigger into this shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Phase durations of a trigger, as stored and as Spark names them in progress JSON.
_DURATIONS = (
    "add_batch", "get_batch", "latest_offset", "query_planning", "trigger_execution", "wal_commit", "commit_offsets",
)
_SPARK_DURATIONS = (
    "addBatch", "getBatch", "latestOffset", "queryPlanning", "triggerExecution", "walCommit", "commitOffsets",
)

# Schema of StreamingQueryProgress JSON, limited to the fields the reports use.
# Offsets are kept as raw JSON text.
SPARK_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.StructType([T.StructField(n, T.LongType()) for n in _SPARK_DURATIONS])),
        T.StructField(
            "sources",
            T.ArrayType(
                T.StructType(
                    [T.StructField("startOffset", T.StringType()), T.StructField("endOffset", T.StringType())]
                )
            ),
        ),
    ]
)


def progress_records(raw: DataFrame) -> DataFrame:
    """Spark progress JSON (read with ``SPARK_PROGRESS_SCHEMA``) in the report shape."""
    d = F.col("durationMs")

    def offsets(field: str):
        items = F.transform(F.col("sources"), lambda s: s[field])
        return F.when(F.size(F.col("sources")) == 1, items[0]).otherwise(F.to_json(items))

    return raw.select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("name").alias("query_name"),
        F.col("batchId").alias("batch_id"),
        F.to_timestamp("timestamp").alias("logged_at"),
        F.col("numInputRows").alias("num_input_rows"),
        F.col("inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
        F.struct(*[d[s].alias(n) for s, n in zip(_SPARK_DURATIONS, _DURATIONS)]).alias("duration_ms"),
        offsets("startOffset").alias("start_offset"),
        offsets("endOffset").alias("end_offset"),
    )


def read_progress_json(spark: SparkSession, path: str) -> DataFrame:
    """Stored progress JSON lines under ``path``, in the report shape."""
    return progress_records(spark.read.schema(SPARK_PROGRESS_SCHEMA).json(path))


def distinct_records(progress: DataFrame) -> DataFrame:
    """Exactly repeated records count once."""
    return progress.dropDuplicates()


def _is_idle():
    return F.col("duration_ms.add_batch").isNull()


def delay_report(progress: DataFrame) -> DataFrame:
    """Per non-idle trigger: total delay (the whole trigger) and processing delay."""
    return (
        distinct_records(progress)
        .where(~_is_idle())
        .select(
            "query_id",
            "run_id",
            "batch_id",
            "logged_at",
            F.col("duration_ms.trigger_execution").alias("total_ms"),
            F.col("duration_ms.add_batch").alias("processing_ms"),
        )
    )


def delay_summary(progress: DataFrame) -> DataFrame:
    """Per query: batches, worst and mean total and processing delay, input rows."""
    busy = distinct_records(progress).where(~_is_idle())
    total, proc = F.col("duration_ms.trigger_execution"), F.col("duration_ms.add_batch")
    return busy.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.max(total).alias("max_total_ms"),
        F.avg(total).alias("mean_total_ms"),
        F.max(proc).alias("max_processing_ms"),
        F.avg(proc).alias("mean_processing_ms"),
        F.sum("num_input_rows").cast("bigint").alias("n_input_rows"),
    )


def delay_percentiles(progress: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per query: batch count and approximate 50th, 95th and 99th percentile of total delay.

    Each percentile is a stored value whose rank is within ``n / accuracy`` of
    the exact one; the sketch is merged across tasks, never sorted in one.
    """
    busy = distinct_records(progress).where(~_is_idle())
    q = F.percentile_approx(F.col("duration_ms.trigger_execution"), [0.5, 0.95, 0.99], accuracy)
    return busy.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_batches"), q.alias("_q")).select(
        "query_id",
        "n_batches",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def run_history(progress: DataFrame) -> DataFrame:
    """One row per run of a query: its span, batches and idle triggers."""
    busy = ~_is_idle()
    return (
        distinct_records(progress)
        .groupBy("query_id", "run_id")
        .agg(
            F.max("query_name").alias("query_name"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.min(F.when(busy, F.col("batch_id"))).alias("first_batch_id"),
            F.max(F.when(busy, F.col("batch_id"))).alias("last_batch_id"),
            F.count(F.when(busy, F.lit(1))).alias("n_batches"),
            F.count(F.when(~busy, F.lit(1))).alias("n_idle"),
        )
    )


def replayed_batches(progress: DataFrame) -> DataFrame:
    """Batches that ran under two or more run ids, i.e. were replayed after a restart."""
    busy = distinct_records(progress).where(~_is_idle())
    order = F.struct("logged_at", "run_id", "num_input_rows")
    return (
        busy.groupBy("query_id", "batch_id")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.min_by("num_input_rows", order).alias("rows_first"),
            F.max_by("num_input_rows", order).alias("rows_last"),
        )
        .where(F.col("n_runs") >= 2)
    )


def delay_alarms(progress: DataFrame, threshold_ms: int = 20_000) -> DataFrame:
    """One row per unbroken run of batches whose total delay exceeds ``threshold_ms``.

    Records of one batch count once, with their greatest delay. Idle triggers
    and missing batch numbers do not end a run; a restart does.
    """
    total = F.col("duration_ms.trigger_execution")
    batches = progress.where(~_is_idle()).groupBy("query_id", "run_id", "batch_id").agg(
        F.max(total).alias("total_ms"), F.max("logged_at").alias("logged_at")
    )
    slow = F.coalesce(F.col("total_ms") > threshold_ms, F.lit(False))
    in_order = Window.partitionBy("query_id", "run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        batches.withColumn("slow", slow).withColumn("on_time_before", F.count_if(~F.col("slow")).over(in_order))
        .where("slow").groupBy("query_id", "run_id", "on_time_before")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count(F.lit(1)).alias("n_batches"),
            F.max("total_ms").alias("max_total_ms"),
            F.min_by("logged_at", "batch_id").alias("first_logged_at"),
            F.max_by("logged_at", "batch_id").alias("last_logged_at"),
        )
        .drop("on_time_before")
    )
