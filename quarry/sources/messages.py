"""Message streams: a Kafka topic, or a folder of message files with the same columns.

Both give ``key, value, topic, partition, offset, timestamp`` with key and
value as text, so every streaming job runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to comma-separated ``topics``; key and value decoded as UTF-8 text.

    Without a checkpoint the stream starts at ``starting_offsets``; with one it
    resumes where the checkpoint ends, so no offsets are committed to Kafka.
    ``max_offsets_per_trigger`` caps the records of one micro-batch over all
    partitions (a per-second, per-partition rate times batch seconds times
    partitions). ``min_partitions`` splits large topic partitions into more
    Spark tasks, so a hot partition does not leave one task doing a batch
    alone. Needs the Kafka connector package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``.

    The file stream source accepts only folders and globs. Bracketing the last
    character (``x.parquet`` becomes ``x.parque[t]``) keeps the match to that
    one name, so a table reads the same whether it is a single file or a
    folder of part files. Paths that already hold glob characters are kept.
    """
    trimmed = path.rstrip("/")
    if any(c in trimmed for c in "*?[]{}") or not trimmed:
        return path
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def file_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines (``line_id, file_name, value``) from Parquet files arriving at ``path``, oldest first."""
    reader = spark.readStream.schema("line_id bigint, file_name string, value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def file_message_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Messages from files arriving under ``path`` (oldest first).

    ``path`` is a folder of message files or one message table (a file or a
    folder of part files). ``glob`` filters file names. ``max_files_per_trigger``
    caps each micro-batch; staging files of a fixed number of records makes it
    a record cap.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(file_format).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(exact_glob(path)).select(*MESSAGE_COLUMNS)
