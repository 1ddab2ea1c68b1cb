"""A stored table that micro-batches are merged into, rewriting only what they touch.

Rows lie in buckets by a hash of their key. A batch reads the buckets of its own
keys, merges its rows with theirs and writes these buckets anew in the batch's
folder; other buckets stay where earlier batches wrote them. A small record of
the buckets written comes last and makes the batch count. A batch that runs
again starts from what earlier batches left, so it changes nothing.

Replaced bucket files are kept. Folders of old batches that no bucket is read
from any more can be removed while no stream runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry.streaming.common import with_trigger

Merge = Callable[[DataFrame], DataFrame]


def read_merged(spark: SparkSession, path: str, schema: str, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
    """The table as of the latest batch, or as of the last one before ``before``; of all or some buckets.

    Reads one version of each bucket. ``schema`` is that of the merged rows.
    """
    none = spark.createDataFrame([], schema)
    try:
        versions = spark.read.schema("bucket int, batch bigint").parquet(f"{path}/versions")
    except AnalysisException:
        return none  # no batch has come yet
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    if buckets is not None:
        versions = versions.where(F.col("bucket").isin(list(buckets)))
    latest = defaultdict(list)
    for row in versions.groupBy("bucket").agg(F.max("batch").alias("batch")).collect():  # a row for each bucket
        latest[row.batch].append(row.bucket)
    if not latest:
        return none
    stored = (
        spark.read.schema(f"{schema}, batch bigint, bucket int").option("basePath", f"{path}/rows")
        .parquet(*[f"{path}/rows/batch={batch}" for batch in sorted(latest)])
    )
    wanted = reduce(or_, ((F.col("batch") == batch) & F.col("bucket").isin(own) for batch, own in latest.items()))
    return stored.where(wanted).drop("batch", "bucket")


def start_merging(
    rows: DataFrame, key: Sequence[str], prepare: Merge, merge: Merge, schema: str, path: str, checkpoint: str,
    trigger: Mapping | None = None, buckets: int = 64,
) -> StreamingQuery:
    """Merge a stream of ``rows`` into the table at ``path``.

    ``prepare`` turns a batch into rows of ``schema``; ``merge`` takes old and
    new rows together and returns what the table holds of them, at least one row
    for each ``key``. How a key's rows were dealt to batches must not matter to
    the result.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r[0] for r in new.select(bucket).distinct().collect())  # at most ``buckets``
            if touched:
                merged = merge(read_merged(spark, path, schema, batch_id, touched).unionByName(new))
                (
                    merged.withColumn("bucket", bucket).repartition("bucket", F.pmod(F.xxhash64(*merged.columns), F.lit(8)))
                    .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows/batch={batch_id}")
                )
                versions = spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1)
                versions.write.mode("overwrite").parquet(f"{path}/versions/batch={batch_id}")
        finally:
            new.unpersist()

    writer = rows.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
