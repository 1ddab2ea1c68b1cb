"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text: the SHA-256 digest of the
text with white space normalised, and the document that stands for it. It is
bucketed and sorted by digest, so a new batch is compared with it by a
sort-merge join that shuffles only the batch's distinct digests, never the
index. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import store

#: White space runs other than a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each white space run counts as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " "), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 200) -> None:
    """Make the digest index stored at ``path`` available as ``table``, creating it when new.

    ``buckets`` must stay the same for the life of an index; choose it so that
    a bucket of the full index (40 bytes a text) suits one task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


def deduplicate(docs: DataFrame, index: str, buckets: int = 200) -> DataFrame:
    """Find documents whose text is in the index or earlier in the batch, and add the new texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal
    new texts the smallest ``doc_id`` stays; a text that the index already had
    keeps the document it was indexed with. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with the text),
    ``kept`` and ``digest``. Repeated rows stay repeated. A null ``doc_id``
    never stands for a text that a numbered document has.

    Copies are combined before the shuffle by digest. The last join, of rows
    with groups, has one group row per digest, so a text that a third of all
    rows share is split over tasks by adaptive execution.
    """
    spark = docs.sparkSession
    rows = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("digest")), "digests")
    groups = store(
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")),
        "digest_groups",
    )
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (
        fresh.select("digest", F.col("first_id").alias("keep_id"))
        .repartition(buckets, "digest").sortWithinPartitions("digest")
        .write.insertInto(index)
    )
    keepers = store(groups.join(spark.table(index).hint("merge"), "digest").drop("first_id"), "digest_keepers")
    return rows.join(keepers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``deduplicate`` dropped; columns stay as they are.

    A row that occurs several times with one ``doc_id`` stays once.
    """
    keep = decisions.where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("digest").alias("_digest")).distinct()
    return (
        docs.withColumn("_digest_of_text", text_digest(F.col("text")))
        .join(keep, F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_digest_of_text") == F.col("_digest")), "left_semi")
        .dropDuplicates(["doc_id", "_digest_of_text"])
        .drop("_digest_of_text")
    )
