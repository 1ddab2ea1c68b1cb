"""Phrases found through a stored index of words and their positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_line, tokens

INDEX_SCHEMA = "word string, line_id bigint, pos int, bucket int"


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_phrase_index(lines: DataFrame, patterns: Sequence[str], path: str, buckets: int = 64) -> None:
    """Write where each word of ``lines`` (``line_id``, ``value``) occurs, after folding case and deleting ``patterns``.

    The index has a folder for each bucket of words, and its files are sorted by
    word and line. A bucket's lines are dealt to as many files as there are
    shuffle partitions for each bucket, and to more where these grow large, so a
    word of every line is spread over many tasks of bounded size. Lines are
    cleaned once; dealing by ranges would clean them again to sample the ranges.
    """
    files = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    cleaned = lines.select("line_id", tokens(clean_line(F.col("value"), patterns, False)).alias("_tokens"))
    # The outer form keeps the optimizer from cleaning each line again in an inferred filter.
    words = cleaned.select("line_id", F.posexplode_outer("_tokens").alias("pos", "word")).where("word is not null")
    part = F.pmod(F.xxhash64("line_id"), F.lit(files)).alias("part")
    (
        words.select("word", "line_id", (F.col("pos") + 1).cast("int").alias("pos"), _bucket(F.col("word"), buckets).alias("bucket"), part)
        .hint("rebalance", "bucket", "part").drop("part").sortWithinPartitions("bucket", "word", "line_id", "pos")
        .write.partitionBy("bucket").parquet(path)
    )


def search_phrases(spark: SparkSession, path: str, phrases: Sequence[str], patterns: Sequence[str], buckets: int = 64) -> DataFrame:
    """``phrase, line_id, pos`` of every place where all words of a phrase follow each other in a line.

    ``pos`` counts the words of the cleaned line from 1. Phrases are cleaned as
    the lines were, and one without words is found nowhere. ``patterns`` and
    ``buckets`` are those that the index was written with. Only the buckets of
    the phrases' words are read, and of their files only the parts that can hold
    the words. What is found is dealt by line, so that a word of every line
    doesn't land in one task.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", tokens(clean_line(F.col("phrase"), patterns, False)).alias("words"))
    places = asked.select("phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    places = places.withColumn("bucket", _bucket(F.col("word"), buckets)).collect()  # a row for each word asked for
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    index = index.where(F.col("bucket").isin({p.bucket for p in places}) & F.col("word").isin({p.word for p in places}))
    wanted = spark.createDataFrame([(p.phrase, p.n_words, p.place, p.word) for p in places], "phrase string, n_words int, place int, word string")
    start = (F.col("pos") - F.col("place")).alias("pos")
    found = index.join(F.broadcast(wanted), "word").select("phrase", "n_words", "line_id", start)
    # Counting before the shuffle would only hold every place in memory, as hardly any two are alike.
    found = found.repartition("line_id").groupBy("phrase", "n_words", "line_id", "pos")
    return found.agg(F.count(F.lit(1)).alias("n")).where("n = n_words").select("phrase", "line_id", "pos")
