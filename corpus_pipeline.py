"""From a raw corpus to token ids: filter, de-duplicate, mix and encode documents.

``run(spark, folder)`` applies ``STAGES`` one after the other to the table
``documents``. Each stage takes ``(spark, docs, folder)`` and returns a
DataFrame; what it returns is written to the cluster's shared folder and read
again as the next stage's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, mixing
from quarry.llm.byte_bpe import encode_texts
from quarry.llm.jobs import SOURCE_WEIGHTS, new_digest_index
from quarry.llm.quality import score_quality
from quarry.llm.shingle_join import near_duplicates
from quarry.session import read_table, store


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = score_quality(docs, read_table(spark, folder, "labels"))
    rejected = scores.where("predicted = 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space normalised."""
    return exact_dedup.drop_copies(docs, exact_dedup.deduplicate(docs, *new_digest_index(spark)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with a Jaccard similarity of 0.8 or more in five-word shingles."""
    groups = near_duplicates(docs, n_words=5, least=80)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources have their target weights; some are taken twice.

    Documents without an id are told apart by their text, and stay without one.
    """
    named = docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    taken = mixing.take(named, mixing.mix(named, SOURCE_WEIGHTS))
    return taken.withColumn("doc_id", F.col("_given_id")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and a digest of what they decode to."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text(encoding="ascii")
    return encode_texts(docs, ranks).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage on the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
