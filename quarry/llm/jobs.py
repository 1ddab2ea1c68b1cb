"""Ready-made queries over a folder of tables, one for each operator.

Each takes ``(spark, folder)`` and applies its operator to every row and whole
text of its table.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup as dedup
from quarry.llm import mixing, secret_scan
from quarry.llm.benchmark_overlap import find_benchmark_passages
from quarry.llm.byte_bpe import encode_texts
from quarry.llm.fill_middle import fill_in_middle, restored
from quarry.llm.quality import score_quality
from quarry.llm.repeated_text import remove_repeats
from quarry.llm.shingle_join import near_duplicates
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import score_toxicity
from quarry.llm.vector_links import link_vectors
from quarry.llm.whitening import whiten
from quarry.session import fresh_dir, read_table

#: Relative weights of the sources, repeating over the sources in order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def new_digest_index(spark: SparkSession) -> tuple[str, int]:
    """An empty digest index in the shared folder: its table name and its buckets."""
    table, buckets = f"digests_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    dedup.open_index(spark, table, fresh_dir(spark, "digest_index"), buckets)
    return table, buckets


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document that stands for its text, white space normalised."""
    docs = read_table(spark, folder, "documents", spread=True)
    found = dedup.deduplicate(docs, *new_digest_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(read_table(spark, folder, "documents", spread=True), SOURCE_WEIGHTS)


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, folder, "documents", spread=True), Path(path).read_text(encoding="utf-8"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to, both as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents", spread=True), Path(path).read_text(encoding="ascii"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with cosine similarity of at least 0.98."""
    return link_vectors(read_table(spark, folder, "embeddings", spread=True), 0.98)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from 0 to 1, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents", spread=True), read_table(spark, folder, "labels"), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document from 0 to 1, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents", spread=True), read_table(spark, folder, "labels"), 0.5)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, folder, "documents", spread=True), 4, 85)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all lie."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents", spread=True))
    kinds = F.lit(list(secret_scan.KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that 400-byte strings found elsewhere cover, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents", spread=True), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the first 16 principal components, scaled to unit variance."""
    return whiten(read_table(spark, folder, "embeddings", spread=True), 16)


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of each document, and digests of it and of the text it restores to."""
    made = fill_in_middle(read_table(spark, folder, "documents", spread=True))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and how many items they come from."""
    found = find_benchmark_passages(read_table(spark, folder, "documents", spread=True), read_table(spark, folder, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
