"""Texts coded as numbers of words, with each word's result computed once and sent back.

Byte-level tokenizers of this family first split a text by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and encode each match alone, so whatever is computed per text is a sum or a
concatenation over its words. ``code_texts`` writes texts as blocks: each block
lists its distinct words once and holds its documents as numbers into that
list. What is computed per distinct word of the corpus then travels back once
per block and word, not once per occurrence. Texts are moved only in this coded
form, and only by the write.
"""

from __future__ import annotations

import re
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: The characters that \s stands for in the tokenizers' patterns (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LATIN = "A-Za-zÀ-ÖØ-öø-ſ"

#: Cuts a text only where the tokenizers' pattern does, but not at every such place: a run of Latin
#: letters with an ASCII character or the end behind it, else everything up to the next white space.
WORD = re.compile(f" ?[{LATIN}]++(?![^\\x00-\\x7f])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

CODED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("codes", pa.binary()), ("times", pa.binary()), ("no", pa.int32()), ("word", pa.binary()),
])
CODED_DDL = "block bigint, doc_id bigint, n_bytes bigint, codes binary, times binary, no int, word binary"


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes, lowest bytes of all first, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<i4")).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def split_words(text: str, special: re.Pattern | None) -> list[str]:
    """The words of a text; special strings are words of their own and cut what surrounds them."""
    if special is None or not special.search(text):
        return WORD.findall(text)
    return [w for k, part in enumerate(special.split(text)) for w in ([part] if k % 2 else WORD.findall(part))]


def _coder(special: list[str], frequencies: bool, block_bytes: int) -> Callable:
    pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def block_words(block: int, numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(part), pa.int64()), *(pa.nulls(len(part), CODED.field(k).type) for k in range(1, 5)),
                 pa.array(range(at, at + len(part)), pa.int32()), pa.array([w.encode() for w in part], pa.binary())],
                schema=CODED,
            )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, numbers = secrets.randbits(62), 0, defaultdict(count().__next__)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lengths, codes, times = [], [], []
                for text in part.column(1).to_pylist():
                    own = np.fromiter(map(numbers.__getitem__, split_words(text or "", pattern)), np.int32)
                    lengths.append(len((text or "").encode()))
                    if frequencies:
                        own, n = np.unique(own, return_counts=True)
                        times.append(pack(n))
                        own = np.diff(own, prepend=0)
                    codes.append(pack(own))
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * n, pa.int64()), part.column(0), pa.array(lengths, pa.int64()), pa.array(codes, pa.binary()),
                     pa.array(times, pa.binary()) if frequencies else pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    schema=CODED,
                )
                size += sum(lengths)
                if size > block_bytes:
                    yield from block_words(block, numbers)
                    block, size, numbers = secrets.randbits(62), 0, defaultdict(count().__next__)
        yield from block_words(block, numbers)

    return code


def code_texts(
    docs: DataFrame, special: list[str] | None = None, frequencies: bool = False, block_bytes: int = 48 << 20
) -> tuple[DataFrame, DataFrame]:
    """Write ``docs`` (``doc_id``, ``text``; null counts as empty) as coded blocks.

    Returns the coded texts (``block, doc_id, n_bytes, codes, times``) and the
    words of each block (``block, no, word``). With ``frequencies``, a text is
    its distinct words' numbers, as differences, and how often each occurs;
    otherwise its words' numbers in order. The table is bucketed by block, so
    joining per-block results to the texts does not shuffle the texts again.
    ``block_bytes`` of text, or what is left of a partition, make a block.
    """
    spark = docs.sparkSession
    table = f"coded_texts_{uuid.uuid4().hex}"
    coded = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _coder(special or [], frequencies, block_bytes), CODED_DDL
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        coded.write.bucketBy(buckets, "block").option("compression", "zstd")
        .option("path", fresh_dir(spark, "coded_texts")).saveAsTable(table)
    )
    stored = spark.table(table)
    return (
        stored.where("word is null").select("block", "doc_id", "n_bytes", "codes", "times"),
        stored.where("word is not null").select("block", "no", "word"),
    )
