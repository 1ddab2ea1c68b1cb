"""Documents that hold passages of benchmark items, found by winnowing.

Of every ``w`` neighbouring hashes of ``k`` words, winnowing keeps the least.
Two texts that share ``w + k - 1`` words in a row therefore keep a common hash,
while only about two in ``w + 1`` hashes are kept and joined. Each match is then
extended to the whole windows around it, and those that an item holds, too,
count. Items shorter than a window are found by a ``w`` and ``k`` of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textarrays import BASE, LOWER, mix, prefix_sums, run_bounds, substring_hashes, text_buffers
from quarry.session import store

#: Bytes of words: digits, letters and everything beyond ASCII.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[:0x80] = False
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z lower-cased, and for each text the number of its first word (and the total)."""
    starts, ends, first = run_bounds(IS_WORD[data], offsets)
    return substring_hashes(prefix_sums(LOWER[data]), starts, ends), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row."""
    rolled = words[: max(len(words) - length + 1, 0)].copy()
    for k in range(1, length):
        rolled = rolled * np.uint64(BASE) + words[k : k + len(rolled)]
    return mix(rolled + np.uint64(length))


def _part_length(window: int) -> int:
    """Words in a row that are hashed to find windows of ``window`` words."""
    return (window + 1) // 2


def winnow(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts and the words at which they begin: the least hash in every ``window`` words.

    Windows don't cross texts. A shared window has the same least hash wherever it occurs.
    """
    hashes = run_hashes(words, _part_length(window))
    width = window - _part_length(window) + 1
    starts = np.arange(max(len(words) - window + 1, 0))
    starts = starts[starts + window <= np.repeat(first[1:], np.diff(first))[: len(starts)]]
    least, at = hashes[starts], starts.copy()
    for k in range(1, width):
        lower = hashes[starts + k] < least
        least[lower], at[lower] = hashes[starts + k][lower], starts[lower] + k
    at = np.unique(at)
    return hashes[at], at


def _fingerprint_texts(windows: list[int]) -> Callable:
    """Number of words of each text, then its fingerprints for each window length."""
    names = ["doc_id", "text_hash", "n_words", "window", "fingerprint", "at"]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_buffers(batch.column(2)):
                words, first = word_hashes(data, offsets)
                n = len(first) - 1
                ids, texts = batch.column(0).slice(row, n), batch.column(1).slice(row, n)
                # Window 0 matches nothing; ids in place of fingerprints spread these rows in the join.
                counts, zeros = pa.array(np.diff(first)), pa.array(np.zeros(n, np.int32))
                yield pa.RecordBatch.from_arrays([ids, texts, counts, zeros, ids, pa.nulls(n, pa.int64())], names)
                for window in windows:
                    hashes, at = winnow(words, first, window)
                    owner = np.searchsorted(first, at, side="right") - 1
                    own = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(own), texts.take(own), pa.nulls(len(at), pa.int64()), pa.array(np.full(len(at), window, np.int32)),
                         pa.array(hashes.astype(np.int64)), pa.array(at - first[owner])], names,
                    )

    return fingerprint


def _item_windows(window: int) -> Callable:
    """Every window of each item and every fingerprint; an item of fewer words is a window."""
    names = ["item_id", "window", "hash", "fingerprint"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_buffers(batch.column(1)):
                words, first = word_hashes(data, offsets)
                for text in range(len(first) - 1):
                    own = words[first[text] : first[text + 1]]
                    length = min(window, len(own))
                    if length:
                        fingerprints, _ = winnow(own, np.array([0, len(own)]), length)
                        hashes = np.concatenate([run_hashes(own, length), fingerprints]).astype(np.int64)
                        kind = np.arange(len(hashes)) >= len(hashes) - len(fingerprints)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([batch.column(0)[row + text].as_py()] * len(hashes), pa.string()),
                             pa.array(np.full(len(hashes), length, np.int32)), pa.array(hashes), pa.array(kind)], names,
                        )

    return cut


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around each match: where they begin, and their hashes."""
    for batch in batches:
        for row, data, offsets in text_buffers(batch.column(2)):
            words, first = word_hashes(data, offsets)
            for text in range(len(first) - 1):
                own = words[first[text] : first[text + 1]]
                for match in batch.column(3)[row + text].as_py():
                    window, at = match["window"], np.array(match["at"])
                    begins = np.unique((at[:, None] - np.arange(window - _part_length(window) + 1)).ravel())
                    hashes = run_hashes(own, window)
                    begins = begins[(begins >= 0) & (begins < len(hashes))]
                    n = len(begins)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[row + text].as_py()] * n, pa.int64()), pa.array([batch.column(1)[row + text].as_py()] * n, pa.int64()),
                         pa.array(np.full(n, window, np.int32)), pa.array(begins), pa.array(hashes[begins].astype(np.int64))],
                        ["doc_id", "text_hash", "window", "begin", "hash"],
                    )


def _covered(spans):
    """Words that lie in at least one of the ``begin, window`` spans."""
    step = lambda done, span: F.struct(
        F.greatest(done["end"], span["begin"] + span["window"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), span["begin"] + span["window"] - F.greatest(done["end"], span["begin"]))).alias("n"),
    )
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), none, step, lambda done: done["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For every document, how many words lie in passages of benchmark items, and of which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. A passage is ``window`` consecutive
    words of an item, or all words of a shorter one. Words are runs of letters,
    digits and non-ASCII characters, A-Z lower-cased. Null texts and texts
    without words hold no passages and occur nowhere. Returns a row for each row
    of ``docs``: ``doc_id, n_words, n_hit, items`` (ids as text, sorted; an item
    without an id is listed as an empty one). Rows of one id and text get the
    same result.

    Everything meets by joins on hashes, with items of equal passages taken
    together, so neither a passage that many documents hold nor one that many
    items hold needs a large task. Spark broadcasts the items' hashes if they
    are small enough, else it shuffles.
    """
    ids = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    found = store(
        items.select(ids, F.col("text").cast("string")).mapInArrow(_item_windows(window), "item_id string, window int, hash bigint, fingerprint boolean")
        .distinct(), "item_windows",
    )
    passages = found.where("not fingerprint").groupBy("window", "hash").agg(
        F.struct(F.bit_xor(F.xxhash64("item_id")).alias("mixed"), F.count(F.lit(1)).alias("n")).alias("holders")
    )
    passages = store(passages, "passages")
    fingerprints = store(found.where("fingerprint").select("window", F.col("hash").alias("fingerprint")).distinct(), "item_fingerprints")
    lengths = sorted(r[0] for r in fingerprints.select("window").distinct().collect())  # at most ``window`` of them

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    prints = texts.mapInArrow(
        _fingerprint_texts(lengths), "doc_id bigint, text_hash bigint, n_words bigint, window int, fingerprint bigint, at bigint"
    )
    known = fingerprints.withColumn("known", F.lit(True))
    matched = store(
        prints.join(known, ["window", "fingerprint"], "left").where("n_words is not null or known").drop("known", "fingerprint"), "matches"
    )
    key = ["doc_id", "text_hash"]
    places = (
        matched.where("n_words is null").groupBy(*key, "window").agg(F.collect_set("at").alias("at"))
        .groupBy(*key).agg(F.collect_list(F.struct("window", "at")).alias("matches"))
    )
    same = lambda other: F.col("doc_id").eqNullSafe(other["_id"]) & (F.col("text_hash") == other["_text"])
    named = lambda rows: rows.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_text")
    places = named(store(places, "match_places"))
    windows = (
        texts.join(places, same(places)).select(*key, "text", "matches")
        .mapInArrow(_extend, "doc_id bigint, text_hash bigint, window int, begin bigint, hash bigint")
        .join(passages, ["window", "hash"])
    )
    windows = store(windows.distinct(), "shared_windows")
    hits = windows.groupBy(*key).agg(_covered(F.collect_list(F.struct("begin", "window"))).alias("n_hit"))
    members = found.where("not fingerprint").join(passages, ["window", "hash"]).select("holders", "item_id").distinct()
    held = windows.select(*key, "holders").distinct().join(members, "holders").groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    hits, held = named(hits), named(held)
    result = matched.where("n_words is not null").join(hits, same(hits), "left").drop("_id", "_text").join(held, same(held), "left")
    return result.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
