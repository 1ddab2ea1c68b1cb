"""Removal of long passages that occur elsewhere in the corpus, byte for byte.

Every stretch of ``length`` bytes has an anchor: the substring of least hash
within it. Equal stretches have equal anchors, so only texts around a repeated
anchor can hold repeats. Where the whole surroundings of an anchor are repeated
they are marked at once. What is left, mostly the ends of shared passages, is
compared exactly in blocks of related surroundings: a block gets a
run-length compressed Burrows-Wheeler transform, the longest matches are
computed at the ends of its runs only, and streaming through the text extends
them to every position, as a match loses one byte with each step between
samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.groups import sorted_groups
from quarry.llm.textarrays import BASE, BASE_INVERSE, mix, powers, prefix_sums, substring_hashes, text_buffers
from quarry.session import store

POSITION_BITS = 24


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` successive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    before = np.minimum.accumulate(parts, axis=1).ravel()
    after = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a slice's texts: text number, first and last start of the stretches, and hashes.

    The hashes are those of the anchor and of its surroundings, that is all
    bytes of the stretches that have it. Stretches never cross texts.
    """
    size = length // 2
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums, n = prefix_sums(data), len(data) - size + 1
    hashes = mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(sums))[:n])
    low = np.uint64(POSITION_BITS)
    least = _sliding_minimum(hashes >> low << low | np.arange(n, dtype=np.uint64), length - size + 1)
    anchor = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= offsets[text + 1]
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(change & whole)
    last = np.flatnonzero(np.concatenate([change[1:] | ~whole[1:], [True]]) & whole)
    return text[first], first - offsets[text[first]], last - offsets[text[first]], hashes[anchor[first]], substring_hashes(sums, first, last + length)


def _met_before(anchor: np.ndarray, surroundings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors' surroundings occur more than once here, and which of these are not the first."""
    order = np.lexsort((surroundings, anchor))
    same = (anchor[order[1:]] == anchor[order[:-1]]) & (surroundings[order[1:]] == surroundings[order[:-1]])
    later = np.zeros(len(anchor), bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return twice, later


def _find_anchors(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, begin, data, offsets in _windows(batch.column(1), length):
                text, first, last, anchor, surroundings = anchors(data, offsets, length)
                twice, later = _met_before(anchor, surroundings)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text)), pa.array((begin + first).astype(np.int32)), pa.array((begin + last).astype(np.int32)),
                     pa.array(anchor.astype(np.int64)), pa.array(surroundings.astype(np.int64)), pa.array(twice),
                     pa.array(np.where(later, np.arange(1, len(later) + 1), 0).astype(np.int32))],
                    ["row_id", "first", "last", "anchor", "surroundings", "twice", "spread"],
                )

    return find


def _windows(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``text_buffers`` with where each slice begins in its text.

    Texts whose positions don't fit the sort key come in windows that overlap so
    far that each stretch lies in one of them.
    """
    for row, data, offsets in text_buffers(column):
        if len(data) < 1 << POSITION_BITS:
            yield row, 0, data, offsets
            continue
        step = (1 << POSITION_BITS) - length
        for begin in range(0, len(data) - length + 1, step):
            window = data[begin : begin + step + length - 1]
            yield row, begin, window, np.array([0, len(window)])


def rotation_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all rotations of ``symbols`` (0 to 256), by doubling the compared length."""
    n, step = len(symbols), 7
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = key * 257 + np.roll(symbols, -k)
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        key = rank * n + np.roll(rank, -step)
        step *= 2


def common_length(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``, by binary search."""
    low, size = np.zeros(len(a), np.int64), len(sums) - 1
    high = np.minimum(most, size - np.maximum(a, b))
    inverse = powers(BASE_INVERSE, size + 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums[a]) * inverse[a] == (sums[b + middle] - sums[b]) * inverse[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def longest_matches(symbols: np.ndarray, most: int) -> np.ndarray:
    """For each position, the longest string from there that also starts elsewhere, up to ``most``.

    The match of a suffix with its neighbour in sorted order is one longer than
    that of the next suffix wherever both neighbours follow the same symbol,
    that is inside a run of the Burrows-Wheeler transform. So matches are
    computed at the ends of runs and carried along the text.
    """
    order = rotation_order(symbols)
    transform = symbols[order - 1]
    # A run ends here, the next begins one further; the first position has no step before it to carry from.
    ends = np.flatnonzero((transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    above, below = order[ends], order[ends + 1]
    values = mix(np.arange(1, 258, dtype=np.uint64) * np.uint64(BASE))[symbols]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(symbols)), dtype=np.uint64)])
    length = common_length(sums, above, below, 1 << 20)
    reach = np.zeros(len(symbols), np.int64)  # where the match from a sampled position ends
    np.maximum.at(reach, above, above + length)
    np.maximum.at(reach, below, below + length)
    return np.minimum(most, np.maximum(0, np.maximum.accumulate(reach) - np.arange(len(symbols))))


def _compare(length: int, block_bytes: int) -> Callable:
    """Starts of repeated stretches in surroundings that share an anchor, many anchors to a block."""

    def search(block: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(block)
        texts = [np.frombuffer(t, np.uint8) for t in rows["text"].to_pylist()]
        sizes = np.array([len(t) + 1 for t in texts])
        begin = np.cumsum(sizes) - sizes
        symbols = np.zeros(sizes.sum(), np.int64)  # a 0 follows each text
        for at, text in zip(begin, texts, strict=True):
            symbols[at : at + len(text)] = text.astype(np.int64) + 1
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(symbols)) - begin[owner]
        found = (longest_matches(symbols, length) >= length) & (place + length < sizes[owner])
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        of = owner[first]
        start = rows["first"].to_numpy()[of]
        yield pa.RecordBatch.from_arrays(
            [rows["row_id"].combine_chunks().take(pa.array(of)), pa.array((start + place[first]).astype(np.int32)), pa.array((start + place[last]).astype(np.int32))],
            ["row_id", "first", "last"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = [], 0, None
        for group in sorted_groups(batches, 3):
            anchor = group["anchor"][0].as_py()
            # Groups of one anchor have parts in common, which would count as repeats in one block.
            if block and (size >= block_bytes or anchor == last):
                yield from search(block)
                block, size = [], 0
            block.append(group)
            size += group.nbytes
            last = anchor
        if block:
            yield from search(block)

    return compare


def _cut_surroundings(length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, places = (batch.column(1)[row].as_py() or "").encode(), batch.column(2)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["anchor"] for p in places], pa.int64()), pa.array([batch.column(0)[row].as_py()] * len(places), pa.string()),
                     pa.array([p["first"] for p in places], pa.int32()), pa.array([text[p["first"] : p["last"] + length] for p in places], pa.binary())],
                    ["anchor", "row_id", "first", "text"],
                )

    return cut


def _remove(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, parts, at, n = (text or "").encode(), [], 0, 0
                end = -1
                for place in sorted((p["first"], p["last"] + length) for p in places or []):
                    if place[0] > end:
                        parts.append(data[at : place[0]])
                        n += 1
                    at = end = max(end, place[1])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data)), removed.append(len(data) - len(kept[-1])), spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return remove


def remove_repeats(docs: DataFrame, length: int = 400, block_bytes: int = 1 << 20) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty); other columns
    are ignored. Strings are compared as UTF-8 bytes within and across texts,
    never over the end of a text; overlapping occurrences count, and all are
    judged on the input. Returns per row ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed runs) and ``kept``, the bytes that remain.
    Repeated rows repeat each other.

    Surroundings of one anchor that fill more than ``block_bytes`` are split
    into parts, of which each two are compared together.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "row_id", F.concat_ws(":", "doc_id", F.xxhash64("text"))
    )
    found = text.select("row_id", "text").mapInArrow(
        _find_anchors(length), "row_id string, first int, last int, anchor bigint, surroundings bigint, twice boolean, spread int"
    )
    # What a task met before is known to be repeated; it is spread out, so that a very common anchor makes no large group.
    same = Window.partitionBy("anchor", "spread").orderBy("surroundings")
    around = lambda column: (F.lag(column).over(same), F.lead(column).over(same))
    before, after = around("surroundings")
    repeated = F.col("twice") | F.coalesce(before == F.col("surroundings"), F.lit(False)) | F.coalesce(after == F.col("surroundings"), F.lit(False))
    shared = store(
        found.withColumn("repeated", repeated).withColumn("shared", F.col("twice") | before.isNotNull() | after.isNotNull())
        .withColumn("example", (F.col("spread") == 0) & ~F.coalesce(before == F.col("surroundings"), F.lit(False)))
        .where("shared").select("row_id", "first", "last", "anchor", "repeated", "example"),
        "shared_anchors",
    )
    # Anchors with different surroundings: one example of each is compared with the others.
    examples = shared.where("example")
    parts = store(
        examples.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), F.ceil(F.sum(F.col("last") - F.col("first") + length) / block_bytes).cast("int").alias("parts")
        ).where("n > 1").drop("n"),
        "anchor_parts",
    )
    places = examples.join(parts, "anchor").groupBy("row_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    surroundings = text.join(places, "row_id").select("row_id", "text", "places").mapInArrow(
        _cut_surroundings(length), "anchor bigint, row_id string, first int, text binary"
    )
    own = F.pmod(F.xxhash64("row_id", "first"), F.col("parts")).cast("int")
    key = ["anchor", "low", "high"]
    compared = (
        surroundings.join(parts, "anchor")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "row_id", "first", "text")
        .repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(_compare(length, block_bytes), "row_id string, first int, last int")
    )
    ranges = store(
        shared.where("repeated").select("row_id", "first", "last").union(compared)
        .groupBy("row_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges")),
        "repeated_ranges",
    )
    return text.join(ranges, "row_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
