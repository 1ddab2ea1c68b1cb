"""Near-duplicate texts by an exact Jaccard join of word shingles.

Sets that overlap enough differ in few shingles. So when both are cut into
somewhat more parts than that, by value, some part is equal in both; unrelated
texts seldom have an equal part, however many there are. Texts connected by
equal parts form small clusters, and each cluster is searched exactly by
T-occurrence search: the lists of the texts that hold a shingle are merged if
short, and probed by binary search if long (DivideSkip), to find the texts that
occur in enough of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.groups import sorted_groups
from quarry.llm.textarrays import SHINGLE_BITS, mix, shingle_hashes, text_buffers
from quarry.operators.graph import connected_components
from quarry.session import store

#: Cost of a step of a binary search against merging one entry; more of it leaves fewer lists to probe.
PROBE_COST = 0.3

#: Parts of a set for each shingle in which similar sets can differ; more give surer matches and shorter parts.
PARTS = 1.25

#: Up to so many ids (about 100 MB in memory) are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1 << 21

#: Shingles that a task holds to count them, at about 40 bytes each.
HELD_SHINGLES = 2_000_000

#: Occurrences among these from which a shingle is counted as common.
COMMON = 3


def _signatures(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, whatever the order of its members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).astype(np.int64)


def _describe(n_words: int) -> Callable:
    """Size and signature of each text's set; after every ``HELD_SHINGLES``, the common ones with their counts."""

    def common(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0), np.zeros(0))
        tokens, counts = tokens[counts >= COMMON], counts[counts >= COMMON]
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(len(tokens), pa.int64()) for _ in range(3)), pa.array(tokens.astype(np.int64)), pa.array(counts.astype(np.int64))],
            ["doc_id", "n_shingles", "signature", "shingle", "n"],
        )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for batch in batches:
            for row, data, offsets in text_buffers(batch.column(1)):
                tokens, bounds = shingle_hashes(data, offsets, n_words)
                signatures, n = _signatures(tokens, bounds), np.diff(bounds)
                none = pa.nulls(len(n), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n), pa.array(signatures), none, none],
                    ["doc_id", "n_shingles", "signature", "shingle", "n"],
                )
                fresh = np.array([s not in seen and not seen.add(s) for s in signatures.tolist()], bool)
                held.append(tokens[np.repeat(fresh, n)])
                size += len(held[-1])
            if size > HELD_SHINGLES:
                yield from common(held)
                held, size, seen = [], 0, set()
        yield from common(held)

    return describe


def _prefix(rank: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Marks the first ``wanted`` shingles of each set: those without a rank in stored order, then by rank."""
    n = np.diff(bounds)
    rare = np.concatenate([[0], np.cumsum(rank == 0)])
    taken = (rank == 0) & (rare[:-1] - np.repeat(rare[bounds[:-1]], n) < np.repeat(wanted, n))
    for text in np.flatnonzero(rare[bounds[1:]] - rare[bounds[:-1]] < wanted):
        own = slice(bounds[text], bounds[text + 1])
        taken[own][np.argsort(rank[own], kind="stable")[: wanted[text]]] = True
    return taken


def _set_keys(tokens: np.ndarray, bounds: np.ndarray, rank: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of sets, of which any two similar sets share one, and the number of the set that each belongs to.

    Sets of 2**k to 2**(k+1) - 1 shingles are cut into the same number of parts
    by value. Similar sets differ in few shingles, so most parts are equal in
    both; one with at least two rare shingles is seldom equal by chance. A set
    with too few such parts to be sure of a match also gives the shingles of
    its prefix. Sets within reach of the next sizes give keys of those, too.
    """
    n = np.diff(bounds)
    apart = lambda sizes: sizes * (100 - least) // (100 + least)  # most differences of similar sets of these sizes together
    wanted = np.where(n > 0, n - -(-n * least // 100) + 1, 0)
    prefix = None
    level = np.frexp(np.maximum(n, 1).astype(float))[1].astype(np.int64)
    mixed = mix(tokens)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    rare = np.concatenate([[0], np.cumsum(rank == 0)])
    owner = np.repeat(np.arange(len(n)), n)
    for up in (0, 1):
        top = (1 << (level + up)) - 1
        partner = n * 100 // least
        inside = (n > 0) & ((partner >= 1 << level) if up else True)
        parts = (PARTS * apart(2 * top)).astype(np.uint64) + np.uint64(1)
        part = (tokens >> np.uint64(SHINGLE_BITS - 32)) * parts[owner] >> np.uint64(32)
        cut = np.ones(len(tokens), bool)
        cut[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(tokens))
        good = (rare[end] - rare[begin] >= 2) & inside[owner[begin]]
        begin, end = begin[good], end[good]
        size_key = (level + up).astype(np.uint64) << np.uint64(1)
        yield mix(sums[end] - sums[begin] + size_key[owner[begin]]), owner[begin]
        unsure = inside & (np.bincount(owner[begin], minlength=len(n)) <= apart(n + np.minimum(partner, top)))
        if unsure.any():
            prefix = _prefix(rank, bounds, wanted) if prefix is None else prefix
            own = np.flatnonzero(prefix & unsure[owner])
            yield mix(mixed[own] + size_key[owner[own]] + np.uint64(1)), owner[own]


def _keys(n_words: int, least: int, common: np.ndarray) -> Callable:
    """The keys of each distinct set with its signature; ``common`` lists common shingles, the commonest last."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_value = np.argsort(common)
        values = common[by_value]
        maybe = np.zeros(1 << 22, bool)  # most shingles are ruled out by their last bits
        maybe[common & ((1 << 22) - 1)] = True
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in text_buffers(batch.column(0)):
                tokens, bounds = shingle_hashes(data, offsets, n_words)
                signatures = _signatures(tokens, bounds)
                fresh = np.array([s not in seen and not seen.add(s) for s in signatures.tolist()], bool)
                if len(seen) > 2_000_000:
                    seen.clear()
                n = np.diff(bounds)
                tokens, bounds, signatures = tokens[np.repeat(fresh, n)], np.append(0, np.cumsum(n[fresh])), signatures[fresh]
                rank = np.zeros(len(tokens), np.int64)
                if len(values):
                    often = np.flatnonzero(maybe[(tokens & np.uint64((1 << 22) - 1)).astype(np.int64)])
                    found = tokens[often].astype(np.int64)
                    place = np.minimum(np.searchsorted(values, found), len(values) - 1)
                    rank[often] = np.where(values[place] == found, by_value[place] + 1, 0)
                for key, owner in _set_keys(tokens, bounds, rank, least):
                    yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(signatures[owner])], ["key", "signature"])

    return keys


def _sets(n_words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_buffers(batch.column(4)):
                tokens, bounds = shingle_hashes(data, offsets, n_words)
                right = np.flatnonzero(_signatures(tokens, bounds) == batch.column(3).to_numpy()[row : row + len(bounds) - 1])
                members = [tokens[bounds[k] : bounds[k + 1]].tobytes() for k in right]
                rows = pa.array(row + right)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(rows) for k in range(4)), pa.array(members, pa.binary())],
                    ["cluster", "band", "blocks", "signature", "members"],
                )

    return sets


def similar_sets(sets: list[np.ndarray], least: int) -> list[tuple[int, int]]:
    """Pairs of ``sets`` with 100 |A and B| >= ``least`` |A or B| that connect all that any such pairs connect.

    Sets are taken by size, each searching those before it. One that occurs in
    T of the lists of its shingles is wanted; so it is in at least T - L of all
    but the L longest. The short lists are merged by counting, the long ones
    probed by binary search for each candidate that remains. Candidates already
    connected are passed over. Sets must be sorted.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    flat = np.concatenate([sets[k] for k in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(flat, kind="stable")
    flat, lists = flat[by_token], owner[by_token]
    root = np.arange(len(sets))
    links = []
    for query, size in enumerate(sizes):
        first = int(np.searchsorted(sizes, -(-size * least // 100)))
        if first >= query:
            continue
        own = sets[order[query]]
        begin, end = np.searchsorted(flat, own), np.searchsorted(flat, own, side="right")
        length = end - begin
        needed = -(-size * least // 100)
        skipped = min(int(needed / (PROBE_COST * np.log2(max(2, length.max())) + 1)), needed - 1)
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[: len(own) - skipped], np.sort(own[by_length[len(own) - skipped :]])
        steps = np.arange(length[short].sum()) - np.repeat(np.cumsum(length[short]) - length[short], length[short])
        merged = lists[np.repeat(begin[short], length[short]) + steps]
        counts = np.bincount(merged[(merged >= first) & (merged < query)] - first, minlength=query - first)
        candidates = np.flatnonzero(counts >= needed - skipped)
        for other in (candidates[np.argsort(-counts[candidates], kind="stable")] + first).tolist():
            if root[other] == root[query]:
                continue
            members = sets[order[other]]
            place = np.minimum(np.searchsorted(members, long), len(members) - 1)
            shared = int(counts[other - first]) + int((members[place] == long).sum())
            if 100 * shared >= least * (size + sizes[other] - shared):
                links.append((int(order[query]), int(order[other])))
                root[root == root[other]] = root[query]
    return links


def _search(least: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 4):
            signatures = group.column(4).to_numpy()
            pairs = similar_sets([np.frombuffer(m, np.uint64) for m in group.column(5).to_pylist()], least) if len(signatures) > 1 else []
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(signatures[a]), pa.array(signatures[b])], ["a", "b"])

    return search


def near_duplicates(
    docs: DataFrame, n_words: int = 5, least: int = 80, most_common: int = 1 << 18, group_shingles: int = 4_000_000
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``least`` percent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text's
    set holds its distinct runs of ``n_words`` words, A-Z lower-cased; one with
    fewer words counts as one run, one without words is linked with nothing.
    Returns per row ``doc_id, n_shingles, component_id`` (smallest ``doc_id``
    within reach). Repeated rows and copies are one set and cost one search.

    Common shingles are counted over all documents. The ``most_common`` of them
    are sent to all tasks, so that texts do not meet by common passages alone;
    that list only saves work, so its size does not change the result. A cluster of more than
    ``group_shingles`` shingles is searched by bands of similar size; a band
    still larger is split into blocks, of which each two are searched together.
    Sets are told apart by 64-bit hashes, which suits some billions of distinct texts.
    """
    text = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = store(
        text.mapInArrow(_describe(n_words), "doc_id bigint, n_shingles bigint, signature bigint, shingle bigint, n bigint"), "shingle_sets"
    )
    common = (
        described.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(most_common).toPandas()["shingle"].to_numpy(np.int64)[::-1]
    )
    rows = described.where("shingle is null").select("doc_id", "n_shingles", "signature")
    groups = rows.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))

    # The holders of a key each meet the first of them.
    keys = text.select("text").mapInArrow(_keys(n_words, least, common), "key bigint, signature bigint")
    holders = Window.partitionBy("key").orderBy("signature").rowsBetween(Window.unboundedPreceding, 0)
    meeting = keys.select(F.first("signature").over(holders).alias("a"), F.col("signature").alias("b"))
    clusters = connected_components(meeting).select(F.col("node").alias("signature"), F.col("component").alias("cluster"))
    members = store(groups.join(clusters, "signature"), "shingle_clusters")
    large = members.groupBy("cluster").agg((F.sum("n_shingles") > group_shingles).alias("large"))
    # Similar sets lie in the same band or in neighbours; the margin covers rounding.
    band = F.floor(F.log("n_shingles") / (math.log(100 / least) + 0.001)).cast("int")
    bands = F.when(F.col("large"), F.array(band, band + 1)).otherwise(F.array(F.lit(0)))
    banded = members.join(large, "cluster").withColumn("band", F.explode(bands))
    blocks = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / group_shingles).cast("int").alias("blocks"))

    wanted = banded.join(blocks, ["cluster", "band"]).select(F.col("first_id").alias("doc_id"), "cluster", "band", "blocks", "signature")
    if members.count() <= BROADCAST_IDS:  # only texts in clusters are moved then
        text = text.join(F.broadcast(members.select(F.col("first_id").alias("doc_id"))), "doc_id", "left_semi")
    sets = text.join(wanted, "doc_id").select("cluster", "band", "blocks", "signature", "text").mapInArrow(
        _sets(n_words), "cluster bigint, band int, blocks int, signature bigint, members binary"
    )
    own = F.pmod(F.xxhash64("signature"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    links = (
        sets.select("cluster", "band", own.alias("own"), other.alias("other"), "signature", "members")
        .select("cluster", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "signature", "members")
        .repartition("cluster", "band", "low", "high").sortWithinPartitions("cluster", "band", "low", "high")
        .mapInArrow(_search(least), "a bigint, b bigint")
    )
    linked = connected_components(links)
    places = groups.join(linked, F.col("signature") == F.col("node"), "left").select(
        "signature", "first_id", F.coalesce("component", "signature").alias("component")
    )
    smallest = places.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = store(places.join(smallest, "component").select("signature", "component_id"), "shingle_components")
    return rows.join(named, (rows["signature"] == named["signature"]) & (rows["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
