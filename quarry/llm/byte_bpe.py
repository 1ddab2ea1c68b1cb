"""Byte-level BPE encoding and decoding by merge ranks, with each distinct word encoded once.

The words of the corpus are shuffled by word. The task that gets a word cuts it
by the tokenizers' split pattern and merges, in each match, the neighbouring
pair of lowest rank until no pair has a rank. It does so for thousands of
matches at a time in arrays. The ids return to the texts by block and word (see
``words``), where they are laid out in order and decoded again by
concatenating the pieces' bytes. On both ways words travel as compressed lists,
one for each block and task, as rows of their own would take several times the
room.

Merging in arrays goes through a match at every merge, so matches too long for
that, such as encoded files without white space, are merged in a linked list
instead.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SPACE, code_texts, pack, unpack

NO_RANK = 2_147_483_647

#: Words of more bytes are not shuffled; each is encoded where it is read.
LONG_WORD = 512

#: Matches of more bytes are merged in a linked list, in time that hardly exceeds their length.
LONG_MATCH = 128

#: Text that a task lays out at once takes about ten times this in memory.
BLOCK_BYTES = 12 << 20

#: Words that a task takes in at once, which bounds its memory.
WORDS_HELD = 500_000

#: Words of a text whose ids are looked up at once.
WORDS_LAID = 100_000


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """The tokenizers' split pattern; merges never cross its matches."""
    kinds = groupby(range(sys.maxunicode + 1), lambda c: unicodedata.category(chr(c))[0])
    runs = [(kind, list(run)) for kind, run in kinds if kind in "LN"]
    letters, digits = ("".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for kind, run in runs if kind == own) for own in "LN")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+"
        f"| ?[^{SPACE}{letters}{digits}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def read_ranks(definition: str) -> dict[bytes, int]:
    """Ranks of a rank file: a base64 piece and its rank on each line."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, definition.splitlines())}


@lru_cache(maxsize=2)
def _merges(definition: str) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
    """The ranks; the rank of each byte; each pair of ranks that has a rank itself, as rising numbers; and that rank."""
    ranks = read_ranks(definition)
    pairs = {
        ranks[piece[:k]] << 32 | ranks[piece[k:]]: rank
        for piece, rank in ranks.items() for k in range(1, len(piece)) if piece[:k] in ranks and piece[k:] in ranks
    }
    keys = np.array(sorted(pairs), np.int64)
    return ranks, np.array([ranks[bytes([b])] for b in range(256)]), np.append(keys, -1), np.array([*map(pairs.get, keys.tolist()), NO_RANK])


def merge_short(content: bytes, sizes: np.ndarray, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of matches of the split pattern that lie one after another in ``content``, and each id's match.

    Each round merges the leftmost pair of lowest rank in every match, and puts
    out the matches that have no such pair. The time grows with the square of a
    match's length.
    """
    _, letters, keys, made = _merges(definition)

    def rank(at: np.ndarray) -> np.ndarray:
        """Rank of each piece joined with its successor."""
        pair = pieces[at] << 32 | pieces[at + 1]
        found = np.searchsorted(keys[:-1], pair)
        return np.where(keys[found] == pair, made[found], NO_RANK)

    match, pieces = np.arange(len(sizes)), letters[np.frombuffer(content, np.uint8)]
    last, pairs = np.zeros(len(pieces), bool), np.full(len(pieces), NO_RANK)
    last[np.cumsum(sizes) - 1] = True
    pairs[~last] = rank(np.flatnonzero(~last))
    ids, owners = [pieces[:0]], [match[:0]]
    while len(match):
        ends = np.flatnonzero(last) + 1
        starts = np.append(0, ends[:-1])
        lowest = np.minimum.reduceat(pairs << 32 | np.arange(len(pairs)), starts)
        merged = lowest >> 32 < NO_RANK
        keep = np.repeat(merged, ends - starts)
        ids.append(pieces[~keep])
        owners.append(np.repeat(match[~merged], (ends - starts)[~merged]))
        at = lowest[merged] & 0xFFFFFFFF
        pieces[at], last[at], keep[at + 1] = lowest[merged] >> 32, last[at + 1], False
        at = np.cumsum(keep)[at] - 1
        match, pieces, last, pairs = match[merged], pieces[keep], last[keep], pairs[keep]
        pairs[at] = NO_RANK
        near = np.concatenate([at - 1, at])
        near = near[~last[near]]
        pairs[near] = rank(near)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(ids)[order], owner[order]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern, by the same merges: always the leftmost pair of lowest rank.

    Pieces are linked by where they begin and end, and pairs wait in a heap;
    those that a merge has outdated are skipped when they come up.
    """
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    waiting = [(ranks[word[at : at + 2]], at, at + 2) for at in range(n - 1) if word[at : at + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, begin, end = heappop(waiting)
        middle = ends[begin]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[begin], ends[middle], before[end] = end, 0, begin
        for first, last in ((before[begin], end), (begin, ends[end] if end < n else 0)):
            if first >= 0 and last and word[first:last] in ranks:
                heappush(waiting, (ranks[word[first:last]], first, last))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


def encode_words(words: list[bytes], split: re.Pattern, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in order, and how many each word has."""
    matches = [[m.encode() for m in split.findall(word.decode())] for word in words]
    word = np.repeat(np.arange(len(words)), [len(m) for m in matches])
    matches = [m for own in matches for m in own]
    sizes = np.array([len(m) for m in matches], np.int64)
    short = sizes <= LONG_MATCH
    ids, match = merge_short(b"".join([m for m in matches if len(m) <= LONG_MATCH]), sizes[short], definition)
    match = np.flatnonzero(short)[match]
    if not short.all():
        ranks = _merges(definition)[0]
        long = [(k, merge_long(matches[k], ranks)) for k in np.flatnonzero(~short).tolist()]
        match = np.concatenate([match, np.repeat([k for k, _ in long], [len(i) for _, i in long])])
        order = np.argsort(match, kind="stable")
        ids, match = np.concatenate([ids, *(i for _, i in long)])[order], match[order]
    return ids.astype(np.int32), np.bincount(word[match], minlength=len(words))


def _encode_long_words(split: re.Pattern, definition: str) -> Callable:
    """Rows ``block, no, word`` as a list of ids for each word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes = encode_words([batch.column(2)[row].as_py()], split, definition)
                packed = pack_list(batch.column(1)[row : row + 1].to_numpy(), sizes, pack(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([packed], pa.binary())], ["block", "packed"])

    return encode


def _encode_lists(split: re.Pattern, definition: str) -> Callable:
    """A part's lists of words as lists of their ids, each distinct word encoded once."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _distinct_words(batches):
            ids, sizes = encode_words(batch.column(0).to_pylist(), split, definition)
            ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(ids)), *batch.columns[1:]], ["ids", "blocks", "numbers"])

    return lambda batches: _list_ids(encoded(batches))


def pack_list(numbers: np.ndarray, sizes: np.ndarray, content: bytes) -> bytes:
    """Rising word numbers, a size for each, and what these sizes cut up, compressed."""
    return zlib.compress(len(numbers).to_bytes(4, "little") + pack(np.diff(numbers, prepend=0)) + pack(sizes) + content)


def unpack_list(packed: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    data = zlib.decompress(packed)
    end = 4 + 4 * int.from_bytes(data[:4], "little")
    return np.cumsum(unpack(data[4:end]), dtype=np.int32), unpack(data[end : 2 * end - 4]), data[2 * end - 4 :]


def _cuts(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal keys."""
    at = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
    return zip([0, *at.tolist()], [*at.tolist(), len(keys[0])], strict=True)


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``part, block, no, word`` as one list for each part and block."""

    def lists(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        part, block, no = (rows[k].to_numpy() for k in range(3))
        order = np.lexsort((no, block, part))
        part, block, no = part[order], block[order], no[order]
        words = rows["word"].combine_chunks().take(pa.array(order))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy())])
        content = b"".join(words.to_pylist())
        cuts = list(_cuts(part, block))
        first = [a for a, _ in cuts]
        packed = [pack_list(no[a:b], np.diff(ends[a : b + 1]), content[ends[a] : ends[b]]) for a, b in cuts]
        return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(block[first]), pa.array(packed, pa.binary())], ["part", "block", "packed"])

    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= WORDS_HELD:
            yield lists(held)
            held, n = [], 0
    if held:
        yield lists(held)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a part's lists once, with the blocks that have it and its number in each."""
    blocks, numbers, sizes, content = [], [], [], []
    for batch in batches:
        for block, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            no, size, text = unpack_list(packed)
            blocks.append(np.full(len(no), block)), numbers.append(no), sizes.append(size), content.append(text)
    if not blocks:
        return
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(b"".join(content))])
    coded = words.dictionary_encode()
    of = coded.indices.to_numpy()
    order = np.argsort(of, kind="stable")
    block, no = np.concatenate(blocks)[order], np.concatenate(numbers)[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(of))])
    for at in range(0, len(coded.dictionary), 5_000):
        own = bounds[at : at + 5_001]
        places = pa.array((own - own[0]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary[at : at + 5_000].cast(pa.binary()), *(pa.ListArray.from_arrays(places, pa.array(x[own[0] : own[-1]])) for x in (block, no))],
            ["word", "blocks", "numbers"],
        )


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``ids, blocks, numbers`` of the distinct words as one list of ids for each block."""

    def lists(held: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(held)
        block, no = rows["block"].to_numpy(), rows["no"].to_numpy()
        order = np.lexsort((no, block))
        block, no, ids = block[order], no[order], rows["ids"].combine_chunks().take(pa.array(order))
        values, ends = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        cuts = list(_cuts(block))
        packed = [pack_list(no[a:b], np.diff(ends[a : b + 1]), pack(values[ends[a] : ends[b]])) for a, b in cuts]
        return pa.RecordBatch.from_arrays([pa.array(block[[a for a, _ in cuts]]), pa.array(packed, pa.binary())], ["block", "packed"])

    held, n = [], 0
    for batch in batches:
        ids, blocks, numbers = batch.columns
        held.append(pa.table({"ids": ids.take(pc.list_parent_indices(blocks)), "block": blocks.flatten(), "no": numbers.flatten()}))
        n += held[-1].num_rows
        if n >= 2 * WORDS_HELD:
            yield lists(held)
            held, n = [], 0
    if n:
        yield lists(held)


@lru_cache(maxsize=2)
def _pieces(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces by rank, where each piece begins, and its length."""
    by_rank = {rank: piece for piece, rank in read_ranks(definition).items()}
    pieces = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
    sizes = np.array([len(piece) for piece in pieces])
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes


def _runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``data`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def _lay_out(definition: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Ids of one block's texts in order, and the bytes that these ids stand for."""

    def column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    def lay_out(words: pa.Table, texts: pa.Table) -> pa.Table:
        pieces, piece_starts, piece_sizes = _pieces(definition)
        lists = [unpack_list(packed) for packed in words["packed"].to_pylist()] or [(np.zeros(0, np.int32), np.zeros(0, np.int32), b"")]
        order = np.concatenate([numbers for numbers, _, _ in lists])
        values = np.concatenate([unpack(content) for _, _, content in lists])
        sizes, starts, lengths = (np.zeros(len(order), np.int64) for _ in range(3))
        sizes[order] = own = np.concatenate([own for _, own, _ in lists])
        starts[order] = np.cumsum(own) - own
        lengths[order] = np.diff(np.append(0, np.cumsum(piece_sizes[values]))[np.append(0, np.cumsum(own))])
        texts_codes = [unpack(packed) for packed in texts["codes"].to_pylist()]
        id_ends, byte_ends = (np.cumsum([0, *(int(of[codes].sum()) for codes in texts_codes)]) for of in (sizes, lengths))
        ids, back = np.empty(id_ends[-1], np.int32), np.empty(byte_ends[-1], np.uint8)
        n_ids = n_bytes = 0
        for codes in texts_codes:
            for at in range(0, len(codes), WORDS_LAID):
                part = codes[at : at + WORDS_LAID]
                own = _runs(values, starts[part], sizes[part])
                own_bytes = _runs(pieces, piece_starts[own], piece_sizes[own])
                ids[n_ids : n_ids + len(own)], back[n_bytes : n_bytes + len(own_bytes)] = own, own_bytes
                n_ids, n_bytes = n_ids + len(own), n_bytes + len(own_bytes)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": pa.array(np.diff(id_ends), pa.int64()),
            "ids": column(ids, 4 * id_ends), "decoded": column(back, byte_ends),
        })

    return lay_out


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every row of ``docs``.

    ``definition`` is the text of a rank file. ``ids`` holds little-endian
    32-bit numbers, ``decoded`` the bytes they decode to, which are the text's
    own. Null and empty texts have no tokens, repeated rows are encoded each,
    special strings count as ordinary text, other columns are ignored.
    """
    texts, words = code_texts(docs, block_bytes=BLOCK_BYTES)
    split, is_long = split_pattern(), F.octet_length("word") > LONG_WORD
    long_words = words.where(is_long).select("block", "no", "word").mapInArrow(_encode_long_words(split, definition), "block bigint, packed binary")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-words.count() // WORDS_HELD))
    part = (F.crc32("word") % parts).cast("int").alias("part")
    encoded = (
        words.where(~is_long).select(part, "block", "no", "word").mapInArrow(_list_words, "part int, block bigint, packed binary")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_encode_lists(split, definition), "block bigint, packed binary")
    )
    return encoded.union(long_words).groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(
        _lay_out(definition), "doc_id bigint, n_tokens bigint, ids binary, decoded binary"
    )
