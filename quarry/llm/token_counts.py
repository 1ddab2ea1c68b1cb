"""Token counts of texts, with each distinct word tokenized once.

The words of the corpus are shuffled by word, the tokenizer counts the pieces
of each distinct word once, and the counts return to the texts' word
frequencies, where a product sum gives the tokens of a text. No text's ids are
ever built.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.words import code_texts, unpack


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def special_strings(definition: str) -> list[str]:
    """The strings that a tokenizer definition turns into tokens of their own, wherever they occur."""
    return [t["content"] for t in json.loads(definition).get("added_tokens", [])]


def _count_pieces(definition: str) -> Callable:
    """Pieces of each row's word; equal words lie next to each other, so each is encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last, last_count = _tokenizer(definition), None, 0
        for batch in batches:
            coded = batch.column(2).dictionary_encode()
            words = [w.decode() for w in coded.dictionary.to_pylist()]
            if not words:
                continue
            known = int(words[0] == last)
            counts = [last_count] * known + [len(e.ids) for e in tokenizer.encode_batch_fast(words[known:], add_special_tokens=False)]
            last, last_count = words[-1], counts[-1]
            pieces = np.array(counts, np.int32)[coded.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pieces)], ["block", "no", "pieces"])

    return count


def _sum_pieces(words: pa.Table, texts: pa.Table) -> pa.Table:
    """Tokens of one block's texts: frequencies times pieces."""
    pieces = np.zeros(words.num_rows, np.int64)
    pieces[words["no"].to_numpy()] = words["pieces"].to_numpy()
    totals = [
        int(pieces[np.cumsum(unpack(codes))] @ unpack(times)) if codes else 0
        for codes, times in zip(texts["codes"].to_pylist(), texts["times"].to_pylist(), strict=True)
    ]
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": texts["n_bytes"], "n_tokens": pa.array(totals, pa.int64())})


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``definition`` is the JSON of a byte-level BPE tokenizer of the
    ``tokenizers`` library (its text, so that executors need no file). Counts
    equal ``encode(text, add_special_tokens=False)`` of the whole text; null
    and empty texts have no tokens, repeated rows are counted each, and other
    columns are ignored.
    """
    texts, words = code_texts(docs, special_strings(definition), frequencies=True)
    pieces = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        _count_pieces(definition), "block bigint, no int, pieces int"
    )
    return pieces.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(
        _sum_pieces, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
