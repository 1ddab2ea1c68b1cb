"""Fill-in-the-middle examples: texts cut at two places, with the middle moved to the end.

Cuts fall between units, which are words of ASCII letters and single other
characters, so no word is torn. An indexable skip list over a text's units finds
the character at which a unit begins: its express lanes hold how many units and
how many characters each stretch spans, and a search descends by these widths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Stretches of a lane that one stretch of the lane above spans.
SPAN = 16

#: Output bytes after which a task hands on its rows.
BATCH_BYTES = 4 << 20

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True


class SkipList:
    """Units of a text by rank. Every lane holds the width of its stretches in units and in characters."""

    def __init__(self, widths: np.ndarray):
        """``widths``: the characters of each unit, in order."""
        self.length = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > SPAN:
            cuts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(lane, cuts) for lane in self.lanes[-1]))

    def characters_before(self, rank: int) -> int:
        """Characters of the first ``rank`` units."""
        at = units = characters = 0
        for unit_widths, character_widths in reversed(self.lanes):
            while at < len(unit_widths) and units + unit_widths[at] <= rank:
                units += unit_widths[at]
                characters += character_widths[at]
                at += 1
            at *= SPAN
        return int(characters)


def unit_widths(text: str) -> np.ndarray:
    """Characters of each unit of a text."""
    data = np.frombuffer(text.encode(), np.uint8)
    letter = IS_LETTER[data]
    begins = (data & 0xC0) != 0x80
    character = np.cumsum(begins) - 1
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.diff(character[begins], append=len(text))


def _rearrange(plain_from: int, suffix_first_below: int) -> Callable:
    def arrange(text: str, draws: list[int]) -> tuple:
        units = SkipList(unit_widths(text))
        n = units.length
        if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or draws[2] % 100 >= plain_from:
            return n, "plain", None, None, text
        first, second = (units.characters_before(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if draws[3] % 100 < suffix_first_below:
            return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows, size = [], 0
            for row in range(batch.num_rows):
                made = arrange(batch.column(1)[row].as_py() or "", batch.column(2)[row].as_py())
                rows.append((batch.column(0)[row].as_py(), *made))
                size += len(made[-1])
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows, size = [], 0

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every text cut into prefix, middle and suffix, and put together with the middle last.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n, form, prefix_chars, middle_chars, output``, a row for each row,
    with ``n`` the text's units and widths in characters. About ``percent`` of
    the texts are rearranged, of them ``suffix_first_percent`` in the form
    ``spm``, the others in the form ``psm``:

    - psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - plain: the text as it is, always so for null and empty texts (output is
      empty) and for texts that hold one of the markers

    Cuts and forms are drawn from a hash of ``seed`` and ``doc_id``, so reruns
    agree and rows of one id are cut alike if their texts are equal. Any part
    can be empty. A null id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), draws.alias("draws")).mapInArrow(
        _rearrange(percent, suffix_first_percent),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Rearranged texts hold each marker once."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
