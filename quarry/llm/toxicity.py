"""Toxicity of texts after undoing disguised spellings (noisy channel).

A disguised word is read as the output of a channel that replaces letters by
look-alikes, repeats them and puts separators between them. The Viterbi
algorithm finds the likeliest original in the lattice of readings, under a
character model counted over the whole corpus. Words of the restored text are
then weighed by how surely labelled documents show them to be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import held_out
from quarry.llm.textarrays import prefix_sums, run_bounds, substring_hashes, text_buffers, word_bounds
from quarry.session import store

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
REPLACED, REPEATED, SEPARATED = math.log(0.2), math.log(0.3), math.log(0.5)

#: Bytes as the models see them: lower-case letters and bytes over 127, all else a boundary.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], dtype=np.uint8)
IS_LOOKALIKE = np.isin(np.arange(256), list(b"0123456789@$!|+"))
IS_SEPARATOR = np.isin(np.arange(256), list(b" .-_*~/"))
#: At least four letters or look-alikes, each set apart from the next by up to three separators.
APART = re.compile(r"[ .\-_*~/]+")
SPACED = re.compile(r"(?<!\w)(?:[^\W_]|[@$!|+€])(?:[ .\-_*~/]{1,3}(?:[^\W_]|[@$!|+€])){3,}(?!\w)")
#: Letters of the words that are looked for in a run of spaced letters, which may hold several.
SPACED_WORDS = range(4, 13)
LONG_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)
#: What can't be part of a disguised letter, and the length in characters up to which words are restored.
BETWEEN, WORD_LENGTH = re.compile(r"[^\w@$!|+€]+"), 30
STEM_BYTES = 6


def fold(data: np.ndarray) -> np.ndarray:
    """Lower-case letters with everything else blanked; accented Latin capitals are lower-cased too."""
    folded = FOLDED[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[capital] += 32
    return folded


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(65_536, np.int64)
    for batch in batches:
        for _, data, _ in text_buffers(batch.column(0)):
            folded = fold(data).astype(np.int32)
            counts += np.bincount(folded[:-1] * 256 + folded[1:], minlength=65_536)
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(counts[pairs])], ["pair", "n"])


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of each byte after another, from every text of the one-column ``texts``.

    Tasks return counts by pair, so at most 65,536 sums reach the driver.
    """
    counts = np.full((256, 256), 0.1)
    for row in texts.mapInArrow(_count_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[divmod(row.pair, 256)] += row.n
    return np.log(counts / counts.sum(1, keepdims=True))


def restore(seen: str, model: np.ndarray, every: bool = False) -> str:
    """The likeliest original of a disguised word.

    States of the lattice are the last letter written; a character is kept,
    replaced by a letter that it resembles, dropped as a repetition of that
    letter, or dropped as a separator. With ``every``, each letter and
    look-alike stands for a letter of its own.
    """
    best: dict[str, tuple[float, str]] = {" ": (0.0, "")}
    for sign in seen.lower():
        letters = [(sign, 0.0)] if sign.isalpha() else [(x, REPLACED) for x in LOOKALIKES.get(sign, "")]
        step: dict[str, tuple[float, str]] = {}
        for last, (chance, text) in best.items():
            options = [(letter, chance + cost + _log_chance(last, letter, model), text + letter) for letter, cost in letters]
            if not every and any(letter == last for letter, _ in letters):
                options.append((last, chance + REPEATED, text))
            if not letters or not every and sign in "!|+$@":
                options.append((last, chance + SEPARATED, text))
            for state, value, written in options:
                if state not in step or value > step[state][0]:
                    step[state] = (value, written)
        best = step or best
    return max((value + _log_chance(last, " ", model), text) for last, (value, text) in best.items())[1]


def readings(seen: str, model: np.ndarray) -> str:
    """The originals that a disguised word may have, set apart by blanks.

    Repeated signs may be one letter or, as in ``f00l``, two. Spaced letters
    don't show where words begin, so every stretch of them may be a word.
    """
    if SPACED.fullmatch(seen):
        run = APART.sub("", seen)
        if not any(map(str.isalpha, run)):
            return ""
        # Parts that overlap by a word bound the work for long runs.
        parts = (run[at : at + 64] for at in range(0, len(run), 64 - SPACED_WORDS[-1]))
        texts = {original for part in parts for original in readings(part, model).split(" ")}
        return " ".join(sorted({text[at : at + n] for text in texts for n in SPACED_WORDS for at in range(len(text) - n + 1)}))
    double = LONG_RUN.sub(r"\1\1", seen.rstrip("!"))
    return restore(seen, model) + " " + LONG_RUN.sub(r"\1\1", restore(double, model, every=True))


def _log_chance(last: str, letter: str, model: np.ndarray) -> float:
    data = last.encode()[-1:] + letter.encode()
    return float(sum(model[a, b] for a, b in zip(data, data[1:])))


def disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """Texts' numbers and the words that may be disguised.

    These are words that mix letters with look-alikes, repeat a letter or hold
    a separator between letters, and runs of letters set apart one by one. Of
    words that stay long without their repetitions, the parts between other
    signs are taken.
    """
    folded, alike, apart = fold(data), IS_LOOKALIKE[data], IS_SEPARATOR[data]
    euro = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x82) & (data[2:] == 0xAC))
    alike[euro[:, None] + np.arange(3)] = True
    letter = (folded != 32) & ~alike
    twice = np.zeros(len(data), bool)
    twice[:-1] = letter[:-1] & (data[:-1] < 128) & (folded[:-1] == folded[1:])
    twice[:-3] |= letter[:-3] & (data[:-3] >= 0xC3) & (folded[:-3] == folded[2:-1]) & (folded[1:-2] == folded[3:])
    broken = np.zeros(len(data), bool)
    broken[1:-1] = apart[1:-1] & letter[:-2] & letter[2:]
    starts, ends, _ = word_bounds(data, offsets)

    def holds(what: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(what)])
        return sums[ends] > sums[starts]

    text_of = lambda places: np.searchsorted(offsets, places, side="right") - 1
    words = np.flatnonzero(holds(letter) & holds(alike) | holds(twice) | holds(broken))
    found = []
    for text, start, end in zip(text_of(starts[words]).tolist(), starts[words].tolist(), ends[words].tolist(), strict=True):
        word = data[start:end].tobytes().decode("utf-8", "ignore").lower()
        if len(word) > WORD_LENGTH and len(word := LONG_RUN.sub(r"\1\1", word)) > WORD_LENGTH:
            found += [(text, part) for part in BETWEEN.split(word) if 0 < len(part) <= WORD_LENGTH]
        else:
            found.append((text, word))
    sign = letter | alike
    open_before, open_after = np.concatenate([[True], ~sign[:-1]]), np.concatenate([~sign[1:], [True]])
    alone = np.flatnonzero(sign & open_before & open_after)
    near = np.diff(alone) <= 4
    for text in np.unique(text_of(alone[:-3][near[:-2] & near[1:-1] & near[2:]])).tolist():
        whole = data[offsets[text] : offsets[text + 1]].tobytes().decode("utf-8", "ignore").lower()
        found += [(text, match[0]) for match in SPACED.finditer(whole)]
    return found


def word_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 48-bit hash of each word, and of the stem of each longer word."""
    folded = fold(data)
    starts, ends, first = run_bounds(folded != 32, offsets)
    owner, sums = np.repeat(np.arange(len(offsets) - 1), np.diff(first)), prefix_sums(folded)
    longer = ends - starts > STEM_BYTES
    stems = ~substring_hashes(sums, starts[longer], starts[longer] + STEM_BYTES)
    marks = np.concatenate([substring_hashes(sums, starts, ends), stems]) >> np.uint64(16)
    return np.concatenate([owner, owner[longer]]), marks.astype(np.int64)


def restored_marks(data: np.ndarray, offsets: np.ndarray, model: np.ndarray, memo: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """``word_marks`` of the texts and of the originals of their disguised words."""
    owner, marks = word_marks(data, offsets)
    hidden = disguised(data, offsets)
    if not hidden:
        return owner, marks
    if len(memo) > 200_000:
        memo.clear()
    for _, seen in hidden:
        if seen not in memo:
            memo[seen] = readings(seen, model) + " "
    originals = [memo[seen].encode() for _, seen in hidden]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in originals])])
    at, more = word_marks(np.frombuffer(b"".join(originals), np.uint8), bounds)
    return np.concatenate([owner, np.array([t for t, _ in hidden])[at]]), np.concatenate([marks, more])


def _labelled_marks(model: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, str] = {}
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for row, data, offsets in text_buffers(batch.column(1)):
                owner, marks = restored_marks(data, offsets, model, memo)
                distinct = np.unique(np.stack([marks, owner]), axis=1) if len(marks) else np.zeros((2, 0), np.int64)
                mark, start = np.unique(distinct[0], return_index=True)
                n = np.diff(np.append(start, distinct.shape[1]))
                bad = np.add.reduceat(toxic[row + distinct[1]], start) if len(start) else n
                yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(bad.astype(np.int64)), pa.array(n.astype(np.int64))], ["mark", "bad", "n"])

    return count


def toxic_marks(labelled: DataFrame, model: np.ndarray, precision: float = 0.97, most: int = 50_000) -> dict[int, float]:
    """Words and stems that mark toxic documents, with the log-odds that each lends to a document.

    ``labelled`` has ``toxic`` (0 or 1) and ``text``, each text once. At least
    the share ``precision`` of the documents with the word must be toxic, and
    so many that chance is ruled out: a word that is not toxic meets toxic
    documents as often as any does, and only one word in 100,000 is taken to
    be toxic beforehand. The ``most`` words of highest odds are returned.
    """
    shares = labelled.agg(F.avg("toxic").alias("share"), F.count(F.lit(1)).alias("n")).first()
    if not shares.n or not 0 < shares.share < 1:
        return {}
    share, sure, prior = float(shares.share), 0.98, math.log(1e-5)
    counts = labelled.select("toxic", "text").mapInArrow(_labelled_marks(model), "mark bigint, bad bigint, n bigint")
    counts = counts.groupBy("mark").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where(F.col("bad") >= precision * F.col("n"))
    odds = F.col("bad") * math.log(sure / share) + (F.col("n") - F.col("bad")) * math.log((1 - sure) / (1 - share)) + prior
    found = counts.withColumn("odds", odds).where("odds > 0").orderBy(F.desc("odds"), "mark").limit(most).collect()
    return {row.mark: min(float(row.odds), 6.0) for row in found}


def _score(model: np.ndarray, weights: dict[int, float], base: float) -> Callable:
    known = np.array(sorted(weights), np.int64)
    odds_of = np.array([weights[m] for m in known.tolist()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, str] = {}
        for batch in batches:
            odds = np.full(batch.num_rows, base)
            for row, data, offsets in text_buffers(batch.column(1)):
                if len(known) and len(data):
                    owner, marks = restored_marks(data, offsets, model, memo)
                    place = np.minimum(np.searchsorted(known, marks), len(known) - 1)
                    hits = np.unique(owner[hit] * len(known) + place[hit]) if (hit := known[place] == marks).any() else np.zeros(0, np.int64)
                    np.add.at(odds, row + hits // len(known), odds_of[hits % len(known)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.minimum(odds, 30))))], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``toxic`` 1 or 0 by ``doc_id``. The character model is
    counted over all texts; the toxic words come from about ``sample``
    labelled documents, drawn by hash, that are not held out. Null and empty
    texts, and all texts where labels of both kinds are missing, score low.
    """
    text = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = character_model(text.select("text"))
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    known = store(known, "toxic_labels")
    every = max(1, known.count() // sample)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    labelled = store(text.join(known, "doc_id").select("toxic", "text").dropDuplicates(["text"]), "toxic_texts")
    weights = toxic_marks(labelled, model)
    scored = text.mapInArrow(_score(model, weights, -2.5), "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
