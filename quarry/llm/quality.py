"""Quality scores learned from preference pairs (Bradley-Terry model).

The chance that one document is preferred to another is the logistic function
of the difference of their scores, a score being a weighted sum of features of
the text. The weights are fitted to all pairs of a good and a bad labelled
document; a quantile of the good ones' scores then sets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.textarrays import shingle_hashes, text_buffers, word_bounds
from quarry.session import store

FEATURES = [
    "upper_share", "digit_share", "symbol_share", "space_share", "line_share",
    "word_length", "distinct_words", "distinct_triples", "log_words",
]


def _byte_classes() -> np.ndarray:
    """Class of each byte: upper case, digit, symbol, white space, line end (bytes over 127 are letters)."""
    codes = np.arange(256)
    upper, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    lower, space = (codes >= 97) & (codes <= 122), np.isin(codes, [32, 9, 10, 11, 12, 13])
    symbol = (codes < 128) & ~(upper | digit | lower | space)
    return np.stack([upper, digit, symbol, space, codes == 10])


BYTE_CLASSES = _byte_classes()

#: Rows whose scores agree to this part of a unit are added up before they are compared; beyond the range all count as alike.
SCORE_LEVELS = 32
SCORE_RANGE = 30.0


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a flat byte array."""
    size = np.maximum(1, np.diff(offsets))
    columns = []
    for members in BYTE_CLASSES:
        running = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        columns.append(np.diff(running[offsets]) / size)
    starts, ends, first = word_bounds(data, offsets)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    words = np.diff(first)
    some = np.maximum(1, words)
    columns.append(np.minimum(50, np.diff(lengths[first]) / some))
    for n in (1, 3):
        columns.append(np.diff(shingle_hashes(data, offsets, n)[1]) / np.maximum(1, words - n + 1))
    columns.append(np.log1p(words))
    return np.stack(columns, axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_buffers(batch.column(1)):
            values = text_features(data, offsets)
            ids = batch.column(0).slice(row, len(values))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values.T)], ["doc_id", *FEATURES])


def _score(weights: np.ndarray) -> Column:
    return sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))


def fit_preferences(learned: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights of ``FEATURES`` that make the good rows of ``learned`` win against the bad ones.

    The logistic loss over all pairs of a good and a bad row (``quality`` 1 and
    0) is brought down by Newton's method. The chance that one row wins depends
    on the scores alone, so each step adds up the rows of like score first: it
    reads every row once and gets back at most a few thousand sums, however
    many rows there are.
    """
    terms = [F.lit(1.0), *map(F.col, FEATURES)]
    upper = np.triu_indices(len(terms))
    products = [F.sum(terms[i] * terms[j]) for i, j in zip(*upper, strict=True)]
    weights = np.zeros(len(FEATURES))
    for _ in range(30):
        level = F.round(F.greatest(F.least(_score(weights), F.lit(SCORE_RANGE)), F.lit(-SCORE_RANGE)) * SCORE_LEVELS)
        sums = learned.groupBy("quality", level.alias("level")).agg(*products).toPandas().sort_values(["quality", "level"])
        moments = np.zeros((len(sums), len(terms), len(terms)))
        moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = sums.iloc[:, 2:].to_numpy(float)
        good, bad = moments[sums["quality"] == 1], moments[sums["quality"] == 0]
        n_good, n_bad, x_good, x_bad = good[:, 0, 0], bad[:, 0, 0], good[:, 0, 1:], bad[:, 0, 1:]
        margin = (x_good @ weights / n_good)[:, None] - (x_bad @ weights / n_bad)[None]
        wins = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        pairs, doubt = n_good.sum() * n_bad.sum(), wins * (1 - wins)
        slope = ((1 - wins) @ n_bad @ x_good - n_good @ (1 - wins) @ x_bad) / pairs - penalty * weights
        crossed = x_good.T @ doubt @ x_bad
        curve = np.tensordot(doubt @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ doubt, bad[:, 1:, 1:], 1) - crossed - crossed.T
        step = np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, losses: float = 0.005
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``quality`` 1 or 0 by ``doc_id``; all labelled documents
    that are not held out are learned from. ``threshold`` is the score that documents must reach; it is put where
    the share ``losses`` of the good labelled documents falls short, or lower,
    half-way to the best of the bad ones, where the two kinds lie apart. Null and
    empty texts are scored as texts without words. Without labels of both kinds
    every score is 0.5.
    """
    text = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ddl = "doc_id bigint, " + ", ".join(f"{name} double" for name in FEATURES)
    features = store(text.mapInArrow(_features, ddl), "quality_features")
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    learned = store(features.join(known.dropDuplicates(["doc_id"]), "doc_id").select("quality", *FEATURES), "labelled_features")
    about = learned.agg(F.countDistinct("quality").alias("kinds"), *(f(n).alias(f"{f.__name__}_{n}") for f in (F.avg, F.stddev_pop) for n in FEATURES)).first()
    score = F.lit(0.5)
    if about.kinds == 2:
        centre, spread = np.array(about[1:], float).reshape(2, -1)
        spread = spread + 1e-9
        scaled = learned.select("quality", *(((F.col(n) - float(c)) / float(s)).alias(n) for n, c, s in zip(FEATURES, centre, spread, strict=True)))
        weights = fit_preferences(scaled)
        ends = F.percentile_approx(_score(weights), [losses, 1 - losses], 100_000).alias("ends")
        ends = {row.quality: row.ends for row in scaled.groupBy("quality").agg(ends).collect()}
        least = min(ends[1][0], (ends[1][0] + ends[0][1]) / 2)
        shift = float(np.log(threshold / (1 - threshold)) - least - centre / spread @ weights)
        score = 1 / (1 + F.exp(-(_score(weights / spread) + shift)))
    return features.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
