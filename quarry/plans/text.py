"""Word-frequency jobs over the lines of text files (table ``corpus_lines``)."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import text as ops
from quarry.operators.phrases import search_phrases, write_phrase_index
from quarry.operators.relational import sort_by_key
from quarry.session import fresh_dir, read_table
from quarry.sinks.text import read_text_kv, sink_text_kv
from quarry.sources.files import patterns_from_table

log = logging.getLogger(__name__)

LINES = "corpus_lines"
PATTERNS = "skip_patterns"
PHRASES = ("end of section", "of and", "a of a", "Left blank", "siehe oben", "Дата: см. выше")


def word_count_job(lines: DataFrame, output: str) -> None:
    """Count words and write ``word<TAB>n`` lines sorted by word to a new folder."""
    sink_text_kv(ops.word_count(lines), "word", "n", output)


def word_count_cleaned_job(lines: DataFrame, patterns: list[str], case_sensitive: bool, output: str) -> int:
    """Cleaned word count written as sorted text; returns the token total ``input_words``.

    The total is observed while the sorted counts are written, as the sum of
    ``n``. Observing in the final (result) stage counts every task once even
    when lost executors make Spark re-run earlier stages, which a counter on
    the tokens themselves would count twice.
    """
    observed = Observation("word_count_cleaned")
    counts = sort_by_key(ops.word_count_cleaned(lines, patterns, case_sensitive), "word")
    counts = counts.observe(observed, F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_words"))
    sink_text_kv(counts, "word", "n", output, sort=False)
    input_words = int(observed.get.get("input_words", 0))
    log.info("input_words=%d", input_words)
    return input_words


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_text_kv(spark, path, "word", "n", T.LongType())


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of all lines, produced as sorted text and read back."""
    out = fresh_dir(spark, "word_count")
    word_count_job(read_table(spark, folder, LINES, spread=True), out)
    return _read_counts(spark, out)


def _cleaned(spark: SparkSession, folder: str, case_sensitive: bool, name: str) -> DataFrame:
    work = fresh_dir(spark, name)
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    lines = read_table(spark, folder, LINES, spread=True)
    total = word_count_cleaned_job(lines, patterns, case_sensitive, f"{work}/words")
    spark.createDataFrame([(total,)], "input_words bigint").write.parquet(f"{work}/counters")
    return _read_counts(spark, f"{work}/words")


def word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies after deleting skip-pattern matches, case kept."""
    return _cleaned(spark, folder, True, "word_count_cleaned")


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies after lower-casing and deleting skip-pattern matches."""
    return _cleaned(spark, folder, False, "word_count_folded")


def count_input_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens after skip-pattern cleaning (case kept), the cleaned count's total."""
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    return ops.count_input_words(read_table(spark, folder, LINES, spread=True), patterns, case_sensitive=True)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line lower-cased and stripped of skip-pattern matches."""
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    lines = read_table(spark, folder, LINES, spread=True).select("line_id", "value")
    return ops.clean_lines(lines, patterns, case_sensitive=False)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line and 1-based position."""
    return ops.tokenize_with_position(read_table(spark, folder, LINES, spread=True))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies within each source file."""
    return ops.word_count_by_file(read_table(spark, folder, LINES, spread=True))


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens and total tokens of all lines."""
    return ops.distinct_word_count(read_table(spark, folder, LINES, spread=True))


def line_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines and tokens per source file."""
    return ops.line_counts_by_file(read_table(spark, folder, LINES, spread=True))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens of all lines."""
    return ops.approx_distinct_words(read_table(spark, folder, LINES, spread=True))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most characteristic words of each file, after lower-casing and skip-pattern deletion."""
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    return ops.file_keywords(read_table(spark, folder, LINES, spread=True), patterns)


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred pairs of neighbouring words that belong together most clearly."""
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    return ops.word_collocations(read_table(spark, folder, LINES, spread=True), patterns)


def phrase_search(spark: SparkSession, folder: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Every place where the given phrases occur, found through an index written first."""
    index = fresh_dir(spark, "phrase_index")
    patterns = patterns_from_table(read_table(spark, folder, PATTERNS))
    write_phrase_index(read_table(spark, folder, LINES, spread=True), patterns, index)
    return search_phrases(spark, index, phrases, patterns)


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""

TOKENIZE_LINES_SQL = r"""
SELECT line_id, CAST(t.pos AS INTEGER) AS pos, t.word
FROM (
  SELECT line_id, unnest(list_zip(range(1, len(w) + 1), w)::STRUCT(pos BIGINT, word VARCHAR)[]) AS t
  FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM corpus_lines)
)
"""

WORD_COUNT_BY_FILE_SQL = r"""
SELECT path, word, count(*) AS n
FROM (SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY path, word
"""

DISTINCT_WORD_COUNT_SQL = r"""
SELECT count(DISTINCT word) AS n_words, count(word) AS n_tokens
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
"""

LINE_COUNTS_BY_FILE_SQL = r"""
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE len(regexp_extract_all(value, '[^ \t\n\r\f]+')) = 0) AS n_blank,
       CAST(sum(len(regexp_extract_all(value, '[^ \t\n\r\f]+'))) AS BIGINT) AS n_tokens
FROM corpus_lines
GROUP BY path
"""
