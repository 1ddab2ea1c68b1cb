"""Word counting over text lines: tokenizing, cleaning, counting.

All counting is a partial aggregate per task followed by a final aggregate per
key, so frequent words (the heavy tail of natural text) are combined before
the shuffle and never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import clean_line, token_count, tokens
from quarry.session import store


def tokenize(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (``word``), keeping the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokens(F.col(column))).alias("word"))


def tokenize_with_position(lines: DataFrame, column: str = "value", key: str = "line_id") -> DataFrame:
    """One row per token: the line's key, ``pos`` (1-based) and ``word``."""
    return lines.select(key, F.posexplode(tokens(F.col(column))).alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def clean_lines(
    lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = True, column: str = "value"
) -> DataFrame:
    """Replace ``column`` by the line after case folding and skip-pattern deletion."""
    return lines.withColumn(column, clean_line(F.col(column), patterns, case_sensitive))


def count_words(tokens_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``word, n`` (optionally per ``by`` columns): occurrences of each token."""
    return tokens_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Word frequencies of whitespace-separated tokens; case and punctuation kept."""
    return count_words(tokenize(lines, column))


def word_count_cleaned(
    lines: DataFrame,
    patterns: Sequence[str],
    case_sensitive: bool = True,
    column: str = "value",
) -> DataFrame:
    """Word frequencies after case folding and skip-pattern deletion.

    The sum of ``n`` is the job-wide token total (``input_words``).
    """
    per_line = lines.select(tokens(clean_line(F.col(column), patterns, case_sensitive)).alias("_tokens"))
    # A plain explode of a column makes the optimizer infer a "has tokens"
    # filter and push it, with the whole cleaning expression, below an earlier
    # repartition, so every line would be cleaned twice. explode_outer infers
    # nothing; its null rows (lines without tokens) are dropped afterwards.
    words = per_line.select(F.explode_outer("_tokens").alias("word")).where(F.col("word").isNotNull())
    return count_words(words)


def count_input_words(
    lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = True, column: str = "value"
) -> DataFrame:
    """One row, ``input_words``: tokens after cleaning, without one row per token."""
    cleaned = clean_line(F.col(column), patterns, case_sensitive)
    return lines.agg(F.coalesce(F.sum(token_count(cleaned)), F.lit(0)).cast("bigint").alias("input_words"))


def word_count_by_file(lines: DataFrame, path: str = "path", column: str = "value") -> DataFrame:
    """``path, word, n``: word frequencies within each source file."""
    return count_words(tokenize(lines, column, keep=[path]), by=[path])


def distinct_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: ``n_words`` distinct tokens and ``n_tokens`` tokens."""
    return word_count(lines, column).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def approx_distinct_words(lines: DataFrame, column: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row, ``approx_words``: a HyperLogLog++ estimate of distinct tokens.

    Sketches merge by taking register maxima, so the estimate does not depend
    on how the input is split or ordered. ``rsd`` 0.01 keeps the error well
    inside 5%.
    """
    return tokenize(lines, column).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_words")
    )


def line_counts_by_file(lines: DataFrame, path: str = "path", column: str = "value") -> DataFrame:
    """``path, n_lines, n_blank, n_tokens`` per source file, in one aggregate."""
    n = token_count(F.col(column))
    return lines.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(n == 0, F.lit(1))).alias("n_blank"),
        F.sum(n).cast("bigint").alias("n_tokens"),
    )


def file_keywords(lines: DataFrame, patterns: Sequence[str], most: int = 10, hashed: int = 500_000) -> DataFrame:
    """``path, rank, word, n, score``: words frequent in a file and rare in the others.

    The score is ``n * ln(files / files with the word)``, rounded to 6 decimals;
    ties go to the lesser word, and words of every file are left out. Lines are
    cleaned once: the counts per file are stored, then read for both factors.

    Each task looks up its words in a hash table, which has a row for each word,
    instead of sorting the words of all files. With more than ``hashed`` words for
    each shuffle partition it sorts them, as a sort can spill.
    """
    cleaned = lines.select("path", tokens(clean_line(F.col("value"), patterns, False)).alias("_tokens"))
    words = cleaned.select("path", F.explode_outer("_tokens").alias("word")).where(F.col("word").isNotNull())
    counts = store(count_words(words, by=["path"]), "file_words")
    files = lines.select("path").distinct().count()
    spread = store(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files_with")), "word_files")
    if spread.count() <= hashed * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        spread = spread.hint("shuffle_hash")
    score = F.round(F.col("n") * F.log(F.lit(files) / F.col("files_with")), 6)
    order = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (
        counts.join(spread, "word").withColumn("score", score).where("score > 0")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .select("path", "rank", "word", "n", "score")
    )


def word_collocations(lines: DataFrame, patterns: Sequence[str], most: int = 100) -> DataFrame:
    """``rank, first_word, second_word, n, score``: neighbouring words that belong together most clearly.

    The score is the log-likelihood ratio of the pair's 2 x 2 table: how much
    better the counts fit words that depend on each other than words that don't.
    Pairs met no more often than chance has it are left out; ties go to the
    lesser words. Lines are cleaned once, and all counts come from the stored
    counts of pairs. Only pairs that can be among the best are joined to the
    totals of all words, so most pairs are shuffled once, to be counted.
    """
    words = F.col("_tokens")
    cleaned = lines.select(tokens(clean_line(F.col("value"), patterns, False)).alias("_tokens"))
    after = F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda word, at: F.concat_ws(" ", F.get(words, at), word))
    pairs = cleaned.select(F.explode_outer(after).alias("pair")).where(F.col("pair").isNotNull())
    # Counted as one text, a pair takes less room in the shuffle; words hold no spaces, so it comes apart as it was.
    first, second = (F.substring_index("pair", " ", k).alias(name) for k, name in ((1, "first_word"), (-1, "second_word")))
    pairs = store(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).select(first, second, "n"), "word_pairs")
    firsts = store(pairs.groupBy("first_word").agg(F.sum("n").alias("row")), "first_words")
    seconds = store(pairs.groupBy("second_word").agg(F.sum("n").alias("column")), "second_words")
    total = firsts.agg(F.sum("row")).first()[0] or 0
    scored = score_pairs(promising_pairs(pairs, firsts, seconds, total, most).join(firsts, "first_word").join(seconds, "second_word"), total)
    best = scored.orderBy(F.desc("score"), "first_word", "second_word").limit(most)
    order = Window.orderBy(F.desc("score"), "first_word", "second_word")  # of at most ``most`` rows
    return best.select(F.row_number().over(order).alias("rank"), "first_word", "second_word", "n", "score")


def promising_pairs(pairs: DataFrame, firsts: DataFrame, seconds: DataFrame, total: int, most: int, frequent: int = 100_000) -> DataFrame:
    """The ``pairs`` that can be among the ``most`` with the greatest score, found without shuffling them.

    Words in more than one of ``frequent`` pairs are broadcast with their totals;
    there are never more than ``frequent`` of them, however long the text is.
    Pairs of two such words have their exact score, and the best of these set
    the least score that counts. A rarer word is taken to occur in this pair
    only. That gives the greatest score that the pair can have, as a pair's
    score falls when its words also occur elsewhere.
    """
    rows = F.broadcast(firsts.where(F.col("row") > total / frequent))
    columns = F.broadcast(seconds.where(F.col("column") > total / frequent))
    known = pairs.join(rows, "first_word", "left").join(columns, "second_word", "left")
    exact = score_pairs(known.where("row is not null and column is not null"), total)
    best = [r.score for r in exact.select("score").orderBy(F.desc("score")).limit(most).collect()]
    if len(best) < most:
        return pairs
    least = min(best, default=0.0) - 1  # leaves room for rounding in sums of large terms
    bounds = known.withColumns({"row": F.greatest("row", "n"), "column": F.greatest("column", "n")})
    return score_pairs(bounds, total).where(F.col("score") >= least).select(pairs.columns)


def score_pairs(pairs: DataFrame, total: int) -> DataFrame:
    """Add the log-likelihood ratio ``score`` to pairs met more often than chance has it, and drop the others.

    ``row`` and ``column`` are the numbers of pairs with the same first and the
    same second word, and ``total`` is that of all pairs.
    """
    n, row, column, every = F.col("n"), F.col("row"), F.col("column"), F.lit(total)
    cells = [(n, row, column), (row - n, row, every - column), (column - n, every - row, column), (every - row - column + n, every - row, every - column)]
    # Products of counts exceed 64 bits, so they are taken as doubles.
    part = lambda seen, a, b: F.when(seen > 0, seen * F.log(seen.cast("double") * every / (a.cast("double") * b))).otherwise(F.lit(0.0))
    score = F.round(2 * sum((part(*cell) for cell in cells), F.lit(0.0)), 3)
    return pairs.where(n.cast("double") * every > row.cast("double") * column).withColumn("score", score)
