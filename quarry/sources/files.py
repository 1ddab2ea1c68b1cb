"""Text files as lines, whole files as bytes, and skip-pattern files.

``scan_text_lines`` keeps each line's file and 1-based line number: Spark
reads each file split in order, so a line's number is the lines of earlier
splits of its file plus its position in its split. Only one summary row per
split is combined, and broadcast when there are few enough of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import fresh_dir

# Skip files are side inputs placed in the plan as literals; refuse lists so
# long that they stop being a side input.
MAX_PATTERNS = 10_000

# Most file splits whose line counts are broadcast when numbering lines; a
# row holds a file path and three numbers, so this stays in the tens of MB.
MAX_BROADCAST_SPLITS = 200_000

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("first_row", T.LongType()),
        T.StructField("before", T.LongType()),
    ]
)


def relative_path(uri: Column, folder: str, percent_encoded: bool = True) -> Column:
    """Path of a file below ``folder``, from the URI Spark reports for it.

    ``_metadata.file_path`` is percent-encoded; a literal ``+`` is protected
    before decoding so that it does not turn into a blank.
    """
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", folder).rstrip("/")
    root = re.sub(r"^/+", "/", root) + "/"
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))) if percent_encoded else uri
    start = F.locate(root, path) + F.lit(len(root))
    return path.substr(start, F.length(path))


def scan_text_lines(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    work_dir: str | None = None,
    max_broadcast_splits: int = MAX_BROADCAST_SPLITS,
) -> DataFrame:
    """``path, line_no, value``: one row per line of every file under ``folder``.

    Lines end at line feeds only; a carriage return, tab, form feed or
    vertical tab stays in the line. ``path`` is relative to ``folder``.
    ``line_no`` is an INT: a file of more than 2^31 lines fails the job
    rather than wrapping its line numbers.

    A first pass counts the lines of each file split and stores that small
    table under ``work_dir`` (by default a fresh folder under
    ``spark.checkpoint.dir``). A second pass numbers the lines: with at most
    ``max_broadcast_splits`` splits the table is broadcast and the lines are
    never shuffled; beyond that the lines are joined to it by a shuffle on
    (file, split), whose groups are single input splits and so never skewed.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(folder).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        raw.groupBy("file", "block")
        .agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .select("file", "block", "first_row", "before")
    )
    stored_path = work_dir or fresh_dir(spark, "line_splits")
    splits.write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.schema(SPLIT_SCHEMA).parquet(stored_path)
    side = F.broadcast(stored) if stored.count() <= max_broadcast_splits else stored
    return raw.join(side, ["file", "block"]).select(
        relative_path(F.col("file"), folder).alias("path"),
        (F.col("before") + F.col("row_id") - F.col("first_row") + 1).cast("int").alias("line_no"),
        "value",
    )


def scan_whole_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """``path, length, content``: the exact bytes of every file under ``folder``.

    One row per file, read by one task; a file may hold at most 2 GB.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        relative_path(F.col("path"), folder, percent_encoded=False).alias("path"),
        F.col("length").cast("bigint"),
        "content",
    )


def read_pattern_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Regexes from skip files, one per line, in file then line order.

    Lines end at a line feed, a carriage return or both, so files written on
    any system give the same patterns. A missing or unreadable file fails the
    read.
    """
    patterns: list[str] = []
    for path in paths:
        files = (
            spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file"), "value")
            .orderBy("file")
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        for row in files:
            lines = re.split(r"\r\n|\r|\n", row.value)
            if lines and lines[-1] == "":
                lines.pop()  # the terminator of the last line opens no new line
            patterns.extend(lines)
        _checked(patterns)
    return _checked(_first_occurrences(patterns))


def patterns_from_table(table: DataFrame, pattern: str = "pattern", order: str = "pattern_id") -> list[str]:
    """Distinct patterns of a skip-pattern table, in order of first occurrence."""
    rows = (
        table.groupBy(pattern)
        .agg(F.min(order).alias("_first"))
        .orderBy("_first")
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    return _checked([r[pattern] for r in rows])


def _first_occurrences(patterns: Sequence[str]) -> list[str]:
    seen: dict[str, None] = {}
    for p in patterns:
        seen.setdefault(p, None)
    return list(seen)


def _checked(patterns: list[str]) -> list[str]:
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns")
    return patterns
