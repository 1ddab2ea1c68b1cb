"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source's documents lie on a line of tokens, in an order drawn from a seed
and cut into shards, and each line is cut into blocks of equal size. Sources,
and then the shards of each source, receive whole blocks by highest quotients
(weight divided by 1, 3, 5, ...). A shard takes its quota as one run of blocks
that starts at a seeded place and goes on at the beginning of the line, so all
but the two documents at the ends of the run are taken whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``.

    Sources in code-point order, null last, have the given weights in turn and
    share ``share`` times the total size by weight. No target exceeds ``most``
    times its source's size; what is above is shared out again by weight until
    no target is above. Works on one row per source.

    Filling up: with sources ordered by size per weight, a source is at its
    limit exactly when the level that the remaining sources would reach,
    (what is left) / (their weights), is not below its own limit per weight.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("_per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    return (
        sources.withColumn("_weight", F.element_at(F.lit([float(w) for w in weights]), (place + 1).cast("int")))
        .withColumn("_limit", limit)
        .withColumn("_per_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_per_weight"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_per_weight", "_level")
    )


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats of each party by the ``seats`` highest quotients weight / (2 k + 1).

    A divisor found by bisection gives all seats but those whose quotients lie
    next to it; these go one by one to the highest quotient, ties to the first.
    """
    weights = np.asarray(weights, dtype=float)
    given = np.zeros(len(weights), dtype=np.int64)
    if seats <= 0 or not (weights > 0).any():
        return given
    seats_at = lambda divisor: np.floor(weights / divisor + 0.5).astype(np.int64)
    low, high = weights.sum() / (2.0 * seats + 2 * len(weights)), 2.0 * weights.max() + 1
    for _ in range(100):
        middle = (low + high) / 2
        if seats_at(middle).sum() > seats:
            low = middle
        else:
            high = middle
    given = seats_at(high)
    for _ in range(seats - int(given.sum())):
        given[np.argmax(weights / (2 * given + 1))] += 1
    return given


def _quotas(level: list[str], weight: str, house: str, out: str):
    """For ``applyInPandas``: apportion the group's ``house`` blocks among its rows by ``weight``."""

    def apportion(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(level, na_position="last", ignore_index=True)
        return rows.assign(**{out: sainte_lague(rows[weight].to_numpy(), int(rows[house].iloc[0]))})

    return apportion


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
    block: int = 64, shard: int = 10_000_000, seed: int = 0,
) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``weights``, ``share`` and ``most`` set the targets (see
    ``source_targets``), ``block`` is the block size in words and ``shard`` the
    size in words at which a source is split, so that a source with a third of
    all documents is spread over many tasks. Texts without words take part
    with size 0, null is a source of its own, and repeated rows count each.

    Returns per row ``doc_id, size, source_size, target, taken`` and how the
    words are taken: ``copies`` whole copies, and the words ``part_from`` up to
    ``part_to`` (0-based, end exclusive, empty when equal) once more, or, when
    ``part_to`` is less, those from ``part_from`` on and those before ``part_to``.
    """
    sizes = store(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")),
        "mix_sizes",
    )
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = (
        sources.withColumn("_house", F.round(F.sum("target").over(Window.partitionBy()) / block).cast("bigint"))
        .withColumn("_shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard)).cast("bigint"))
    )
    columns = "source string, source_size bigint, target double, _house bigint, _shards bigint, _blocks bigint"
    sources = store(sources.groupBy().applyInPandas(_quotas(["source"], "target", "_house", "_blocks"), columns), "mix_sources")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = sizes.join(sources, same(sizes, sources)).drop(sources["source"])
    placed = placed.withColumn("_shard", F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.col("_shards")))
    shards = (
        placed.groupBy("source", "_shard", "_blocks").agg(F.sum("size").alias("_shard_size"))
        .groupBy("source").applyInPandas(
            _quotas(["_shard"], "_shard_size", "_blocks", "_quota"),
            "source string, _shard bigint, _blocks bigint, _shard_size bigint, _quota bigint",
        )
        .select(F.col("source").alias("_source"), F.col("_shard").alias("_of"), "_shard_size", "_quota")
    )
    placed = placed.join(shards, placed["source"].eqNullSafe(shards["_source"]) & (placed["_shard"] == shards["_of"]))

    # The line of a shard: documents in seeded order. Its run of blocks starts at a seeded block.
    line = Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed), F.col("doc_id")), "doc_id", "size")
    n_words = F.col("_shard_size")
    wanted = F.least(F.col("_quota") * block, (n_words * most).cast("bigint"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source"), F.col("_shard")), F.greatest(F.lit(1), F.ceil(n_words / block))) * block
    placed = (
        placed.withColumn("_to", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_from", F.col("_to") - F.col("size"))
        .withColumn("copies", F.when(n_words > 0, F.floor(wanted / n_words)).otherwise(0).cast("int"))
        .withColumn("_start", start)
        .withColumn("_end", F.col("_start") + wanted - F.col("copies") * n_words)
    )
    inside = lambda at, shift: F.least(F.greatest(F.col(at) - shift - F.col("_from"), F.lit(0)), F.col("size"))
    # The run may pass the end of the line; its second piece then lies at the beginning.
    first_from, first_to = inside("_start", F.lit(0)), inside("_end", F.lit(0))
    second_to = inside("_end", n_words)
    wraps = (second_to > 0) & (first_to > first_from)
    part_from = F.when((second_to > 0) & ~wraps, F.lit(0)).otherwise(first_from)
    part_to = F.when(second_to > 0, second_to).otherwise(first_to)
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + first_to - first_from + second_to).cast("bigint").alias("taken"),
        "copies", part_from.cast("int").alias("part_from"), part_to.cast("int").alias("part_to"),
    )


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document taken twice gives two rows. One taken in part has the words it
    gives, with the white space that follows each; ``n_chars``, if there, is
    set anew. ``doc_id`` must be unique; repeated rows are taken as one.
    """
    words = lambda: F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    begin, end = F.col("_part_from"), F.col("_part_to")
    between = lambda: F.array_join(F.slice(words(), begin + 1, end - begin), "")
    around = lambda: F.concat_ws(" ", F.array_join(F.slice(words(), begin + 1, F.col("_size").cast("int") - begin), ""), F.array_join(F.slice(words(), F.lit(1), end), ""))
    size = F.col("_size")
    part = (
        F.when((begin == 0) & (end == size), F.col("text"))
        .when(end > begin, between()).when(end < begin, around())
    )
    plan = mixed.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"),
        F.col("part_from").alias("_part_from"), F.col("part_to").alias("_part_to"),
        F.explode(F.sequence(F.lit(0), F.col("copies"))).alias("_copy"), F.col("copies").alias("_copies"),
    ).where((F.col("_copy") < F.col("_copies")) | (begin != end)).dropDuplicates(["_id", "_copy"])
    text = F.when(F.col("_copy") < F.col("_copies"), F.col("text")).otherwise(part)
    out = docs.join(plan, F.col("doc_id") == F.col("_id")).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
