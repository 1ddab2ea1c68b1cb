"""Heavy items of a stream, the cell grid, word pairs and long sessions, against brute force."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import clean_line, tokens
from quarry.operators.text import promising_pairs, score_pairs, word_collocations
from quarry.plans import cells, streams, text
from quarry.session import read_table
from quarry.sinks.cell_grid import cells_of_time, cells_of_writer, write_cell_grid
from quarry.sources.files import patterns_from_table
from quarry.streaming import AVAILABLE_NOW
from quarry.streaming.common import finish, message_events
from quarry.streaming.heavy import read_heavy_items, read_summary, start_heavy_items


def test_heavy_items_stay_within_the_error(spark, scratch):
    """Made-up items whose weights change from batch to batch; the query restarts before each."""
    error, seen = 0.02, Counter()
    for batch in range(4):
        rows = spark.range(3000).selectExpr(
            f"case when hash(id, {batch}) % 10 = 0 then 'a' when id % 17 = {batch} then 'b{batch}' else concat('x', abs(hash(id, {batch})) % 900) end as item")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/items")
        seen = Counter(r["item"] for r in spark.read.parquet(f"{scratch}/items").collect())
        items = spark.readStream.schema("item string").parquet(f"{scratch}/items")
        finish(start_heavy_items(items, f"{scratch}/summary", f"{scratch}/checkpoint", error, AVAILABLE_NOW))
        total = sum(seen.values())
        kept = read_summary(spark, f"{scratch}/summary").collect()
        assert len(kept) <= 1 / error and {r.total for r in kept} == {total}
        assert all(0 <= seen[r["item"]] - r.n <= error * total for r in kept)
        listed = {r["item"] for r in read_heavy_items(spark, f"{scratch}/summary", 0.05, error).collect()}
        assert {i for i, n in seen.items() if n >= 0.05 * total} <= listed <= {i for i, n in seen.items() if n >= 0.03 * total}
    assert "a" in listed


def test_items_of_equal_weight_keep_the_total(spark, scratch):
    spark.range(500).selectExpr("cast(id as string) as item").coalesce(1).write.parquet(f"{scratch}/items")
    items = spark.readStream.schema("item string").parquet(f"{scratch}/items")
    finish(start_heavy_items(items, f"{scratch}/summary", f"{scratch}/checkpoint", 0.1, AVAILABLE_NOW))
    assert [(r.n, r.total) for r in read_summary(spark, f"{scratch}/summary").collect()] == [(0, 500)]


def test_heavy_addresses(spark, sf001):
    seen = Counter(r.ip for r in message_events(read_table(spark, sf001, "topic_messages"), ["ip"]).select("ip").collect() if r.ip)
    total = sum(seen.values())
    got = {r.ip: r.n_events for r in streams.stream_heavy_addresses(spark, sf001).collect()}
    assert {i for i, n in seen.items() if n >= 0.005 * total} <= set(got) <= {i for i, n in seen.items() if n >= 0.0045 * total}
    assert all(abs(seen[i] - n) <= 0.0005 * total for i, n in got.items())


def test_cells_are_found_by_writer_and_by_time(spark, sf001):
    every = cells.cell_bulk_load(spark, sf001).collect()
    writer, written = (lambda r: r.row_key.rpartition(":")[0]), (lambda r: int(r.row_key.rpartition(":")[2]))
    last = max(map(written, every))
    want = [("writer", *r) for r in every if writer(r) == "pool-1-thread-3"] + [("time", *r) for r in every if written(r) >= last - 3_600_000]
    assert sorted(map(tuple, cells.cells_by_writer_or_time(spark, sf001).collect())) == sorted(want)


def test_cell_lookups_open_few_files(spark, scratch):
    """Made-up cells, a third of them of one writer."""
    table = spark.range(6000).selectExpr(
        "cast(id as string) as row_key", "'f' as family", "'q' as qualifier", "'v' as value", "id as version",
        "concat('w', case when id % 3 = 0 then 0 else id % 40 end) as writer", "timestamp_seconds(1780000000 + id * 60) as written_at")
    write_cell_grid(table, f"{scratch}/grid", 8)
    files = len(spark.read.parquet(f"{scratch}/grid/cells").inputFiles())
    one = table.where("version = 3000").first().written_at
    opened = lambda df: df.select(F.input_file_name().alias("f"), "version").distinct()
    for found, want in ((cells_of_writer(spark, f"{scratch}/grid", "w0", 8), table.where("writer = 'w0'")),
                        (cells_of_time(spark, f"{scratch}/grid", one, one), table.where("version = 3000"))):
        assert sorted(r.version for r in found.collect()) == sorted(r.version for r in want.collect())
        assert opened(found).select("f").distinct().count() <= files / 4


def test_empty_cell_grid(spark, scratch):
    none = spark.createDataFrame([], "row_key string, family string, qualifier string, value string, version bigint, writer string, written_at timestamp")
    write_cell_grid(none, f"{scratch}/grid")
    assert cells_of_writer(spark, f"{scratch}/grid", "w").count() == 0


def test_collocations(spark, sf0001):
    patterns = patterns_from_table(read_table(spark, sf0001, "skip_patterns"))
    lines = read_table(spark, sf0001, "corpus_lines").select(tokens(clean_line("value", patterns, False)).alias("w")).collect()
    pairs = Counter(p for r in lines for p in zip(r.w, r.w[1:]))
    rows, columns, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        rows[a] += n
        columns[b] += n
    scored = []
    for (a, b), n in pairs.items():
        r, c = rows[a], columns[b]
        parts = [(n, r, c), (r - n, r, total - c), (c - n, total - r, c), (total - r - c + n, total - r, total - c)]
        if n * total > r * c:
            scored.append((-2 * sum(o * math.log(o * total / (x * y)) for o, x, y in parts if o), a, b, n))
    want = sorted(scored)[:100]
    got = text.word_collocations(spark, sf0001).collect()
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert [r.score for r in got] == pytest.approx([-w[0] for w in want], abs=2e-3)
    exact = {w[1:3]: w for w in scored}
    for r in got:
        assert r.n == exact[r.first_word, r.second_word][3] and r.score == pytest.approx(-exact[r.first_word, r.second_word][0], abs=2e-3)


def test_pairs_of_unusual_words_come_apart_as_they_were(spark):
    """Made-up lines; no-break spaces and vertical tabs are parts of words, and some lines have no pair."""
    lines = spark.createDataFrame([("a\u00a0b c",), ("a\u00a0b  c\td\x0be",), ("x",), ("",), (None,), ("y z",)], "value string")
    assert {(r.first_word, r.second_word): r.n for r in word_collocations(lines, []).collect()} == {("a\u00a0b", "c"): 2, ("c", "d\x0be"): 1, ("y", "z"): 1}
    assert word_collocations(lines.where("value = 'x'"), []).count() == 0


def test_few_pairs_are_joined_to_the_totals_of_all_words(spark):
    """Made-up text: many chance pairs of frequent and rare words, and some fixed expressions."""
    draw = random.Random(3)
    chance = [(f"w{int(draw.paretovariate(0.7))}", f"w{int(draw.paretovariate(0.7))}") for _ in range(6000)]
    counts = Counter(chance + [(f"x{k}", f"y{k}") for k in range(12) for _ in range(5 + k)])
    pairs = spark.createDataFrame([(*p, n) for p, n in counts.items()], "first_word string, second_word string, n bigint")
    firsts, seconds = pairs.groupBy("first_word").agg(F.sum("n").alias("row")), pairs.groupBy("second_word").agg(F.sum("n").alias("column"))
    best = lambda found: [tuple(r) for r in score_pairs(found.join(firsts, "first_word").join(seconds, "second_word"), counts.total()).orderBy(F.desc("score"), "first_word", "second_word").limit(10).collect()]
    for frequent in (3, 300, 1000, 100_000):
        found = promising_pairs(pairs, firsts, seconds, counts.total(), 10, frequent)
        assert best(found) == best(pairs)
        if frequent >= 1000:
            assert found.count() < len(counts) / 10
    assert promising_pairs(pairs, firsts, seconds, counts.total(), len(counts) + 1).count() == len(counts)
