"""As-of joins, phrase index, distinct devices by period and temperature breaks, against brute force."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.functions.text import clean_line, tokens
from quarry.operators.events import click_events
from quarry.operators.ordered import as_of
from quarry.operators.phrases import search_phrases, write_phrase_index
from quarry.plans import clicks, text
from quarry.session import read_table
from quarry.sources.files import patterns_from_table
from tests.helpers import plan_text


def timed(e):
    return re.fullmatch("[0-9]{13}", e.ts or "")


def test_as_of_join_of_one_busy_key(spark):
    at = "abs(hash(id, {})) % 40 * 1000000"
    rows = spark.range(600).selectExpr("id", "'busy' as k", f"{at.format(1)} as at")
    known = spark.range(50).selectExpr("'busy' as k", f"{at.format(2)} as at", "concat('v', id % 5) as v")
    by_time = defaultdict(set)
    for r in known.collect():
        by_time[r["at"]].add(r.v)
    for r in as_of(rows, known, "k", "at", "v").collect():
        last = max((t for t in by_time if t <= r["at"]), default=None)
        assert (r.known_at, r.v) == (last, None if last is None else min(by_time[last]))


def test_phrases_are_found_where_a_scan_finds_them(spark, sf001, scratch):
    patterns = patterns_from_table(read_table(spark, sf001, "skip_patterns"))
    lines = read_table(spark, sf001, "corpus_lines")
    clean = lambda df: df.select("id", tokens(clean_line("t", patterns, False)).alias("w")).collect()
    own = {r.id: r.w for r in clean(lines.selectExpr("line_id as id", "value as t"))}
    phrases = [*text.PHRASES, "...", "", "OF", "of of of"]
    parts = {r.id: r.w for r in clean(spark.createDataFrame([(p, p) for p in phrases], "id string, t string"))}
    want = [
        (phrase, line, at + 1)
        for phrase, words in parts.items() if words
        for line, w in own.items() for at in range(len(w) - len(words) + 1) if w[at : at + len(words)] == words
    ]
    write_phrase_index(lines, patterns, f"{scratch}/index")
    found = search_phrases(spark, f"{scratch}/index", phrases, patterns)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert {w[0] for w in want} >= {"of and", "OF"}
    scan = plan_text(search_phrases(spark, f"{scratch}/index", ["siehe oben"], patterns))
    assert "PartitionFilters: [bucket" in scan or "PartitionFilters: [isnotnull(bucket" in scan
    assert "In(word" in scan or "EqualTo(word" in scan


def test_a_word_of_every_line_is_spread_over_tasks(spark, scratch):
    lines = spark.range(0, 20_000, 1, 8).selectExpr("id as line_id", "'so so' as value")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "20kb")
    try:
        write_phrase_index(lines, [], f"{scratch}/index")
    finally:
        spark.conf.unset(size)
    assert len(spark.read.parquet(f"{scratch}/index").inputFiles()) > 3
    found = search_phrases(spark, f"{scratch}/index", ["so so"], [])
    assert found.where("pos = 1").count() == found.count() == 20_000
    assert "hashpartitioning(word" not in plan_text(found)


def test_devices_of_every_period(spark, sf0001):
    seen = defaultdict(lambda: defaultdict(set))
    for e in click_events(read_table(spark, sf0001, "click_log"), fields=("ak", "udid", "ts")).collect():
        if e.udid and timed(e):
            seen[e.ak][dt.date(1970, 1, 1) + dt.timedelta(int(e.ts) // 86_400_000)].add(e.udid)
    want = [
        (ak, a, b, len(set().union(*(devices for day, devices in days.items() if a <= day <= b))))
        for ak, days in seen.items() for a in days for b in days if a <= b
    ]
    assert sorted(map(tuple, clicks.distinct_devices_by_period(spark, sf0001).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("value, good", [
    ('{"ak":"a"} {"ak":"b"}', False), ('{"ak":"a"}}', False), ('{"ak":"{"}}', False), ('{"ak":"a"},{"ak":"b"}', False), ('{"ak":"a"}]}', False),
    ('{"ak":"a"} "x" {"b":1}', False), ('{"ak":"}{"}', True), ('{"ak":"}"}  ', True), ('{"param":{"x":{"y":"}} {"}}}', True), ('{ak:"a {", "x":[{},{}]}', True),
])
def test_only_one_object_is_an_event(spark, value, good):
    found = click_events(spark.createDataFrame([(1, value)], "line_id bigint, value string"))
    assert found.count() == good
