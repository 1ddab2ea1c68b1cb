"""Tables that streams keep up to date, against plain Python, for any batches and after restarts."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators.events import click_events
from quarry.session import read_table
from quarry.sources.messages import MESSAGE_SCHEMA, file_line_stream, file_message_stream
from quarry.streaming import AVAILABLE_NOW
from quarry.streaming.common import finish
from quarry.streaming.history import read_idle_sessions, read_key_history, start_idle_sessions, start_key_history

HOUR = 3_600_000


def arrive(table, folder, part, parts=3):
    """Write one part of a table's rows as new files; parts are drawn at random, so most events come late."""
    table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_table(spark, sf001, "session_log")


@pytest.fixture(scope="module")
def events(lines):
    found = click_events(lines, fields=("op", "sid", "udid", "ts", "param")).collect()
    return [e for e in found if re.fullmatch("[0-9]{13}", e.ts or "")]


def test_idle_sessions(spark, lines, events, scratch):
    seen = defaultdict(list)
    for e in events:
        if e.udid:
            seen[e.udid].append(int(e.ts))
    want = []
    for udid, times in seen.items():
        times.sort()
        first = 0
        for k in range(1, len(times) + 1):
            if k == len(times) or times[k] - times[k - 1] >= HOUR // 2:
                want.append((udid, times[first], times[k - 1], k - first))
                first = k
    for part in (2, 0, 1):
        arrive(lines, f"{scratch}/lines", part)
        finish(start_idle_sessions(file_line_stream(spark, f"{scratch}/lines", 1), f"{scratch}/table", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW, buckets=5))
    got = read_idle_sessions(spark, f"{scratch}/table").selectExpr("udid", "unix_millis(started_at)", "unix_millis(ended_at)", "n_events")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def periods(messages):
    by_key = defaultdict(dict)
    for m in sorted(messages, key=lambda m: (m.timestamp, m.partition, m.offset)):
        if m.key is not None:
            by_key[m.topic, m.key][m.timestamp] = m.value
    out = []
    for key, values in by_key.items():
        changes = []
        for at, value in values.items():
            if value != (changes[-1][1] if changes else None):
                changes.append((at, value))
        ends = [at for at, _ in changes[1:]] + [None]
        out += [(*key, at, end, value) for (at, value), end in zip(changes, ends, strict=True) if value is not None]
    return out


def test_key_history(spark, sf001, scratch):
    messages = read_table(spark, sf001, "topic_messages")
    # Made-up messages: values that repeat, return and end, some at one time.
    made = messages.sparkSession.range(400).selectExpr(
        "concat('k', id % 7) as key", "case when hash(id) % 3 = 0 then null else concat('v', hash(id, 1) % 2) end as value", "'made-up' as topic",
        "cast(id % 2 as int) as partition", "id as offset", "timestamp_millis(1780000000000 + abs(hash(id, 2)) % 90 * 1800000) as timestamp",
    )
    table = messages.select(*MESSAGE_SCHEMA.names).union(made.select(*MESSAGE_SCHEMA.names))
    for part in range(3):
        arrive(table, f"{scratch}/messages", part)
        finish(start_key_history(file_message_stream(spark, f"{scratch}/messages", max_files_per_trigger=1), f"{scratch}/table", f"{scratch}/checkpoint", AVAILABLE_NOW))
    got = read_key_history(spark, f"{scratch}/table").collect()
    assert sorted(map(tuple, got), key=str) == sorted(periods(table.collect()), key=str)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    """A checkpoint without the last commit, as after a crash, makes Spark run that batch again."""
    rows = [("k", v, "made-up", 0, n, None) for n, v in enumerate("aab")]
    table = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_780_000_000))
    start = lambda: finish(start_key_history(file_message_stream(spark, f"{scratch}/m"), f"{scratch}/t", f"{scratch}/c", AVAILABLE_NOW))
    table.coalesce(1).write.parquet(f"{scratch}/m")
    start()
    before = sorted(map(tuple, read_key_history(spark, f"{scratch}/t").collect()))
    for name in ("0", ".0.crc"):
        os.rename(f"{scratch}/c/commits/{name}", f"{scratch}/kept{name}")
    start()
    assert sorted(map(tuple, read_key_history(spark, f"{scratch}/t").collect())) == before and len(before) == 2
