import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import events as event_ops
from quarry.operators.progress import delay_report, read_progress_json
from quarry.sources.messages import file_message_stream
from quarry.streaming import AVAILABLE_NOW, audit, counts, ingest
from quarry.streaming.common import finish
from quarry.streaming.progress import ProgressRecorder, save_progress
from tests.helpers import canon

N_FILES = 4


@pytest.fixture(scope="module")
def message_chunks(data_root):
    """topic_messages of sf0.01 in arrival order, cut into four consecutive chunks."""
    table = pq.read_table(f"{data_root}/sf0.01/topic_messages.parquet")
    size = -(-table.num_rows // N_FILES)
    return [table.slice(i * size, size) for i in range(N_FILES)], table


def stage(folder, chunks, start):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + 10 * (start + i)
        os.utime(path, (stamp, stamp))


def run_twice(spark, scratch, chunks, start_query, drop_last_commit=False):
    """Run a stream over the first two files, then restart with all four."""
    src, cp = os.path.join(scratch, "src"), os.path.join(scratch, "checkpoint")
    stage(src, chunks[:2], 0)
    finish(start_query(file_message_stream(spark, src, max_files_per_trigger=1), cp))
    if drop_last_commit:
        commits = sorted(int(f) for f in os.listdir(os.path.join(cp, "commits")) if f.isdigit())
        # Forget that the last batch committed, as after a crash before its commit.
        os.remove(os.path.join(cp, "commits", str(commits[-1])))
        crc = os.path.join(cp, "commits", f".{commits[-1]}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    stage(src, chunks[2:], 2)
    finish(start_query(file_message_stream(spark, src, max_files_per_trigger=1), cp))


def source_rows(table):
    return table.to_pylist()


@pytest.mark.parametrize("drop_last_commit", [False, True])
def test_audit_laws_hold_across_restart_and_replay(spark, scratch, message_chunks, drop_last_commit):
    chunks, table = message_chunks
    ranges, cnts = os.path.join(scratch, "ranges"), os.path.join(scratch, "counts")
    run_twice(
        spark, scratch, chunks,
        lambda msgs, cp: audit.start_stream_audit(msgs, ranges, cnts, cp, AVAILABLE_NOW),
        drop_last_commit,
    )
    got = audit.read_offset_ranges(spark, ranges).collect()
    assert sorted({r.batch_id for r in got}) == [0, 1, 2, 3]
    assert all(r.n_records >= 1 and r.from_offset < r.until_offset for r in got)
    per_tp = {}
    for m in source_rows(table):
        per_tp.setdefault((m["topic"], m["partition"]), []).append(m["offset"])
    for tp, offs in per_tp.items():
        mine = [r for r in got if (r.topic, r.partition) == tp]
        assert sum(r.n_records for r in mine) == len(offs)
        assert min(r.from_offset for r in mine) == min(offs)
        assert max(r.until_offset for r in mine) == max(offs) + 1
    per_batch = {r.batch_id: r.n_records for r in audit.read_batch_counts(spark, cnts).collect()}
    assert sum(per_batch.values()) == table.num_rows
    assert per_batch == {b: sum(r.n_records for r in got if r.batch_id == b) for b in per_batch}


def test_land_messages_neither_loses_nor_repeats(spark, scratch, message_chunks):
    chunks, table = message_chunks
    out = os.path.join(scratch, "landed")
    run_twice(spark, scratch, chunks, lambda msgs, cp: ingest.start_land_messages(msgs, out, cp, AVAILABLE_NOW), True)
    landed = spark.read.parquet(out).select("key", "value", "topic", "partition", "offset", "timestamp")
    want = Counter(tuple(canon(v) for v in r.values()) for r in source_rows(table))
    assert Counter(tuple(canon(v) for v in r) for r in landed.collect()) == want


@pytest.mark.parametrize("watermark_delay", ["1 day", None])
def test_dedup_ingest_lands_each_message_once(spark, scratch, message_chunks, watermark_delay):
    chunks, table = message_chunks
    # Replay the end of chunk 1 at the start of chunk 3, across a restart.
    replay = chunks[1].slice(chunks[1].num_rows - 50, 50)
    import pyarrow as pa

    chunks = [chunks[0], chunks[1], pa.concat_tables([replay, chunks[2]]), chunks[3]]
    out = os.path.join(scratch, "dedup")
    run_twice(
        spark, scratch, chunks,
        lambda msgs, cp: ingest.start_dedup_ingest(msgs, out, cp, AVAILABLE_NOW, watermark_delay=watermark_delay),
    )
    landed = spark.read.parquet(out)
    ids = Counter((r.topic, r.partition, r.offset) for r in landed.collect())
    assert max(ids.values()) == 1
    assert set(ids) == {(m["topic"], m["partition"], m["offset"]) for m in source_rows(table)}


def test_click_ingest_partitions_by_version_and_keeps_every_row(spark, scratch, message_chunks):
    chunks, table = message_chunks
    events, rejects = os.path.join(scratch, "events"), os.path.join(scratch, "rejects")
    run_twice(
        spark, scratch, chunks,
        lambda msgs, cp: ingest.start_click_ingest(msgs, events, rejects, cp, AVAILABLE_NOW),
        True,
    )
    landed = ingest.read_click_ingest(spark, events)
    bad = ingest.read_click_rejects(spark, rejects)
    assert landed.count() + bad.count() == table.num_rows
    assert landed.where(~F.col("key").eqNullSafe(F.col("av"))).count() == 0
    keys = {r.key for r in landed.select("key").distinct().collect()}
    assert None in keys and all(k is None or isinstance(k, str) for k in keys)
    assert any(name.startswith("key_partition=__HIVE_DEFAULT_PARTITION__") for name in os.listdir(events))
    values = spark.read.parquet(f"{scratch}/src")
    malformed = event_ops.decode_lines(values.select("value")).where("malformed").count()
    assert bad.count() == malformed > values.where("value is null").count() > 0


def test_running_counts_equal_batch_counts(spark, scratch, message_chunks):
    chunks, table = message_chunks
    by_version, by_app = os.path.join(scratch, "by_version"), os.path.join(scratch, "by_app")
    run_twice(spark, scratch, chunks, lambda msgs, cp: counts.start_counts_by_version(msgs, by_version, cp, AVAILABLE_NOW), True)
    values = spark.read.parquet(f"{scratch}/src").select(F.monotonically_increasing_id().alias("line_id"), "value")
    events = event_ops.click_events(values)
    want = {r.av: r.n_events for r in event_ops.counts_by(events, "av").collect()}
    assert {r.av: r.n_events for r in counts.read_counts_by_version(spark, by_version).collect()} == want
    keys = ["shoply_ios", "shoply_android"]
    finish(counts.start_click_app_counts(file_message_stream(spark, f"{scratch}/src"), keys, by_app, f"{scratch}/cp2", AVAILABLE_NOW))
    got = counts.read_click_app_counts(spark, by_app).collect()[0]
    exp = event_ops.click_app_counts(events, keys).collect()[0]
    assert (got.n_rows, got.n_groups) == (exp.n_rows, exp.n_groups)


def test_stream_bad_payloads_and_progress_records(spark, scratch, message_chunks):
    chunks, _ = message_chunks
    src = os.path.join(scratch, "src")
    stage(src, chunks, 0)
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        query = finish(
            ingest.start_bad_payloads(
                file_message_stream(spark, src, max_files_per_trigger=1), f"{scratch}/bad", f"{scratch}/cp", AVAILABLE_NOW
            )
        )
    finally:
        spark.streams.removeListener(recorder)
    values = spark.read.parquet(src)
    events = event_ops.click_events(values.withColumn("line_id", F.col("offset")))
    assert spark.read.parquet(f"{scratch}/bad").count() == event_ops.bad_payloads(events).count()
    save_progress(spark, recorder.take(query), f"{scratch}/progress")
    report = delay_report(read_progress_json(spark, f"{scratch}/progress")).collect()
    assert sorted(r.batch_id for r in report) == [0, 1, 2, 3]
    assert all(r.total_ms >= r.processing_ms >= 0 and r.query_id == str(query.id) for r in report)


def test_click_ingest_keeps_empty_and_null_versions_apart(spark, scratch):
    import datetime as dt

    # Messages made up for the test: versions '', '1.0', absent, and a malformed value.
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    values = ['{"ak":"a","av":""}', '{"ak":"a","av":"1.0"}', '{"ak":"a"}', "{bad", None]
    src = os.path.join(scratch, "src")
    spark.createDataFrame(
        [("k", v, "t", 0, i, ts) for i, v in enumerate(values)],
        "key string, value string, topic string, partition int, offset long, timestamp timestamp",
    ).coalesce(1).write.parquet(src)
    events, rejects = os.path.join(scratch, "events"), os.path.join(scratch, "rejects")
    finish(ingest.start_click_ingest(file_message_stream(spark, src), events, rejects, f"{scratch}/cp", AVAILABLE_NOW))
    got = {r.offset: r.key for r in ingest.read_click_ingest(spark, events).collect()}
    assert got == {0: "", 1: "1.0", 2: None}
    assert sorted(r.offset for r in ingest.read_click_rejects(spark, rejects).collect()) == [3, 4]


def test_key_skew_per_batch_sums_to_partition_load(spark, scratch, message_chunks):
    from quarry.operators.topic import partition_load

    chunks, table = message_chunks
    out = os.path.join(scratch, "skew")
    run_twice(spark, scratch, chunks, lambda msgs, cp: audit.start_key_skew_audit(msgs, out, cp, AVAILABLE_NOW), True)
    skew = audit.read_key_skew(spark, out).collect()
    assert sorted({r.batch_id for r in skew}) == [0, 1, 2, 3]
    load = {(r.topic, r.partition): r for r in partition_load(spark.read.parquet(f"{scratch}/src")).collect()}
    for tp, whole in load.items():
        mine = [r for r in skew if (r.topic, r.partition) == tp]
        assert sum(r.n_records for r in mine) == whole.n_rows
        assert sum(r.n_null_keys for r in mine) == whole.n_null_keys
        assert max(r.top_key_rows for r in mine) <= whole.top_key_rows
        assert all(0 <= r.top_key_share <= 1 for r in mine)


def test_message_table_reads_as_file_or_folder(spark, scratch, message_chunks):
    from quarry.sources.messages import exact_glob

    chunks, table = message_chunks
    as_folder = os.path.join(scratch, "topic_messages.parquet")
    stage(as_folder, chunks, 0)
    pq.write_table(chunks[0], os.path.join(scratch, "topic_messages.parquet.bak"))
    out = os.path.join(scratch, "landed")
    finish(ingest.start_land_messages(file_message_stream(spark, as_folder), out, f"{scratch}/cp", AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == table.num_rows
    assert exact_glob("/a/b/t.parquet") == "/a/b/t.parque[t]" and exact_glob("/a/*.parquet") == "/a/*.parquet"


def test_kafka_source_needs_only_the_connector(spark):
    """Without the Kafka connector this only shows the call asks Spark for the kafka source."""
    from quarry.sources.messages import kafka_message_stream

    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_message_stream(spark, "broker:9092", "app-clicks", max_offsets_per_trigger=160_000, min_partitions=64)
