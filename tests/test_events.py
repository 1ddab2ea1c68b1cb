import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import events as ops
from quarry.plans import clicks as plans
from tests.helpers import plan_text

# Click lines below are made up for the test; they cover valid envelopes,
# odd payloads and every malformed shape the decoder must quarantine.
GOOD = [
    "{}",
    '{"ak":"a","ts":1700000000123}',
    '{"AK":"a"}',
    '{"ak":"shoply_ios","udid":"d1","param":{"DATA":[{"i":1},2,"s",null],"page":"home"}}',
    '{"ak":"shoply_ios","udid":"d1","param":{"DATA":"[{\\"i\\": 1}]"}}',
    '{"ak":"shoply_android","udid":"d2","param":{"DATA":[]}}',
    '{"ak":"Shoply_iOS","param":{"DATA":"oops"}}',
    '{"ak":"shoply_android ","param":{"DATA":{"i":1}}}',
    '{ak:"",uid:8000000000,av:"1.0",param:{"DATA":"","page":null,"n":5}}',
    '{"ak":null,"udid":"d1","param":null,"extra":[1,2]}',
    '{"udid":"d3","param":{"DATA":null,"page":["x",{"y":1}]}}',
]
BAD = ["{bad", "", "   ", "null", '[{"ak":"a"}]', '{"ak":"a","param":5}', '{"ak":"a","param":"x"}', '{"ak":"a","udid":"tr']


@pytest.fixture
def lines(spark):
    values = GOOD + BAD
    return spark.createDataFrame(
        [(i, f"f{i % 2}.txt", v) for i, v in enumerate(values)], "line_id long, file_name string, value string"
    )


@pytest.fixture
def events(lines):
    return ops.click_events(lines)


def by_id(df):
    return {r.line_id: r for r in df.collect()}


def test_decoding_and_quarantine(lines):
    decoded = ops.parse_click_events(lines)
    ev = by_id(decoded.events)
    assert set(ev) == set(range(len(GOOD)))
    assert {r.line_id for r in decoded.quarantine.collect()} == set(range(len(GOOD), len(GOOD) + len(BAD)))
    assert ev[1].ts == "1700000000123" and ev[1].ak == "a"
    assert ev[2].ak is None
    assert ev[8].uid == "8000000000" and ev[8].ak == "" and ev[8].av == "1.0"
    assert ev[8].param == {"DATA": "", "page": None, "n": "5"}
    assert ev[9].param is None and ev[9].ak is None
    assert json.loads(ev[10].param["page"]) == ["x", {"y": 1}]
    assert all(getattr(ev[0], f) is None for f in ops.EVENT_COLUMNS)


def test_data_items_and_bad_payloads(events):
    items = sorted((r.line_id, r.pos, r.item) for r in ops.extract_data_items(events).collect())
    assert items == [(3, 0, '{"i":1}'), (3, 1, "2"), (3, 2, "s"), (3, 3, None), (4, 0, '{"i":1}')]
    assert sorted(r.line_id for r in ops.bad_payloads(events).collect()) == [6, 7, 8]
    counts = {r.op: (r.n_events, r.n_with_items, r.n_items) for r in ops.data_item_counts_by_op(events).collect()}
    assert counts == {None: (len(GOOD), 2, 5)}


def test_app_key_matching_is_exact(events):
    assert sorted(r.line_id for r in ops.filter_by_app(events, "shoply_ios").collect()) == [3, 4]
    row = ops.click_app_counts(events, ["shoply_ios", "shoply_android"]).collect()[0]
    assert (row.n_rows, row.n_groups) == (3, 2)
    none = ops.click_app_counts(events, ["nope"]).collect()[0]
    assert (none.n_rows, none.n_groups) == (0, 0)


def test_union_keeps_duplicates_and_equals_two_filters(events):
    one_pass = sorted(r.line_id for r in ops.union_app_events(events, "shoply_ios", "shoply_android").collect())
    two = ops.union_all(ops.filter_by_app(events, "shoply_ios"), ops.filter_by_app(events, "shoply_android"))
    assert one_pass == sorted(r.line_id for r in two.collect()) == [3, 4, 5]
    same = sorted(r.line_id for r in ops.union_app_events(events, "shoply_ios", "shoply_ios").collect())
    assert same == [3, 3, 4, 4]


def test_counts_keep_null_and_unusual_keys(events):
    by_app = {r.ak: r.n_events for r in ops.counts_by(events, "ak").collect()}
    assert by_app[None] == 4 and by_app[""] == 1 and by_app["shoply_android "] == 1 and by_app["Shoply_iOS"] == 1
    devices = {r.ak: r.n_devices for r in ops.distinct_devices_by_app(events).collect()}
    assert devices["shoply_ios"] == 1 and devices[""] == 0 and devices[None] == 2
    approx = {r.ak: r.approx_devices for r in ops.approx_distinct_devices_by_app(events).collect()}
    assert approx == devices
    bad = {r.ak: (r.n_events, r.n_bad) for r in ops.bad_payload_counts_by_app(events).collect()}
    assert bad["Shoply_iOS"] == (1, 1) and bad["shoply_ios"] == (2, 0)


def test_group_records_holds_every_event(events):
    keyed = ops.key_by(events, "udid").select("key", "event.line_id", "event.op", "event.ts")
    groups = {r.key: r for r in ops.group_records(keyed, ["line_id", "op", "ts"]).collect()}
    assert sorted(e.line_id for e in groups["d1"].events) == [3, 4, 9]
    assert groups["d1"].n_events == 3
    assert sum(g.n_events for g in groups.values()) == len(GOOD)


def test_param_keys_extract_and_label(events):
    freq = {r.name: r.n_events for r in ops.param_key_frequencies(events).collect()}
    assert freq == {"DATA": 7, "page": 3, "n": 1}
    values = by_id(ops.extract_param(events, "page"))
    assert values[3].value == "home" and values[8].value is None and values[0].value is None
    assert {r.ab for r in ops.with_ab_label(events).collect()} == {"A"}


def test_malformed_counts_by_file(lines):
    got = {r.file_name: (r.n_lines, r.n_malformed) for r in ops.malformed_line_counts_by_file(lines).collect()}
    assert sum(n for n, _ in got.values()) == len(GOOD) + len(BAD)
    assert sum(m for _, m in got.values()) == len(BAD)


def test_click_log_laws(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/click_log.parquet")
    decoded = ops.parse_click_events(lines)
    n_events, n_quarantine = decoded.events.count(), decoded.quarantine.count()
    assert n_events + n_quarantine == lines.count() and n_quarantine > 0
    per_file = plans.malformed_line_counts_by_file(spark, sf001).agg(F.sum("n_malformed")).collect()[0][0]
    assert per_file == n_quarantine
    counts = plans.click_app_counts(spark, sf001).collect()[0]
    assert counts.n_rows == plans.union_app_events(spark, sf001).count()
    grouped = plans.events_by_device(spark, sf001)
    assert grouped.agg(F.sum("n_events")).collect()[0][0] == n_events
    assert grouped.where(F.size("events") != F.col("n_events")).count() == 0
    items = plans.extract_data_items(spark, sf001).count()
    assert plans.data_item_counts_by_op(spark, sf001).agg(F.sum("n_items")).collect()[0][0] == items


def test_decoding_plan_is_native_with_explicit_schema(spark, sf001):
    plan = plan_text(plans.click_counts_by_app(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "from_json" in plan


def test_fail_mode_raises_on_malformed_lines(lines, spark):
    with pytest.raises(Exception, match="malformed click line, line_id"):
        ops.click_events(lines, on_error="fail").collect()
    good = lines.where(F.col("line_id") < len(GOOD))
    assert ops.click_events(good, on_error="fail").count() == len(GOOD)


def test_events_keyed_by_version(spark, lines):
    from quarry.streaming.ingest import events_by_version

    msgs = lines.select(
        F.lit("k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("line_id").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    keyed = events_by_version(msgs).collect()
    assert len(keyed) == len(GOOD)
    assert {r.key for r in keyed} == {None, "1.0"}
    assert all(r.event.av == r.key for r in keyed)


def test_chunked_groups_bound_rows_and_keep_every_event(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/click_log.parquet")
    keyed = ops.key_by(ops.click_events(lines), "udid").select("key", "event.line_id", "event.op", "event.ts")
    whole = {r.key: sorted(e.line_id for e in r.events) for r in ops.group_records(keyed, ["line_id", "op", "ts"]).collect()}
    limit = 40
    chunks = ops.group_records_chunked(keyed, ["line_id", "op", "ts"], max_per_row=limit).collect()
    merged = {}
    for r in chunks:
        assert r.n_events == len(r.events)
        merged.setdefault(r.key, []).extend(e.line_id for e in r.events)
    assert {k: sorted(v) for k, v in merged.items()} == whole
    hot = max(whole, key=lambda k: len(whole[k]))
    hot_chunks = [r for r in chunks if r.key == hot]
    assert len(whole[hot]) > limit and len(hot_chunks) >= len(whole[hot]) // limit
    assert max(r.n_events for r in hot_chunks) < 2 * limit
    assert all(r.chunk == 0 for r in chunks if len(whole[r.key]) <= limit)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_devices_within_five_percent(spark, data_root, folder):
    import os

    path = f"{data_root}/{folder}"
    if not os.path.exists(f"{path}/click_log.parquet"):
        pytest.skip(f"no click log under {path}")
    exact = {r.ak: r.n_devices for r in plans.distinct_devices_by_app(spark, path).collect()}
    approx = {r.ak: r.approx_devices for r in plans.approx_distinct_devices_by_app(spark, path).collect()}
    assert set(approx) == set(exact)
    for ak, n in exact.items():
        assert abs(approx[ak] - n) <= 0.05 * n, ak
        assert (approx[ak] == 0) == (n == 0)


def test_grouped_events_are_in_a_stable_order(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/click_log.parquet")
    keyed = ops.key_by(ops.click_events(lines), "udid").select("key", "event.line_id", "event.op", "event.ts")
    a = {r.key: [e.line_id for e in r.events] for r in ops.group_records(keyed.repartition(5), ["line_id", "op", "ts"]).collect()}
    b = {r.key: [e.line_id for e in r.events] for r in ops.group_records(keyed.coalesce(1), ["line_id", "op", "ts"]).collect()}
    assert a == b and all(v == sorted(v) for v in a.values())
