"""Click-event jobs checked against a brute-force Python decoder over the whole click log."""

import os
from collections import Counter, defaultdict

import pytest

from quarry.operators import events as ops
from quarry.plans import clicks as plans

from tests.json_oracle import FIELDS, data_items, decode


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(f"{path}/click_log.parquet"):
        pytest.skip(f"no click log under {path}")
    return path


@pytest.fixture(scope="module")
def log(spark, folder):
    rows = spark.read.parquet(f"{folder}/click_log.parquet").collect()
    decoded = {r.line_id: decode(r.value) for r in rows}
    return {k: v for k, v in decoded.items() if v is not None}, rows


def test_decoding_matches_brute_force(spark, folder, log):
    events, rows = log
    got = {r.line_id: r for r in plans.parse_click_events(spark, folder).collect()}
    assert set(got) == set(events)
    for lid, e in events.items():
        r = got[lid]
        assert {f: getattr(r, f) for f in FIELDS} == {f: e[f] for f in FIELDS}, lid
        assert r.param == e["param"], lid
    quarantine = {r.line_id for r in plans.click_quarantine(spark, folder).collect()}
    assert quarantine == {r.line_id for r in rows} - set(events)


def test_counts_match_brute_force(spark, folder, log):
    events, _ = log
    by_app = Counter(e["ak"] for e in events.values())
    assert {r.ak: r.n_events for r in plans.click_counts_by_app(spark, folder).collect()} == dict(by_app)
    devices = defaultdict(set)
    for e in events.values():
        if e["udid"] is not None:
            devices[e["av"]].add(e["udid"])
    got = {r.av: (r.n_events, r.n_devices) for r in plans.click_counts_by_version(spark, folder).collect()}
    assert got == {av: (n, len(devices[av])) for av, n in Counter(e["av"] for e in events.values()).items()}
    per_device = defaultdict(lambda: [0, set(), set()])
    for e in events.values():
        d = per_device[e["udid"]]
        d[0] += 1
        if e["ak"] is not None:
            d[1].add(e["ak"])
        if e["sid"] is not None:
            d[2].add(e["sid"])
    got = {r.udid: (r.n_events, r.n_apps, r.n_sessions) for r in plans.events_per_device(spark, folder).collect()}
    assert got == {u: (d[0], len(d[1]), len(d[2])) for u, d in per_device.items()}
    n_rows = sum(1 for e in events.values() if e["ak"] in ("shoply_ios", "shoply_android"))
    row = plans.click_app_counts(spark, folder).collect()[0]
    assert (row.n_rows, row.n_groups) == (n_rows, len({e["ak"] for e in events.values()} & {"shoply_ios", "shoply_android"}))


def test_payload_jobs_match_brute_force(spark, folder, log):
    events, _ = log
    items = {lid: data_items(e["param"]) for lid, e in events.items()}
    bad = {lid for lid, it in items.items() if it == "bad"}
    assert {r.line_id for r in plans.bad_payloads(spark, folder).collect()} == bad
    want_items = sorted((lid, i, x) for lid, it in items.items() if isinstance(it, list) for i, x in enumerate(it))
    got_items = sorted((r.line_id, r.pos, r.item) for r in plans.extract_data_items(spark, folder).collect())
    assert got_items == want_items
    names = Counter(k for e in events.values() if e["param"] for k in e["param"])
    assert {r.name: r.n_events for r in plans.param_key_frequencies(spark, folder).collect()} == dict(names)
    pages = {lid: (e["param"] or {}).get("page") for lid, e in events.items()}
    assert {r.line_id: r.value for r in plans.extract_param(spark, folder).collect()} == pages
    by_op = defaultdict(lambda: [0, 0, 0])
    for lid, e in events.items():
        n = len(items[lid]) if isinstance(items[lid], list) else 0
        c = by_op[e["op"]]
        c[0] += 1
        c[1] += n > 0
        c[2] += n
    got = {r.op: (r.n_events, r.n_with_items, r.n_items) for r in plans.data_item_counts_by_op(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in by_op.items()}


def test_malformed_counts_by_file_match_brute_force(spark, folder, log):
    events, rows = log
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r.file_name][0] += 1
        want[r.file_name][1] += r.line_id not in events
    got = {r.file_name: (r.n_lines, r.n_malformed) for r in ops.malformed_line_counts_by_file(
        spark.read.parquet(f"{folder}/click_log.parquet")).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_channel_counts_match_brute_force(spark, folder, log):
    events, _ = log
    want = defaultdict(lambda: [0, set()])
    for e in events.values():
        w = want[(e["ch"], e["ak"])]
        w[0] += 1
        if e["udid"] is not None:
            w[1].add(e["udid"])
    got = {(r.ch, r.ak): (r.n_events, r.n_devices) for r in plans.click_counts_by_channel(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_event_lateness_matches_brute_force(spark, folder):
    import math

    from quarry.plans import topic

    want = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/topic_messages.parquet").collect():
        e = decode(r.value)
        if e is None:
            continue
        key = (r.topic, r.partition)
        ts = e["ts"]
        late = None
        if ts is not None and ts.lstrip("-").isdigit():
            late = int(r.timestamp.timestamp() * 1000) - int(ts)
        want[key].append(late)
    for r in topic.stream_event_lateness(spark, folder).collect():
        lates = want[(r.topic, r.partition)]
        known = sorted(x for x in lates if x is not None)
        assert r.n_events == len(lates) and r.n_timed == len(known)
        assert r.n_late_minute == sum(x > 60_000 for x in known)
        assert r.n_late_hour == sum(x > 3_600_000 for x in known)
        assert r.n_late_day == sum(x > 86_400_000 for x in known)
        assert r.max_late_ms == max(known)
        rank = math.ceil(0.99 * len(known))
        ranks = [i + 1 for i, x in enumerate(known) if x == r.p99_late_ms]
        assert ranks and min(abs(k - rank) for k in ranks) <= max(1, math.ceil(0.01 * len(known)))
    assert {(r.topic, r.partition) for r in topic.stream_event_lateness(spark, folder).collect()} == set(want)


def test_sessions_match_brute_force(spark, folder, log):
    events, _ = log
    want = defaultdict(lambda: [[], 0, set(), set(), set()])
    for e in events.values():
        w = want[e["sid"]]
        ts = e["ts"]
        if ts is not None and ts.lstrip("-").isdigit():
            w[0].append(int(ts))
        w[1] += 1
        for i, f in ((2, "op"), (3, "ak"), (4, "udid")):
            if e[f] is not None:
                w[i].add(e[f])
    got = {r.sid: (r.first_ts, r.last_ts, r.n_events, r.n_ops, r.n_apps, r.n_devices)
           for r in plans.click_sessions(spark, folder).collect()}
    assert got == {
        sid: (min(w[0]) if w[0] else None, max(w[0]) if w[0] else None, w[1], len(w[2]), len(w[3]), len(w[4]))
        for sid, w in want.items()
    }
