import pytest
from pyspark.sql import functions as F

from quarry.operators import progress as ops
from quarry.plans import progress as plans
from tests.helpers import rows, sql_rows


@pytest.mark.parametrize(
    "name", ["stream_delay_report", "stream_delay_summary", "stream_run_history", "stream_replayed_batches"]
)
def test_progress_queries_match_reference_sql(spark, sf001, name):
    assert rows(getattr(plans, name)(spark, sf001)) == sql_rows(sf001, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_percentiles_within_one_percent_of_exact_rank(spark, data_root, folder):
    import math

    path = f"{data_root}/{folder}"
    report = plans.stream_delay_report(spark, path)
    values = {}
    for r in report.collect():
        values.setdefault(r.query_id, []).append(r.total_ms)
    for r in plans.approx_delay_percentiles(spark, path).collect():
        vals = sorted(values[r.query_id])
        n = len(vals)
        assert r.n_batches == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_run_history_and_replays_on_small_records(spark):
    # Progress records made up for the test: two runs, one replayed batch, one idle trigger.
    rows_in = [
        ("q", "r1", "name", 0, "2026-03-01 00:00:00", 10, 5, 7),
        ("q", "r1", "name", 1, "2026-03-01 00:00:01", 20, 6, 8),
        ("q", "r1", "name", 1, "2026-03-01 00:00:01", 20, 6, 8),
        ("q", "r1", "name", 2, "2026-03-01 00:00:02", 0, None, 1),
        ("q", "r2", "name", 1, "2026-03-01 00:01:00", 25, 9, 11),
        ("q", "r2", "name", 2, "2026-03-01 00:01:01", 30, 4, 9),
    ]
    df = spark.createDataFrame(
        rows_in, "query_id string, run_id string, query_name string, batch_id long, ts string, num_input_rows long, add_batch long, trigger_execution long"
    ).select(
        "query_id", "run_id", "query_name", "batch_id", F.to_timestamp("ts").alias("logged_at"), "num_input_rows",
        F.struct(F.col("add_batch"), F.col("trigger_execution")).alias("duration_ms"),
    )
    report = ops.delay_report(df)
    assert report.count() == 4
    history = {r.run_id: (r.first_batch_id, r.last_batch_id, r.n_batches, r.n_idle) for r in ops.run_history(df).collect()}
    assert history == {"r1": (0, 1, 2, 1), "r2": (1, 2, 2, 0)}
    replays = [tuple(r) for r in ops.replayed_batches(df).collect()]
    assert replays == [("q", 1, 2, 20, 25)]
    summary = ops.delay_summary(df).collect()[0]
    assert (summary.n_batches, summary.max_total_ms, summary.n_input_rows) == (4, 11, 85)


def test_progress_json_with_an_idle_trigger(spark, scratch):
    import json
    import os

    # Progress records made up for the test: one busy trigger and one idle trigger without addBatch.
    busy = {"id": "q1", "runId": "r1", "name": None, "timestamp": "2026-03-01T00:00:01.000Z", "batchId": 0,
            "numInputRows": 5, "durationMs": {"addBatch": 40, "triggerExecution": 55},
            "sources": [{"startOffset": None, "endOffset": {"t": {"0": 5}}}]}
    idle = {"id": "q1", "runId": "r1", "name": None, "timestamp": "2026-03-01T00:00:02.000Z", "batchId": 1,
            "numInputRows": 0, "durationMs": {"latestOffset": 2, "triggerExecution": 2}, "sources": []}
    path = os.path.join(scratch, "progress")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write(json.dumps(busy) + "\n" + json.dumps(idle) + "\n")
    progress = ops.read_progress_json(spark, path)
    report = ops.delay_report(progress).collect()
    assert [(r.batch_id, r.total_ms, r.processing_ms) for r in report] == [(0, 55, 40)]
    history = ops.run_history(progress).collect()[0]
    assert (history.n_batches, history.n_idle, history.first_batch_id, history.last_batch_id) == (1, 1, 0, 0)
    end = [r.end_offset for r in progress.orderBy("batch_id").collect()]
    assert json.loads(end[0]) == {"t": {"0": 5}}
