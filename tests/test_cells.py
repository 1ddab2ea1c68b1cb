import datetime as dt
import os

import pytest

from quarry.operators import cells as ops
from quarry.plans import cells as plans
from tests.helpers import plan_text, rows, sql_rows

UTC = dt.timezone.utc


@pytest.fixture
def puts(spark):
    # Put records made up for the test: two writers, two puts in one millisecond.
    t = dt.datetime(2026, 3, 14, 5, 38, 0, 352000, tzinfo=UTC)
    data = [
        (1, "pool-1-thread-3", t, "i1", "n1", "addr1"),
        (2, "pool-1-thread-3", t + dt.timedelta(microseconds=400), "i2", "n2", None),
        (3, "pool-1-thread-3", t + dt.timedelta(milliseconds=1), "i3", "n3", ""),
        (4, "pool-1-thread-1", t, "i4", "n4", "addr4"),
    ]
    return spark.createDataFrame(data, "put_id long, writer string, written_at timestamp, info string, name string, address string")


def test_row_key_is_writer_and_epoch_millis(puts):
    keys = {r.put_id: r.row_key for r in ops.with_row_key(puts).collect()}
    assert keys[1] == "pool-1-thread-3:1773466680352" == keys[2]
    assert keys[3] == "pool-1-thread-3:1773466680353"
    assert keys[4] == "pool-1-thread-1:1773466680352"


def test_cells_and_last_write_wins(puts):
    cells = ops.rows_to_cells(ops.with_row_key(puts))
    assert cells.count() == 11
    latest = {(r.row_key, r.family, r.qualifier): (r.value, r.version) for r in ops.latest_cells(cells).collect()}
    k = "pool-1-thread-3:1773466680352"
    assert latest[(k, "data", "info")] == ("i2", 2)
    assert latest[(k, "base", "address")] == ("addr1", 1)
    assert latest[("pool-1-thread-3:1773466680353", "base", "address")] == ("", 3)
    collisions = [tuple(r) for r in ops.row_key_collisions(ops.with_row_key(puts)).collect()]
    assert collisions == [(k, 2, 1, 2)]


def test_bulk_load_writes_key_ordered_ranges(spark, sf001, scratch):
    out = os.path.join(scratch, "cells")
    plans.cell_bulk_load_job(spark.read.parquet(f"{sf001}/put_log.parquet"), out, num_partitions=4)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    keys = []
    for p in parts:
        keys.extend((r.row_key, r.family, r.qualifier) for r in spark.read.parquet(os.path.join(out, p)).collect())
    assert keys == sorted(keys, key=lambda k: tuple(s.encode() for s in k))


def test_latest_cells_shuffles_once(spark, sf001):
    cells = ops.rows_to_cells(ops.with_row_key(spark.read.parquet(f"{sf001}/put_log.parquet")))
    plan = plan_text(ops.latest_cells(cells, 8), "simple")
    assert plan.count("Exchange ") == 1
    assert "Exchange rangepartitioning(row_key" in plan
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("name", ["cell_bulk_load", "rows_to_cells", "with_row_key", "row_key_collisions"])
def test_cell_queries_match_reference_sql(spark, sf001, name):
    assert rows(getattr(plans, name)(spark, sf001)) == sql_rows(sf001, getattr(plans, name.upper() + "_SQL"))


def test_sink_sorts_unsorted_cells(spark, puts, scratch):
    out = os.path.join(scratch, "raw_cells")
    from quarry.sinks.cells import sink_cells

    sink_cells(ops.rows_to_cells(ops.with_row_key(puts)).repartition(3), out, num_partitions=2)
    keys = []
    for p in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        keys.extend((r.row_key, r.family, r.qualifier) for r in spark.read.parquet(os.path.join(out, p)).collect())
    assert len(keys) == 11 and keys == sorted(keys)
