import random

import pytest

from quarry.operators import topic as ops
from quarry.plans import topic as plans
from tests.helpers import rows, sql_rows


def brute_gaps(offsets_by_tp):
    out = []
    for (t, p), offs in offsets_by_tp.items():
        s = sorted(set(offs))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.append((t, p, a + 1, b))
    return sorted(out)


def test_offset_gaps_across_bucket_edges(spark):
    rng = random.Random(3)
    data, by_tp = [], {}
    for t, p in (("a", 0), ("a", 1), ("b", 0)):
        offs = sorted(rng.sample(range(0, 200), 120)) + [500, 501, 1000]
        offs += offs[:10]  # replays
        by_tp[(t, p)] = offs
        data += [("k", "v", t, p, o) for o in offs]
    df = spark.createDataFrame(data, "key string, value string, topic string, partition int, offset long")
    for bucket in (1, 7, 64, 1 << 20):
        got = sorted(tuple(r) for r in ops.offset_gaps(df, bucket).collect())
        assert got == brute_gaps(by_tp), bucket


def test_partition_load_counts(spark):
    data = [("k1", 0), ("k1", 1), ("k1", 1), ("k2", 2), (None, 3), (None, 3)]
    df = spark.createDataFrame([(k, "v", "t", 0, o) for k, o in data], "key string, value string, topic string, partition int, offset long")
    r = ops.partition_load(df).collect()[0]
    assert (r.n_rows, r.n_messages, r.n_keys, r.n_null_keys, r.top_key_rows) == (6, 4, 2, 2, 3)
    nulls = ops.partition_load(df.where("key is null")).collect()[0]
    assert (nulls.n_keys, nulls.top_key_rows) == (0, 0)


@pytest.mark.parametrize("name", ["partition_load", "stream_offset_gaps"])
def test_topic_queries_match_reference_sql(spark, sf001, name):
    assert rows(getattr(plans, name)(spark, sf001)) == sql_rows(sf001, getattr(plans, name.upper() + "_SQL"))
