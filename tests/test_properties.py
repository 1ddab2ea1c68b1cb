import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import events as event_ops
from quarry.operators import text as text_ops
from quarry.operators import topic as topic_ops
from quarry.plans import  text
from tests.helpers import plan_text, rows

# Characters that matter to tokenizing: the five separators, vertical tab,
# no-break and ideographic spaces, and ordinary letters and punctuation.
ALPHABET = " \t\n\r\f\x0b 　abcAB.,é"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=12))
def test_tokens_match_a_plain_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = sorted((r.line_id, r.pos, r.word) for r in text_ops.tokenize_with_position(df).collect())
    want = sorted(
        (i, p + 1, w) for i, v in enumerate(values) for p, w in enumerate(re.findall(r"[^ \t\n\r\f]+", v))
    )
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.text(alphabet="abct ", max_size=20), min_size=1, max_size=8),
    st.lists(st.text(alphabet="abct", min_size=0, max_size=3), max_size=4),
)
def test_literal_pattern_deletion_matches_sequential_replace(spark, values, patterns):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = {r.line_id: r.value for r in text_ops.clean_lines(df, patterns).collect()}
    want = {}
    for i, v in enumerate(values):
        for p in patterns:
            if p:
                v = v.replace(p, "")
        want[i] = v
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    one, many = lines.coalesce(1), lines.repartition(13)
    assert rows(text_ops.word_count(one)) == rows(text_ops.word_count(many))
    clicks_df = spark.read.parquet(f"{sf001}/click_log.parquet")
    a = event_ops.counts_by(event_ops.click_events(clicks_df.coalesce(1)), "udid", [("sid", "n")])
    b = event_ops.counts_by(event_ops.click_events(clicks_df.repartition(11)), "udid", [("sid", "n")])
    assert rows(a) == rows(b)


def test_offset_gaps_on_random_offsets(spark):
    rng = random.Random(11)
    data, present = [], {}
    for p in range(3):
        offs = {rng.randrange(0, 5000) for _ in range(rng.randrange(1, 300))}
        present[p] = sorted(offs)
        data += [("t", p, o) for o in offs for _ in range(rng.choice([1, 1, 2]))]
    df = spark.createDataFrame(data, "topic string, partition int, offset long")
    want = sorted(
        ("t", p, a + 1, b) for p, s in present.items() for a, b in zip(s, s[1:]) if b > a + 1
    )
    for bucket in (3, 100, 4096):
        assert sorted(tuple(r) for r in topic_ops.offset_gaps(df, bucket).collect()) == want


def test_app_key_count_reads_the_log_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/click_log.parquet")
    plan = plan_text(event_ops.click_app_counts(event_ops.click_events(lines), ["shoply_ios", "shoply_android"]), "simple")
    assert plan.count("FileScan parquet") == 1


def test_offset_gap_windows_are_bucketed(spark, sf001):
    plan = plan_text(topic_ops.offset_gaps(spark.read.parquet(f"{sf001}/topic_messages.parquet")), "simple")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and any("bucket" in line.split("], [")[1] for line in windows)


def test_partition_load_joins_only_summaries(spark, sf001):
    df = topic_ops.partition_load(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    plan = plan_text(df, "simple")
    join_line = next(line for line in plan.splitlines() if "Join" in line)
    assert "topic" in join_line and "offset" not in join_line
    assert plan.count("partial_count") >= 2


def test_two_key_union_reads_the_log_once(spark, sf001):
    events = event_ops.click_events(spark.read.parquet(f"{sf001}/click_log.parquet"))
    plan = plan_text(event_ops.union_app_events(events, "shoply_ios", "shoply_android"), "simple")
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan


# Temperature fields made up for the test: digits, signs, letters, blanks and non-ASCII digits.
temperature_fields = st.text(alphabet="+-0123456789x ٣", min_size=5, max_size=5)
