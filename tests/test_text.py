import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import text as tf
from quarry.operators import text as ops
from quarry.plans import text as plans
from quarry.sources.files import patterns_from_table
from tests.helpers import plan_text, rows, sql_rows


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def tokens_of(spark, value):
    return [r.word for r in ops.tokenize(lines_df(spark, [value])).collect()]


def test_tokens_split_only_on_space_tab_lf_cr_ff(spark):
    assert tokens_of(spark, "a\tb\fa") == ["a", "b", "a"]
    assert tokens_of(spark, "a\x0bb c d") == ["a\x0bb", "c d"]
    assert tokens_of(spark, "x　y  z\r\nw") == ["x　y", "z", "w"]
    assert tokens_of(spark, "") == []
    assert tokens_of(spark, " \t \f ") == []
    assert tokens_of(spark, "Red red, RED.") == ["Red", "red,", "RED."]


def cleaned(spark, value, patterns, case_sensitive=True):
    df = ops.clean_lines(lines_df(spark, [value]), patterns, case_sensitive)
    return df.collect()[0].value


def test_clean_lines_cases(spark):
    assert cleaned(spark, "Red red, RED.", ["[.,]"], case_sensitive=False) == "red red red"
    assert cleaned(spark, "Red", ["Red"], case_sensitive=False) == "red"
    assert cleaned(spark, "the other", ["the"]) == " or"
    assert cleaned(spark, "abc", ["b", "ac"]) == ""
    assert cleaned(spark, "abc", ["ac", "b"]) == "ac"
    assert cleaned(spark, "abc", [""]) == "abc"
    assert cleaned(spark, "  keep blanks  ", ["x"]) == "  keep blanks  "


def test_long_pattern_lists_fold_over_an_array(spark):
    patterns = [f"w{i}\\b" for i in range(tf.NESTED_PATTERN_LIMIT + 8)] + ["b", "ac"]
    df = lines_df(spark, ["w1 w2 w39 abc zz w7x", "w45 w44"])
    folded = ops.clean_lines(df, patterns).orderBy("line_id").collect()
    nested = df.select("line_id", "value")
    for p in patterns:
        nested = nested.withColumn("value", F.regexp_replace("value", p, ""))
    assert [r.value for r in folded] == [r.value for r in nested.orderBy("line_id").collect()]
    assert "aggregate" in plan_text(ops.clean_lines(df, patterns), "extended").lower()


def test_costly_patterns_run_only_where_they_can_match(spark):
    """Made-up lines and patterns; one deletion makes a match for a later pattern."""
    patterns = ["the", r"\S+@\S+", "'s", "a.c", ".*=", "x: "]
    df = lines_df(spark, ["thethe tthehe a@b c", "me@x.org the's abc", "@ a@ k=v the x: thex: ", "x@thetheyz", "", None, "plain", "é=ß the ÿ@ü"])
    every = df.select("line_id", "value")
    for p in patterns:
        every = every.withColumn("value", F.regexp_replace("value", p, ""))
    found = ops.clean_lines(df, patterns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, every.collect()))
    plan = plan_text(found)
    assert "regexp_replace" in plan and "contains(value" in plan.lower()
    assert "regexp_replace(value, the" not in plan.lower()
    with pytest.raises(Exception, match="(?i)pattern|regex"):
        ops.clean_lines(lines_df(spark, ["no mark"]), [r"\S+@("]).collect()


def test_word_count_sums_to_token_total(spark):
    df = lines_df(spark, ["a b a", "", "b\tc", "a"])
    got = {r.word: r.n for r in ops.word_count(df).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_cleaned_count_reports_input_words_while_writing(spark, scratch):
    df = lines_df(spark, ["The cat, the hat.", "the other", "  "])
    counts = ops.word_count_cleaned(df, ["[.,]", "the"], case_sensitive=True)
    got = {r.word: r.n for r in counts.collect()}
    assert got == {"The": 1, "cat": 1, "hat": 1, "or": 1}
    assert ops.count_input_words(df, ["[.,]", "the"]).collect()[0].input_words == 4
    out = os.path.join(scratch, "cleaned")
    assert plans.word_count_cleaned_job(df, ["[.,]", "the"], True, out) == 4
    assert [r.value for r in spark.read.text(out).collect()] == ["The\t1", "cat\t1", "hat\t1", "or\t1"]


@pytest.mark.parametrize(
    "name",
    ["word_count", "tokenize_lines", "word_count_by_file", "distinct_word_count", "line_counts_by_file"],
)
def test_text_queries_match_reference_sql(spark, sf001, name):
    query = getattr(plans, name)
    sql = getattr(plans, name.upper() + "_SQL")
    assert rows(query(spark, sf001)) == sql_rows(sf001, sql)


# Java regex classes that Python's re reads differently: \S in Java excludes
# only ASCII whitespace (and includes no-break space); \b is Unicode-aware in both.
def _java_like(pattern):
    return pattern.replace(r"\S", r"[^ \t\n\x0b\f\r]")


def brute_clean(value, patterns, case_sensitive):
    out = value if case_sensitive else value.lower()
    for p in patterns:
        if p:
            out = re.sub(_java_like(p), "", out)
    return out


def test_clean_lines_matches_brute_force_on_the_corpus(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    patterns = patterns_from_table(spark.read.parquet(f"{sf001}/skip_patterns.parquet"))
    assert patterns[3] != "" or "" not in patterns[:3]
    got = {r.line_id: r.value for r in plans.clean_lines(spark, sf001).collect()}
    want = {r.line_id: brute_clean(r.value, patterns, False) for r in lines.collect()}
    assert got == want


def test_folded_and_cleaned_counts_match_brute_force(spark, sf001):
    from collections import Counter

    lines = [r.value for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect()]
    patterns = patterns_from_table(spark.read.parquet(f"{sf001}/skip_patterns.parquet"))
    for case_sensitive, query in ((True, plans.word_count_cleaned), (False, plans.word_count_folded)):
        want = Counter(t for v in lines for t in re.findall(r"[^ \t\n\r\f]+", brute_clean(v, patterns, case_sensitive)))
        got = {r.word: r.n for r in query(spark, sf001).collect()}
        assert got == dict(want)
    total = plans.count_input_words(spark, sf001).collect()[0].input_words
    assert total == sum(r.n for r in plans.word_count_cleaned(spark, sf001).collect())


def test_folded_words_are_lower_case(spark, sf001):
    words = [r.word for r in plans.word_count_folded(spark, sf001).collect()]
    assert all(w == w.lower() for w in words)


def test_skip_patterns_are_distinct_in_first_occurrence_order(spark):
    df = spark.createDataFrame(
        [(3, "f", 1, "b"), (1, "f", 2, "a"), (2, "g", 1, ""), (4, "g", 2, "a"), (5, "g", 3, "de ")],
        "pattern_id int, file_name string, line_no int, pattern string",
    )
    assert patterns_from_table(df) == ["a", "", "b", "de "]


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = plans.distinct_word_count(spark, sf001).collect()[0].n_words
    approx = plans.approx_distinct_words(spark, sf001).collect()[0].approx_words
    assert abs(approx - exact) <= 0.05 * exact
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    reordered = ops.approx_distinct_words(lines.repartition(3).orderBy(F.rand(7))).collect()[0].approx_words
    assert reordered == approx


def test_word_count_plan_is_native_and_pre_aggregates(spark, sf001):
    plan = plan_text(ops.word_count(spark.read.parquet(f"{sf001}/corpus_lines.parquet")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
