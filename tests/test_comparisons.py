"""Keywords, delay alarms and temperature normals against plain Python over the same tables."""

import math
from collections import Counter, defaultdict

import pytest

from quarry.functions.text import tokens
from quarry.operators import text as ops
from quarry.plans import progress, text
from quarry.session import read_table
from tests.helpers import plan_text


def test_file_keywords(spark, sf001):
    path_of = {r.line_id: r.path for r in read_table(spark, sf001, "corpus_lines").collect()}
    counts = defaultdict(Counter)
    for line_id, words in text.clean_lines(spark, sf001).select("line_id", tokens("value")).collect():
        counts[path_of[line_id]].update(words)
    files, spread = len(set(path_of.values())), Counter(w for words in counts.values() for w in words)
    want = {}
    for path, words in counts.items():
        scores = sorted((-round(n * math.log(files / spread[w]), 6), w, n) for w, n in words.items() if spread[w] < files)
        want |= {(path, rank): (w, n, pytest.approx(-score, abs=2e-6)) for rank, (score, w, n) in enumerate(scores[:10], 1)}
    assert {(r.path, r.rank): (r.word, r.n, r.score) for r in text.file_keywords(spark, sf001).collect()} == want


def test_many_words_are_sorted_and_fewer_are_hashed(spark):
    """Made-up lines; a null line and a file without words are among them."""
    lines = spark.createDataFrame([("a", "x x y z"), ("b", "x y y"), ("b", None), ("c", " "), ("d", "x w w w")], "path string, value string")
    few, many = ops.file_keywords(lines, []), ops.file_keywords(lines, [], hashed=0)
    assert "ShuffledHashJoin" in plan_text(few) and "ShuffledHashJoin" not in plan_text(many)
    assert sorted(few.collect()) == sorted(many.collect())
    assert [r.word for r in few.where("path = 'd'").orderBy("rank").collect()] == ["w", "x"]


def test_delay_alarms(spark, sf001):
    batches = defaultdict(dict)
    for r in read_table(spark, sf001, "progress_log").collect():
        if r.duration_ms.add_batch is not None:
            run = batches[r.query_id, r.run_id]
            total, at = run.get(r.batch_id, (-1, r.logged_at))
            run[r.batch_id] = max(total, r.duration_ms.trigger_execution or -1), max(at, r.logged_at)
    want = []
    for run, seen in batches.items():
        series = []
        for batch in [*sorted(seen), None]:
            if batch is not None and seen[batch][0] > 20_000:
                series.append(batch)
            elif series:
                ends = series[0], series[-1]
                want.append((*run, *ends, len(series), max(seen[b][0] for b in series), *(seen[b][1] for b in ends)))
                series = []
    assert sorted(map(tuple, progress.stream_delay_alarms(spark, sf001).collect())) == sorted(want)
