"""Whitening, fill-in-the-middle and benchmark passages against brute force."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.benchmark_overlap import find_benchmark_passages
from quarry.llm.fill_middle import SkipList, fill_in_middle, restored, unit_widths
from quarry.llm.whitening import _spectrum, merge_spectra, whiten

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def passages_by_search(docs, items, window):
    sizes = {i: min(window, len(words(t))) for i, t in items}
    held = {}
    for item, text in items:
        own, size = words(text), sizes[item]
        for at in range(len(own) - size + 1 if size else 0):
            held.setdefault(tuple(own[at : at + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in set(sizes.values()) - {0}:
            for at in range(len(own) - size + 1):
                names = held.get(tuple(own[at : at + size]))
                if names:
                    found |= names
                    hit |= set(range(at, at + size))
        out.append((doc, len(own), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("window", [10, 3, 1])
def test_passages_equal_a_search_of_all_windows(spark, docs, texts, window):
    own = dict(texts)
    items = [(1, own[20][40:200]), (2, own[25]), (3, "x"), (4, "ONE-two"), (5, None), (6, " .. "), (7, own[20][60:190]), (8, "中文 café"),
             (9, "stop NOW  123abc, x, y"), (10, " ".join(own[27].split()[5:14])), (11, "never seen here")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, n_words int")
    got = find_benchmark_passages(docs, table.union(table.limit(3)), window).collect()
    want = passages_by_search(texts, items, window)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert any(r.n_hit for r in got) and not all(r.n_hit for r in got)


def test_passages_of_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_passages(no_docs, none).count() == 0
    assert {(r.n_hit, len(r["items"])) for r in find_benchmark_passages(docs, none).collect()} == {(0, 0)}


def test_skip_list_finds_every_rank():
    for text in ("", "a", "ab cd", "é中 zz9 " * 700, "x" * 5000, "-" * 300):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        found = SkipList(unit_widths(text))
        assert found.length == len(units)
        ends = np.cumsum([0] + [len(u) for u in units])
        assert [found.characters_before(r) for r in range(len(units) + 1)] == ends.tolist()


def middle_last(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), out


def test_middle_goes_last_and_comes_back(spark, texts):
    rows = texts + [(None, "no id here"), (500, "a <M> b"), (501, "< P><S M>"), (502, "long text " * 60_000), (20, texts[20][1])]
    rows += [(600 + k, "<S<P <" * (k % 5) + "é") for k in range(60)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, form string")
    got = fill_in_middle(table).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted((middle_last(*r) for r in rows), key=str)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_middle_last_of_an_empty_table(no_docs):
    assert fill_in_middle(no_docs).count() == 0


def test_spectra_equal_a_direct_decomposition():
    draw = np.random.default_rng(5)
    for _ in range(150):
        rows = draw.integers(-3, 4, size=(draw.integers(2, 30), draw.integers(1, 9)))
        cut = draw.integers(1, len(rows))
        apart = rows - rows.mean(0)
        for n, total, values, vectors in (_spectrum(rows), merge_spectra(_spectrum(rows[:cut]), _spectrum(rows[cut:]))):
            assert n == len(rows) and (total == rows.sum(0)).all()
            assert np.allclose(vectors @ np.diag(values) @ vectors.T, apart.T @ apart, atol=1e-11)
            assert np.allclose(vectors.T @ vectors, np.eye(rows.shape[1]), atol=1e-12)


def test_whitening_equals_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=6) @ np.diag([3, 2, 1.5, 1, 0.7, 0.5]) + 1) for k in range(400)]
    rows += [(1000 + k, rows[7][1]) for k in range(50)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1, 1, 1, 1]), (2004, [math.nan] * 6), (2005, [math.inf] * 6)]
    table = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1) for i, v in rows + odd], "vec_id bigint, embedding array<double>, n int")
    got = whiten(table.repartition(5), 4).collect()
    x = {i: np.floor(64 * v).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and {r.component for r in got} == {1, 2, 3, 4}
    signs = {}
    for r in got:
        k = -r.component
        want = (x[r.vec_id] - total / n) @ vectors[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, math.copysign(1, want * r.whitened))
        assert math.isclose(r.whitened, sign * want, abs_tol=1e-9)
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (None, [1.0, 2.0])], schema)).collect()
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in line} == {(1, 1, 1, 1), (None, 1, 1, 1)}


def test_whitening_of_a_vast_entry(spark):
    rows = [(k, [1e30 if k == 9 else k * 1.0, k * k * 1.0]) for k in range(10)]
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got[9, 1].deviation is None and math.isfinite(got[9, 1].whitened)
    x = [((1 << 31) - 1 if k == 9 else 64 * k, 64 * k * k) for k in range(10)]
    assert got[1, 1].deviation == sum((10 * v - sum(c)) ** 2 for v, c in zip(x[1], zip(*x, strict=True), strict=True))
