"""Learned scores by held-out accuracy, and vector links against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import quality, toxicity
from quarry.llm.vector_links import _join_cell, link_vectors
from quarry.session import read_table


@pytest.mark.parametrize(("label", "score", "recall"), [("quality", quality.score_quality, 0.95), ("toxic", toxicity.score_toxicity, 0.75)])
def test_held_out_documents_are_scored_right(spark, data_root, label, score, recall):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    scored = score(read_table(spark, folder, "documents", spread=True), labels).where("held_out")
    rows = scored.join(labels, "doc_id").select(label, "predicted").toPandas()
    positive = rows[label] == 1
    assert rows["predicted"][positive].mean() >= recall
    assert rows["predicted"][~positive].mean() <= 0.05


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_odd_texts_and_missing_labels(spark, docs, no_docs, texts, score):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = score(docs, none).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert score(no_docs, none).count() == 0


def test_preferences_are_learned_from_all_pairs(spark):
    draw = np.random.default_rng(3)
    y = np.arange(400) % 4 == 0
    x = draw.normal(size=(400, len(quality.FEATURES))) + y[:, None] * np.linspace(-1, 1, len(quality.FEATURES))
    rows = [(int(good), *map(float, row)) for good, row in zip(y, x, strict=True)]
    weights = quality.fit_preferences(spark.createDataFrame(rows, ["quality", *quality.FEATURES]))
    # At the least loss over all 30,000 pairs, the slope is nought.
    pairs = (x[y][:, None] - x[~y][None]).reshape(-1, x.shape[1])
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ weights))) / len(pairs) - 1e-3 * weights
    assert np.abs(slope).max() < 1e-4


def test_disguised_words_are_restored():
    # A model that has only seen one made-up rude word.
    data = np.frombuffer(b" grumblor " * 50, np.uint8).astype(int)
    counts = np.full((256, 256), 0.1)
    np.add.at(counts, (data[:-1], data[1:]), 1)
    model = np.log(counts / counts.sum(1, keepdims=True))
    for seen in ("grumbl0r", "gruuumblor", "g r u m b l o r", "6rumb1or", "g.r.u.m.b.l.o.r"):
        assert toxicity.restore(seen, model) == "grumblor"


def test_heavily_disguised_words_are_found():
    # Made-up rude words, and a model that has seen only them.
    data = np.frombuffer(b" grumblor fropool brussy idimot " * 50, np.uint8).astype(int)
    counts = np.full((256, 256), 0.1)
    np.add.at(counts, (data[:-1], data[1:]), 1)
    model = np.log(counts / counts.sum(1, keepdims=True))
    marks = lambda text: set(toxicity.restored_marks(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]), model, {})[1].tolist())
    for plain, seen in {
        "fropool": ["frop00l", "fr0p00l!"], "brussy": ["bru$$y", "bru$$$$y"], "idimot": ["1d1m0t", "i d 1 m o t", "see/any/longer/path/to/1d1m0t/here"],
        "grumblor": ["grumbblor", "a g r u m b l o r", "g r u m b l o r a", "gr" + "u" * 40 + "mbl0r", "y o u g r u m b l o r", "g  r  u  m  b  l  o  r",
                     "g/r/u/m/b/l/o/r", "g.ru.mblor", "grum-blor", "a b " * 40 + "g r u m b l o r" + " x y" * 30],
    }.items():
        for text in seen:
            assert marks(plain) & marks(f"so {text} it is") - marks("so it is"), text


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(12, 8))
    near = np.concatenate([base + draw.normal(size=base.shape) * s for s in (0, 0.03, 0.1, 0.2)])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(near)]
    rows += [(100, rows[0][1], 0), (101, [2 * x for x in rows[0][1]], 0), (102, rows[0][1], None), (103, None, 0), (104, [0.0] * 8, 0), (105, [float("nan")] * 8, 0), (106, [None] * 8, 0), (107, [1.0], 0)]
    good = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = {
        i: [j for j, w, m in rows if i != j and l == m and l is not None and good(v) and good(w) and len(v) == len(w) and cosine(v, w) >= 0.98]
        for i, v, l in rows
    }
    component = {i: i for i in linked}
    for _ in rows:
        component = {i: min([component[i], *(component[j] for j in to)]) for i, to in linked.items()}
    want = sorted((i, len(to), component[i], component[i] == i) for i, to in linked.items())
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert sorted(map(tuple, link_vectors(table, cell_rows=4).collect())) == want
    assert link_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_chains_stay_whole_over_many_batches(seed):
    # Points along an arc, each within reach of its neighbours only, pass their cell a few at a time.
    angles = np.random.default_rng(seed).permutation(60) * 0.1
    units = [np.array([np.cos(a), np.sin(a)]).tobytes() for a in angles]

    def batch(ids: range, home: bool) -> pa.RecordBatch:
        n = len(ids)
        columns = [pa.array(["x"] * n), *[pa.array([0] * n)] * 3, pa.array(ids, pa.int64()), pa.array([1] * n), pa.array([units[k] for k in ids]), pa.array([home] * n)]
        return pa.RecordBatch.from_arrays(columns, list("abcdefgh"))

    batches = [batch(range(60), True), *(batch(range(k, k + 12), False) for k in range(0, 60, 12))]
    component = list(range(60))
    for links in _join_cell(np.cos(0.15))(iter(batches)):
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
            component = [component[a] if c == component[b] else c for c in component]
    assert len(set(component)) == 1
