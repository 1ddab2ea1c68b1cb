"""Random click envelopes decoded by Spark and by the Python decoder must agree."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import events as ops
from tests.json_oracle import FIELDS, data_items, decode

# Values and names made up for the test.
scalars = st.one_of(
    st.none(),
    st.text(alphabet="abcXYZ 09.-_é漢\"\\/{}", max_size=8),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.booleans(),
)
nested = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.sampled_from(["i", "k", "sku"]), inner, max_size=3)),
                      max_leaves=6)
names = st.sampled_from(list(FIELDS) + ["extra", "AK", "sdk_v"])
# DATA payloads: arrays, strings holding arrays (some with text after them), junk and objects.
data_values = st.one_of(
    st.lists(scalars, max_size=3),
    st.lists(scalars, max_size=3).map(lambda a: json.dumps(a)),
    st.lists(scalars, max_size=3).map(lambda a: json.dumps(a) + " x"),
    st.lists(scalars, max_size=3).map(lambda a: json.dumps(a) + " [1]"),
    st.lists(scalars, max_size=3).map(lambda a: " " + json.dumps(a) + " "),
    st.sampled_from(["oops", "", "{}", "[1,", "null"]),
    st.dictionaries(st.sampled_from(["i"]), scalars, max_size=1),
)
params = st.one_of(
    st.none(),
    st.just("absent"),
    st.dictionaries(st.sampled_from(["page", "q", "n"]), nested, max_size=3),
    st.tuples(st.dictionaries(st.sampled_from(["page"]), nested, max_size=1), data_values).map(
        lambda t: {**t[0], "DATA": t[1]}
    ),
)
# Text after the closing brace: JSON whitespace is allowed, anything else is not.
trailers = st.sampled_from(["", "", "", " ", "\n", "\f", " x", ",", "}", " {}", ',{"ak":"a"}', ' "x" {}', "]}"])
envelope = st.tuples(
    st.dictionaries(names, scalars, max_size=6),
    params,
    st.lists(st.booleans(), min_size=12, max_size=12),
    trailers,
)


def render(fields, param, bare, trailer):
    """JSON text of an envelope, with some field names written without quotes."""
    obj = dict(fields)
    if param != "absent":
        obj["param"] = param
    parts = []
    for i, (k, v) in enumerate(obj.items()):
        name = k if bare[i % len(bare)] else json.dumps(k)
        parts.append(f"{name}:{json.dumps(v, ensure_ascii=False, separators=(',', ':'))}")
    return "{" + ",".join(parts) + "}" + trailer


@settings(max_examples=25, deadline=None)
@given(st.lists(envelope, min_size=1, max_size=15))
def test_spark_decoding_matches_the_python_decoder(spark, cases):
    lines = [render(*c) for c in cases]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    events = ops.click_events(df)
    got = {r.line_id: r for r in events.collect()}
    items = {}
    for x in ops.extract_data_items(events).collect():
        items.setdefault(x.line_id, []).append((x.pos, x.item))
    bad = {x.line_id for x in ops.bad_payloads(events).collect()}
    for i, line in enumerate(lines):
        want = decode(line)
        assert (i in got) == (want is not None), line
        if want is not None:
            r = got[i]
            assert {f: getattr(r, f) for f in FIELDS} == {f: want[f] for f in FIELDS}, line
            assert r.param == want["param"], line
            want_items = data_items(want["param"])
            assert sorted(items.get(i, [])) == (list(enumerate(want_items)) if isinstance(want_items, list) else []), line
            assert (i in bad) == (want_items == "bad"), line
