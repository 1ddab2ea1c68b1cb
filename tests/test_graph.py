"""Connected components against a plain search."""

import random

import pytest

from quarry.operators.graph import connected_components


@pytest.mark.parametrize("small", [0, 30, 1000])
def test_components_of_stars_chains_and_rings(spark, small):
    draw = random.Random(3)
    edges = [(50, k) for k in range(20)] + [(k, k + 1) for k in range(100, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, None)]
    draw.shuffle(edges)
    component = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in component:
        for a, b in edges:
            if b is not None and a != b:
                component[a] = component[b] = min(component[a], component[b])
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), small).collect()
    assert {r.node: r.component for r in got} == component
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
