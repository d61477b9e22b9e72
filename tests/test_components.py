"""Tests for connected components, with and without the contraction step used for large graphs."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from ninefold.operators.components import connected_components
from tests.support import group_rows


@pytest.mark.parametrize("max_task_edges", [0, 40, 10_000])
def test_chains_stars_and_pairs_each_form_one_component(spark, max_task_edges):
    chain = random.Random(4).sample(range(-300, 300), 600)
    star = list(range(2**40, 2**40 + 200))
    pair = [1000, 1001]
    edges = [
        ("first", a, b)
        for a, b in [
            *pairwise(chain),
            *((node, star[77]) for node in star),
            pair,
            pair[::-1],
        ]
    ]
    edges += [("second", chain[0], pair[0]), ("second", chain[1], pair[1])]

    components_df = connected_components(
        spark.createDataFrame(edges, "g string, a bigint, b bigint"),
        ["g"],
        max_task_edges,
    )
    nodes_by_component = {
        key: sorted(row.node for row in rows)
        for key, rows in group_rows(components_df.collect(), "g", "component").items()
    }
    assert all(
        component in nodes for (_, component), nodes in nodes_by_component.items()
    )
    expected = [("first", sorted(chain)), ("first", pair), ("first", star)]
    expected += sorted(("second", [chain[i], pair[i]]) for i in (0, 1))
    assert (
        sorted((graph, nodes) for (graph, _), nodes in nodes_by_component.items())
        == expected
    )
