"""Connected components of graphs of any size and diameter.

Large graphs are contracted: each node is relabelled to the lowest-hashing node among itself and its neighbours,
and nodes with the same label are merged. Each pass removes a constant fraction of the nodes, even in a long chain
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
Once the edge count is small enough, the remaining nodes are labelled in memory, one task per graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.operators import forest
from ninefold.runtime import checkpoint, row_count, register_pickle_by_value

register_pickle_by_value(forest)


def connected_components(
    edges: DataFrame, by: Sequence[str], max_task_edges: int = 500_000
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``, treating each ``by`` group as a graph.

    ``component`` is the id of one of the component's nodes.
    """
    edges = checkpoint(_normalize_edges(edges, by))
    label_history = []
    while row_count(edges) > max_task_edges:
        labels = checkpoint(_merge_node_labels(edges, by, seed=len(label_history)))
        label_history.append(labels)
        for endpoint in ("a", "b"):
            labeled_edges = edges.join(
                labels.withColumnRenamed("node", endpoint), [endpoint, *by]
            )
            edges = labeled_edges.drop(endpoint).withColumnRenamed("name", endpoint)
        edges = checkpoint(_normalize_edges(edges, by))

    schema = edges.selectExpr(*by, "a AS node", "a AS component").schema
    components = edges.groupBy(*by).applyInArrow(forest.label_components, schema)
    for labels in reversed(label_history):
        # A contracted node with no remaining edges is a complete component.
        resolved = labels.join(
            components.withColumnRenamed("node", "name"), ["name", *by], "left"
        )
        components = checkpoint(
            resolved.select(
                *by, "node", F.coalesce("component", "name").alias("component")
            )
        )
    return components


def _normalize_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr(*by, "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_node_labels(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    min_hash_endpoint = F.expr(
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    ).alias("name")
    candidate_labels = edges.select(
        *by, F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint
    )
    return candidate_labels.groupBy(*by, "node").agg(
        F.expr(f"min_by(name, xxhash64(name, {seed})) AS name")
    )
