"""Connected components for a graph small enough to process in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(a, b)`` and the smallest node in each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        # Union-find: attach each tree to its smallest adjacent root, then compress the paths.
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def label_components(edges: pa.Table) -> pa.Table:
    """Convert one group's ``a, b`` edges to ``node, component`` rows, repeating the group columns on each row."""
    nodes, roots = find_component_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
    group_rows = edges.take(np.zeros(len(nodes), dtype=np.int64))
    labelled = group_rows.append_column("node", pa.array(nodes)).append_column(
        "component", pa.array(roots)
    )
    return labelled.drop_columns(["a", "b"])
