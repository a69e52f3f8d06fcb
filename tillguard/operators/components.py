"""Connected components by repeated contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillguard.operators.joins import salted_join
from tillguard.storage.scratch import materialize

_MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges ``(a, b)`` of 64-bit node ids.

    Each step relabels the nodes with a bijective hash and merges every node into the smallest label
    it is connected to within any task. Relabelling makes even a long chain shrink by a constant
    factor, so the number of steps is logarithmic in the size of the largest component.
    """
    return _contract(edges, step=0)


def _contract(edges: DataFrame, step: int) -> DataFrame:
    """Contract the graph, recurse on the remaining edges, and propagate the component ids back.

    A merged node with no remaining edges is a complete component, identified by its step and label.
    """
    relabeled = edges.selectExpr(
        "a", "b", f"xxhash64({step}, a)", f"xxhash64({step}, b)"
    )
    stars = materialize(
        relabeled.mapInArrow(_local_stars, "node bigint, center bigint")
    )
    node_labels = stars.groupBy("node").agg(expr("min(center) AS a"))
    center_labels = node_labels.selectExpr(
        f"xxhash64({step}, node) AS center", "a AS b"
    )
    remaining_edges = materialize(
        salted_join(stars, center_labels, ["center"], spread_by="node")
        .join(node_labels, "node")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    component_expr = f"struct({step} AS step, a AS name)"
    if remaining_edges.isEmpty():
        return node_labels.selectExpr("node", f"{component_expr} AS component")
    components = _contract(remaining_edges, step + 1).withColumnRenamed("node", "a")
    return materialize(
        salted_join(node_labels, components, ["a"], spread_by="node").selectExpr(
            "node", f"coalesce(component, {component_expr}) AS component"
        )
    )


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star graphs, working in chunks to bound memory use."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _stars(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _stars(pa.concat_batches(buffer))


def _stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest hashed label reachable through these edges."""
    a, b, hashed_a, hashed_b = map(np.asarray, edges.columns)
    labels, first_indices, endpoints = np.unique(
        np.concatenate([hashed_a, hashed_b]), return_index=True, return_inverse=True
    )
    parent = np.arange(len(labels))
    endpoints = endpoints.reshape(2, -1)
    # Union-find: link each edge's larger endpoint to the smaller, then compress paths to the root.
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.record_batch(
        {"node": np.concatenate([a, b])[first_indices], "center": labels[parent]}
    )
