"""Connected components by iterative local contraction.

Each task contracts its edges and picks a root for every local component. A node assigned several
roots links those roots in the next iteration. Roots are picked in hash order, so the graph
shrinks by a constant factor per iteration even on long chains (Łącki, Mirrokni and
Włodarczyk, "Connected components at scale via local contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotscout.operators.frames import summarize
from plotscout.operators.skew import salted_lookup_join
from plotscout.runtime import materialize, materialize_with

_BATCHES_IN_MEMORY = 200
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    mixed = (nodes.astype(np.uint64) + np.uint64(seed)) * _GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(31))) * _GOLDEN_RATIO_64


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over edges (`a`, `b`). `root` maps each node to its component's lowest node."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _BATCHES_IN_MEMORY)):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        _, first_idx, inverse_idx = np.unique(
            _hash_nodes(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes, (a, b) = endpoints.ravel()[first_idx], inverse_idx.reshape(
            endpoints.shape
        )
        root = merge_roots(np.arange(len(nodes)), a, b)
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component's `leader`, given bigint edge columns `a` and `b`.

    The leader is an arbitrary member, which saves a join when the caller assigns its own labels.
    """
    # Regardless of its degree, a node gets just one root from each task that holds its edges.
    window_sql = "OVER (PARTITION BY node ORDER BY root)"
    window_exprs = (
        f"first(root) {window_sql} AS leader",
        f"row_number() {window_sql} AS rank",
    )
    leader_mappings = []
    while True:
        symmetric_df = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        local_roots_df = (
            symmetric_df.repartitionByRange("a", "b")
            .sortWithinPartitions("a")
            .mapInArrow(
                partial(_find_local_roots, seed=len(leader_mappings)),
                "node bigint, root bigint",
            )
        )
        roots_df, metrics = materialize_with(
            local_roots_df.selectExpr("*", *window_exprs),
            clashes="count_if(root != leader)",
        )
        leader_mappings.append(roots_df.where("rank = 1").select("node", "leader"))
        if not metrics["clashes"]:
            break
        edges = (
            roots_df.where("root != leader")
            .selectExpr("root AS a", "leader AS b")
            .distinct()
        )

    leaders_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        resolved_df = leaders_df.selectExpr("node AS leader", "leader AS final")
        leaders_df = salted_lookup_join(
            mapping_df, resolved_df, ["leader"], by="node", how="left"
        )
        leaders_df = leaders_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return leaders_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given bigint edge columns `a` and `b`.

    A component is labelled with its lowest node id. Add a self-loop to include an isolated node.
    """
    leaders_df = materialize(find_component_leaders(edges))
    labels_df = summarize(leaders_df, ["leader"], "min(node) AS component")
    return salted_lookup_join(leaders_df, labels_df, ["leader"], by="node").drop(
        "leader"
    )
