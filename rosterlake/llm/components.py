"""Distributed union-find: run on bounded edge partitions, then merge their roots iteratively."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import mix_hash64
from rosterlake.llm.salting import salted_join
from rosterlake.llm.tasks import Batches, Columns, map_batches
from rosterlake.llm.workspace import Workspace

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative of its ``component``.

    Each task runs union-find on a range partition of about ``edges_per_task`` edges, so the edges
    of a high-degree node are spread across tasks. When tasks assign a node to different roots,
    those roots are connected in a smaller graph for the next iteration. Roots are chosen by a hash
    that is reseeded every iteration, so even a path graph shrinks geometrically. The result
    depends on tables stored in ``workspace``.
    """
    label_history: list[DataFrame] = []
    while True:
        edges = workspace.store(edges.select("a", "b"))
        n_tasks = math.ceil(edges.count() / edges_per_task)
        partitioned = (
            edges.repartitionByRange(n_tasks, "a", "b")
            if n_tasks > 1
            else edges.coalesce(1)
        )
        forest = workspace.store(
            map_batches(
                partitioned,
                _build_spanning_forest,
                "node long, root long, lot long",
                seed=len(label_history),
            )
        )
        if n_tasks <= 1:
            break
        selected_roots = forest.groupBy("node").agg(
            F.min_by("root", "lot").alias("component")
        )
        label_history.append(workspace.store(selected_roots))
        conflicts = forest.join(label_history[-1], "node").filter("root != component")
        edges = conflicts.selectExpr("component AS a", "root AS b").distinct()
    labels = forest.selectExpr("node", "root AS component")
    for previous_labels in reversed(label_history):
        label_mapping = labels.selectExpr("node AS component", "component AS later")
        relabelled = salted_join(previous_labels, label_mapping, ["component"], "left")
        labels = workspace.store(
            relabelled.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels


def with_component_minimum(
    nodes: DataFrame, labels: DataFrame, value_col: str, workspace: Workspace
) -> DataFrame:
    """Replace ``value_col`` with its minimum per component. Unlabelled nodes are unchanged."""
    labelled = nodes.join(labels, "node", "left")
    component_min = labelled.filter("component IS NOT NULL").groupBy("component")
    component_min = workspace.store(component_min.agg(F.min(value_col).alias("least")))
    min_by_node = salted_join(labels, component_min, ["component"]).select(
        "node", "least"
    )
    updated = nodes.join(min_by_node, "node", "left").withColumn(
        value_col, F.coalesce("least", value_col)
    )
    return updated.drop("least")


def find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _build_spanning_forest(batches: Batches, seed: int) -> Iterator[Columns]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]).ravel()
    hashes = mix_hash64(mix_hash64(endpoints.view(np.uint64)) + seed).view(np.int64)
    priorities, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_roots(len(priorities), *inverse.reshape(2, -1))
    yield {"node": nodes, "root": nodes[roots], "lot": priorities[roots]}
