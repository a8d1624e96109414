"""Connected components of a graph, by randomised contraction (Bögeholz et al., 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.storage import ScratchSpace, materialize


def connected_components(edges: DataFrame, group_key: str) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    ``edges`` has endpoints ``a`` and ``b``; each value of ``group_key`` is a separate graph. In
    each iteration, a node takes the label with the lowest hash among itself and its neighbors.
    This shrinks the graph by a constant factor, so even a long chain needs only a logarithmic
    number of iterations, and no node's adjacency list is ever collected in one task.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        remaining = edges.select(group_key, "a", "b")
        while not mappings or not remaining.isEmpty():
            mappings.append(
                scratch.store(
                    _merge_neighbors(remaining, group_key, seed=len(mappings))
                )
            )
            remaining = scratch.store(
                _contract_edges(remaining, group_key, mappings[-1])
            )
        labels = mappings.pop()
        for mapping in reversed(mappings):
            parent_labels = labels.selectExpr(
                group_key, "node AS component", "component AS later"
            )
            labels = mapping.join(
                parent_labels, [group_key, "component"], "left"
            ).selectExpr(group_key, "node", "coalesce(later, component) AS component")
        return materialize(labels)


def _merge_neighbors(edges: DataFrame, group_key: str, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    return (
        edges.withColumn("node", F.explode(endpoints))
        .withColumn("neighbor", F.explode(endpoints))
        .groupBy(group_key, "node")
        .agg(
            F.min_by("neighbor", F.xxhash64(F.lit(seed), "neighbor")).alias("component")
        )
    )


def _contract_edges(edges: DataFrame, group_key: str, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = mapping.selectExpr(
            group_key, f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        edges = edges.join(labels, [group_key, endpoint])
    return (
        edges.filter("new_a != new_b")
        .selectExpr(
            group_key, "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        .distinct()
    )
