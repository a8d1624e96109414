"""Exact k-nearest-neighbor search for low-dimensional vectors, without a cross join.

Space is recursively partitioned until every cell is small. A point's own cell gives an upper bound
on its neighbor distances, and only cells within that radius are searched. The splits are stored as
DataFrames and joined to the points, so no structure has to fit on a single machine.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.frames import union_by_name
from rosterlake.operators.ordering import top_n_per_group
from rosterlake.operators.tasks import apply_per_group
from rosterlake.storage import ScratchSpace, materialize

_CELL_KEY = ["group", "cell"]
_NEIGHBOR_ORDER = ["distance", "neighbor_id"]

# Split thresholds in standard deviations from the cell mean (quartiles of a normal distribution).
_SPLIT_Z_SCORES = (-0.67, 0.0, 0.67)

# Pads the search radius so floating-point error cannot exclude a neighbor on the boundary.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9

_PROBES_PER_BLOCK = 512


def find_nearest_neighbors(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Return each point's ``k`` nearest neighbors within its group, excluding the point itself.

    Neighbors are ranked by Euclidean distance, with ties broken by id. ``points`` must have
    ``group``, ``id`` and a finite ``vector``, all non-null. The result has ``group``, ``id``,
    ``place`` (the rank), ``neighbor_id`` and ``distance``.
    """
    if cell_size <= k:
        raise ValueError("cell_size must exceed k")
    with ScratchSpace(points.sparkSession) as scratch:
        points = scratch.store(points)
        candidates = (
            _find_neighbors_per_vector(points, dimensions, k + 1, cell_size, scratch)
            .join(points, ["group", "vector"])
            .where(F.col("id") != F.col("neighbor_id"))
        )
        nearest = top_n_per_group(candidates, ["group", "id"], _NEIGHBOR_ORDER, k)
        return materialize(
            nearest.select("group", "id", "place", "neighbor_id", "distance")
        )


def _find_neighbors_per_vector(
    points: DataFrame,
    dimensions: int,
    wanted: int,
    cell_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``wanted`` nearest points to each distinct vector, including exact matches.

    Points with duplicate vectors share one probe (query point). Only the first ``wanted`` of them
    by id can be returned as neighbors.
    """
    indexed_points = top_n_per_group(points, ["group", "vector"], ["id"], wanted)
    indexed_points, splits = _split_into_cells(
        indexed_points, dimensions, wanted, cell_size, scratch
    )
    probes = indexed_points.where(F.col("place") == 1)
    local_bounds = (
        _search_cells(probes, indexed_points, wanted)
        .where(F.col("place") == wanted)
        .selectExpr("group", "probe AS id", "distance")
    )
    bounded_probes = probes.join(local_bounds, ["group", "id"], "left").withColumn(
        "reach", F.least("reach", "distance") * _RADIUS_TOLERANCE_FACTOR
    )
    candidates = _search_cells(
        _find_candidate_cells(bounded_probes, splits, scratch), indexed_points, wanted
    )
    nearest = top_n_per_group(candidates, ["group", "probe"], _NEIGHBOR_ORDER, wanted)
    return nearest.join(
        probes.selectExpr("group", "vector", "id AS probe"), ["group", "probe"]
    )


def _split_into_cells(
    points: DataFrame,
    dimensions: int,
    wanted: int,
    cell_size: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell`` and an initial search radius (``reach``).

    Return the assigned points and one DataFrame of splits per tree level.
    """
    vector = F.col("vector")
    points = points.withColumns({"cell": F.lit(""), "reach": F.lit(float("inf"))})
    splits: list[DataFrame] = []
    while True:
        points = scratch.store(points)
        oversized_cells = scratch.store(
            _find_oversized_cells(points, dimensions, cell_size)
        )
        if oversized_cells.isEmpty():
            return points, splits
        splits.append(oversized_cells)
        subcell_index = F.size(
            F.filter("cuts", lambda cut: vector[F.col("axis")] >= cut)
        )
        # By Markov's inequality, at least `wanted` of the cell's points lie within roughly the root
        # mean square distance. This bounds the radius for points that end up in sparse cells.
        mean_square = _squared_distance(vector, F.col("centre")) + _total(
            F.col("variances")
        )
        radius = F.sqrt(mean_square * F.col("n") / (F.col("n") - wanted + 1))
        points = (
            points.join(oversized_cells, _CELL_KEY, "left")
            .withColumns(
                {"cell": _subcell_id(subcell_index), "reach": F.least("reach", radius)}
            )
            .select(*points.columns)
        )


def _find_oversized_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Return cells over ``cell_size``, with three ``cuts`` along the highest-variance ``axis``."""
    coordinates = [F.col("vector")[axis] for axis in range(dimensions)]
    aggregations = {
        "centre": F.avg,
        "variances": F.var_pop,
        "lows": F.min,
        "highs": F.max,
    }
    axis = F.col("axis")
    low = F.col("lows")[axis]
    high = F.col("highs")[axis]
    mean = F.col("centre")[axis]
    cuts = [
        mean + F.sqrt(F.col("variances")[axis]) * z_score for z_score in _SPLIT_Z_SCORES
    ]
    # A cut point in (low, high] guarantees at least one point on each side of the split.
    valid_cuts = [
        F.when((cut > low) & (cut < high), cut).otherwise(high) for cut in cuts
    ]
    axis_variances = [
        F.when(F.col("highs")[i] > F.col("lows")[i], F.col("variances")[i])
        for i in range(dimensions)
    ]
    split_axis = (
        F.array_position(
            F.array(*axis_variances), F.array_max(F.array(*axis_variances))
        )
        - 1
    )
    return (
        points.groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("n"),
            *(
                F.array(*map(func, coordinates)).alias(name)
                for name, func in aggregations.items()
            ),
        )
        .where(F.col("n") > cell_size)
        .withColumn("axis", split_axis)
        .withColumn("cuts", F.array_sort(F.array(*valid_cuts)))
    )


def _find_candidate_cells(
    probes: DataFrame, splits: list[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Return one row per probe and cell whose ``nearest`` point is within the search radius."""
    cuts, subcell_index = F.col("cuts"), F.col("part")

    def clamp_to_subcell(coordinate: Column, axis: Column) -> Column:
        clamped = F.least(
            F.greatest(coordinate, F.get(cuts, subcell_index - 1)),
            F.get(cuts, subcell_index),
        )
        return F.when(axis == F.col("axis"), clamped).otherwise(coordinate)

    candidates = probes.selectExpr(
        "group", "id", "vector", "reach", "'' AS cell", "vector AS nearest"
    )
    subcell_indices = F.sequence(
        F.lit(0), F.when(cuts.isNull(), 0).otherwise(len(_SPLIT_Z_SCORES))
    )
    for level_splits in splits:
        candidates = scratch.store(
            candidates.join(level_splits, _CELL_KEY, "left")
            .withColumn("part", F.explode(subcell_indices))
            .withColumns(
                {
                    "cell": _subcell_id(subcell_index),
                    "nearest": F.transform("nearest", clamp_to_subcell),
                }
            )
            .where(
                F.sqrt(_squared_distance(F.col("vector"), F.col("nearest")))
                <= F.col("reach")
            )
            .select(*candidates.columns)
        )
    return candidates


def _subcell_id(index: Column) -> Column:
    """Append the subcell index to the cell id (its tree path); unsplit cells keep their id."""
    return F.when(F.isnull("cuts"), F.col("cell")).otherwise(
        F.concat("cell", index.cast("string"))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distance(left: Column, right: Column) -> Column:
    return _total(F.zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def _search_cells(probes: DataFrame, points: DataFrame, wanted: int) -> DataFrame:
    """Return the nearest points to each ``probe`` within each cell it is assigned to."""
    combined = union_by_name(
        df.select(*_CELL_KEY, "id", "vector", F.lit(is_probe).alias("is_probe"))
        for df, is_probe in ((probes, True), (points, False))
    )
    group_type = points.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, probe bigint, place bigint, neighbor_id bigint, distance double"
    return apply_per_group(combined, _CELL_KEY, _search_cell, schema, wanted=wanted)


def _search_cell(cell: pd.DataFrame, wanted: int) -> pd.DataFrame:
    points = cell[~cell["is_probe"]].sort_values("id")
    probes = cell[cell["is_probe"]]
    if points.empty or probes.empty:
        return pd.DataFrame()
    point_vectors = np.stack(points["vector"])
    blocks = []
    for start in range(0, len(probes), _PROBES_PER_BLOCK):
        block = probes.iloc[start : start + _PROBES_PER_BLOCK]
        indices, distances = _brute_force_knn(
            np.stack(block["vector"]), point_vectors, wanted
        )
        columns = {
            "group": cell["group"].iloc[0],
            "probe": block["id"].to_numpy().repeat(indices.shape[1]),
            "place": np.tile(np.arange(1, indices.shape[1] + 1), len(block)),
            "neighbor_id": points["id"].to_numpy()[indices].ravel(),
            "distance": distances.ravel(),
        }
        blocks.append(pd.DataFrame(columns))
    return pd.concat(blocks)


def _brute_force_knn(
    probes: np.ndarray, points: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's nearest-neighbor indices and distances, breaking ties by lowest index."""
    distance_matrix = np.sqrt(
        sum(np.subtract.outer(x, y) ** 2 for x, y in zip(probes.T, points.T))
    )
    probe_indices = np.arange(len(probes))
    indices, distances = [], []
    for _ in range(min(wanted, len(points))):
        indices.append(distance_matrix.argmin(axis=1))
        distances.append(distance_matrix[probe_indices, indices[-1]])
        distance_matrix[probe_indices, indices[-1]] = np.inf
    return np.column_stack(indices), np.column_stack(distances)
