"""Exact 2D k-nearest-neighbor search whose cost per query point does not grow with target density."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import skew_aware_join
from lotledger.operators.ranking import top_n_per_group
from lotledger.operators.sizing import repartition_for_compute
from lotledger.workspace import materialize

# Maximum number of targets evaluated per grid cell in one pass. The rest are deferred to the next, finer pass.
CELL_QUOTA = 16

# Each pass subdivides a cell by this factor along both axes.
_GRID_REFINEMENT_FACTOR = 4

_POINT_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["cell_x", "cell_y"]


def find_nearest_neighbors(
    points: DataFrame, targets: DataFrame, k: int, radius: int
) -> DataFrame:
    """Return the ``k`` nearest ``targets`` within ``radius`` of each distinct point ``(x, y)``.

    ``targets`` has a unique ``target_id``, integer ``target_x`` and ``target_y``, and any other columns. The result
    has ``x``, ``y``, the target's id and other columns, and ``squared_distance``. Ties go to the smaller id.

    The first pass builds a grid of cells at least as wide as the radius, and compares each point with a bounded number
    of targets in each surrounding cell. This usually covers every target. Remaining targets in dense cells move to a
    finer grid, where each point searches only the cells that could improve its result. This repeats until none remain.
    """
    output_columns = [
        name for name in targets.columns if name not in ("target_x", "target_y")
    ]
    remaining = materialize(
        top_n_per_group(targets, ["target_x", "target_y"], ["target_id"], k).drop(
            "place"
        )
    )
    width = 2 ** math.ceil(math.log2(max(radius, 1)))
    point_cells = (
        _expand_to_neighbor_cells(points, width)
        .withColumn("reach", F.lit(radius**2))
        .filter(_within_reach(width))
    )
    nearest = None

    while True:
        target_cells = remaining.withColumns(_target_cell_columns(width, _CELL_COLUMNS))
        batch = materialize(
            top_n_per_group(
                target_cells,
                _CELL_COLUMNS,
                [F.xxhash64("target_id"), "target_id"],
                CELL_QUOTA,
            )
        )
        distance = _squared_distance(
            F.col("x") - F.col("target_x"), F.col("y") - F.col("target_y")
        )
        pairs = (
            skew_aware_join(point_cells, batch, _CELL_COLUMNS, spread_by=_POINT_COLUMNS)
            .filter(distance <= F.col("reach"))
            .select(
                *_POINT_COLUMNS, *output_columns, distance.alias("squared_distance")
            )
        )
        candidates = pairs if nearest is None else nearest.unionByName(pairs)
        nearest = materialize(
            top_n_per_group(
                candidates, _POINT_COLUMNS, ["squared_distance", "target_id"], k
            ).drop("place")
        )

        remaining = materialize(remaining.join(batch, "target_id", "left_anti"))
        if remaining.isEmpty():
            return nearest
        next_width = max(width // _GRID_REFINEMENT_FACTOR, 1)
        point_cells = materialize(
            _refine_candidate_cells(
                point_cells, nearest, remaining, k, width, next_width
            )
        )
        width = next_width


def _expand_to_neighbor_cells(points: DataFrame, width: int) -> DataFrame:
    """Pair each distinct point with the nine cells of its 3x3 grid neighborhood."""
    point_cells = repartition_for_compute(
        points.select(
            *[F.col(axis).cast("bigint") for axis in _POINT_COLUMNS]
        ).distinct()
    )
    for axis, name in zip(_POINT_COLUMNS, _CELL_COLUMNS):
        cell_index = F.floor(F.col(axis) / width)
        point_cells = point_cells.withColumn(
            name, F.explode(F.array(cell_index - 1, cell_index, cell_index + 1))
        )
    return point_cells


def _refine_candidate_cells(
    point_cells: DataFrame,
    nearest: DataFrame,
    remaining: DataFrame,
    k: int,
    width: int,
    next_width: int,
) -> DataFrame:
    """Return each point's candidate cells for the next pass: the non-empty subcells still within its search radius."""
    subcell_columns = ["part_x", "part_y"]
    occupied = remaining.withColumns(
        {
            **_target_cell_columns(width, _CELL_COLUMNS),
            **_target_cell_columns(next_width, subcell_columns),
        }
    )
    kth_distances = nearest.groupBy(*_POINT_COLUMNS).agg(
        F.when(F.count("*") == k, F.max("squared_distance")).alias("farthest")
    )
    bounded = point_cells.join(kth_distances, _POINT_COLUMNS, "left").withColumn(
        "reach", F.coalesce("farthest", "reach")
    )
    return (
        skew_aware_join(
            bounded,
            materialize(occupied.select(*_CELL_COLUMNS, *subcell_columns).distinct()),
            _CELL_COLUMNS,
            spread_by=_POINT_COLUMNS,
        )
        .select(
            *_POINT_COLUMNS,
            *[
                F.col(old).alias(new)
                for old, new in zip(subcell_columns, _CELL_COLUMNS)
            ],
            "reach",
        )
        .filter(_within_reach(next_width))
    )


def _target_cell_columns(width: int, names: list[str]) -> dict[str, Column]:
    return {
        name: F.floor(F.col(f"target_{axis}") / width)
        for axis, name in zip(_POINT_COLUMNS, names)
    }


def _within_reach(width: int) -> Column:
    """Check whether the minimum squared distance from the query point to the cell is at most ``reach``."""
    axis_distances = []
    for axis, cell in zip(_POINT_COLUMNS, _CELL_COLUMNS):
        offset = F.col(axis) - F.col(cell) * width
        axis_distances.append(F.greatest(-offset, offset - (width - 1), F.lit(0)))
    return _squared_distance(*axis_distances) <= F.col("reach")


def _squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
