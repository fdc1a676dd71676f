"""Exact nearest-neighbour search on the sphere, at any distance, using branch and bound over a hierarchical grid.

At each level, a point keeps only the cells that could contain a target closer than the best one seen so far. Sparse
cells become leaves and dense cells are subdivided, so neither a dense cluster nor a point far from all targets
degrades the search into a cross join.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    rint,
    sqrt,
    struct,
)

from contactlake.functions.geo import distance_km, to_unit_vector
from contactlake.operators.joins import join_lookup, union_all
from contactlake.sources.scratch import materialize

_COORDINATE_COLUMNS = ["lat", "long"]
_AXES = ("x", "y", "z")
_BITS_PER_LEVEL = 3
# Cells at this level are a few centimetres wide, and their IDs still fit in 64 bits.
_MAX_LEVEL = 10
# Measured on the unit sphere. Far larger than any floating-point error, so rounding never prunes a valid candidate.
_DISTANCE_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame, targets: DataFrame, key: str, cell_size: int = 48
) -> DataFrame:
    """Return the key of each point's `nearest` target and its `distance_km`, both null if there are no targets.

    Both inputs must have `key` and valid `lat` and `long`. Distance ties, to the micrometre, go to the lowest key.
    """
    sites = materialize(
        targets.groupBy(*_COORDINATE_COLUMNS).agg(F.min(key).alias("nearest")), "sites"
    )
    frontier = (
        points.select(*_COORDINATE_COLUMNS)
        .distinct()
        .withColumns({"cell": _cell_id(0), "reach": lit(2.0)})
    )
    leaves_by_level = []
    for level in range(1, _MAX_LEVEL + 1):
        candidates = materialize(
            _expand_frontier(frontier, _build_cells(sites, level)), "candidates"
        )
        is_leaf = (col("site_count") <= cell_size) | lit(level == _MAX_LEVEL)
        leaves_by_level.append(candidates.filter(is_leaf))
        frontier = candidates.filter(~is_leaf)
        if frontier.isEmpty():
            break

    cell_ids = array(*(_cell_id(level + 1) for level in range(len(leaves_by_level))))
    sites_by_cell = sites.select(
        explode(cell_ids), *_COORDINATE_COLUMNS, "nearest"
    ).toDF("cell", "site_lat", "site_long", "nearest")
    best_matches = (
        join_lookup(union_all(leaves_by_level), sites_by_cell, "cell")
        .withColumn(
            "distance_km",
            distance_km(*map(col, [*_COORDINATE_COLUMNS, "site_lat", "site_long"])),
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.min(
                struct(rint(col("distance_km") * 1e9), "nearest", "distance_km")
            ).alias("best")
        )
    )
    return join_lookup(points, best_matches, _COORDINATE_COLUMNS, "left").select(
        key, "best.nearest", "best.distance_km"
    )


def _cell_id(level: int) -> Column:
    """Return the ID of the grid cell containing the row's coordinates. IDs are unique across levels."""
    grid_size = 1 << (_BITS_PER_LEVEL * level)
    row, column = (
        least(floor((col(name) + limit) / (2 * limit) * grid_size), lit(grid_size - 1))
        for name, limit in zip(_COORDINATE_COLUMNS, (90, 180), strict=True)
    )
    return (grid_size + row) * grid_size + column


def _build_cells(sites: DataFrame, level: int) -> DataFrame:
    """Return the non-empty cells at a level, each with the bounding box of its sites and one representative site."""
    return (
        sites.withColumns(to_unit_vector(col("lat"), col("long")))
        .groupBy(_cell_id(level - 1).alias("parent"), _cell_id(level).alias("cell"))
        .agg(
            count("*").alias("site_count"),
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            min_by(struct(*_AXES), "nearest").alias("example"),
        )
    )


def _expand_frontier(frontier: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each point's cells into their children, tighten its search radius (`reach`) and prune cells outside it."""
    points = frontier.select(*_COORDINATE_COLUMNS, col("cell").alias("parent"), "reach")
    lower_bound = _euclidean_norm(
        expr(f"greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0)")
        for axis in _AXES
    )
    upper_bound = _euclidean_norm(expr(f"example.{axis} - {axis}") for axis in _AXES)
    is_within_radius = col("to_box") <= col("reach") + _DISTANCE_TOLERANCE
    return (
        join_lookup(
            points.withColumns(to_unit_vector(col("lat"), col("long"))), cells, "parent"
        )
        .select(
            *_COORDINATE_COLUMNS,
            "cell",
            "site_count",
            lower_bound.alias("to_box"),
            least("reach", upper_bound).alias("reach"),
        )
        .filter(is_within_radius)
        .withColumn(
            "reach", F.min("reach").over(Window.partitionBy(*_COORDINATE_COLUMNS))
        )
        .filter(is_within_radius)
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))
