"""Exact k-nearest-neighbour search on the sphere, with no distance limit.

Sites are indexed in a hierarchical grid, with a count and a 3D bounding box per cell. The search
for each point proceeds from coarse to fine cells. At each level the counts and boxes give an upper
bound on the distance to the k-th nearest site, and cells entirely beyond it are pruned. A point is
compared with a few dozen cells per level and a few dozen sites rather than all sites of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.geometry import haversine_distance_m
from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

SITES_PER_CELL = 48

_BITS_PER_LEVEL = 3
_MAX_LEVEL = 10
_CELLS_PER_SIDE = 2 ** (_BITS_PER_LEVEL * _MAX_LEVEL)
_FAN_OUT = 4**_BITS_PER_LEVEL
_AXES = ("_u", "_v", "_w")
_EPSILON = 1e-12


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    group_col: str,
    site_id_col: str,
    k: int,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Find the k nearest sites of the same group for each distinct location among the points.

    Both inputs must have `lat` and `lon` in range. The result has `group_col`, the point's `lat`
    and `lon`, `site_id_col`, `distance_m` and `rank`. Ties go to the smaller id.
    """
    location_cols = [group_col, "lat", "lon"]
    # Among sites at the same location, only the k smallest ids can appear in the result.
    sites = materialize(
        top_k(
            sites.select(*location_cols, site_id_col),
            location_cols,
            [site_id_col],
            k,
            "rank",
        ).drop("rank")
    )
    frontier = _with_unit_vectors(points.select(*location_cols).distinct()).withColumn(
        "_cell", _cell_id_at_level(0)
    )
    frontier_level = 0
    for level in _select_grid_levels(sites, group_col, sites_per_cell):
        frontier = _expand_frontier(
            frontier,
            _compute_bounding_boxes(sites, group_col, frontier_level, level),
            group_col,
            k,
        )
        frontier_level = level

    indexed_sites = sites.select(
        group_col,
        _cell_id_at_level(frontier_level).alias("_cell"),
        site_id_col,
        F.struct("lat", "lon").alias("site"),
    )
    distance = haversine_distance_m(
        F.col("lat"), F.col("lon"), F.col("site.lat"), F.col("site.lon")
    )
    candidates = lookup(frontier, indexed_sites, [group_col, "_cell"])
    candidates = candidates.select(
        *location_cols, site_id_col, distance.alias("distance_m")
    )
    return top_k(candidates, location_cols, ["distance_m", site_id_col], k, "rank")


def _select_grid_levels(sites: DataFrame, group_col: str, sites_per_cell: int) -> range:
    """Skip levels too coarse to separate sites, and stop once no cell exceeds `sites_per_cell`.

    Only one row per level is collected to the driver.
    """
    sites_by_level = sites.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL)))
    )
    level_stats = (
        sites_by_level.groupBy("level", group_col, _cell_id_at_level(F.col("level")))
        .count()
        .groupBy("level", group_col)
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
        .groupBy("level")
        .agg(F.max("cells").alias("cells"), F.max("fullest").alias("fullest"))
        .collect()
    )
    levels_within_limit = [
        row.level for row in level_stats if row.fullest <= sites_per_cell
    ]
    last_level = min(levels_within_limit, default=_MAX_LEVEL if level_stats else 0)
    first_level = max(
        (row.level for row in level_stats if row.cells <= _FAN_OUT), default=0
    )
    return range(max(min(first_level, last_level), 1), last_level + 1)


def _compute_bounding_boxes(
    sites: DataFrame, group_col: str, parent_level: int, level: int
) -> DataFrame:
    cells = [
        _cell_id_at_level(parent_level).alias("_cell"),
        _cell_id_at_level(level).alias("_child"),
    ]
    spans = [F.array(F.min(axis), F.max(axis)).alias(f"{axis}_span") for axis in _AXES]
    return (
        _with_unit_vectors(sites)
        .groupBy(group_col, *cells)
        .agg(F.count("*").alias("_sites"), *spans)
    )


def _expand_frontier(
    frontier: DataFrame, boxes: DataFrame, group_col: str, k: int
) -> DataFrame:
    min_sq_distance = F.lit(0.0)
    max_sq_distance = F.lit(0.0)
    for axis in _AXES:
        below = F.col(f"{axis}_span")[0] - F.col(axis)
        above = F.col(axis) - F.col(f"{axis}_span")[1]
        d_near = F.greatest(below, above, F.lit(0.0))
        d_far = F.least(below, above)
        min_sq_distance = min_sq_distance + d_near * d_near
        max_sq_distance = max_sq_distance + d_far * d_far

    point_window = Window.partitionBy(group_col, "lat", "lon")
    cumulative_sites = F.sum("_sites").over(point_window.orderBy("_far"))
    return (
        lookup(frontier, boxes, [group_col, "_cell"])
        .withColumns(
            {
                "_cell": F.col("_child"),
                "_near": F.sqrt(min_sq_distance),
                "_far": F.sqrt(max_sq_distance),
            }
        )
        .withColumn("_enough", F.when(cumulative_sites >= k, F.col("_far")))
        .withColumn("_bound", F.min("_enough").over(point_window))
        .filter(
            F.col("_bound").isNull() | (F.col("_near") <= F.col("_bound") + _EPSILON)
        )
        .select(frontier.columns)
    )


def _with_unit_vectors(locations: DataFrame) -> DataFrame:
    """Add 3D unit vectors. Their Euclidean distances have the same ordering as great-circle distances."""
    lat, lon = F.radians("lat"), F.radians("lon")
    vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return locations.withColumns(dict(zip(_AXES, vector)))


def _cell_id_at_level(level: Column | int) -> Column:
    cells_per_side = F.pow(F.lit(2.0**_BITS_PER_LEVEL), level)
    row, column = (
        F.floor((F.col(axis) + 180) / 361 * cells_per_side) for axis in ("lat", "lon")
    )
    return row * _CELLS_PER_SIDE + column
