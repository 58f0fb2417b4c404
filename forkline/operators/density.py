"""Exact density clustering (DBSCAN) that avoids all-pairs comparisons in dense areas.

Points with identical coordinates are aggregated into one weighted location. Grid cells are small
enough that all points in a cell are neighbours, so a cell with enough weight contains only core
points, and all core points of a cell share a cluster. Only sparse cells need a neighbour search.
Connectivity between two cells is determined from their bounding boxes and a bounded sample of
members; if that is inconclusive, both cells are subdivided and their children are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.components import with_component_aggregates
from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

MEMBERS_PER_BOX = 32

_CELL_TO_RADIUS_RATIO = 0.7
_SEARCH_RADIUS_CELLS = 2
_SPLIT_FACTOR = 4


def cluster_by_density(
    points: DataFrame,
    group_col: str,
    point_id_col: str,
    radius: float,
    min_points: int,
    members_per_box: int = MEMBERS_PER_BOX,
) -> DataFrame:
    """Assign a `role` and a `cluster_id` to each point (`group_col`, `point_id_col`, `lat`, `lon`).

    A point is `core` with at least `min_points` neighbours within the planar radius, itself
    included, `border` with a core neighbour, and `noise` otherwise. A cluster's id is its smallest
    core point id, and a border point takes the smallest cluster id among its core neighbours.
    """
    cell_size = radius * _CELL_TO_RADIUS_RATIO
    point_locations = materialize(
        points.select(group_col, point_id_col, F.struct("lat", "lon").alias("spot"))
    )
    locations = materialize(
        point_locations.groupBy(group_col, "spot")
        .agg(F.count("*").alias("weight"), F.min(point_id_col).alias("first_id"))
        .withColumn("cell", _cell_of(F.col("spot"), cell_size, 0))
    )
    non_core = materialize(
        _find_non_core_locations(locations, group_col, radius, min_points)
    )
    core = lookup(locations, non_core, [group_col, "spot"], "anti")
    core = materialize(core.withColumn("node", F.to_json(F.struct(group_col, "cell"))))

    links = _link_core_cells(core, group_col, radius, cell_size, members_per_box)
    clustered = with_component_aggregates(
        core, "node", links, cluster_id=F.min("first_id")
    )
    borders = (
        _join_neighbours(non_core, clustered, group_col, radius)
        .groupBy(group_col, "spot")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    roles = clustered.select(
        group_col, "spot", "cluster_id", F.lit("core").alias("role")
    )
    roles = roles.unionByName(borders.withColumn("role", F.lit("border")))
    labelled = lookup(point_locations, roles, [group_col, "spot"], "left").fillna(
        {"role": "noise"}
    )
    return labelled.select(group_col, point_id_col, "role", "cluster_id")


def _find_non_core_locations(
    locations: DataFrame, group_col: str, radius: float, min_points: int
) -> DataFrame:
    """Find locations with fewer than `min_points` neighbours. These occur only in sparse cells."""
    total_weight = F.sum("weight").alias("total")
    sparse_cells = (
        locations.groupBy(group_col, "cell")
        .agg(total_weight)
        .filter(F.col("total") < min_points)
    )
    candidates = lookup(locations, sparse_cells, [group_col, "cell"], "semi")
    grouped = _join_neighbours(candidates, locations, group_col, radius).groupBy(
        group_col, "spot", "cell"
    )
    return grouped.agg(total_weight).filter(F.col("total") < min_points).drop("total")


def _join_neighbours(
    sparse_locations: DataFrame, candidates: DataFrame, group_col: str, radius: float
) -> DataFrame:
    """Join sparse-cell locations to `candidates` within the radius. Sparsity bounds each candidate's fan-out."""
    left = sparse_locations.select(
        group_col,
        "spot",
        "cell",
        F.explode(_neighbouring_cells(F.col("cell"))).alias("near"),
    )
    right = candidates.withColumnsRenamed({"spot": "other", "cell": "near"}).hint(
        "merge"
    )
    pairs = lookup(left, right, [group_col, "near"])
    return pairs.filter(_are_neighbours(F.col("spot"), F.col("other"), radius))


def _link_core_cells(
    core: DataFrame, group_col: str, radius: float, cell_size: float, max_members: int
) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    cells = materialize(
        _compute_bounding_boxes(core, group_col, cell_size, 0, max_members)
    )
    neighbour_cell = F.explode(_neighbouring_cells(F.col("box.cell"))).alias("cell")
    pairs = (
        cells.select(group_col, F.col("box").alias("a"), neighbour_cell)
        .join(
            cells.select(group_col, F.col("box").alias("b"), "box.cell").hint("merge"),
            [group_col, "cell"],
        )
        .filter(a["cell"] < b["cell"])
    )
    gaps = [
        F.greatest(a[axis][0] - b[axis][1], b[axis][0] - a[axis][1], F.lit(0.0))
        for axis in ("lat", "lon")
    ]
    are_linked = F.exists(
        a["members"],
        lambda p: F.exists(b["members"], lambda q: _are_neighbours(p, q, radius)),
    )

    links = []
    for depth in count(1):
        evaluated_pairs = materialize(
            pairs.filter(
                gaps[0] * gaps[0] + gaps[1] * gaps[1] <= radius * radius
            ).select(
                group_col,
                *(
                    F.col(f"{side}.{field}").alias(f"{field}_{side}")
                    for side in "ab"
                    for field in ("node", "cell")
                ),
                are_linked.alias("is_linked"),
                (a["is_whole"] & b["is_whole"]).alias("is_final"),
            )
        )
        links.append(evaluated_pairs.filter("is_linked").select("node_a", "node_b"))
        unresolved_pairs = evaluated_pairs.filter("NOT is_linked AND NOT is_final")
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, links)

        child_boxes = materialize(
            _compute_bounding_boxes(core, group_col, cell_size, depth, max_members)
        )
        pairs = unresolved_pairs.join(links[-1], ["node_a", "node_b"], "anti")
        for side in "ab":
            children = child_boxes.selectExpr(
                group_col, f"parent AS cell_{side}", f"box AS {side}"
            )
            pairs = lookup(pairs, children, [group_col, f"cell_{side}"])


def _compute_bounding_boxes(
    core: DataFrame, group_col: str, cell_size: float, depth: int, max_members: int
) -> DataFrame:
    """Compute each cell's bounding box and member sample at `depth`, and flag complete samples."""
    location = F.col("spot")
    with_cells = core.withColumns(
        {
            "cell": _cell_of(location, cell_size, depth),
            "parent": _cell_of(location, cell_size, depth - 1),
        }
    )
    extents = with_cells.groupBy(group_col, "cell", "parent", "node").agg(
        (F.count("*") <= max_members).alias("is_whole"),
        *(
            F.array(F.min(location[axis]), F.max(location[axis])).alias(axis)
            for axis in ("lat", "lon")
        ),
    )
    sampled = top_k(
        with_cells, [group_col, "cell"], [F.xxhash64(location)], max_members, "rank"
    )
    member_lists = sampled.groupBy(group_col, "cell").agg(
        F.collect_list(location).alias("members")
    )
    box = F.struct("node", "cell", "lat", "lon", "members", "is_whole")
    return extents.join(member_lists, [group_col, "cell"]).select(
        group_col, "parent", box.alias("box")
    )


def _cell_of(location: Column, cell_size: float, depth: int) -> Column:
    """Return a location's grid cell at `depth`. Indices are doubles to avoid integer overflow."""

    def axis_index(axis: str) -> Column:
        scaled = location[axis] / cell_size * float(_SPLIT_FACTOR) ** depth
        rounded = F.rint(scaled)
        return (rounded + F.when(rounded > scaled, -1.0).otherwise(0.0)).alias(axis)

    return F.struct(axis_index("lat"), axis_index("lon"))


def _neighbouring_cells(cell: Column) -> Column:
    offsets = F.sequence(F.lit(-_SEARCH_RADIUS_CELLS), F.lit(_SEARCH_RADIUS_CELLS))

    def neighbour_indices(axis: str) -> Column:
        return F.array_distinct(
            F.transform(offsets, lambda offset: cell[axis] + offset)
        )

    def build_cell_row(lat: Column) -> Column:
        return F.transform(
            neighbour_indices("lon"),
            lambda lon: F.struct(lat.alias("lat"), lon.alias("lon")),
        )

    return F.flatten(F.transform(neighbour_indices("lat"), build_cell_row))


def _are_neighbours(a: Column, b: Column, radius: float) -> Column:
    d_lat = a["lat"] - b["lat"]
    d_lon = a["lon"] - b["lon"]
    return d_lat * d_lat + d_lon * d_lon <= radius * radius
