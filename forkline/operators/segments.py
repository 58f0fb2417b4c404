"""Find polygons that self-intersect or intersect one another.

Edges are indexed by the grid cells that they pass through and compared only within a cell. A
complex polygon is therefore spread across many tasks, at a cost roughly linear in its vertex count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import evaluate_once
from forkline.functions.geometry import (
    ON_LINE_TOLERANCE,
    edges,
    read_polygon,
    interpolate_x,
)
from forkline.functions.grid import COARSE_FACTOR, FINE_CELL_SIZE, cell_id, cell_index
from forkline.operators.containment import PolygonIndex
from forkline.operators.ranking import latest
from forkline.operators.skew import lookup, salted_join
from forkline.sources.scratch import materialize

_EDGES_PER_TASK = 2_000
_MARGIN = 1e-10
_MIN_CELL_SIZE = 1e-6

# Represent an edge by its bounding box, its midpoint and the vector from midpoint to endpoint. Flat,
# non-nullable columns keep the generated comparison code short enough for the JVM to compile.
_SEGMENT_EXPRS = {
    "west": "least(edge.x0, edge.x1)",
    "east": "greatest(edge.x0, edge.x1)",
    "south": "edge.y0",
    "north": "edge.y1",
    "mid_x": "(edge.x0 + edge.x1) / 2",
    "mid_y": "(edge.y0 + edge.y1) / 2",
    "half_x": "(edge.x1 - edge.x0) / 2",
    "half_y": "(edge.y1 - edge.y0) / 2",
}


def self_crossing(shapes: DataFrame, shape_id_col: str, rings_col: str) -> DataFrame:
    """Return the ids of polygons in which two edges, of the same or different rings, properly cross.

    Each polygon uses its own grid, with cells twice as wide as its average edge.
    """
    outline = F.col("_outline")
    total_extent = F.aggregate(
        outline, F.lit(0.0), lambda acc, edge: acc + _edge_extent(edge)
    )
    cell_size = F.greatest(total_extent * 2 / F.size(outline), F.lit(_MIN_CELL_SIZE))
    cell_edges = _explode_to_grid_cells(
        shapes.select(
            F.col(shape_id_col).alias("_id"),
            evaluate_once(edges(rings_col)).alias("_outline"),
        )
        .withColumns({"_size": cell_size, "_tier": F.lit(0)})
        .select(
            "_id", "_size", "_tier", F.posexplode(outline).alias("position", "edge")
        )
    )
    return (
        salted_join(
            cell_edges,
            _with_other_prefix(cell_edges).hint("merge"),
            ["_id", "_cell"],
            _EDGES_PER_TASK,
        )
        .filter(F.col("position") < F.col("other_position"))
        .filter(_edges_intersect(touching_counts=False))
        .select(F.col("_id").alias(shape_id_col))
        .distinct()
    )


def find_intersecting_shapes(shapes: DataFrame, group_col: str) -> DataFrame:
    """Return intersecting polygon pairs (`shape_a < shape_b`) in the same group with different owners.

    `shapes` has the columns `group_col`, `shape_id`, `owner` and `wkt`; a null owner differs from
    all others. Two shapes intersect if their edges do, or if a ring of one starts inside the
    other. Shapes of the owner with the most shapes in a group are never joined to each other.
    """
    owner_counts = (
        shapes.dropna(subset="owner")
        .groupBy(group_col, F.col("owner").alias("largest"))
        .count()
    )
    largest_owners = latest(owner_counts, [group_col], ["count", "largest"]).drop(
        "count"
    )
    is_bulk = F.coalesce(F.col("owner") == F.col("largest"), F.lit(False))
    flagged = (
        lookup(shapes, largest_owners, group_col, "left")
        .withColumn("is_bulk", is_bulk)
        .drop("largest")
    )
    parsed = flagged.withColumn("rings", evaluate_once(read_polygon("wkt"))).dropna(
        subset="rings"
    )
    valid_shapes = materialize(parsed)

    pairs = _find_edge_intersections(valid_shapes, group_col).unionByName(
        _find_contained_rings(valid_shapes, group_col)
    )
    return pairs.select(
        group_col,
        F.least("shape_id", "other_shape_id").alias("shape_a"),
        F.greatest("shape_id", "other_shape_id").alias("shape_b"),
    ).distinct()


def _find_edge_intersections(shapes: DataFrame, group_col: str) -> DataFrame:
    """Compare short edges on a fine grid, and pairs with a long edge on a coarse one."""
    coarse_size = FINE_CELL_SIZE * COARSE_FACTOR
    both_short, right_long, only_left_long = range(3)
    shape_edges = shapes.withColumn("edge", F.explode(edges("rings"))).drop(
        "rings", "wkt"
    )

    def index_edges(
        df: DataFrame, if_short: list[int], if_long: list[int]
    ) -> DataFrame:
        tiers = F.when(
            _edge_extent(F.col("edge")) <= coarse_size, F.lit(if_short)
        ).otherwise(F.lit(if_long))
        cell_size = F.when(F.col("_tier") == both_short, FINE_CELL_SIZE).otherwise(
            coarse_size
        )
        return _explode_to_grid_cells(
            df.withColumn("_tier", F.explode(tiers)).withColumn("_size", cell_size)
        )

    left = index_edges(
        shape_edges.filter("NOT is_bulk").drop("is_bulk"),
        if_short=[both_short, right_long],
        if_long=[right_long, only_left_long],
    )
    right = index_edges(
        shape_edges, if_short=[both_short, only_left_long], if_long=[right_long]
    )
    return (
        salted_join(
            left,
            _with_other_prefix(right).hint("merge"),
            ["_cell", group_col],
            _EDGES_PER_TASK,
        )
        .filter(F.col("is_bulk") | (F.col("shape_id") < F.col("other_shape_id")))
        .filter(_is_candidate_pair() & _edges_intersect(touching_counts=True))
        .select(group_col, "shape_id", "other_shape_id")
    )


def _find_contained_rings(shapes: DataFrame, group_col: str) -> DataFrame:
    bulk_flags_to_probe = F.when(F.col("is_bulk"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    start_vertices = shapes.withColumn(
        "start", F.explode(F.transform("rings", lambda ring: ring[0]))
    ).select(
        group_col,
        "shape_id",
        "owner",
        "start.*",
        F.explode(bulk_flags_to_probe).alias("is_bulk"),
    )
    index = PolygonIndex.build(_with_other_prefix(shapes.drop("rings")))
    contained = index.match(
        start_vertices, [group_col, "is_bulk"], "x", "y", condition=_is_candidate_pair()
    )
    return contained.select(group_col, "shape_id", "other_shape_id")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    col_names = ("shape_id", "owner", "position", *_SEGMENT_EXPRS)
    return df.withColumnsRenamed({name: f"other_{name}" for name in col_names})


def _edges_intersect(touching_counts: bool) -> Column:
    """Check whether two edges intersect, using a separating axis test.

    Projected onto each edge's normal, the other edge's midpoint offset must not exceed its half-extent.
    """
    half_extent = "abs(half_x * other_half_y - half_y * other_half_x)"
    predicates = [
        "south <= other_north",
        "other_south <= north",
        "west <= other_east",
        "other_west <= east",
    ]
    for u, v in (("half_x", "half_y"), ("other_half_x", "other_half_y")):
        offset = f"abs({u} * (other_mid_y - mid_y) - {v} * (other_mid_x - mid_x))"
        tol = f"(abs({u}) + {v}) * {ON_LINE_TOLERANCE}"
        predicates.append(
            f"{offset} <= {half_extent} + {tol}"
            if touching_counts
            else f"{offset} < {half_extent} - {tol}"
        )
    return F.expr(" AND ".join(predicates))


def _is_candidate_pair() -> Column:
    return F.expr("shape_id <> other_shape_id AND (owner = other_owner) IS NOT TRUE")


def _edge_extent(edge: Column) -> Column:
    return F.greatest(F.abs(edge["x1"] - edge["x0"]), edge["y1"] - edge["y0"])


def _explode_to_grid_cells(df: DataFrame) -> DataFrame:
    """Explode each `edge` into the cells of width `_size` that it touches, one grid row at a time."""
    edge = F.col("edge")
    cell_size = F.col("_size")
    row = F.col("_row")
    first_row = cell_index(edge["y0"], cell_size)
    last_row = cell_index(edge["y1"], cell_size)
    entry_x = F.when(row == first_row, edge["x0"]).otherwise(
        interpolate_x(edge, row * cell_size)
    )
    exit_x = F.when(row == last_row, edge["x1"]).otherwise(
        interpolate_x(edge, (row + 1) * cell_size)
    )
    column_indices = F.sequence(
        cell_index(F.least(entry_x, exit_x) - _MARGIN, cell_size),
        cell_index(F.greatest(entry_x, exit_x) + _MARGIN, cell_size),
    )
    return (
        df.withColumn("_row", F.explode(F.sequence(first_row, last_row)))
        .withColumn("_column", F.explode(column_indices))
        .withColumn("_cell", cell_id(F.col("_tier"), row, F.col("_column")))
        .withColumns(
            {
                name: F.expr(f"coalesce({expr}, 0)")
                for name, expr in _SEGMENT_EXPRS.items()
            }
        )
        .drop("edge", "_tier", "_size", "_row", "_column")
    )
