"""Point-in-polygon spatial join.

Polygons are split into horizontal bands that keep only the edges passing through them, and each
band is indexed by the grid cells it overlaps. An equi-join on the cell pairs each point with
nearby polygons only, so it is tested against just a few edges.

No single grid resolution suits both a zone of a few streets and a zone with a vertex on another
continent, so the index has three tiers:

* fine cells, for polygons no larger than one coarse cell;
* coarse cells, for the bands of larger polygons;
* whole coarse rows, for bands that would span too many coarse cells.

A band is in exactly one tier and a point has exactly one cell per tier, so the join produces each
pair once and needs no deduplication.

Spark cannot use whole-stage codegen for a join whose condition contains a higher-order array function.
A cell's first edges are therefore inlined as scalar columns, and the few cells with more edges have
the overflow evaluated after the join.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import evaluate_once
from forkline.functions.geometry import (
    bounds,
    edges,
    contains_point,
    ray_crosses_edge,
    read_polygon,
    interpolate_x,
)
from forkline.functions.grid import COARSE_FACTOR, FINE_CELL_SIZE, cell_id, cell_index
from forkline.operators.skew import (
    ROWS_PER_TASK,
    lookup,
    salted_join,
    ensure_min_partitions,
)
from forkline.sources.scratch import materialize

MAX_CELLS_PER_BAND = 32
# Inlining more edges would push the generated code towards the JVM's method size limit for JIT compilation.
INLINE_EDGE_COUNT = 8

_FINE, _COARSE, _ROW = range(3)
_BAND_BOUND_COLUMNS = ("_low", "_high", "_left", "_right")
_EDGE_COLUMNS = [
    {coord: f"_{coord}_{index}" for coord in ("x0", "y0", "x1", "y1")}
    for index in range(INLINE_EDGE_COUNT)
]


@dataclass(frozen=True)
class PolygonIndex:
    """A grid-based spatial index of polygons, reusable across any number of point datasets."""

    bands: DataFrame
    cell_size: float
    is_stored: bool = False
    tiers: tuple[int, ...] = (_FINE, _COARSE, _ROW)

    @classmethod
    def build(
        cls,
        polygons: DataFrame,
        wkt_col: str = "wkt",
        cell_size: float = FINE_CELL_SIZE,
    ) -> PolygonIndex:
        """Index the parseable polygons in `wkt_col`, passing all other columns through.

        A good `cell_size` is about half a typical polygon's width, or less if such a cell would contain
        thousands of points. It is rounded to the nearest power of two so that division by it is exact.
        """
        cell_size = 2.0 ** math.floor(math.log2(cell_size) + 0.5)
        passthrough_cols = [name for name in polygons.columns if name != wkt_col]
        bands = _explode_to_cells(
            _with_extents(_split_into_bands(polygons, wkt_col, cell_size)), cell_size
        )
        bands = bands.select(
            *passthrough_cols, "_tier", "_cell", *_BAND_BOUND_COLUMNS, "_edges"
        )
        return cls(bands.withColumns(_unpack_edges()).drop("_edges"), cell_size)

    def stored(self) -> PolygonIndex:
        """Materialize the index for reuse across joins or streaming micro-batches.

        Its size is then known, so Spark can broadcast whichever side of the join is small and
        just scan the other. Points are only exploded into the tiers that contain a polygon.
        """
        bands = materialize(self.bands)
        tiers = bands.agg(F.sort_array(F.collect_set("_tier"))).first()[0] or [_FINE]
        return replace(
            self, bands=ensure_min_partitions(bands), is_stored=True, tiers=tuple(tiers)
        )

    def strips(self, on: Sequence[str] = ()) -> DataFrame:
        """Return each distinct `strip` (see `strip_index`) that a polygon overlaps."""
        return self.bands.select(
            *on, strip_index("_low", self.cell_size).alias("strip")
        ).distinct()

    def near(self, points: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
        """Return the distinct points in indexed cells. With few polygons, the semi join avoids shuffling the points."""
        cells = materialize(self.bands.select("_cell").distinct())
        return (
            lookup(self._probes(points, x, y), cells, "_cell", "semi")
            .drop("_cell")
            .distinct()
        )

    def match(
        self,
        points: DataFrame,
        on: Sequence[str] = (),
        x: str = "lon",
        y: str = "lat",
        condition: Column | None = None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Join each point to every polygon that contains it and matches on the join keys in `on`.

        The result has the columns of both sides. The optional `condition` on them is evaluated before
        the containment test. Both sides are scanned twice, once to detect skewed cells.
        """
        # Prevent a broadcast: Spark's size estimate ignores that each polygon explodes into many bands.
        bands = self.bands if self.is_stored else self.bands.hint("merge")
        candidates = salted_join(
            self._probes(points, x, y),
            bands.drop("_tier"),
            ["_cell", *on],
            rows_per_task,
        )
        predicate = (
            _is_in_band(x, y) if condition is None else condition & _is_in_band(x, y)
        )
        return (
            candidates.filter(predicate)
            .withColumn("_is_odd", evaluate_once(_has_odd_inline_crossings(x, y)))
            .drop("_cell", *_BAND_BOUND_COLUMNS, *_unpack_edges())
            .filter(F.col("_is_odd") != _has_odd_overflow_crossings(x, y))
            .drop("_is_odd", "_more_edges")
        )

    def _probes(self, points: DataFrame, x: str, y: str) -> DataFrame:
        cells = _cells_of_point(x, y, self.cell_size, self.tiers)
        return points.dropna(subset=[x, y]).withColumn("_cell", F.explode(cells))


def containment_join(
    points: DataFrame,
    polygons: DataFrame,
    on: Sequence[str] = (),
    x: str = "lon",
    y: str = "lat",
    wkt_col: str = "wkt",
    cell_size: float = FINE_CELL_SIZE,
) -> DataFrame:
    """Join points to the polygons that contain them, keeping all columns except `wkt_col`.

    Unparseable polygons and null coordinates never match. Duplicate input rows produce duplicate pairs.
    """
    return PolygonIndex.build(polygons, wkt_col, cell_size).match(points, on, x, y)


def strip_index(y: str, cell_size: float = FINE_CELL_SIZE) -> Column:
    """Return the index of the strip (row of coarse cells) containing a latitude. A band never spans strips."""
    return cell_index(F.col(y), cell_size * COARSE_FACTOR)


def filter_candidate_polygons(
    polygons: DataFrame, key: str, wkt_col: str, points: DataFrame
) -> DataFrame:
    """Prefilter polygons by bounding box, keeping those that may contain some point's `lat` and `lon`.

    Polygons larger than a coarse cell are rare and always kept.
    """
    min_x, min_y, max_x, max_y = (
        cell_index(bound, FINE_CELL_SIZE) for bound in bounds("_rings").values()
    )
    bboxes = materialize(
        polygons.select(key, evaluate_once(read_polygon(wkt_col)).alias("_rings"))
        .filter("_rings IS NOT NULL")
        .select(
            key,
            min_x.alias("west"),
            min_y.alias("south"),
            max_x.alias("east"),
            max_y.alias("north"),
        )
    )
    is_small = F.expr(f"greatest(east - west, north - south) <= {COARSE_FACTOR}")
    grid_columns = bboxes.filter(is_small).selectExpr(
        "*", "explode(sequence(west, east)) AS lon"
    )
    cells = grid_columns.selectExpr(
        key, "lon", "explode(sequence(south, north)) AS lat"
    )
    axes = ["lat", "lon"]
    point_cells = points.dropna(subset=axes).select(
        *(cell_index(F.col(axis), FINE_CELL_SIZE).alias(axis) for axis in axes)
    )
    matched_cells = lookup(cells, materialize(point_cells.distinct()), axes, "semi")
    candidate_keys = matched_cells.select(key).union(
        bboxes.filter(~is_small).select(key)
    )
    return lookup(polygons, materialize(candidate_keys.distinct()), key, "semi")


def _split_into_bands(polygons: DataFrame, wkt_col: str, fine: float) -> DataFrame:
    """Assign each polygon a cell `_size` and explode it into one row per band, from `_low` to `_high`."""
    coarse = fine * COARSE_FACTOR
    bbox = {f"_{name}": bound for name, bound in bounds("_rings").items()}
    cell_size = F.expr(
        f"if(greatest(_max_x - _min_x, _max_y - _min_y) <= {coarse}D, {fine}D, {coarse}D)"
    )
    return (
        polygons.withColumn("_rings", evaluate_once(read_polygon(wkt_col)))
        .filter("_rings IS NOT NULL")
        .withColumns({"_outline": edges("_rings"), **bbox})
        .withColumn("_size", cell_size)
        .withColumns(
            {"_bottom": _cell_index_of("_min_y"), "_top": _cell_index_of("_max_y")}
        )
        .selectExpr("*", "explode(sequence(_bottom, _top)) AS _row")
        .selectExpr(
            "*",
            "if(_row = _bottom, _min_y, _row * _size) AS _low",
            "if(_row = _top, _max_y, (_row + 1) * _size) AS _high",
        )
        .selectExpr(
            "*",
            "filter(_outline, edge -> edge.y0 < _high AND edge.y1 > _low) AS _passing",
        )
    )


def _with_extents(bands: DataFrame) -> DataFrame:
    """Add the polygon's horizontal extent within each band as `_left` and `_right`."""
    return (
        bands.withColumn("_xs", evaluate_once(_endpoints_within_band()))
        .selectExpr("*", "array_min(_xs) AS _left", "array_max(_xs) AS _right")
        .filter("_left IS NOT NULL")
    )


def _explode_to_cells(bands: DataFrame, fine: float) -> DataFrame:
    """Explode each band into one row per `_cell` it overlaps, with the `_edges` relevant to that cell."""
    tier = f"if(_size = {fine}D, {_FINE}, if(_last - _first < {MAX_CELLS_PER_BAND}, {_COARSE}, {_ROW}))"
    # Rays are cast to the right, so edges entirely to the left of a cell can be dropped.
    left_boundary = F.expr(
        f"if(_tier = {_ROW} OR _column = _first, double('-inf'), _column * _size)"
    )
    return (
        bands.withColumns(
            {"_first": _cell_index_of("_left"), "_last": _cell_index_of("_right")}
        )
        .withColumn("_tier", F.expr(tier))
        .selectExpr(
            "*",
            f"explode(if(_tier = {_ROW}, array(0), sequence(_first, _last))) AS _column",
        )
        .withColumn("_wall", evaluate_once(left_boundary))
        .selectExpr(
            "*",
            "filter(_passing, edge -> greatest(edge.x0, edge.x1) >= _wall) AS _edges",
        )
        .withColumn("_cell", cell_id(F.col("_tier"), F.col("_row"), F.col("_column")))
    )


def _cell_index_of(coordinate: str) -> Column:
    return cell_index(F.col(coordinate), F.col("_size"))


@cache
def _endpoints_within_band() -> Column:
    def clipped_endpoint_xs(edge: Column) -> Column:
        return F.array(
            interpolate_x(edge, F.greatest(edge["y0"], "_low")),
            interpolate_x(edge, F.least(edge["y1"], "_high")),
        )

    return F.flatten(F.transform("_passing", clipped_endpoint_xs))


@cache
def _cells_of_point(x: str, y: str, fine: float, tiers: tuple[int, ...]) -> Column:
    px = F.col(x)
    py = F.col(y)
    coarse = fine * COARSE_FACTOR
    indices_by_tier = {
        _FINE: (cell_index(py, fine), cell_index(px, fine)),
        _COARSE: (cell_index(py, coarse), cell_index(px, coarse)),
        _ROW: (cell_index(py, coarse), F.lit(0)),
    }
    return F.array(*(cell_id(F.lit(tier), *indices_by_tier[tier]) for tier in tiers))


@cache
def _is_in_band(x: str, y: str) -> Column:
    px, py = F.col(x), F.col(y)
    return py.between(F.col("_low"), F.col("_high")) & px.between(
        F.col("_left"), F.col("_right")
    )


@cache
def _unpack_edges() -> dict[str, Column]:
    """Split `_edges` into scalar columns and a `_more_edges` overflow array. Zero padding never crosses a ray."""
    inline_columns = {
        name: F.expr(f"coalesce(get(_edges, {index}).{coord}, 0D)")
        for index, names in enumerate(_EDGE_COLUMNS)
        for coord, name in names.items()
    }
    overflow_edges = F.expr(
        f"if(size(_edges) > {INLINE_EDGE_COUNT}, slice(_edges, {INLINE_EDGE_COUNT + 1}, size(_edges)), NULL)"
    )
    return inline_columns | {"_more_edges": overflow_edges}


@cache
def _has_odd_inline_crossings(x: str, y: str) -> Column:
    inline_edges = (
        {coord: F.col(name) for coord, name in names.items()} for names in _EDGE_COLUMNS
    )
    return reduce(
        operator.ne,
        (ray_crosses_edge(edge, F.col(x), F.col(y)) for edge in inline_edges),
    )


@cache
def _has_odd_overflow_crossings(x: str, y: str) -> Column:
    return contains_point(F.col("_more_edges"), F.col(x), F.col(y))
