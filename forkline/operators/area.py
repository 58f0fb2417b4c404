"""Compute the area of a union of polygons with a scanline algorithm.

Each group's polygons are split into horizontal slabs at their vertices. Within a slab the covered width
changes linearly unless edges intersect, so the slab's area is its width at the midline times its
height. Additional evenly spaced cuts keep the error from intersections well below one percent.

A group's polygons are never collected together: the largest window holds the crossings of one scanline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.geometry import edges, interpolate_x
from forkline.functions.grid import cell_index
from forkline.operators.skew import lookup

BAND_HEIGHT = 1 / 16
UNIFORM_CUTS = 48
CUTS_PER_THICKNESS = 256


def union_area(
    polygons: DataFrame, group_col: str, polygon_id_col: str, rings_col: str
) -> DataFrame:
    """Return the `area` of the union of each group's polygons, in square degrees.

    `polygons` is scanned twice. Groups whose polygons all have zero height are omitted.
    """
    edge = F.col("edge")
    mid_y = (F.col("low") + F.col("high")) / 2
    bands = F.sequence(
        cell_index(edge["y0"], BAND_HEIGHT), cell_index(edge["y1"], BAND_HEIGHT)
    )
    band_edges = (
        polygons.select(
            group_col, polygon_id_col, F.explode(edges(rings_col)).alias("edge")
        )
        .filter(edge["y0"] < edge["y1"])
        .withColumn("band", F.explode(bands))
    )
    scanline_keys = [group_col, "band", "slab"]
    crossings = (
        lookup(
            band_edges,
            _split_into_slabs(polygons, group_col, F.col(rings_col)).hint("merge"),
            [group_col, "band"],
        )
        .filter((edge["y0"] <= mid_y) & (mid_y < edge["y1"]))
        .select(
            *scanline_keys,
            polygon_id_col,
            F.expr("high - low AS height"),
            interpolate_x(edge, mid_y).alias("x"),
        )
        .repartition(*scanline_keys)
    )

    # Even-odd rule: along a scanline, a polygon's crossings alternate between entering and leaving it.
    polygon_window = Window.partitionBy(*scanline_keys, polygon_id_col).orderBy("x")
    scanline_window = Window.partitionBy(*scanline_keys).orderBy("x")
    coverage_count = F.sum("step").over(
        scanline_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_width = F.lead("x").over(scanline_window) - F.col("x")
    return (
        crossings.withColumn("step", F.row_number().over(polygon_window) % 2 * 2 - 1)
        .withColumn(
            "covered", F.when(coverage_count > 0, segment_width * F.col("height"))
        )
        .groupBy(group_col)
        .agg(F.sum("covered").alias("area"))
    )


def _split_into_slabs(polygons: DataFrame, group_col: str, rings: Column) -> DataFrame:
    """Split each group's vertical extent into slabs from `low` to `high`, each within a single band.

    Cuts spaced much closer than a polygon's thickness add no accuracy and are merged. Thousands of
    overlapping polygons therefore share a bounded number of scanlines, which keeps the cost linear.
    """
    bottom = F.col("bottom")
    top = F.col("top")
    y = F.col("y")
    vertex_ys = F.flatten(rings)["y"]
    uniform_cuts = F.transform(
        F.sequence(F.lit(1), F.lit(UNIFORM_CUTS - 1)),
        lambda step: bottom + (top - bottom) * step / UNIFORM_CUTS,
    )
    bands = F.sequence(cell_index(bottom, BAND_HEIGHT), cell_index(top, BAND_HEIGHT))
    band_lower_bounds = F.transform(bands, lambda band: band * BAND_HEIGHT)
    bucket_size = F.pow(
        2.0, F.floor(F.log2(_estimate_thickness(rings) / CUTS_PER_THICKNESS))
    )
    bucket = F.coalesce(F.rint(F.try_divide(y, "grain")) * F.col("grain"), y)
    cuts = (
        polygons.select(
            group_col, vertex_ys.alias("heights"), bucket_size.alias("grain")
        )
        .withColumns({"bottom": F.array_min("heights"), "top": F.array_max("heights")})
        .select(
            group_col,
            "grain",
            F.explode(F.concat("heights", uniform_cuts, band_lower_bounds)).alias("y"),
        )
        .groupBy(group_col, cell_index(y, BAND_HEIGHT).alias("band"), bucket)
        .agg(F.min(y).alias("low"))
    )
    band_window = Window.partitionBy(group_col, "band").orderBy("low")
    high = F.coalesce(
        F.lead("low").over(band_window), (F.col("band") + 1) * BAND_HEIGHT
    ).alias("high")
    return cuts.select(
        group_col, "band", F.row_number().over(band_window).alias("slab"), "low", high
    ).filter("low < high")


def _estimate_thickness(rings: Column) -> Column:
    """Estimate a polygon's mean vertical thickness as twice its area divided by the total width of its edges."""

    def sum_over_edges(ring: Column, edge_func) -> Column:
        terms = F.zip_with(ring, F.slice(ring, 2, F.size(ring)), edge_func)
        return F.aggregate(
            F.array_compact(terms), F.lit(0.0), lambda acc, term: acc + term
        )

    def doubled_area(ring: Column) -> Column:
        return F.abs(
            sum_over_edges(ring, lambda a, b: (b["x"] - a["x"]) * (a["y"] + b["y"]))
        )

    def sum_edge_widths(ring: Column) -> Column:
        return sum_over_edges(ring, lambda a, b: F.abs(b["x"] - a["x"]))

    total_doubled_area = F.aggregate(
        rings, F.lit(0.0), lambda acc, ring: acc + doubled_area(ring)
    )
    total_edge_width = F.aggregate(
        rings, F.lit(0.0), lambda acc, ring: acc + sum_edge_widths(ring)
    )
    return F.try_divide(
        2 * doubled_area(rings[0]) - total_doubled_area, total_edge_width
    )
