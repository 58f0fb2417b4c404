"""Planar k-means for many groups at once.

Each group's points are first aggregated on a grid with a bounded number of cells, and the centres are
initialized from the cells' weighted means. Lloyd's algorithm then refines them on the points themselves,
with one scan and one small aggregation per iteration. Converged groups are excluded from later iterations.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.ranking import latest
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

_AXES = ("lat", "lon")
# Cells are finest within this many degrees of a group's densest area and grow outwards: under 300 span the globe.
_GRID_CORE = 0.05
_CELLS_PER_CORE = 16
_NUM_RESTARTS = 3
_SEEDING_ITERATIONS = 100


def kmeans(points: DataFrame, group_col: str, k: int, tolerance: float) -> DataFrame:
    """Fit k centres to each group's `lat` and `lon`, or one per distinct location if it has fewer.

    The result has `group_col`, `number` (from 1, by ascending position), `lat`, `lon` and `size`.
    Every centre is the nearest for at least one point, and lies within the tolerance of the
    mean of those points.
    """
    locations = materialize(
        points.groupBy(group_col, "lat", "lon").agg(F.count("*").alias("weight"))
    )
    centres = materialize(_initialize_centres(locations, group_col, k))
    converged = []
    while True:
        updated = materialize(_lloyd_step(locations, centres, group_col, k, tolerance))
        converged.append(
            updated.where("is_resting").select(group_col, F.inline("clusters"))
        )
        centres = updated.where("NOT is_resting").select(group_col, "wanted", "centres")
        if centres.isEmpty():
            return reduce(DataFrame.union, converged)


def _lloyd_step(
    locations: DataFrame, centres: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    sq_distances = (
        _squared_distance(F.get("centres", index), F.struct(*_AXES))
        for index in range(k)
    )
    weight = F.col("weight")
    cluster_stats = (
        lookup(locations, centres, group_col)
        .withColumn("gaps", F.array(*sq_distances))
        .withColumn("gap", F.array_min("gaps"))
        .groupBy(
            group_col,
            F.array_position("gaps", F.col("gap")).cast("int").alias("number"),
        )
        .agg(
            F.sum(weight).alias("size"),
            F.max("gap").alias("gap"),
            *_weighted_mean(),
            *(F.max_by(axis, "gap").alias(f"far_{axis}") for axis in _AXES),
        )
    )
    clusters = cluster_stats.join(centres, group_col).withColumns(
        {
            "centre": F.element_at("centres", F.col("number")),
            "mean": F.struct(*_AXES),
            "outlier": F.expr(
                "struct(gap, struct(far_lat AS lat, far_lon AS lon) AS spot)"
            ),
        }
    )
    # Reseed empty clusters at the farthest outliers of the remaining clusters.
    num_empty = (F.col("wanted") - F.count("*")).cast("int")
    new_seeds = F.slice(
        F.sort_array(F.collect_list("outlier"), asc=False), 1, num_empty
    )["spot"]
    max_sq_shift = F.max(_squared_distance(F.col("centre"), F.col("mean")))
    return clusters.groupBy(group_col, "wanted").agg(
        F.collect_list(F.struct("number", "centre.lat", "centre.lon", "size")).alias(
            "clusters"
        ),
        ((num_empty == 0) & (max_sq_shift < tolerance**2)).alias("is_resting"),
        F.sort_array(F.concat(F.collect_list("mean"), new_seeds)).alias("centres"),
    )


def _initialize_centres(locations: DataFrame, group_col: str, k: int) -> DataFrame:
    weight = F.col("weight")
    core_cols = [f"core_{axis}" for axis in _AXES]
    bins = locations.groupBy(
        group_col,
        *(F.round(F.col(axis) / _GRID_CORE).alias(f"core_{axis}") for axis in _AXES),
    )
    densest = latest(
        bins.agg(F.sum(weight).alias("total")), [group_col], ["total", *core_cols]
    )
    cell = (
        F.floor(
            F.asinh(F.col(axis) / _GRID_CORE - F.col(f"core_{axis}")) * _CELLS_PER_CORE
        )
        for axis in _AXES
    )
    cell_means = (
        lookup(locations, materialize(densest), group_col)
        .groupBy(group_col, *cell)
        .agg(F.sum(weight).alias("weight"), *_weighted_mean())
        .select(group_col, *_AXES, "weight")
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values(["lat", "lon"])
        lat, lon = _fit_weighted_kmeans(
            sorted_pdf[["lat", "lon"]].to_numpy(), sorted_pdf["weight"].to_numpy(), k
        ).T
        return pd.DataFrame({group_col: pdf[group_col].iloc[0], "lat": lat, "lon": lon})

    seeds = cell_means.groupBy(group_col).applyInPandas(
        fit_group, locations.select(group_col, "lat", "lon").schema
    )
    centres = F.sort_array(F.collect_list(F.struct("lat", "lon")))
    target_counts = locations.groupBy(group_col).agg(
        F.least(F.count("*"), F.lit(k)).alias("wanted")
    )
    return target_counts.join(
        seeds.groupBy(group_col).agg(centres.alias("centres")), group_col
    )


def _fit_weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ with several random seeds and return the centres with the lowest inertia."""

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centres[:, 0]) ** 2 + (
            points[:, 1:] - centres[:, 1]
        ) ** 2

    def fit_once(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centres = rng.choice(points, size=1, p=weights / weights.sum())
        while (
            len(centres) < k
            and (sampling_weights := sq_distances(centres).min(axis=1) * weights).any()
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        labels = None
        for _ in range(_SEEDING_ITERATIONS):
            previous_labels, labels = labels, sq_distances(centres).argmin(axis=1)
            cluster_weights = np.bincount(labels, weights, len(centres))
            if np.array_equal(previous_labels, labels) or not cluster_weights.all():
                break
            centres = np.column_stack(
                [
                    np.bincount(labels, weights * coords) / cluster_weights
                    for coords in points.T
                ]
            )
        return centres

    return min(
        map(fit_once, range(_NUM_RESTARTS)),
        key=lambda centres: sq_distances(centres).min(axis=1) @ weights,
    )


def _weighted_mean() -> list[Column]:
    return [
        (F.sum(F.col("weight") * F.col(axis)) / F.sum("weight")).alias(axis)
        for axis in _AXES
    ]


def _squared_distance(a: Column, b: Column) -> Column:
    d_lat = a["lat"] - b["lat"]
    d_lon = a["lon"] - b["lon"]
    return d_lat * d_lat + d_lon * d_lon
