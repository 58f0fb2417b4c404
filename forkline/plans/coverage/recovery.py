"""Repair the postal codes and coordinates that exclude diners and restaurants from coverage.

No source table holds postal code locations, so they are inferred from the valid addresses.
Diners are counted per code and grid cell. A code's most populated cell is used as its centre,
and a cell's most frequent code is used to impute missing codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.functions.geometry import is_valid_coordinate, is_geocoded
from forkline.functions.grid import FINE_CELL_SIZE, cell_index
from forkline.functions.text import to_number
from forkline.operators.ranking import latest
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    DELIVERY_TABLES,
    Scope,
    get_diner_points,
    get_eligible_zones,
    read_parsed_addresses,
)
from forkline.plans.coverage.pairs import COVERAGE_COLUMNS, join_points_to_zones
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source, load

# Maximum distance, in degrees, from a postal code's centre for a location to count as inside it.
MAX_CODE_RADIUS = 1.0

_POSTAL_CODE_PATTERN = r"^ *+(\d{5})(?:-\d{4})? *+\z"
_CELL_COLUMNS = ("cell_row", "cell_column")


@dataclass(frozen=True)
class PostalMap:
    """Lookup tables between postal codes and locations.

    Attributes:
        codes: Every known `code`, with its `centre_lat` and `centre_lon` if it has geocoded addresses.
        cells: Every populated grid cell with its most frequent code, `usual_code`.
    """

    codes: DataFrame
    cells: DataFrame

    @classmethod
    def learn(cls, spark: SparkSession, source: Source) -> PostalMap:
        """Build the lookups from valid addresses, counting distinct diners per code and grid cell."""
        known_codes = (
            load(spark, source, "postal_code_dim")
            .selectExpr("postal_code AS code")
            .dropna()
            .distinct()
        )
        geocoded = read_parsed_addresses(spark, source).filter(
            is_geocoded(F.col("lat"), F.col("lon"))
        )
        grouped = geocoded.withColumns(_grid_cell_columns("lat", "lon")).groupBy(
            F.col("zip").alias("code"), *_CELL_COLUMNS
        )
        counts = materialize(
            lookup(
                grouped.agg(F.count_distinct("diner_id").alias("diners")),
                known_codes,
                "code",
                "semi",
            )
        )

        centres = latest(counts, ["code"], ["diners", *_CELL_COLUMNS]).select(
            "code",
            ((F.col("cell_row") + 0.5) * FINE_CELL_SIZE).alias("centre_lat"),
            ((F.col("cell_column") + 0.5) * FINE_CELL_SIZE).alias("centre_lon"),
        )
        cells = latest(counts, _CELL_COLUMNS, ["diners", "code"]).select(
            *_CELL_COLUMNS, F.col("code").alias("usual_code")
        )
        return cls(
            materialize(known_codes.join(centres, "code", "left")), materialize(cells)
        )

    def mend(self, locations: DataFrame) -> DataFrame:
        """Repair `lat`, `lon` and `zip` in every row, and add `status` and `repairs` columns.

        The coordinates may be numeric or strings; their data type is preserved.
        """
        df = _fix_decimal_commas(
            locations.withColumn("repairs", F.lit(None).cast("string"))
        )
        df = self._with_missing_codes(_fix_swapped_axes(self._with_bare_codes(df)))
        is_valid = F.col("is_known") & is_geocoded(F.col("y"), F.col("x"))
        cases = [
            (is_valid & F.col("repairs").isNull(), "sound"),
            (is_valid, "repaired"),
        ]
        return df.select(
            *locations.columns,
            first_match(cases, "beyond_repair").alias("status"),
            "repairs",
        )

    def _with_bare_codes(self, df: DataFrame) -> DataFrame:
        df = lookup(
            df, self.codes.selectExpr("code AS zip", "code AS written"), "zip", "left"
        )
        df = df.withColumn(
            "code",
            F.coalesce("written", F.regexp_extract("zip", _POSTAL_CODE_PATTERN, 1)),
        )
        df = lookup(df, self.codes.withColumn("is_known", F.lit(True)), "code", "left")
        return _apply_repair(
            df, "trimmed_zip", F.expr("is_known AND written IS NULL"), zip=F.col("code")
        )

    def _with_missing_codes(self, df: DataFrame) -> DataFrame:
        df = lookup(
            df.withColumns(_grid_cell_columns("y", "x")),
            self.cells,
            _CELL_COLUMNS,
            "left",
        )
        can_infer_code = F.col("usual_code").isNotNull() & is_geocoded(
            F.col("y"), F.col("x")
        )
        condition = F.col("is_known").isNull() & can_infer_code
        return _apply_repair(
            df, "inferred_zip", condition, zip=F.col("usual_code"), is_known=F.lit(True)
        )


def repair_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the repaired diner addresses as a replacement for the address table.

    No rows are dropped. `status` is `sound`, `repaired`, or `beyond_repair` if the address still
    lacks valid coordinates or a known postal code. `repairs` lists the fixes applied, in this order:

    * `decimal_comma`: a coordinate used a comma as its decimal separator;
    * `trimmed_zip`: a known code had surrounding spaces or a ZIP+4 suffix;
    * `swapped_axes`: the coordinates are near the code's centre, or in range, only when swapped;
    * `inferred_zip`: a missing or unknown code was replaced with the grid cell's most frequent one.

    Four-digit codes are not zero-padded, because the missing digit is not necessarily a zero.
    """
    return PostalMap.learn(spark, source).mend(
        load(spark, source, "diner_last_address")
    )


def recoverable_coverage(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the deliverable pairs that require a repaired address or restaurant postal code.

    `needs_address_repair` and `needs_restaurant_repair` indicate which. Unchanged and repaired rows
    share one spatial join, and pairs that the unchanged rows also produce are excluded.
    """
    tables = {name: load(spark, source, name) for name in DELIVERY_TABLES}
    postal_map = PostalMap.learn(spark, source)
    addresses = materialize(postal_map.mend(tables["diner_last_address"]))
    restaurants = postal_map.mend(
        tables["restaurant"].withColumn("written_zip", F.col("zip"))
    )
    restaurants = restaurants.withColumn(
        "is_recoded", ~F.col("zip").eqNullSafe(F.col("written_zip"))
    )

    def get_points(is_repaired: bool) -> DataFrame:
        overrides = {
            "diner_last_address": addresses.filter(
                F.col("repairs").isNotNull() == is_repaired
            )
        }
        return get_diner_points(spark, tables | overrides, scope).withColumn(
            "is_mended", F.lit(is_repaired)
        )

    zones = get_eligible_zones(
        spark, tables | {"restaurant": restaurants}, scope, details=["is_recoded"]
    )
    return (
        join_points_to_zones(
            materialize(get_points(False).unionByName(get_points(True))), zones
        )
        .groupBy(*COVERAGE_COLUMNS)
        .agg(
            F.bool_and("is_mended").alias("needs_address_repair"),
            F.bool_and("is_recoded").alias("needs_restaurant_repair"),
        )
        .filter("needs_address_repair OR needs_restaurant_repair")
    )


def _fix_decimal_commas(df: DataFrame) -> DataFrame:
    """Replace decimal commas with points and parse the coordinates into `y` and `x`."""
    raw_coords = {axis: F.col(axis).cast("string") for axis in ("lat", "lon")}
    normalized = {
        axis: F.replace(text, F.lit(","), F.lit("."))
        for axis, text in raw_coords.items()
    }
    df = df.withColumns(
        {"y": to_number(normalized["lat"]), "x": to_number(normalized["lon"])}
    )
    condition = F.concat(*raw_coords.values()).contains(",") & F.expr(
        "y IS NOT NULL AND x IS NOT NULL"
    )
    updates = {
        axis: text.try_cast(df.schema[axis].dataType)
        for axis, text in normalized.items()
    }
    return _apply_repair(df, "decimal_comma", condition, **updates)


def _fix_swapped_axes(df: DataFrame) -> DataFrame:
    def is_near_centre(lat: Column, lon: Column) -> Column:
        return (
            F.greatest(
                F.abs(lat - F.col("centre_lat")), F.abs(lon - F.col("centre_lon"))
            )
            <= MAX_CODE_RADIUS
        )

    y, x = F.col("y"), F.col("x")
    is_swapped = (is_near_centre(x, y) & ~is_near_centre(y, x)) | (
        is_valid_coordinate(x, y) & ~is_valid_coordinate(y, x)
    )
    condition = y.isNotNull() & x.isNotNull() & is_swapped
    return _apply_repair(
        df, "swapped_axes", condition, lat=F.col("lon"), lon=F.col("lat"), y=x, x=y
    )


def _apply_repair(
    df: DataFrame, name: str, condition: Column, **updates: Column
) -> DataFrame:
    """Apply `updates` to the rows matching `condition` and append `name` to their `repairs`."""
    updates["repairs"] = F.concat_ws(",", "repairs", F.lit(name))
    exprs = {
        column: F.when(F.col("_applies"), value).otherwise(F.col(column))
        for column, value in updates.items()
    }
    return df.withColumn("_applies", condition).withColumns(exprs).drop("_applies")


def _grid_cell_columns(lat: str, lon: str) -> dict[str, Column]:
    return {
        name: cell_index(F.col(axis), FINE_CELL_SIZE)
        for name, axis in zip(_CELL_COLUMNS, (lat, lon))
    }
