"""Test address repair on a dataset small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forkline.plans.coverage.inputs import read_postal_metros
from forkline.plans.coverage.pairs import coverage
from forkline.plans.coverage.recovery import (
    PostalMap,
    recoverable_coverage,
    repair_addresses,
)
from forkline.sources.tables import load
from tests.brute_force import box, group_by_key, wkt
from tests.comparison import assert_same_rows, collect_sorted_tuples

LAT, LON, CODE = "40.005", "-70.005", "51234"

# All addresses, including the malformed ones, are synthetic test data.
VALID_ROWS = [(1, LAT, LON, CODE), (2, LAT, LON, CODE), *[(3, LAT, LON, "01234")] * 5]
RECOVERABLE_ROWS = {
    (1, LAT, LON, f"{CODE}-0001"): "trimmed_zip",
    (4, LAT, LON, f"{CODE} "): "trimmed_zip",
    (5, LAT, LON, "1234"): "inferred_zip",
    (6, LON, LAT, CODE): "swapped_axes",
    (7, "-70,005", "40,005", f"{CODE}-0001"): "decimal_comma,trimmed_zip,swapped_axes",
    (None, "40,005", LON, None): "decimal_comma,inferred_zip",
}
UNRECOVERABLE_ROWS = [
    (8, "0", "0", CODE),
    (9, "n/a", LAT, CODE),
    (10, "12", "13", "00000"),
    (11, None, None, None),
]


@pytest.fixture
def town(tables) -> dict:
    zone_wkt = wkt([box(-70.01, 40, -70, 40.01)])
    return tables(
        restaurant=[
            (restaurant_id, postal_code, False, 2, "name", None, 40.005, -70.005)
            for restaurant_id, postal_code in ((20, CODE), (30, ""))
        ],
        geom=[(restaurant_id, restaurant_id, zone_wkt) for restaurant_id in (20, 30)],
        postal_code_dim=[
            (CODE, "town"),
            (CODE, "town"),
            ("01234", "elsewhere"),
            (None, "town"),
        ],
        login_user=[(diner_id, "all@mail.example", None) for diner_id in range(1, 12)],
        diner_order_agg=[("all@mail.example", datetime(2024, 5, 1), *[None] * 5)],
        diner_last_address=[*VALID_ROWS, *RECOVERABLE_ROWS, *UNRECOVERABLE_ROWS],
    )


def test_repair_addresses_preserves_all_rows_and_lists_applied_repairs(spark, town):
    expected = [
        *[(*address, "sound", None) for address in VALID_ROWS],
        *[
            (address[0], LAT, LON, CODE, "repaired", repairs)
            for address, repairs in RECOVERABLE_ROWS.items()
        ],
        *[(*address, "beyond_repair", None) for address in UNRECOVERABLE_ROWS],
    ]
    assert_same_rows(collect_sorted_tuples(repair_addresses(spark, town)), expected)


def test_recoverable_coverage_returns_only_pairs_missing_from_coverage(spark, town):
    assert collect_sorted_tuples(coverage(spark, town)) == [
        (1, 20, "town"),
        (2, 20, "town"),
    ]
    assert set(
        collect_sorted_tuples(recoverable_coverage(spark, town).drop("cbsa_name"))
    ) == {
        *[(diner_id, 30, False, True) for diner_id in (1, 2)],
        *[
            (diner_id, restaurant_id, True, restaurant_id == 30)
            for diner_id in (4, 5, 6, 7)
            for restaurant_id in (20, 30)
        ],
    }


def test_held_out_postal_codes_are_inferred_in_correct_metro_area(spark, large_dir):
    addresses_df, postal_df = (
        load(spark, large_dir, name)
        for name in ("diner_last_address", "postal_code_dim")
    )
    training_source = {
        "diner_last_address": addresses_df.filter("diner_id % 5 <> 0"),
        "postal_code_dim": postal_df,
    }
    holdout_df = repair_addresses(spark, large_dir).filter(
        "status = 'sound' AND diner_id % 5 = 0"
    )
    masked_df = holdout_df.select(
        "lat", "lon", F.col("zip").alias("true_zip"), F.lit("").alias("zip")
    )

    predictions = collect_sorted_tuples(
        PostalMap.learn(spark, training_source)
        .mend(masked_df)
        .select("true_zip", "zip")
    )

    metros_by_zip = group_by_key(
        collect_sorted_tuples(read_postal_metros(spark, large_dir))
    )
    matches = [
        not set(metros_by_zip[true_zip]).isdisjoint(
            metros_by_zip.get(predicted_zip, ())
        )
        for true_zip, predicted_zip in predictions
        if true_zip in metros_by_zip
    ]
    assert len(matches) > 1_000 and sum(matches) >= 0.95 * len(matches)
