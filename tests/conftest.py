from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from forkline.sources.scratch import Workspace, scratch_scope
from forkline.sources.tables import SCHEMAS, create_report_df

# For each table: the columns to inject nulls into, whether to add duplicate rows, and the columns
# to skew by giving a third of all rows the same value.
DIRTY_DATA_SPECS = {
    "restaurant": (
        "zip test_restaurant package_state_type_id cuisine lat lon",
        False,
        "cuisine",
    ),
    "geom": ("cust_id g", False, "cust_id"),
    "postal_code_dim": ("postal_code cbsa_name", True, ""),
    "login_user": ("email created_at", False, "email"),
    "diner_last_address": ("diner_id lat lon zip", True, "lat lon zip"),
    "diner_order_agg": (
        "diner_email last_order_date_ct cust_id order_count",
        True,
        "cust_id",
    ),
    "order_extract": (
        "diner_id cust_id brand placed_at channel_code lat",
        True,
        "diner_id",
    ),
    "address_change": ("", True, ""),
    "geom_change": ("", True, ""),
    "profile_lines": ("", False, ""),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone, because results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def configured(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.fresh(spark, "test")


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list], DataFrame]:
    return lambda ddl, rows: create_report_df(spark, rows, ddl)


@pytest.fixture(scope="session")
def tables(frame) -> Callable[..., dict[str, DataFrame]]:
    """Return a factory that builds a source from rows keyed by table name. Omitted tables are empty."""
    return lambda **rows_by_table: {
        name: frame(ddl, rows_by_table.get(name, [])) for name, ddl in SCHEMAS.items()
    }


@pytest.fixture(scope="session")
def exports(tables) -> Callable[..., dict[str, DataFrame]]:
    """Return a factory that builds a source from one list of profiles per day, plus rows for other tables."""

    def build_source(
        *daily_profiles: list[dict], **other_tables: list
    ) -> dict[str, DataFrame]:
        rows = [
            (
                f"{day}/xxx.json",
                line_no,
                date(2024, 6, day),
                datetime(2024, 6, day),
                json.dumps(profile),
            )
            for day, profiles in enumerate(daily_profiles, start=1)
            for line_no, profile in enumerate(profiles, start=1)
        ]
        return tables(profile_lines=rows, **other_tables)

    return build_source


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Write a copy of the tables with extra nulls, duplicate rows, hot keys and shuffled row order."""
    output_dir = tmp_path_factory.mktemp("rough tables")
    rng = np.random.default_rng(7)
    for name, (
        nullable_columns,
        add_duplicates,
        skewed_columns,
    ) in DIRTY_DATA_SPECS.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        num_rows = table.num_rows
        skew_mask = rng.random(num_rows) < 1 / 3
        for column in skewed_columns.split():
            table = _overwrite(table, column, skew_mask, table[column][0])
        for column in nullable_columns.split():
            table = _overwrite(table, column, rng.random(num_rows) < 0.02, None)
        duplicate_indices = rng.integers(
            num_rows, size=num_rows // 15 if add_duplicates else 0
        )
        shuffled_indices = rng.permutation(
            np.concatenate([np.arange(num_rows), duplicate_indices])
        )
        pq.write_table(table.take(shuffled_indices), output_dir / f"{name}.parquet")
    return str(output_dir)


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def _overwrite(
    table: pa.Table, column: str, mask: np.ndarray, value: object
) -> pa.Table:
    updated_column = pc.if_else(pa.array(mask), value, table[column])
    return table.set_column(table.column_names.index(column), column, updated_column)
