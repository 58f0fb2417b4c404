"""Catalog operations for external Parquet tables and their partitions.

They run plain Spark SQL against the session's catalog and never touch data files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forkline.concurrency import run_concurrently
from forkline.functions.columns import quote_name
from forkline.sources.storage import Folder
from forkline.sources.templates import quote_literal

Partition = tuple[tuple[str, str | None], ...]
"""A partition's `(column, value)` pairs, outermost first."""

PARTITIONS_PER_STATEMENT = 100

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Snappy Parquet table and its database if they do not exist."""
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    partition_columns = ", ".join(map(quote_name, partition_by))
    partitioning = f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({schema.toNullable().toDDL()})"
        f" USING parquet OPTIONS (compression 'snappy') {partitioning}"
        f" LOCATION {quote_literal(Folder.at(spark, location).uri)}"
    )


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add columns to a table, skipping any that already exist."""
    existing = {name.lower() for name in spark.table(table).columns}
    missing = StructType(
        [field for field in columns if field.name.lower() not in existing]
    )
    if missing:
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} ADD COLUMNS ({missing.toNullable().toDDL()})"
        )


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(table)}").collect())


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Add or update a table's properties."""
    if properties:
        pairs = ", ".join(
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in properties.items()
        )
        spark.sql(f"ALTER TABLE {_quote_identifier(table)} SET TBLPROPERTIES ({pairs})")


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table without deleting its data files."""
    require_external(spark, table)
    spark.sql(f"DROP TABLE {_quote_identifier(table)}")


def location(spark: SparkSession, table: str, partition: Partition = ()) -> Folder:
    """Return the storage location of a table or one of its partitions."""
    return Folder.at(spark, _describe(spark, table, partition)["location"])


def set_location(
    spark: SparkSession, table: str, folder: Folder, partition: Partition = ()
) -> None:
    """Set the storage location of a table or one of its partitions."""
    target = f"{_quote_identifier(table)} {_partition_clause(partition)}"
    spark.sql(f"ALTER TABLE {target} SET LOCATION {quote_literal(folder.uri)}")


def list_catalog_partitions(
    spark: SparkSession, table: str, within: Partition = ()
) -> list[Partition]:
    """List a table's registered partitions, optionally limited to the partition prefix `within`."""
    rows = spark.sql(
        f"SHOW PARTITIONS {_quote_identifier(table)} {_partition_clause(within)}"
    ).collect()
    return [tuple(map(_parse_partition_dir, row[0].split("/"))) for row in rows]


def discover_partitions(folder: Folder, depth: int) -> dict[Partition, Folder]:
    """Find the partition folders that a write produced, without reading any data.

    At depth 0 the folder itself is the only partition.
    """
    partitions: dict[Partition, Folder] = {(): folder}
    for _ in range(depth):
        partitions = {
            (*partition, _parse_partition_dir(child.name)): child
            for partition, parent in partitions.items()
            for child in parent.folders()
            if "=" in child.name
        }
    return partitions


def sync_partitions(
    spark: SparkSession,
    table: str,
    desired: Mapping[Partition, Folder],
    within: Partition = (),
) -> None:
    """Sync a table's registered partitions to exactly `desired`, optionally limited to the prefix `within`.

    Retained partitions have their location updated in place, so readers never find them missing.
    """
    registered = set(list_catalog_partitions(spark, table, within))
    for batch in batched(
        [key for key in desired if key not in registered], PARTITIONS_PER_STATEMENT
    ):
        clauses = " ".join(
            f"{_partition_clause(key)} LOCATION {quote_literal(desired[key].uri)}"
            for key in batch
        )
        spark.sql(f"ALTER TABLE {_quote_identifier(table)} ADD IF NOT EXISTS {clauses}")
    run_concurrently(
        spark,
        lambda key: set_location(spark, table, desired[key], key),
        registered.intersection(desired),
    )
    drop_partitions(spark, table, registered.difference(desired))


def drop_partitions(
    spark: SparkSession, table: str, partitions: Iterable[Partition]
) -> None:
    """Unregister partitions of an external table without deleting their data files."""
    for batch in batched(partitions, PARTITIONS_PER_STATEMENT):
        clauses = ", ".join(map(_partition_clause, batch))
        spark.sql(f"ALTER TABLE {_quote_identifier(table)} DROP IF EXISTS {clauses}")


def require_external(
    spark: SparkSession, table: str, partition_by: Sequence[str] | None = None
) -> None:
    """Raise `ValueError` if a table is not external or has unexpected partition columns.

    For a managed table the catalog itself would delete the files of dropped partitions.
    """
    metadata = _describe(spark, table)
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{table} must be an external table")
    partition_columns = [name.lower() for name in metadata.get("partition_columns", [])]
    if partition_by is not None and partition_columns != [
        name.lower() for name in partition_by
    ]:
        raise ValueError(
            f"{table} is partitioned by {partition_columns}, not by {list(partition_by)}"
        )


def _describe(spark: SparkSession, table: str, partition: Partition = ()) -> dict:
    metadata_df = spark.sql(
        f"DESCRIBE EXTENDED {_quote_identifier(table)} {_partition_clause(partition)} AS JSON"
    )
    return json.loads(metadata_df.collect()[0][0])


def _quote_identifier(qualified_name: str) -> str:
    return ".".join(map(quote_name, qualified_name.split(".")))


def _partition_clause(partition: Partition) -> str:
    values = ", ".join(
        f"{quote_name(column)} = {'NULL' if value is None else quote_literal(value)}"
        for column, value in partition
    )
    return f"PARTITION ({values})" if values else ""


def _parse_partition_dir(name: str) -> tuple[str, str | None]:
    column, _, value = name.partition("=")
    return unquote(column).lower(), None if value == _NULL_PARTITION else unquote(value)
