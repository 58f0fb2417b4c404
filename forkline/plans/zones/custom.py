"""Check zones with a user-supplied JVM UDF. See `PointInPolygon.java` for an example."""

from __future__ import annotations

import os
import subprocess
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.skew import lookup
from forkline.operators.user_functions import load_jvm_function
from forkline.sources.scratch import scratch_folder
from forkline.sources.tables import Source, load

EXAMPLE_CLASS = "forkline.PointInPolygon"


def user_jvm_function(
    spark: SparkSession,
    source: Source,
    jar_path: str | None = None,
    class_name: str = EXAMPLE_CLASS,
    result_type: str = "boolean",
    columns: tuple[str, ...] = ("g", "lon", "lat"),
) -> DataFrame:
    """Check whether each zone contains its own restaurant, using a UDF loaded from a JAR.

    If no JAR is given, the example is compiled, which requires a JDK.
    """
    is_inside = load_jvm_function(
        spark, jar_path or build_example(spark), class_name, result_type
    )
    zones = lookup(
        load(spark, source, "geom"), load(spark, source, "restaurant"), "cust_id"
    )
    return zones.select(
        "geom_id",
        F.col("cust_id").alias("restaurant_id"),
        is_inside(*columns).alias("is_inside"),
    )


@cache
def build_example(spark: SparkSession) -> str:
    """Compile the example into a JAR, once per session, and return its path.

    The JAR must not be deleted, because any later task in the session may fetch it.
    """
    spark_home = Path(os.environ.get("SPARK_HOME", Path(pyspark.__file__).parent))
    api_jar = next(spark_home.glob("jars/spark-sql-api*.jar"))
    bytecode = subprocess.check_output(
        ["java", "-cp", api_jar, Path(__file__).with_name("PointInPolygon.java")]
    )
    jar_buffer = BytesIO()
    with ZipFile(jar_buffer, "w") as archive:
        archive.writestr(EXAMPLE_CLASS.replace(".", "/") + ".class", bytecode)
    folder = scratch_folder(spark, "jar", lasting=True)
    folder.write(f"{folder.name}.jar", jar_buffer.getvalue())
    return f"{folder.uri}/{folder.name}.jar"
