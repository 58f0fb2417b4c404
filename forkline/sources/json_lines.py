"""Read JSON Lines files as text with each line's source path, and parse them with column expressions.

Reading as text preserves one row per line, even if malformed, and lets files, streams and tables of
archived lines share the same parsing logic. Each line is a row with `file_path` and `json_text` columns.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from forkline.functions.columns import first_match, evaluate_once
from forkline.functions.documents import is_blank, is_record, read_typed
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize
from forkline.sources.storage import Folder

_ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
# Folder names are limited to 255 bytes, and a character takes up to four bytes.
_CHARACTERS_PER_FOLDER = 60
_CONTINUATION_PATTERN = r"/more\d+=-"
_PART_FILE_PATTERN = (
    rf"(?:^|/)file_path=([^/]+(?:{_CONTINUATION_PATTERN}[^/]*)*)/[^/]+\z"
)
_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*)?"
_LINES_PER_CHUNK = 512
_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
}


def read_lines(
    spark: SparkSession,
    roots: str | Sequence[str],
    locations: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read non-blank lines from one or more landing folders, or only from `locations` if given.

    `file_path` is the URL-decoded path relative to the innermost root, so a landing folder's own name
    never matches a path-based rule. A file outside all roots keeps its absolute path.
    """
    roots = [roots] if isinstance(roots, str) else list(roots)
    paths = roots if locations is None else list(locations)
    return _with_lineage(spark.read.text(paths, recursiveFileLookup=True), roots)


def stream_lines(
    spark: SparkSession, root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a landing folder, in the same format as `read_lines`."""
    reader = spark.readStream
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_lineage(reader.text(root, recursiveFileLookup=True), [root])


def land_lines(lines_df: DataFrame, root: str, folders: Sequence[str] = ()) -> None:
    """Restore archived lines as JSON Lines files, partitioned by the columns in `folders`.

    Each source file becomes a `file_path=<escaped path>` folder of part files, so a large file
    can be written by multiple tasks. Long paths are split across nested subfolders. The readers
    report these part files under the original file path.
    """
    max_path_length = lines_df.agg(F.max(F.length("file_path"))).first()[0] or 0
    path_cols = {"file_path": F.substring("file_path", 1, _CHARACTERS_PER_FOLDER)} | {
        f"more{start}": F.concat(
            F.lit("-"), F.substring("file_path", start + 1, _CHARACTERS_PER_FOLDER)
        )
        for start in range(
            _CHARACTERS_PER_FOLDER, max_path_length, _CHARACTERS_PER_FOLDER
        )
    }
    output_df = (
        lines_df.select(*folders, "file_path", "json_text")
        .hint("rebalance", "file_path")
        .withColumns(path_cols)
    )
    output_df.write.mode("append").partitionBy(*folders, *path_cols).text(root)


def read_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace `json_text` with the parsed schema fields. Malformed lines are kept, with null fields."""
    passthrough_cols = [name for name in lines_df.columns if name != "json_text"]
    record = evaluate_once(read_typed("json_text", schema)["record"]).alias("_record")
    return lines_df.select(*passthrough_cols, record).select(
        *passthrough_cols, "_record.*"
    )


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer a merged nested schema from all records in a single distributed pass.

    Integers are inferred as bigint and other numbers as double. Fields with conflicting types or
    only null values fall back to string. Blank and malformed lines are ignored.
    """
    variant = F.when(is_record("json_text"), F.try_parse_json("json_text"))
    # Use an isolated session so the config change does not affect jobs on other threads.
    session = lines_df.sparkSession.newSession()
    view = f"lines_{uuid.uuid4().hex}"
    session.conf.set(_ALLOW_REPEATED_KEYS, "true")
    lines_df.createGlobalTempView(view)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        variant_schema = (
            session.table(f"{database}.{view}")
            .agg(F.schema_of_variant_agg(variant))
            .first()[0]
        )
    finally:
        session.catalog.dropGlobalTempView(view)
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _widen_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Infer types like `infer_schema`, returning a (`field_path`, `data_type`) row per field or array element.

    Paths are never collected into a single process, so this scales to any number of distinct keys.
    """
    json_df = lines_df.filter(is_record("json_text")).select(
        F.col("json_text").cast("binary")
    )
    typed_df = json_df.mapInArrow(
        _typed_path_rows, "field_path string, data_type string"
    )
    paths_df = materialize(
        typed_df.groupBy("field_path").agg(
            F.sort_array(F.collect_set("data_type")).alias("types")
        )
    )
    types = F.col("types")
    # A path with conflicting types is read as a string, so its nested fields are excluded.
    conflicts_df = paths_df.filter(F.size(types) > 1).select(
        F.col("field_path").alias("ancestor")
    )
    depths = F.sequence(F.lit(1), F.regexp_count("field_path", F.lit("/")))
    ancestors_df = paths_df.select("field_path", F.explode(depths).alias("depth"))
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.expr("substring_index(field_path, '/', depth)")
    )
    excluded_df = lookup(ancestors_df, conflicts_df, "ancestor", "semi").select(
        "field_path"
    )
    cases = [
        (F.size(types) == 1, types[0]),
        (types == F.lit(["bigint", "double"]), "double"),
    ]
    fields_df = lookup(paths_df, excluded_df, "field_path", "anti")
    return fields_df.select(
        "field_path", first_match(cases, "string").alias("data_type")
    )


def field_paths(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Recursively yield the JSON Pointer and type name of every field and array element in a data type."""
    if isinstance(data_type, StructType):
        children = [(_escape_pointer_token(f.name), f.dataType) for f in data_type]
    elif isinstance(data_type, ArrayType):
        children = [("[]", data_type.elementType)]
    else:
        children = []
    for token, child_type in children:
        yield f"{path}/{token}", child_type.simpleString().partition("<")[0]
        yield from field_paths(child_type, f"{path}/{token}")


def _escape_pointer_token(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _typed_path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _LINES_PER_CHUNK):
            lines = batch.column(0).slice(offset, _LINES_PER_CHUNK).to_pylist()
            if typed_paths := {
                pair
                for line in lines
                for pair in _typed_paths(line.decode(errors="replace"))
            }:
                paths = pa.array(
                    [path.encode(errors="replace") for path, _ in typed_paths],
                    pa.string(),
                )
                type_names = pa.array(
                    [type_name for _, type_name in typed_paths], pa.string()
                )
                yield pa.record_batch({"field_path": paths, "data_type": type_names})


def _typed_paths(json_text: str) -> Iterator[tuple[str, str | None]]:
    """Yield the JSON Pointer and type name of every value in a record. The type is None for nulls."""
    try:
        stack = [("", json.loads(json_text, parse_int=_parse_json_int))]
    except json.JSONDecodeError:
        return
    while stack:
        path, value = stack.pop()
        if path:
            yield path, _TYPE_NAMES.get(type(value))
        if isinstance(value, dict):
            stack += [
                (f"{path}/{_escape_pointer_token(key)}", member)
                for key, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/[]", element) for element in value or [None]]


def _parse_json_int(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _widen_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [StructField(f.name, _widen_type(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(_widen_type(data_type.elementType))
        case DecimalType():
            return DoubleType()
        case VariantType() | NullType():
            return StringType()
        case _:
            return data_type


def _with_lineage(text_df: DataFrame, roots: Sequence[str]) -> DataFrame:
    def unescape(escaped: Column) -> Column:
        return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))

    root_paths = (
        re.sub(_SCHEME_AND_HOST, "", Folder.at(text_df.sparkSession, root).uri)
        for root in roots
    )
    prefixes = sorted(
        (f"{root_path.rstrip('/')}/" for root_path in root_paths), key=len, reverse=True
    )
    absolute_path = unescape(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    )
    path = F.col("file_path")
    relative_path = first_match(
        ((path.startswith(p), F.substr(path, F.lit(len(p) + 1))) for p in prefixes),
        path,
    )
    original_path = F.nullif(
        F.regexp_replace(
            F.regexp_extract(path, _PART_FILE_PATTERN, 1), _CONTINUATION_PATTERN, ""
        ),
        F.lit(""),
    )
    return (
        text_df.select(absolute_path.alias("file_path"), "value")
        .filter(~is_blank(F.col("value")))
        .select(
            F.coalesce(unescape(original_path), relative_path).alias("file_path"),
            F.col("value").alias("json_text"),
        )
    )
