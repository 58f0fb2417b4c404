import pytest
from pyspark.sql import functions as F

from forkline.functions.geometry import contains
from forkline.operators.user_functions import (
    apply_scalar,
    load_jvm_function,
    map_records,
)
from forkline.plans.zones.custom import EXAMPLE_CLASS, build_example
from tests.brute_force import box, wkt
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.test_containment import UNPARSEABLE_WKT


def test_scalar_udf_receives_nulls_and_uses_declared_return_type(frame):
    words_df = frame("word string", [("two",), (None,)])
    result_df = apply_scalar(
        words_df, "word", lambda word: -1 if word is None else len(word), "int", "size"
    )
    assert collect_sorted_tuples(result_df) == [
        ("two", 3),
        (None, -1),
    ] and result_df.dtypes[1] == ("size", "int")


def test_records_map_one_to_one_with_nested_values(frame):
    df = frame("tags array<string>", [(["a", "b"],), (None,), (None,)])
    result_df = map_records(
        df,
        lambda row: {"summary": {"n": len(row["tags"] or [])}},
        "summary struct<n: int>",
    )
    assert collect_sorted_tuples(result_df.select("summary.n")) == [(0,), (0,), (2,)]


@pytest.mark.parametrize(
    ("result", "message"),
    [
        (None, "expected a record with"),
        ({"n": 1, "extra": 2}, "expected a record with"),
        ({"n": "one"}, "field n must be int32"),
        ({"n": 1.5}, "field n must be int32"),
        ({"n": 2**40}, "field n must be int32"),
    ],
)
def test_map_records_raises_descriptive_error_on_schema_mismatch(
    frame, result, message
):
    with pytest.raises(Exception, match=message):
        map_records(frame("id int", [(1,)]), lambda _: result, "n int").collect()


def test_example_jvm_udf_matches_builtin_contains_without_python_workers(spark, frame):
    is_inside = load_jvm_function(spark, build_example(spark), EXAMPLE_CLASS, "boolean")
    geometries = [wkt([box(0, 0, 4, 4), box(1, 1, 2, 2)]), *UNPARSEABLE_WKT]
    points = [(float(x), float(y)) for x in range(5) for y in range(5)] + [(None, 1.0)]
    df = frame(
        "g string, x double, y double",
        [(geometry, *point) for geometry in geometries for point in points],
    )
    expected = F.when(
        F.expr("g IS NOT NULL AND x IS NOT NULL"), contains(*map(F.col, df.columns))
    )
    mismatches_df = df.repartition(2).filter(
        ~is_inside("g", "x", "y").eqNullSafe(expected)
    )
    assert mismatches_df.isEmpty() and "Python" not in get_physical_plan(mismatches_df)
