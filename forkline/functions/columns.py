"""Helpers for quoting identifiers and reusing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Backtick-quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def by_name[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Decorate a column function to also accept a column name, caching the expressions built from names.

    Building an expression makes a JVM call for every node, which adds up in jobs that apply
    the same large expression to many batches.
    """
    cached_build = lru_cache(maxsize=1024)(
        lambda name, *args: build(F.col(name), *args)
    )

    @wraps(build)
    def wrapper(column: Column | str, *args) -> Built:
        return (
            cached_build(column, *args)
            if isinstance(column, str)
            else build(column, *args)
        )

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression so it is evaluated once, however often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot cause it to be recomputed.

    Use it as a top-level column of a `select` or `withColumn`.
    """
    return F.explode(F.array(value))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or the default."""
    result = None
    for condition, value in cases:
        result = (
            F.when(condition, value)
            if result is None
            else result.when(condition, value)
        )
    return F.lit(default) if result is None else result.otherwise(default)
