"""Diner activity queries for teams that maintain their business rules as SQL templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.plans.coverage.inputs import ALL_METROS, Scope
from forkline.sources.tables import Source, register_sources
from forkline.sources.templates import run_template

LAST_ORDER_VIEW = "diner_last_order"

LAST_ORDER_TEMPLATE = """
    SELECT diner_email AS email, max(last_order_date_ct) AS last_order_date
    FROM IDENTIFIER(:orders)
    GROUP BY diner_email
"""

ACTIVITY_TEMPLATE = """
    SELECT email, last_order_date,
           (last_order_date >= :as_of - make_dt_interval(:lookback_days)) IS TRUE AS is_active
    FROM IDENTIFIER(:last_orders)
"""


def create_last_order_view(
    spark: SparkSession,
    source: Source,
    template: str = LAST_ORDER_TEMPLATE,
    view: str = LAST_ORDER_VIEW,
) -> DataFrame:
    """Register and return a view of the last order date per email for downstream queries.

    The template receives the qualified name of the order table as `:orders`.
    """
    orders_table = register_sources(spark, source, ["diner_order_agg"])[
        "diner_order_agg"
    ]
    return run_template(spark, template, {"orders": orders_table}, view)


def query_email_activity(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    view_template: str = LAST_ORDER_TEMPLATE,
    query_template: str = ACTIVITY_TEMPLATE,
    view: str = LAST_ORDER_VIEW,
) -> DataFrame:
    """Flag each email as active or inactive using two SQL templates that share a view.

    `query_template` receives `:last_orders` (the view name), `:as_of` and `:lookback_days`.
    """
    create_last_order_view(spark, source, view_template, view)
    parameters = {
        "last_orders": view,
        "as_of": scope.as_of,
        "lookback_days": scope.lookback_days,
    }
    return run_template(spark, query_template, parameters)
