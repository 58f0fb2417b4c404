"""Incremental order summary and last-touch campaign attribution for delivered orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.functions.times import to_utc_time
from forkline.operators.conform import cast_columns
from forkline.operators.ranking import latest, with_running_total
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import read_accounts
from forkline.plans.orders.extract import ORDER_SCHEMA, split_order_runs
from forkline.plans.profiles.campaigns import explode_campaigns
from forkline.plans.profiles.schema import prune_profile_schema
from forkline.plans.profiles.staging import read_archived_lines
from forkline.sinks.merged import MergedTable
from forkline.sinks.runs import RUN_COLUMN
from forkline.sources.buckets import Buckets
from forkline.sources.json_lines import read_records
from forkline.sources.scratch import Workspace, materialize, scratch_scope
from forkline.sources.tables import Source, load

ATTRIBUTION_WINDOW = timedelta(days=7)
ORDERS_PER_BLOCK = 2**20

_ORDER_STATE_COLUMNS = (
    RUN_COLUMN,
    "is_sale",
    "placed_at",
    "order_total",
    "diner_id",
    "cust_id",
    "brand",
)
_GROUP_KEYS = ("diner_email", "cust_id", "brand")


def order_standings(extract: DataFrame) -> DataFrame:
    """Deduplicate the extract to one row per order from its latest run, preferring the latest sale.

    A sale is a delivered order with a non-null `placed_at`. States from several runs merge by the same rule.
    """
    typed_orders = cast_columns(extract, StructType.fromDDL(ORDER_SCHEMA))
    flagged = typed_orders.withColumn(
        "is_sale", F.expr("order_status <=> 'delivered' AND placed_at IS NOT NULL")
    )
    return _get_latest_order_states(flagged.select("order_id", *_ORDER_STATE_COLUMNS))


class OrderSummary:
    """Stored totals per email, restaurant and brand, updated incrementally from overlapping extract runs.

    Min and max dates cannot be retracted by subtraction, so totals are stored per block of
    consecutive order ids. Each run recomputes the affected blocks from the latest order states.
    """

    def __init__(self, workspace: Workspace, source: Source):
        spark = workspace.spark
        self._emails = read_accounts(spark, source).withColumnRenamed(
            "email", "diner_email"
        )
        schema = _with_block_id(
            order_standings(load(spark, source, "order_extract"))
        ).schema
        buckets = Buckets(("block",), 2**12)
        self._standings = MergedTable(
            spark,
            workspace.path("order_standings"),
            schema,
            _get_latest_order_states,
            buckets,
        )
        historical_totals = (
            load(spark, source, "diner_order_agg")
            .distinct()
            .groupBy(*_GROUP_KEYS)
            .agg(*_summary_aggregates())
        )
        baseline = historical_totals.withColumns(
            {"block": F.lit("start"), "version": F.lit(0)}
        )
        self._parts = MergedTable(
            spark,
            workspace.path("order_summary"),
            baseline.schema,
            _get_latest_block_totals,
        )
        self._parts.merge("start", baseline)

    def apply(self, run_id: str, rows: DataFrame) -> None:
        """Merge one run. Runs may arrive out of order; the call is idempotent and safe to retry after a failure."""
        if self._parts.has_merged(run_id):
            return
        incoming = _with_block_id(rows.withColumn(RUN_COLUMN, F.lit(run_id)))
        self._standings.merge(run_id, _with_block_id(order_standings(incoming)))
        sales = self._standings.read(around=incoming).filter("is_sale")
        date_columns = dict.fromkeys(
            ("first_order_date_ct", "last_order_date_ct"), F.col("placed_at")
        )
        measure_columns = {"order_count": F.lit(1), "total_spend": F.col("order_total")}
        enriched = lookup(sales, self._emails, "diner_id", "left").withColumns(
            date_columns | measure_columns
        )
        # A tombstone row retracts a block's previous totals even if the block has no sales left.
        tombstones = incoming.select("block").distinct()
        block_totals = (
            enriched.groupBy("block", *_GROUP_KEYS)
            .agg(*_summary_aggregates())
            .unionByName(tombstones, allowMissingColumns=True)
        )
        self._parts.merge(
            run_id, block_totals.withColumn("version", F.lit(self._parts.version()))
        )

    def read(self) -> DataFrame:
        """Aggregate the baseline and per-block totals into the final summary."""
        return (
            self._parts.read()
            .dropna(subset="order_count")
            .groupBy(*_GROUP_KEYS)
            .agg(*_summary_aggregates())
        )


def refresh_order_summary(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Merge each run's sales into the order summary, counting each order once and retracting refunded orders."""
    summary = OrderSummary(workspace or Workspace.fresh(spark, "orders"), source)
    with scratch_scope():
        for run_id, run_df in split_order_runs(spark, source).items():
            summary.apply(run_id, run_df)
    return summary.read()


def campaign_order_attribution(
    spark: SparkSession, source: Source, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each sale to the last campaign that its diner received within the lookback window.

    A running total of touches per diner is read at both bounds of each sale's window. This avoids
    a range join: a sale is only ever joined to the one touch that it is attributed to.
    """
    order_states = order_standings(load(spark, source, "order_extract"))
    sales = materialize(
        order_states.filter("is_sale").select(
            "order_id", "diner_id", "placed_at", "order_total"
        )
    )
    touches = materialize(_get_campaign_touches(spark, source))
    diner_sales = sales.dropna(subset="diner_id").selectExpr(
        "order_id", "string(diner_id) AS external_id", "placed_at"
    )
    # On timestamp ties, window starts sort before touches and window ends after, so both bounds are inclusive.
    window_bounds = diner_sales.withColumn(
        "opens_at", F.col("placed_at") - F.lit(window)
    ).selectExpr(
        "external_id",
        "stack(2, opens_at, -1, placed_at, 1) AS (moment, side)",
        "0L AS touches",
        "order_id",
    )
    timeline = window_bounds.union(
        touches.selectExpr("external_id", "received_at", "0", "touches", "NULL")
    )
    running_totals = with_running_total(
        timeline, ["external_id"], ["moment", "side"], "touches", "so_far"
    )

    aggregates = F.sum(F.col("side") * F.col("so_far")).alias("touch_count"), F.max(
        "so_far"
    ).alias("so_far")
    touched_sales = (
        running_totals.filter("side <> 0")
        .groupBy("order_id", "external_id")
        .agg(*aggregates)
        .filter("touch_count > 0")
    )
    touch_index = running_totals.filter("side = 0").selectExpr(
        "external_id", "so_far", "moment AS received_at"
    )
    last_touches = lookup(
        lookup(touched_sales, touch_index, ["external_id", "so_far"]),
        touches,
        ["external_id", "received_at"],
    )
    attributions = last_touches.select(
        "order_id", "touch_count", "campaign_id", "received_at"
    )
    return sales.join(attributions, "order_id", "left").fillna({"touch_count": 0})


def _get_campaign_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the campaign count and lowest campaign id per diner and timestamp, excluding control groups."""
    lines = read_archived_lines(spark, source).select("json_text")
    profiles = read_records(
        lines, prune_profile_schema("external_id", "campaigns_received")
    )
    return (
        explode_campaigns(profiles, "external_id")
        .filter("in_control IS NOT TRUE")
        .select(
            "external_id",
            "campaign_id",
            to_utc_time("last_received").alias("received_at"),
        )
        .dropna()
        .groupBy("external_id", "received_at")
        .agg(
            F.count_distinct("campaign_id").alias("touches"),
            F.min("campaign_id").alias("campaign_id"),
        )
    )


def _get_latest_order_states(rows: DataFrame) -> DataFrame:
    return latest(rows, ["order_id"], _ORDER_STATE_COLUMNS)


def _with_block_id(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "block", F.expr(f"string(order_id div {ORDERS_PER_BLOCK})")
    )


def _get_latest_block_totals(parts: DataFrame) -> DataFrame:
    """Keep each block's latest totals. The baseline never changes and can be large, so it bypasses the window."""
    latest_version = F.max("version").over(Window.partitionBy("block"))
    recomputed = (
        parts.filter("version > 0")
        .withColumn("newest", latest_version)
        .filter("version = newest")
        .drop("newest")
    )
    return parts.filter("version = 0").union(recomputed)


def _summary_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("total_spend"), F.lit(0))
        .cast("decimal(22,2)")
        .alias("total_spend"),
        F.min("first_order_date_ct").alias("first_order_date_ct"),
        F.max("last_order_date_ct").alias("last_order_date_ct"),
    ]
