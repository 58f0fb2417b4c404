"""DuckDB reference queries for the expected output of the order jobs."""

from forkline.plans.profiles.sql import (
    LINES_CTE,
    RETAINED_DAYS,
    unnest_array_sql,
    typed,
)
from forkline.plans.sql import number, utc_timestamp_sql, local_timestamp_sql

TYPED_ORDERS_CTE = rf"""
    typed AS (
        SELECT order_id, diner_id, cust_id, brand, ({local_timestamp_sql("trim(dt, ' ')")})::DATE AS dt,
               {utc_timestamp_sql("trim(placed_at, ' ')")} AS placed_at, order_status,
               channel_code::VARCHAR AS channel_code,
               {number("order_total", "DECIMAL(12, 2)")} AS order_total,
               TRY_CAST(regexp_extract(item_count, '^ *[+-]?\d+ *$') AS INT) AS item_count,
               TRY_CAST(regexp_extract(reward_points, '^ *[+-]?\d+ *$') AS BIGINT) AS reward_points,
               {number("tip_rate", "FLOAT")} AS tip_rate,
               CASE WHEN lower(trim(is_pickup, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                    WHEN lower(trim(is_pickup, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
               END AS is_pickup,
               {number("lat")} AS lat, {number("lon")} AS lon, run_id
        FROM order_extract)"""

RUNS_CTE = f"""WITH RECURSIVE {TYPED_ORDERS_CTE},
    partitioned AS (SELECT * REPLACE (nullif(brand, '') AS brand) FROM typed),
    runs AS (
        SELECT run_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
               sum(order_total)::DECIMAL(22, 2) AS total_sum, count(order_total) AS good_totals,
               (row_number() OVER (ORDER BY run_id DESC))::INT AS newest_rank,
               row_number() OVER (ORDER BY run_id) AS oldest_rank
        FROM typed GROUP BY run_id)"""


def _filter_runs_sql(condition: str, relation: str = "typed") -> str:
    return (
        f"FROM {relation} WHERE run_id IN (SELECT run_id FROM runs WHERE {condition})"
    )


TYPED_EXTRACT = f"WITH {TYPED_ORDERS_CTE} SELECT * FROM typed"
CONFORMED_ORDERS = f"WITH {TYPED_ORDERS_CTE} SELECT * EXCLUDE run_id FROM typed"
FIRST_ORDER = (
    f"WITH {TYPED_ORDERS_CTE} SELECT * FROM typed ORDER BY ALL NULLS FIRST LIMIT 1"
)

LATEST_RUN = f"{RUNS_CTE} SELECT * EXCLUDE run_id {_filter_runs_sql('newest_rank = 1')}"
PREVIOUS_RUN = f"""{RUNS_CTE}
    SELECT * EXCLUDE run_id {_filter_runs_sql("newest_rank = least(2, (SELECT count(*) FROM runs))")}"""
LATEST_PARTITIONED_RUN = f"{RUNS_CTE} SELECT * EXCLUDE run_id {_filter_runs_sql('newest_rank = 1', 'partitioned')}"
RETAINED_RUNS = f"{RUNS_CTE} SELECT * {_filter_runs_sql('newest_rank <= 7')}"

RETAINED_RUN_TOTALS = f"""{RUNS_CTE}
    SELECT run_id, row_count, order_count, total_sum FROM runs WHERE newest_rank <= 7"""

RETAINED_PARTITION_TOTALS = f"""{RUNS_CTE}
    SELECT run_id, brand, dt, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
           sum(order_total)::DECIMAL(22, 2) AS total_sum
    {_filter_runs_sql("newest_rank <= 7", "partitioned")} GROUP BY ALL"""

HISTORY_AFTER_APPENDS = f"""{RUNS_CTE}
    SELECT run_id, newest_rank = 1 AS is_current, row_count, order_count, total_sum
    FROM runs WHERE newest_rank <= 7"""

HISTORY_AFTER_BACKFILL = f"""{RUNS_CTE}
    SELECT run_id, oldest_rank = 1 AS is_current, row_count, total_sum
    FROM runs WHERE newest_rank <= 7 OR oldest_rank = 1"""

RUN_RANKS = (
    f"{RUNS_CTE} SELECT run_id, newest_rank, newest_rank > 7 AS is_expired FROM runs"
)
RUN_PARTITIONS = f"{RUNS_CTE} SELECT run_id, brand, dt, count(*) AS row_count FROM partitioned GROUP BY ALL"
PARTITION_INVENTORY = (
    f"SELECT * FROM ({RUN_PARTITIONS}) JOIN ({RUN_RANKS}) USING (run_id)"
)
RUN_TOTALS = f"{RUNS_CTE} SELECT * FROM runs"

QUALITY_GATE_RESULTS = f"""{RUNS_CTE},
    audited AS (
        SELECT run_id, oldest_rank, row_count, count(order_total) - good_totals AS bad_total_count
        FROM runs JOIN order_extract USING (run_id) GROUP BY run_id, oldest_rank, row_count, good_totals),
    offers AS (
        SELECT 0::BIGINT AS step, NULL::VARCHAR AS verdict, NULL::VARCHAR AS current_run_id,
               0::BIGINT AS yardstick
        UNION ALL
        SELECT oldest_rank, outcome, if(outcome = 'published', run_id, current_run_id),
               if(outcome = 'published', row_count, yardstick)
        FROM (SELECT *, CASE WHEN bad_total_count * 20 > row_count THEN 'bad_values'
                             WHEN row_count * 2 < yardstick THEN 'too_short'
                             ELSE 'published' END AS outcome
              FROM offers JOIN audited ON oldest_rank = step + 1))
    SELECT run_id, row_count, bad_total_count, verdict, current_run_id
    FROM audited JOIN offers ON oldest_rank = step"""

RUN_DIFFERENCES = f"""{RUNS_CTE},
    states AS (
        SELECT oldest_rank, order_id, list_sort(list(DISTINCT (diner_id, cust_id, brand, dt, placed_at,
               order_status, channel_code, order_total, item_count, reward_points, tip_rate,
               is_pickup, lat, lon))) AS state
        FROM typed JOIN runs USING (run_id) GROUP BY oldest_rank, order_id),
    steps AS (
        SELECT coalesce(b.oldest_rank, a.oldest_rank + 1) AS step,
               coalesce(a.order_id, b.order_id) AS order_id, a.state AS was, b.state AS now
        FROM states a FULL JOIN states b ON a.order_id = b.order_id AND a.oldest_rank + 1 = b.oldest_rank)
    SELECT later.run_id, order_id, earlier.run_id AS previous_run_id,
           CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed'
           END AS change_type, coalesce(len(was), 0) AS rows_before, coalesce(len(now), 0) AS rows_after
    FROM steps JOIN runs later ON later.oldest_rank = step JOIN runs earlier ON earlier.oldest_rank = step - 1
    WHERE was IS DISTINCT FROM now"""

MERGED_ORDERS = f"""WITH {TYPED_ORDERS_CTE}
    SELECT DISTINCT * EXCLUDE run_id, min(run_id) OVER (PARTITION BY order_id) AS first_run_id,
           run_id AS last_run_id
    FROM typed QUALIFY run_id = max(run_id) OVER (PARTITION BY order_id)"""

_CAST_COLUMNS = "dt placed_at order_total item_count reward_points tip_rate is_pickup lat lon".split()
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT run_id, '{name}' AS column_name, raw.{name} AS text, {name} IS NULL AS is_lost FROM typed"
    for name in _CAST_COLUMNS
)
CAST_FAILURES = f"""WITH {TYPED_ORDERS_CTE.replace("AS lon, run_id", "AS lon, run_id, order_extract AS raw")},
    cells AS ({_UNPIVOTED_VALUES}),
    counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
    SELECT run_id, column_name, sum(n)::BIGINT AS row_count,
           sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
           sum(if(text IS NOT NULL AND is_lost, n, 0))::BIGINT AS failed_count,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND is_lost) AS top_failed_value
    FROM counted GROUP BY ALL"""

_SALES_CTE = f"""
    sales AS (
        FROM ({MERGED_ORDERS}) WHERE order_status = 'delivered' AND placed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY placed_at DESC, order_total DESC, diner_id DESC, cust_id DESC, brand DESC) = 1)"""

ORDER_SUMMARY = f"""WITH {_SALES_CTE}
    SELECT diner_email, cust_id, brand, coalesce(sum(order_count), 0)::BIGINT AS order_count,
           coalesce(sum(total_spend), 0)::DECIMAL(22, 2) AS total_spend,
           min(first_order_date_ct) AS first_order_date_ct, max(last_order_date_ct) AS last_order_date_ct
    FROM (SELECT DISTINCT * FROM diner_order_agg
          UNION ALL BY NAME
          SELECT email AS diner_email, cust_id, brand, 1 AS order_count, order_total AS total_spend,
                 placed_at AS first_order_date_ct, placed_at AS last_order_date_ct
          FROM sales LEFT JOIN login_user ON diner_id = login_user_id)
    GROUP BY ALL"""

ATTRIBUTED_SALES = f"""WITH {_SALES_CTE}, {LINES_CTE},
    touches AS (
        SELECT DISTINCT j ->> 'external_id' AS external_id, e ->> 'api_campaign_id' AS campaign,
               {utc_timestamp_sql("(e ->> 'last_received')")} AS moment
        FROM {unnest_array_sql("campaigns_received", "lines")}
        WHERE campaign IS NOT NULL AND {typed("e", "in_control", "BOOLEAN")} IS NOT TRUE)
    SELECT order_id, diner_id, placed_at, order_total, count(moment) AS touch_count,
           first(campaign ORDER BY moment DESC, campaign) AS campaign_id, max(moment) AS received_at
    FROM sales LEFT JOIN touches
      ON external_id = diner_id::VARCHAR AND moment BETWEEN placed_at - INTERVAL 168 HOUR AND placed_at
    GROUP BY ALL"""

ERASURE_REPORT = f"""
    WITH departed AS (
        SELECT diner_id::VARCHAR AS departed_id FROM address_change
        GROUP BY ALL HAVING arg_max(is_delete, (changed_at, change_id))),
    published AS (
        SELECT 'orders' AS data_set, run_id, diner_id::VARCHAR AS id FROM ({RETAINED_RUNS})
        UNION ALL SELECT 'profiles', run_id, external_id FROM ({RETAINED_DAYS}))
    SELECT data_set, run_id, run_id = max(run_id) OVER (PARTITION BY data_set) AS is_current,
           count(departed_id) AS erased_count, count(DISTINCT departed_id) AS erased_diners,
           count(*) - erased_count AS kept_count, count(DISTINCT id) - erased_diners AS kept_ids
    FROM published LEFT JOIN departed ON id = departed_id GROUP BY data_set, run_id"""
