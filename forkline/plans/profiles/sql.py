"""DuckDB reference queries for the expected output of the profile jobs."""

from forkline.plans.sql import number, utc_timestamp_sql


def typed(json_expr: str, key: str, sql_type: str) -> str:
    """Return SQL that extracts a non-string field as `sql_type`, or null on a JSON type mismatch."""
    compatible_types = {"BOOLEAN": "'BOOLEAN'", "BIGINT": "'BIGINT', 'UBIGINT'"}
    json_types = compatible_types.get(sql_type, "'BIGINT', 'UBIGINT', 'DOUBLE'")
    return f"if(json_type({json_expr} -> '{key}') IN ({json_types}), TRY_CAST({json_expr} ->> '{key}' AS {sql_type}), NULL)"


def unnest_array_sql(
    array_field: str, relation: str = "newest", json_expr: str = "j"
) -> str:
    """Return SQL that unnests a JSON array to one row per element `e`, with its 1-based index `place`."""
    elements = f"json_extract({json_expr}, '$.{array_field}[*]')"
    return f"(SELECT *, unnest({elements}) AS e, generate_subscripts({elements}, 1)::INT AS place FROM {relation})"


def attribute(name: str) -> str:
    """Return SQL that extracts a custom attribute as a string."""
    return f"(j ->> '$.custom_attributes.{name}')"


def attribute_timestamp_sql(name: str) -> str:
    """Return SQL that parses a custom attribute as a UTC timestamp, using the epoch if it is missing."""
    return utc_timestamp_sql(f"coalesce({attribute(name)}, '1970-01-01')")


def non_null_keys_sql(json_expr: str, excluded: str) -> str:
    """Return SQL that lists the keys of a JSON object's non-null fields, omitting `excluded`."""
    return f"""coalesce(list_filter(json_keys({json_expr}), lambda k: k NOT IN {excluded.split()}::VARCHAR[]
        AND json_type({json_expr} -> ('/' || replace(replace(k, '~', '~0'), '/', '~1'))) <> 'NULL'), [])"""


def attribute_keys(excluded: str) -> str:
    """Return SQL for the sorted, comma-separated keys of non-null custom attributes, omitting `excluded`."""
    return f"""array_to_string(list_sort({non_null_keys_sql("(j -> 'custom_attributes')", excluded)}), ',')"""


def _any_flag_sql(*flags: str) -> str:
    return (
        "("
        + " OR ".join(f"{typed('e', '$.' + flag, 'BOOLEAN')} IS TRUE" for flag in flags)
        + ")"
    )


_BRAND = """CASE WHEN contains(file_path, 'xxx') THEN 'type1' WHEN contains(file_path, 'yyy') THEN 'type2'
    WHEN contains(file_path, 'zzz') THEN 'type3' END"""

LINES_CTE = rf"""
    lines AS (
        SELECT *, j ->> 'system_id' AS system_id FROM (
            SELECT file_path, line_no, export_date, {_BRAND} AS brand,
                   CASE WHEN regexp_matches(json_text, '^\s*\{{') THEN TRY_CAST(json_text AS JSON) END AS j
            FROM profile_lines WHERE NOT regexp_full_match(json_text, '[ \t]*')))"""

CURRENT_PROFILES_CTE = f"""{LINES_CTE},
    newest AS (
        SELECT *, min(export_date) OVER (PARTITION BY system_id) AS first_export_date
        FROM lines WHERE system_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY system_id ORDER BY export_date DESC, file_path DESC, line_no DESC) = 1)"""

IDENTITY_COLUMNS = f"""system_id, j ->> 'external_id' AS external_id, j ->> 'email' AS email,
    {typed("j", "random_bucket", "BIGINT")} AS random_bucket"""

LINE_BRANDS = f"SELECT file_path, line_no, {_BRAND} AS brand FROM profile_lines"
PROFILE_SOURCES = f"WITH {LINES_CTE} SELECT file_path, system_id FROM lines"

RETAINED_DAYS = f"""WITH {LINES_CTE}
    SELECT strftime(export_date, '%Y%m%d_0000') AS run_id, export_date = max(export_date) OVER () AS is_current,
           {IDENTITY_COLUMNS}, brand
    FROM lines QUALIFY dense_rank() OVER (ORDER BY export_date DESC) <= 2"""

FILE_LINEAGE = f"""WITH {LINES_CTE}
    SELECT file_path, brand, count(*) AS row_count, count(*) - count(j) AS broken_count,
           count(j) - count(system_id) AS missing_id_count, count(DISTINCT system_id) AS profile_count
    FROM lines GROUP BY ALL"""

LINE_SUMMARIES = f"""WITH {LINES_CTE}
    SELECT file_path, line_no, system_id,
           if(j IS NULL, NULL, len({non_null_keys_sql("j", "")}))::INT AS field_count,
           if(j IS NULL, NULL, len({non_null_keys_sql("(j -> 'custom_attributes')", "")}))::INT AS attribute_count,
           array_to_string([name ->> '$' FOR name IN json_extract(j, '$.custom_events[*].name')
                            IF json_type(name) = 'VARCHAR'], ',') AS event_names
    FROM profile_lines LEFT JOIN lines USING (file_path, line_no)"""

PROMOTED_ATTRIBUTES = f"""WITH {LINES_CTE}
    SELECT system_id, j ->> 'country' AS country, {attribute("zip_code")} AS zip_code,
           {attribute("source_first")} AS source_first
    FROM lines WHERE j IS NOT NULL"""

PROMOTED_TIMES = f"""WITH {LINES_CTE}
    SELECT system_id, {attribute_timestamp_sql("date_created")} AS date_created,
           {attribute_timestamp_sql("last_order_date")} AS last_order_date
    FROM lines WHERE j IS NOT NULL"""

_EXTENDED_COLUMNS = """system_id external_id email country zip_code source_first date_created
    last_order_date last_login_date tier wallet_credit"""
BACKFILLED_ATTRIBUTES = f"""WITH {LINES_CTE}
    SELECT system_id, {attribute("tier")} AS tier, {number(attribute("wallet_credit"))} AS wallet_credit,
           {attribute_keys(_EXTENDED_COLUMNS)} AS attribute_keys
    FROM lines"""

OVERFLOW_CONTENTS = f"""WITH {LINES_CTE}
    SELECT system_id, NULL::VARCHAR AS custom_events,
           array_to_string(list_sort(
               {non_null_keys_sql("j", "system_id custom_attributes user_aliases")} || ['custom_attributes']
               || if(json_array_length(j -> 'user_aliases') > 0, ['user_aliases'], [])), ',') AS top_keys,
           {attribute_keys("system_id")} AS attribute_keys,
           if(json_type(j -> 'custom_events') = 'ARRAY', json_array_length(j -> 'custom_events'), NULL)::INT
               AS event_count,
           nullif(json_array_length(j -> 'user_aliases'), 0)::INT AS alias_count,
           if(json_type(j -> '$.custom_events[0]') = 'OBJECT', 'first,last,name', NULL) AS first_event_keys,
           j ->> '$.user_aliases[0].alias_name' AS first_alias_name
    FROM lines WHERE j IS NOT NULL"""

LATEST_PROFILES = f"""WITH {CURRENT_PROFILES_CTE}
    SELECT system_id, export_date, file_path, line_no, brand, j ->> 'external_id' AS external_id,
           j ->> 'email' AS email, j ->> 'email_subscribe' AS email_subscribe,
           {typed("j", "total_revenue", "DOUBLE")} AS total_revenue, first_export_date
    FROM newest"""

CONSENT_PERIODS = f"""WITH {LINES_CTE},
    versions AS (
        SELECT system_id, export_date, j ->> 'email_subscribe' AS email_subscribe,
               j ->> 'push_subscribe' AS push_subscribe
        FROM lines WHERE system_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY system_id, export_date ORDER BY file_path DESC, line_no DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY export_date) - row_number() OVER (
                   PARTITION BY system_id, email_subscribe, push_subscribe ORDER BY export_date) AS island
        FROM versions)
    SELECT system_id, min(export_date) AS valid_from,
           lead(min(export_date)) OVER (PARTITION BY system_id ORDER BY min(export_date)) AS valid_to,
           email_subscribe, push_subscribe, count(*) AS export_count
    FROM islands GROUP BY system_id, email_subscribe, push_subscribe, island"""

_LABELS = {
    "apps": "name",
    "campaigns_received": "api_campaign_id",
    "canvases_received": "api_canvas_id",
    "custom_events": "name",
    "devices": "device_id",
    "purchases": "name",
    "push_tokens": "token",
    "user_aliases": "alias_name",
}
_CANVASES = f"""(SELECT system_id, e AS canvas, place AS canvas_place, e ->> 'api_canvas_id' AS canvas_id
    FROM {unnest_array_sql("canvases_received")})"""
_STEPS = unnest_array_sql("steps_received", _CANVASES, "canvas")
_TOP_LEVEL_CHILDREN = " UNION ALL ".join(
    f"SELECT system_id, '{array_field}', 0, place, e ->> '{label_field}' FROM {unnest_array_sql(array_field)}"
    for array_field, label_field in _LABELS.items()
)
CHILD_ROWS = f"""WITH {CURRENT_PROFILES_CTE}
    SELECT system_id, 'steps_received' AS child_table, canvas_place AS parent_position,
           place AS item_position, e ->> 'api_canvas_step_id' AS item_label
    FROM {_STEPS} UNION ALL {_TOP_LEVEL_CHILDREN}"""

CAMPAIGN_ENGAGEMENT = f"""WITH {CURRENT_PROFILES_CTE}
    SELECT brand, e ->> 'api_campaign_id' AS campaign_id, e ->> 'variation_api_id' AS variation_id,
           count(DISTINCT system_id) AS recipients,
           count(DISTINCT system_id) FILTER {_any_flag_sql("engaged.opened_email", "engaged.open_push")} AS openers,
           count(DISTINCT system_id)
               FILTER {_any_flag_sql("engaged.clicked_email", "engaged.clicked_triggered_in_app_message")} AS clickers,
           count(DISTINCT system_id) FILTER {_any_flag_sql("converted")} AS converters,
           max({utc_timestamp_sql("(e ->> 'last_received')")}) AS last_received
    FROM {unnest_array_sql("campaigns_received")} WHERE campaign_id IS NOT NULL GROUP BY ALL"""

CAMPAIGN_LIFT = f"""WITH {CURRENT_PROFILES_CTE},
    recipients AS (
        SELECT system_id, e ->> 'api_campaign_id' AS campaign_id, bool_or{_any_flag_sql("in_control")} AS is_control,
               bool_or{_any_flag_sql("converted")}::INT AS converted
        FROM {unnest_array_sql("campaigns_received")} WHERE campaign_id IS NOT NULL GROUP BY ALL)
    SELECT campaign_id, count(*) FILTER (NOT is_control) AS treated_count,
           count(*) FILTER (is_control) AS control_count,
           count(*) FILTER (converted = 1 AND NOT is_control) AS treated_converted,
           count(*) FILTER (converted = 1 AND is_control) AS control_converted,
           avg(converted) FILTER (NOT is_control) - avg(converted) FILTER (is_control) AS lift,
           lift / nullif(sqrt(var_pop(converted) * (1 / treated_count + 1 / control_count)), 0) AS z_score
    FROM recipients GROUP BY campaign_id"""

STEP_REACH = f"""WITH {CURRENT_PROFILES_CTE}
    SELECT canvas_id, e ->> 'api_canvas_step_id' AS step_id, entrants, count(DISTINCT system_id) AS reached,
           reached / entrants AS reach_share, max({utc_timestamp_sql("(e ->> 'last_received')")}) AS last_received
    FROM {_STEPS}
    JOIN (SELECT canvas_id, count(DISTINCT system_id) AS entrants FROM {_CANVASES} GROUP BY ALL)
        USING (canvas_id)
    WHERE step_id IS NOT NULL GROUP BY canvas_id, step_id, entrants"""

_ACTIVITIES = " UNION ALL ".join(
    f"""SELECT system_id, brand, '{kind}' AS kind, e ->> '{item_field}' AS item,
        {typed("e", amount_field, "BIGINT")} AS amount, e ->> 'first{suffix}' AS since, e ->> 'last{suffix}' AS until
        FROM {unnest_array_sql(array_field)} WHERE json_type(e) = 'OBJECT' """
    for kind, array_field, item_field, amount_field, suffix in (
        ("event", "custom_events", "name", "count", ""),
        ("purchase", "purchases", "name", "count", ""),
        ("app", "apps", "platform", "sessions", "_used"),
    )
)
ACTIVITY_TOTALS = f"""WITH {CURRENT_PROFILES_CTE}
    SELECT brand, kind, item, count(DISTINCT system_id) AS profile_count,
           coalesce(sum(amount), 0)::BIGINT AS total_amount,
           min({utc_timestamp_sql("since")}) AS first_at, max({utc_timestamp_sql("until")}) AS last_at
    FROM ({_ACTIVITIES}) GROUP BY ALL"""

PUSH_AUDIENCE = f"""WITH {CURRENT_PROFILES_CTE},
    owned AS (
        SELECT *, e ->> 'token' AS token, e ->> 'device_id' AS device_id FROM {unnest_array_sql("push_tokens")}
        WHERE token <> ''
        QUALIFY row_number() OVER (PARTITION BY token ORDER BY export_date DESC, system_id DESC, place) = 1),
    devices AS (
        SELECT system_id, e ->> 'device_id' AS device_id, first(e ->> 'model' ORDER BY place) AS device_model
        FROM {unnest_array_sql("devices")} GROUP BY ALL)
    SELECT token, system_id, brand, e ->> 'platform' AS platform, device_model
    FROM owned LEFT JOIN devices USING (system_id, device_id)
    WHERE {_any_flag_sql("notifications_enabled")} AND (j ->> 'push_subscribe') IN ('subscribed', 'opted_in')
      AND (j ->> 'uninstalled_at') IS NULL"""
