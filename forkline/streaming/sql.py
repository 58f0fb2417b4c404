"""DuckDB reference queries for the output of each streaming job after it has processed the full feed."""

from forkline.plans.coverage.sql import CHANGED_ADDRESSES, CHANGED_ZONES, matches, zones
from forkline.plans.profiles.sql import IDENTITY_COLUMNS, LINES_CTE
from forkline.plans.sql import containment_cte, number, polygon_ctes

STAGED_LINES = f"""WITH {LINES_CTE}
    SELECT file_path, brand, {IDENTITY_COLUMNS},
           if(json_type(j -> 'campaigns_received') = 'ARRAY',
              json_array_length(j -> 'campaigns_received'), NULL)::INT AS campaign_count
    FROM lines"""

LAST_ADDRESSES = f"SELECT * FROM {CHANGED_ADDRESSES}"

HOURLY_ACTIVITY = f"""
    SELECT cbsa_name, date_trunc('hour', changed_at) AS window_start, count(*) AS change_count,
           count(DISTINCT diner_id) AS diner_count,
           count(*) FILTER (NOT is_delete AND {number("lat")} + {number("lon")} IS NULL) AS unlocated_count,
           count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
    FROM (SELECT DISTINCT * FROM address_change)
    LEFT JOIN (SELECT DISTINCT * FROM postal_code_dim WHERE cbsa_name IS NOT NULL) ON zip = postal_code
    GROUP BY ALL"""

_COVERAGE_CTES = f"""WITH {zones()}, {polygon_ctes("SELECT wkt FROM zones")},
    steps AS (
        SELECT *, row_number() OVER (PARTITION BY diner_id ORDER BY changed_at, change_id) AS step
        FROM (SELECT DISTINCT * FROM address_change)),
    addresses AS (
        SELECT diner_id, step, zip, {number("lat")} AS lat, {number("lon")} AS lon
        FROM (FROM steps WHERE NOT is_delete UNION ALL BY NAME SELECT *, 0 AS step FROM diner_last_address)),
    {containment_cte("FROM addresses")},
    served AS (
        SELECT DISTINCT diner_id, step, restaurant_id FROM addresses JOIN postal_code_dim ON zip = postal_code
        JOIN inside USING (lat, lon) JOIN zones USING (shape, cbsa_name)),
    served_before AS (SELECT diner_id, step + 1 AS step, restaurant_id FROM served)"""

ADDRESS_COVERAGE = f"""{_COVERAGE_CTES}
    SELECT change_id, restaurant_id, diner_id, changed_at FROM steps JOIN served USING (diner_id, step)"""

TRANSITIONS = f"""{_COVERAGE_CTES}
    SELECT change_id, restaurant_id, diner_id, changed_at, transition
    FROM steps JOIN (
        SELECT *, 'enter' AS transition FROM (FROM served EXCEPT FROM served_before)
        UNION ALL SELECT *, 'exit' FROM (FROM served_before EXCEPT FROM served)) USING (diner_id, step)"""

ZONE_REACH = f"""WITH {matches(CHANGED_ZONES)}
    SELECT geom_id, cust_id AS restaurant_id, changed_at, count(DISTINCT diner_id) AS diner_count
    FROM {CHANGED_ZONES} z LEFT JOIN matches m ON m.shape = md5(z.g) AND m.restaurant_id = z.cust_id
    GROUP BY geom_id, cust_id, changed_at"""
