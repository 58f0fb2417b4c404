"""DuckDB reference queries for the coverage jobs with their default scope."""

from forkline.plans.profiles.sql import CURRENT_PROFILES_CTE, attribute
from forkline.plans.sql import containment_cte, number, polygon_ctes, utc_timestamp_sql

_CUTOFF = "TIMESTAMP '2024-06-01' - INTERVAL 380 DAY"
_HOME_METRO = "'Velmora-Ostrand VL-OS'"
_IS_ACTIVE_RESTAURANT = "NOT test_restaurant AND package_state_type_id BETWEEN 2 AND 5"


def zones(geom: str = "geom") -> str:
    """Build the CTEs for `placed_zones` and the distinct eligible `zones`."""
    return f"""
    placed_zones AS (
        SELECT geom_id, cust_id AS restaurant_id, g AS wkt, cbsa_name, md5(g) AS shape
        FROM restaurant JOIN {geom} USING (cust_id) JOIN postal_code_dim ON zip = postal_code
        WHERE {_IS_ACTIVE_RESTAURANT} AND g LIKE 'POLYGON%' AND cbsa_name IS NOT NULL),
    zones AS (SELECT DISTINCT * EXCLUDE geom_id FROM placed_zones)"""


def diners(addresses: str = "diner_last_address") -> str:
    """Build the CTEs for `last_orders` and the active `diners`."""
    return f"""
    last_orders AS (
        SELECT diner_email AS email, max(last_order_date_ct) AS last_order_date
        FROM diner_order_agg GROUP BY ALL),
    diners AS (
        SELECT diner_id, {number("a.lat")} AS lat, {number("a.lon")} AS lon, zip, cbsa_name
        FROM {addresses} a JOIN login_user ON diner_id = login_user_id
        JOIN last_orders USING (email) JOIN postal_code_dim ON zip = postal_code
        WHERE last_order_date >= {_CUTOFF} AND cbsa_name IS NOT NULL
          AND a.lat IS NOT NULL AND a.lon IS NOT NULL)"""


def matches(geom: str = "geom", addresses: str = "diner_last_address") -> str:
    """Build the CTEs for zones, diners, their `matches` within metro areas, and the distinct `coverage`."""
    return f"""{zones(geom)}, {diners(addresses)}, {polygon_ctes("SELECT wkt FROM zones")},
    {containment_cte("FROM diners")},
    matches AS (FROM diners JOIN inside USING (lat, lon) JOIN zones USING (shape, cbsa_name)),
    coverage AS (SELECT DISTINCT diner_id, restaurant_id, cbsa_name FROM matches),
    pairs AS (SELECT DISTINCT diner_id, restaurant_id FROM coverage)"""


def changed(table: str, feed: str, key: str, columns: str) -> str:
    """Build a subquery for a table's rows, with `changed_at`, after applying a change feed."""
    return f"""(
        SELECT {key}, {columns}, NULL::TIMESTAMP AS changed_at FROM {table} ANTI JOIN {feed} USING ({key})
        UNION ALL
        SELECT {key}, {columns}, changed_at FROM {feed}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
            AND NOT is_delete)"""


def row_versions_sql(table: str, feed: str, key: str, columns: str) -> str:
    """Build a subquery for every row version since the as-of time, valid from `opens` until `closes`."""
    return f"""(
        SELECT * REPLACE (greatest(opens, TIMESTAMP '2024-06-01') AS opens, coalesce(closes, 'infinity') AS closes)
        FROM (SELECT {key}, {columns}, NULL::TIMESTAMP AS opens,
                     (SELECT min(changed_at) FROM {feed} f WHERE f.{key} = t.{key}) AS closes FROM {table} t
              UNION ALL
              SELECT {key}, {columns}, changed_at,
                     lead(changed_at) OVER (PARTITION BY {key} ORDER BY changed_at, change_id)
              FROM {feed} QUALIFY NOT is_delete))"""


def repaired_locations_sql(table: str, columns: str) -> str:
    """Build a subquery for a table's `columns`, plus `lat`, `lon` and `zip` repaired using the postal map."""
    return rf"""(
        WITH written AS (
            SELECT *, lat::VARCHAR AS lat_text, lon::VARCHAR AS lon_text,
                   {number("replace(lat::VARCHAR, ',', '.')")} AS a,
                   {number("replace(lon::VARCHAR, ',', '.')")} AS b,
                   if(zip IN (FROM codes), zip, regexp_extract(zip, '^ *(\d{{5}})(-\d{{4}})? *$', 1)) AS code
            FROM {table}),
        judged AS (
            SELECT *, coalesce(code IN (FROM codes), false) AS is_known,
                   a + b IS NOT NULL AND lat_text || lon_text LIKE '%,%' AS has_comma,
                   a + b IS NOT NULL AND (
                       greatest(abs(b - centre_y), abs(a - centre_x)) <= 1
                           AND greatest(abs(a - centre_y), abs(b - centre_x)) > 1
                       OR abs(a) > 90 AND abs(a) <= 180 AND abs(b) <= 90) AS is_swapped,
                   if(is_swapped, b, a) AS y, if(is_swapped, a, b) AS x,
                   abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0) AS is_place,
                   if(has_comma, replace(lat_text, ',', '.'), lat_text) AS a_text,
                   if(has_comma, replace(lon_text, ',', '.'), lon_text) AS b_text
            FROM written LEFT JOIN centres USING (code)),
        repaired AS (
            SELECT *, nullif(concat_ws(',',
                       if(has_comma, 'decimal_comma', NULL), if(is_known AND code <> zip, 'trimmed_zip', NULL),
                       if(is_swapped, 'swapped_axes', NULL), if(usual_code IS NULL, NULL, 'inferred_zip')),
                   '') AS repairs
            FROM judged LEFT JOIN cells
              ON cell_y = if(is_place AND NOT is_known, floor(y * 64), NULL) AND cell_x = floor(x * 64))
        SELECT {columns}, if(is_swapped, b_text, a_text) AS lat, if(is_swapped, a_text, b_text) AS lon,
               if(is_known, code, coalesce(usual_code, zip)) AS zip,
               if(is_place AND (is_known OR usual_code IS NOT NULL),
                  if(repairs IS NULL, 'sound', 'repaired'), 'beyond_repair') AS status, repairs
        FROM repaired)"""


CHANGED_ADDRESSES = changed(
    "diner_last_address", "address_change", "diner_id", "lat, lon, zip"
)
CHANGED_ZONES = changed("geom", "geom_change", "geom_id", "cust_id, g")

RESTAURANTS = "SELECT * FROM restaurant"
ACCOUNTS = "SELECT login_user_id AS diner_id, email FROM login_user"
ACTIVE_RESTAURANTS = f"SELECT * FROM restaurant WHERE {_IS_ACTIVE_RESTAURANT}"
POLYGON_ZONES = "SELECT * FROM geom WHERE g LIKE 'POLYGON%'"
GEOCODED_ADDRESSES = (
    "SELECT * FROM diner_last_address WHERE lat IS NOT NULL AND lon IS NOT NULL"
)
PARSED_ADDRESSES = f"""
    SELECT diner_id, {number("lat")} AS lat, {number("lon")} AS lon, zip FROM diner_last_address"""
LAST_ORDERS = f"WITH {diners()} SELECT * FROM last_orders"
ACTIVE_EMAILS = f"SELECT email FROM ({LAST_ORDERS}) WHERE last_order_date >= {_CUTOFF} AND email IS NOT NULL"
EMAIL_ACTIVITY = f"SELECT *, coalesce(last_order_date >= {_CUTOFF}, false) AS is_active FROM ({LAST_ORDERS})"
INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {table}"
    for table in "restaurant geom postal_code_dim diner_last_address login_user diner_order_agg".split()
)

METRO_ZONES = f"WITH {zones()} SELECT DISTINCT * EXCLUDE shape FROM placed_zones"
ELIGIBLE_ZONES = f"WITH {zones()} SELECT * EXCLUDE shape FROM zones"
HOME_METRO_ZONES = f"{ELIGIBLE_ZONES} WHERE cbsa_name = {_HOME_METRO}"
ZONES_WITH_IDS = f"SELECT * EXCLUDE geom_id, min(geom_id) AS zone_id FROM ({METRO_ZONES}) GROUP BY ALL"
ACTIVE_DINERS = f"WITH {diners()} SELECT * EXCLUDE zip FROM diners"
DINER_POINTS = f"WITH {diners()} SELECT DISTINCT * FROM diners"

ZONES_WITH_METRO_SIZE = f"""WITH {zones()}, {diners()}
    SELECT cbsa_name, restaurant_id, wkt, metro_point_count FROM zones
    JOIN (SELECT cbsa_name, count(*) AS metro_point_count FROM diners GROUP BY ALL) USING (cbsa_name)"""

METRO_POINT_CHUNKS = f"""WITH {diners()},
    placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY cbsa_name ORDER BY diner_id, lat NULLS FIRST, lon NULLS FIRST) AS place
        FROM diners)
    SELECT cbsa_name, (place - 1) // 10000 + 1 AS part_no, count(*) AS point_count,
           list({{diner_id: diner_id, lat: lat, lon: lon}} ORDER BY place) AS points
    FROM placed GROUP BY ALL"""

HOME_METRO_COVERAGE = f"""WITH {matches()}
    SELECT diner_id, restaurant_id FROM matches WHERE cbsa_name = {_HOME_METRO}"""
COVERAGE = f"WITH {matches()} SELECT * FROM coverage"
ZONE_MATCHES = f"""WITH {matches()}
    SELECT cbsa_name, diner_id, lat, lon, zip, restaurant_id
    FROM (SELECT DISTINCT * EXCLUDE wkt FROM matches)"""

COVERAGE_CHANGES = f"""
    WITH old AS ({COVERAGE}), new AS (WITH {matches(CHANGED_ZONES, CHANGED_ADDRESSES)} FROM coverage)
    SELECT *, 'added' AS change_type FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)"""

STAGE_COUNTS = f"""WITH {matches()}
    SELECT cbsa_name,
           (SELECT count(*) FROM diners t WHERE t.cbsa_name = m.cbsa_name) AS point_count,
           (SELECT count(*) FROM zones t WHERE t.cbsa_name = m.cbsa_name) AS zone_count,
           (SELECT count(*) FROM matches t WHERE t.cbsa_name = m.cbsa_name) AS pair_count,
           (SELECT count(*) FROM coverage t WHERE t.cbsa_name = m.cbsa_name) AS distinct_pair_count
    FROM (SELECT cbsa_name FROM diners UNION SELECT cbsa_name FROM zones) m"""

ZONE_LISTS = f"""WITH {matches()},
    lists AS (
        SELECT restaurant_id, shape, cbsa_name, list(diner_id ORDER BY diner_id) AS ids
        FROM matches GROUP BY ALL)
    SELECT restaurant_id, wkt, cbsa_name, coalesce(ids, []) AS diner_ids, len(diner_ids) AS diner_count
    FROM zones LEFT JOIN lists USING (restaurant_id, shape, cbsa_name)
    WHERE cbsa_name IN (SELECT cbsa_name FROM diners)"""
EXPLODED_ZONE_LISTS = (
    f"WITH {matches()} SELECT diner_id, restaurant_id, cbsa_name FROM matches"
)

ADDRESSES_IN_REDRAWN_ZONES = f"""
    WITH present AS (
        WITH {matches()} SELECT DISTINCT geom_id, diner_id, lat, lon
        FROM matches JOIN placed_zones USING (restaurant_id, shape, cbsa_name)),
    redrawn AS (WITH {polygon_ctes("SELECT g FROM geom_change")}, {containment_cte("FROM present")} FROM inside)
    SELECT change_id, geom_id, count(diner_id) AS address_count,
           coalesce(list(diner_id ORDER BY diner_id) FILTER (redrawn.shape IS NOT NULL), []) AS kept_ids,
           count(redrawn.shape) AS kept_count
    FROM (SELECT DISTINCT change_id, geom_id, md5(g) AS shape FROM geom_change WHERE NOT is_delete)
    LEFT JOIN present USING (geom_id) LEFT JOIN redrawn USING (shape, lat, lon) GROUP BY ALL"""

RESTAURANT_REACH = f"""WITH {matches()},
    described AS (
        SELECT restaurant_id, count(*) OVER (PARTITION BY diner_id) = 1 AS is_exclusive,
               EXISTS (FROM diner_order_agg WHERE diner_email = email AND cust_id = restaurant_id) AS ordered
        FROM pairs JOIN login_user ON diner_id = login_user_id)
    SELECT restaurant_id, zone_count, count(ordered) AS diner_count,
           count(*) FILTER (is_exclusive) AS exclusive_count, count(*) FILTER (ordered) AS customer_count
    FROM (SELECT restaurant_id, count(DISTINCT wkt) AS zone_count FROM zones GROUP BY ALL)
    LEFT JOIN described USING (restaurant_id) GROUP BY ALL"""

DINER_CHOICE = f"""WITH {matches()},
    by_cuisine AS (
        SELECT diner_id, cuisine, count(*) AS n FROM pairs JOIN restaurant ON restaurant_id = cust_id
        GROUP BY ALL)
    SELECT diner_id, coalesce(sum(n), 0)::BIGINT AS restaurant_count, count(cuisine) AS cuisine_count,
           first(cuisine ORDER BY n DESC, cuisine) FILTER (cuisine IS NOT NULL) AS top_cuisine
    FROM (SELECT DISTINCT diner_id FROM diners) LEFT JOIN by_cuisine USING (diner_id) GROUP BY ALL"""

CLOSEST_COMPETITORS = f"""WITH {matches()},
    sized AS (SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS size FROM pairs),
    shares AS (
        SELECT a.restaurant_id, b.restaurant_id AS competitor_id, a.size + b.size AS sizes,
               count(*) AS shared_count
        FROM sized a JOIN sized b USING (diner_id) WHERE a.restaurant_id <> b.restaurant_id GROUP BY ALL)
    SELECT restaurant_id,
           (row_number() OVER (PARTITION BY restaurant_id ORDER BY shared_count DESC, competitor_id))::INT
               AS overlap_rank,
           competitor_id, shared_count, shared_count / (sizes - shared_count) AS jaccard
    FROM shares QUALIFY overlap_rank <= 5"""

POSTAL_GAPS = f"""WITH {matches()},
    covered AS (SELECT DISTINCT cbsa_name, zip, diner_id, true AS is_covered FROM matches),
    codes AS (
        SELECT cbsa_name, zip AS postal_code, count(DISTINCT diner_id) AS diner_count,
               count(DISTINCT diner_id) FILTER (is_covered) AS covered_count
        FROM diners LEFT JOIN covered USING (cbsa_name, zip, diner_id) GROUP BY ALL)
    SELECT *, covered_count / diner_count AS covered_share,
           (row_number() OVER (PARTITION BY cbsa_name ORDER BY covered_count - diner_count, postal_code))::INT
               AS gap_rank
    FROM codes"""

DROPOUT_OUTCOMES = f"""WITH {matches()},
    located AS (FROM ({PARSED_ADDRESSES}) WHERE lat IS NOT NULL AND lon IS NOT NULL)
    SELECT login_user_id AS diner_id, last_order_date, CASE
        WHEN NOT EXISTS (FROM diner_last_address t WHERE t.diner_id = login_user_id) THEN 'no_address'
        WHEN NOT EXISTS (FROM located t WHERE t.diner_id = login_user_id) THEN 'no_coordinates'
        WHEN NOT EXISTS (FROM located t JOIN postal_code_dim ON zip = postal_code
                         WHERE t.diner_id = login_user_id AND cbsa_name IS NOT NULL) THEN 'no_metro'
        WHEN last_order_date IS NULL THEN 'no_orders'
        WHEN last_order_date < {_CUTOFF} THEN 'lapsed'
        WHEN login_user_id NOT IN (SELECT t.diner_id FROM coverage t) THEN 'outside_zones'
        ELSE 'covered' END AS outcome
    FROM login_user LEFT JOIN last_orders USING (email)"""

CROSS_METRO_PAIRS = f"""WITH {matches()}
    SELECT DISTINCT diner_id, restaurant_id, d.cbsa_name AS diner_metro, z.cbsa_name AS restaurant_metro
    FROM diners d JOIN inside USING (lat, lon) JOIN zones z USING (shape)
    ANTI JOIN pairs USING (diner_id, restaurant_id)"""

NEAREST_RESTAURANTS = f"""WITH {matches()},
    distances AS (
        SELECT diner_id, restaurant_id, min(2 * 6371000 * asin(sqrt(least(1,
                   sin(radians(r.lat - d.lat) / 2) ** 2
                   + cos(radians(d.lat)) * cos(radians(r.lat)) * sin(radians(r.lon - d.lon) / 2) ** 2)
               ))) AS distance_m
        FROM diners d ANTI JOIN pairs USING (diner_id)
        JOIN (SELECT DISTINCT restaurant_id, cbsa_name FROM zones) USING (cbsa_name)
        JOIN restaurant r ON restaurant_id = cust_id
        WHERE abs(d.lat) <= 90 AND abs(d.lon) <= 180 AND abs(r.lat) <= 90 AND abs(r.lon) <= 180
        GROUP BY ALL)
    SELECT diner_id,
           (row_number() OVER (PARTITION BY diner_id ORDER BY distance_m, restaurant_id))::INT
               AS nearness_rank,
           restaurant_id, distance_m
    FROM distances QUALIFY nearness_rank <= 3"""

WINBACK_AUDIENCE = f"""WITH {CURRENT_PROFILES_CTE}, {zones()}, {diners()}, {polygon_ctes("SELECT wkt FROM zones")},
    {containment_cte(PARSED_ADDRESSES)},
    states AS (SELECT system_id, j ->> 'email' AS email, j ->> 'email_subscribe' AS state FROM newest),
    mailable AS (
        SELECT email, min(system_id) AS system_id
        FROM states ANTI JOIN (FROM states WHERE state = 'unsubscribed') USING (email)
        WHERE state IN ('subscribed', 'opted_in') GROUP BY email)
    SELECT email, system_id, last_order_date, count(DISTINCT restaurant_id) AS restaurant_count
    FROM mailable JOIN last_orders USING (email) JOIN login_user USING (email)
    JOIN ({PARSED_ADDRESSES}) ON diner_id = login_user_id JOIN postal_code_dim ON zip = postal_code
    JOIN inside USING (lat, lon) JOIN zones USING (shape, cbsa_name)
    WHERE last_order_date < {_CUTOFF} GROUP BY ALL"""

_POSTAL_MAP_CTE = f"""
    codes AS (SELECT DISTINCT postal_code FROM postal_code_dim WHERE postal_code IS NOT NULL),
    votes AS (
        SELECT zip AS code, floor(lat * 64) AS cell_y, floor(lon * 64) AS cell_x, count(DISTINCT diner_id) AS n
        FROM ({PARSED_ADDRESSES})
        WHERE zip IN (FROM codes) AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
        GROUP BY ALL),
    centres AS (
        SELECT code, (cell_y + 0.5) / 64 AS centre_y, (cell_x + 0.5) / 64 AS centre_x FROM votes
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, cell_y DESC, cell_x DESC) = 1),
    cells AS (
        SELECT cell_y, cell_x, code AS usual_code FROM votes
        QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY n DESC, code DESC) = 1)"""

REPAIRED_ADDRESSES = f"WITH {_POSTAL_MAP_CTE} SELECT * FROM {repaired_locations_sql('diner_last_address', 'diner_id')}"

RECOVERED_PAIRS = f"""WITH {_POSTAL_MAP_CTE},
    addresses AS {repaired_locations_sql("diner_last_address", "diner_id")},
    restaurants AS {repaired_locations_sql("restaurant", "cust_id, test_restaurant, package_state_type_id")},
    points AS (
        SELECT diner_id, {number("a.lat")} AS lat, {number("a.lon")} AS lon, cbsa_name,
               repairs IS NOT NULL AS is_mended
        FROM addresses a JOIN login_user ON diner_id = login_user_id
        JOIN ({ACTIVE_EMAILS}) USING (email) JOIN postal_code_dim ON zip = postal_code),
    zones AS (
        SELECT cust_id AS restaurant_id, g AS wkt, md5(g) AS shape, cbsa_name,
               coalesce(repairs LIKE '%zip%', false) AS is_recoded
        FROM restaurants JOIN geom USING (cust_id) JOIN postal_code_dim ON zip = postal_code
        WHERE {_IS_ACTIVE_RESTAURANT}),
    {polygon_ctes("SELECT wkt FROM zones")}, {containment_cte("FROM points")}
    SELECT diner_id, restaurant_id, cbsa_name, bool_and(is_mended) AS needs_address_repair,
           bool_and(is_recoded) AS needs_restaurant_repair
    FROM points JOIN inside USING (lat, lon) JOIN zones USING (shape, cbsa_name)
    GROUP BY ALL HAVING needs_address_repair OR needs_restaurant_repair"""

COVERAGE_PERIODS = f"""
    WITH points AS (
        SELECT diner_id, {number("a.lat")} AS lat, {number("a.lon")} AS lon, cbsa_name, opens, closes
        FROM {row_versions_sql("diner_last_address", "address_change", "diner_id", "lat, lon, zip")} a
        JOIN login_user ON diner_id = login_user_id JOIN ({ACTIVE_EMAILS}) USING (email)
        JOIN postal_code_dim ON zip = postal_code),
    drawn AS (
        SELECT cust_id AS restaurant_id, g, md5(g) AS shape, cbsa_name, opens, closes
        FROM restaurant JOIN {row_versions_sql("geom", "geom_change", "geom_id", "cust_id, g")} USING (cust_id)
        JOIN postal_code_dim ON zip = postal_code WHERE {_IS_ACTIVE_RESTAURANT}),
    {polygon_ctes("SELECT g FROM drawn")}, {containment_cte("FROM points")},
    spans AS (
        SELECT DISTINCT diner_id, restaurant_id, greatest(p.opens, z.opens) AS since, least(p.closes, z.closes) AS till
        FROM points p JOIN inside USING (lat, lon) JOIN drawn z USING (shape, cbsa_name) WHERE since < till),
    marked AS (
        SELECT *, since > max(till) OVER (
            PARTITION BY diner_id, restaurant_id ORDER BY since, till
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
        FROM spans),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY diner_id, restaurant_id ORDER BY since, till) AS period
        FROM marked)
    SELECT diner_id, restaurant_id, min(since) AS valid_from, nullif(max(till), 'infinity') AS valid_to
    FROM numbered GROUP BY diner_id, restaurant_id, period"""

PROFILE_UPDATES = f"""WITH {matches()}, {CURRENT_PROFILES_CTE},
    facts AS (
        SELECT system_id, brand, login_user_id AS diner_id,
               coalesce((SELECT list(restaurant_id ORDER BY restaurant_id) FROM pairs
                         WHERE pairs.diner_id = login_user_id), []) AS restaurants,
               if({utc_timestamp_sql(attribute("last_order_date"))} >= last_order_date, NULL,
                  strftime(last_order_date, '%Y-%m-%dT%H:%M:%SZ')) AS newer_date
        FROM newest JOIN login_user ON (j ->> 'external_id') = login_user_id::VARCHAR
        LEFT JOIN last_orders USING (email))
    SELECT system_id, brand, diner_id, json_object(
        'system_id', system_id, 'external_id', diner_id::VARCHAR, 'custom_attributes',
        if(newer_date IS NULL, json_object('deliverable_restaurants', restaurants),
           json_object('deliverable_restaurants', restaurants, 'last_order_date', newer_date)))::VARCHAR AS payload
    FROM facts"""
