"""DuckDB reference queries for the zone jobs."""

from forkline.plans.coverage.sql import zones
from forkline.plans.orders.sql import TYPED_ORDERS_CTE
from forkline.plans.sql import containment_cte, polygon_ctes


def _straddle_sql(line: str, edge: str) -> str:
    """Return SQL multiplying the orientations of an edge's endpoints about a line: negative if they straddle it."""
    return " * ".join(
        f"""sign(round(({line}.x1 - {line}.x0) * ({edge}.y{endpoint} - {line}.y0)
                     - ({line}.y1 - {line}.y0) * ({edge}.x{endpoint} - {line}.x0), 14))"""
        for endpoint in (0, 1)
    )


_BBOXES_INTERSECT = " AND ".join(
    f"least({left}.{axis}0, {left}.{axis}1) <= greatest({right}.{axis}0, {right}.{axis}1)"
    for axis in "xy"
    for left, right in ("ab", "ba")
)

PARSED_POLYGONS = f"""WITH {polygon_ctes("SELECT g FROM geom")},
    outlines AS (
        SELECT shape, list(points ORDER BY ring) AS rings, (count(*) - 1)::INT AS hole_count,
               sum(len(points))::INT AS vertex_count
        FROM (SELECT shape, ring, list({{x: x, y: y}} ORDER BY place) AS points FROM vertices GROUP BY ALL)
        GROUP BY shape)
    SELECT geom_id, shape IS NOT NULL AS is_readable, rings, hole_count, vertex_count,
           min_x, min_y, max_x, max_y
    FROM geom LEFT JOIN (FROM outlines JOIN shapes USING (shape)) ON shape = md5(g)"""

ZONE_STATUSES = f"""WITH {polygon_ctes("SELECT g FROM geom")},
    crossing AS (
        SELECT DISTINCT shape FROM edges a JOIN edges b USING (shape)
        WHERE {_BBOXES_INTERSECT} AND {_straddle_sql("a", "b")} < 0 AND {_straddle_sql("b", "a")} < 0)
    SELECT geom_id, cust_id, CASE
        WHEN g IS NULL THEN 'missing'
        WHEN g NOT LIKE 'POLYGON%' THEN 'not_polygon'
        WHEN shape IS NULL THEN 'unreadable'
        WHEN min_x < -180 OR max_x > 180 OR min_y < -90 OR max_y > 90 THEN 'out_of_range'
        WHEN max_x - min_x > 1 OR max_y - min_y > 1 THEN 'oversized'
        WHEN shape IN (FROM crossing) THEN 'self_crossing'
        WHEN NOT EXISTS (FROM restaurant r WHERE r.cust_id = geom.cust_id) THEN 'no_restaurant'
        WHEN geom_id > min(geom_id) OVER (PARTITION BY cust_id, g) THEN 'duplicate'
        ELSE 'ok' END AS zone_status
    FROM geom LEFT JOIN shapes ON shape = md5(g)"""

RESTAURANTS_IN_OWN_ZONES = f"""WITH {polygon_ctes("SELECT g FROM geom")}, {containment_cte("FROM restaurant")}
    SELECT geom_id, cust_id AS restaurant_id,
           if(g IS NULL OR r.lat IS NULL OR r.lon IS NULL, NULL, shape IS NOT NULL) AS is_inside
    FROM geom JOIN restaurant r USING (cust_id)
    LEFT JOIN inside i ON shape = md5(g) AND i.lat = r.lat AND i.lon = r.lon"""

OVERLAPPING_RESTAURANTS = f"""WITH {zones()}, {polygon_ctes("SELECT wkt FROM zones")},
    corners AS (SELECT shape, y AS lat, x AS lon FROM vertices), {containment_cte("SELECT lat, lon FROM corners")},
    near AS (
        SELECT e.*, s.shape AS other FROM edges e JOIN shapes s
          ON least(x0, x1) <= max_x AND greatest(x0, x1) >= min_x
         AND least(y0, y1) <= max_y AND greatest(y0, y1) >= min_y AND e.shape < s.shape),
    found AS (
        SELECT a.shape AS one, other FROM near a JOIN edges b ON b.shape = a.other
        WHERE {_BBOXES_INTERSECT} AND {_straddle_sql("a", "b")} <= 0 AND {_straddle_sql("b", "a")} <= 0
        UNION SELECT corners.shape, inside.shape FROM corners JOIN inside USING (lat, lon)
        UNION SELECT shape, shape FROM shapes),
    meeting AS (FROM found UNION SELECT other, one FROM found)
    SELECT a.cbsa_name, a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b,
           count(*) AS zone_pair_count
    FROM meeting JOIN zones a ON a.shape = one JOIN zones b ON b.shape = other
    WHERE a.cbsa_name = b.cbsa_name AND a.restaurant_id < b.restaurant_id GROUP BY ALL"""

ORDER_AUDIT_RESULTS = f"""WITH {TYPED_ORDERS_CTE}, {polygon_ctes("SELECT g FROM geom UNION SELECT g FROM geom_change")},
    orders AS (
        SELECT *, row_number() OVER (ORDER BY order_id, cust_id, placed_at, lat, lon) AS id
        FROM (SELECT DISTINCT order_id, cust_id, placed_at, lat, lon FROM typed)),
    {containment_cte("FROM orders")},
    versions AS (
        SELECT geom_id, cust_id, md5(g) AS shape, '-infinity'::TIMESTAMP AS changed_at, 0 AS change_id
        FROM geom
        UNION SELECT geom_id, cust_id, if(is_delete, NULL, md5(g)), changed_at, change_id FROM geom_change),
    standing AS (
        SELECT id, lat, lon, v.shape
        FROM orders o JOIN (SELECT DISTINCT geom_id, cust_id FROM versions) USING (cust_id)
        JOIN versions v USING (geom_id) WHERE changed_at <= placed_at
        QUALIFY row_number() OVER (PARTITION BY id, geom_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND v.cust_id = o.cust_id)
    SELECT * EXCLUDE id, CASE
        WHEN cust_id IS NULL OR placed_at IS NULL OR lat IS NULL OR lon IS NULL THEN 'unknown'
        WHEN id NOT IN (SELECT id FROM standing JOIN shapes USING (shape)) THEN 'no_zone'
        WHEN id IN (SELECT id FROM standing JOIN inside USING (shape, lat, lon)) THEN 'inside'
        ELSE 'outside' END AS verdict
    FROM orders"""
