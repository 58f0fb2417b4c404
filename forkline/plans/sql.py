"""Building blocks for the DuckDB reference queries that define the jobs' expected output.

Each job package has a `sql` module with the simplest equivalent of its Spark code, written
with no regard for scale. The tests compare the two. No job runs this SQL.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_VERTEX_PATTERN = rf" *{_NUMBER_PATTERN} +{_NUMBER_PATTERN} *"
_RING_PATTERN = rf" *\({_VERTEX_PATTERN}(,{_VERTEX_PATTERN})*\) *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses text as a finite number."""
    return f"""CASE WHEN regexp_full_match({text}, ' *{_NUMBER_PATTERN} *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS {sql_type}) END"""


def local_timestamp_sql(text: str) -> str:
    """Return SQL that parses text as a timestamp, ignoring its UTC offset."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{8}}T\d{{6}}Z') THEN try_strptime({text}, '%Y%m%dT%H%M%SZ')
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)?)?')
        THEN TRY_CAST(left(regexp_extract({text}, '{_TIMESTAMP_PATTERN})?'), 26) AS TIMESTAMP) END"""


def utc_timestamp_sql(text: str) -> str:
    """Return SQL that parses text as a timestamp and converts it to UTC."""
    return rf"""({local_timestamp_sql(text)} - to_minutes(
        CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
        THEN ({text})[-6:-4]::INT * 60 + (({text})[-6] || ({text})[-2:])::INT ELSE 0 END))"""


def polygon_ctes(wkt_query: str) -> str:
    """Build the `vertices`, `shapes` and `edges` CTEs for the parseable WKT polygons a query returns.

    A polygon's `shape` is the MD5 digest of its WKT.
    """
    return rf"""
    ring_texts AS (
        SELECT shape, unnest(rings) AS body, generate_subscripts(rings, 1) AS ring
        FROM (SELECT DISTINCT md5(wkt) AS shape, regexp_extract_all(wkt, '\(([^()]+)\)', 1) AS rings
              FROM ({wkt_query}) t(wkt)
              WHERE regexp_full_match(wkt, 'POLYGON *\({_RING_PATTERN}(,{_RING_PATTERN})*\) *'))),
    written AS (
        SELECT shape, ring, place, split_part(trim(pair), ' ', 1)::DOUBLE AS x,
               split_part(trim(pair), ' ', -1)::DOUBLE AS y
        FROM (SELECT shape, ring, unnest(split(body, ',')) AS pair,
                     generate_subscripts(split(body, ','), 1) AS place FROM ring_texts)),
    vertices AS (
        SELECT * FROM written WHERE shape NOT IN (
            SELECT shape FROM written GROUP BY shape, ring
            HAVING count(*) < 4 OR arg_min([x, y], place) <> arg_max([x, y], place)
                OR NOT bool_and(isfinite(x) AND isfinite(y)))),
    shapes AS (
        SELECT shape, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
        FROM vertices GROUP BY shape),
    edges AS (
        SELECT a.shape, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
        FROM vertices a JOIN vertices b
          ON a.shape = b.shape AND a.ring = b.ring AND a.place + 1 = b.place)"""


def containment_cte(points_query: str) -> str:
    """Build the point-in-polygon CTE `inside`, pairing each `shape` with the `lat`/`lon` points it contains."""
    return f"""
    inside AS (
        SELECT shape, lat, lon
        FROM (SELECT DISTINCT shape, lat, lon FROM ({points_query}) JOIN shapes
                ON lat BETWEEN min_y AND max_y AND lon BETWEEN min_x AND max_x)
        JOIN edges USING (shape)
        WHERE (y0 > lat) <> (y1 > lat) AND lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
        GROUP BY ALL HAVING count(*) % 2 = 1)"""
