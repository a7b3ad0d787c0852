"""DuckDB common table expressions (CTEs) shared by the reference SQL queries."""

from tripscope.schemas import Columns

_PATTERNS = {
    "TIMESTAMP_NTZ": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "INT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}


def cast_cell(field: str, sql_type: str, default: str = "NULL") -> str:
    """Build a SQL cast of a string field that yields ``default`` if empty and null if malformed."""
    if sql_type == "STRING":
        return f"nullif({field}, '')"
    cast_expr = f"try_cast(trim({field}, ' ') AS {sql_type.removesuffix('_NTZ')})"
    is_valid = f"regexp_full_match(trim({field}, ' '), '{_PATTERNS[sql_type]}') AND isfinite({cast_expr})"
    return f"CASE WHEN coalesce({field}, '') = '' THEN {default} WHEN {is_valid} THEN {cast_expr} END"


_EPOCH = "TIMESTAMP '1970-01-01'"

# ``cells`` casts every merged row, with malformed values as null; ``parsed`` keeps the valid rows.
PARSED = f"""
cells AS (
    SELECT row_id AS trip_id,
           nullif(hack_license, '') AS license,
           {cast_cell("pickup_datetime", "TIMESTAMP_NTZ", _EPOCH)} AS pickup_ts,
           {cast_cell("dropoff_datetime", "TIMESTAMP_NTZ", _EPOCH)} AS dropoff_ts,
           {cast_cell("pickup_longitude", "DOUBLE", "0")} AS pickup_x,
           {cast_cell("pickup_latitude", "DOUBLE", "0")} AS pickup_y,
           {cast_cell("dropoff_longitude", "DOUBLE", "0")} AS dropoff_x,
           {cast_cell("dropoff_latitude", "DOUBLE", "0")} AS dropoff_y,
           nullif(m.vendor_id, '') AS vendor_id,
           {cast_cell("trip_time_in_secs", "INT", "0")} AS trip_time_secs,
           {cast_cell("m.trip_distance", "DOUBLE", "0")} AS trip_distance,
           {cast_cell("m.passenger_count", "INT", "1")} AS passenger_count,
           nullif(m.payment_type, '') AS payment_type,
           {cast_cell("m.surcharge", "DOUBLE", "0")} AS surcharge,
           {cast_cell("m.tip_amount", "DOUBLE", "0")} AS tip_amount,
           {cast_cell("m.total_amount", "DOUBLE", "0")} AS total_amount
    FROM merged_rows m
),
parsed AS (
    SELECT * FROM cells WHERE COLUMNS(* EXCLUDE (license, vendor_id, payment_type)) IS NOT NULL
)"""

SECONDS = "date_diff('second', pickup_ts, dropoff_ts)"
HAS_PLAUSIBLE_DURATION = f"{SECONDS} > -3600 AND {SECONDS} < 14400"
HAS_COORDINATES = (
    "pickup_x != 0 AND pickup_y != 0 AND dropoff_x != 0 AND dropoff_y != 0"
)

# Two variants of the ``clean`` CTE: one over the trip table and one over the merged rows.
CLEAN = f"clean AS (SELECT * FROM trips WHERE {HAS_PLAUSIBLE_DURATION} AND {HAS_COORDINATES})"
CLEAN_PARSED = f"{PARSED}, clean AS (SELECT * FROM parsed WHERE {HAS_PLAUSIBLE_DURATION} AND {HAS_COORDINATES})"

TIMELINE = "PARTITION BY license ORDER BY pickup_ts, dropoff_ts, trip_id"

# ``pairs`` is the null-safe inner join of the raw trips and fares.
PAIRS = """
pairs AS (
    SELECT t.*, f.* EXCLUDE (medallion, hack_license, vendor_id, pickup_datetime)
    FROM raw_trips t JOIN raw_fares f
      ON t.medallion IS NOT DISTINCT FROM f.medallion
     AND t.hack_license IS NOT DISTINCT FROM f.hack_license
     AND t.vendor_id IS NOT DISTINCT FROM f.vendor_id
     AND t.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime
)"""


def gaps(source: str) -> str:
    """Build CTEs for the ``gaps`` between each license's consecutive trips in ``source``.

    ``waits`` keeps positive gaps under four hours, ``threshold`` is their 5th percentile, and
    ``short`` keeps the waits below that threshold.
    """
    return f"""
gaps AS (
    SELECT *, lead(trip_id) OVER w AS next_trip_id,
           date_diff('second', dropoff_ts, lead(pickup_ts) OVER w) AS gap_seconds
    FROM {source} WINDOW w AS ({TIMELINE}) QUALIFY next_trip_id IS NOT NULL
),
waits AS (SELECT * FROM gaps WHERE gap_seconds > 0 AND gap_seconds < 14400),
threshold AS (
    SELECT list_sort(list(gap_seconds))[(count(*) + 19) // 20] AS threshold_seconds FROM waits
),
short AS (SELECT * FROM waits WHERE gap_seconds < (FROM threshold))"""


def polygon_edges(table: str, id_col: str) -> str:
    """Build CTEs for the ``edges`` (in nanodegrees) and ``areas`` of a table's polygons."""
    return f"""
polygons AS (
    SELECT {id_col} AS id, unnest(CASE geometry_json ->> 'type'
        WHEN 'Polygon' THEN [(geometry_json -> 'coordinates')::DOUBLE[][][]]
        WHEN 'MultiPolygon' THEN (geometry_json -> 'coordinates')::DOUBLE[][][][] END) AS rings
    FROM {table}
),
rings AS (
    SELECT *, row_number() OVER () AS ring_id
    FROM (SELECT id, unnest(rings) AS ring, generate_subscripts(rings, 1) > 1 AS is_hole
          FROM polygons)
),
edges AS (
    SELECT id, ring_id, is_hole,
           {_to_nanodegrees("a[1]")} AS x1, {_to_nanodegrees("a[2]")} AS y1,
           {_to_nanodegrees("b[1]")} AS x2, {_to_nanodegrees("b[2]")} AS y2
    FROM (SELECT id, ring_id, is_hole, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
),
areas AS (
    SELECT id, CAST(sum(IF(is_hole, -doubled, doubled)) AS DOUBLE) / 2e18 AS area
    FROM (SELECT id, is_hole, abs(sum(x1 * y2 - x2 * y1)) AS doubled
          FROM edges GROUP BY id, ring_id, is_hole)
    GROUP BY id
)"""


def endpoints_in_polygons(source: str) -> str:
    """Build the ``inside`` CTE, a point-in-polygon join of the trip endpoints in ``source``."""
    return f"""
points AS (
    SELECT x, y, {_to_nanodegrees("x")} AS px, {_to_nanodegrees("y")} AS py
    FROM (SELECT pickup_x AS x, pickup_y AS y FROM {source}
          UNION SELECT dropoff_x, dropoff_y FROM {source})
),
strips AS (
    SELECT *, unnest(generate_series(least(y1, y2)::BIGINT >> 20, greatest(y1, y2)::BIGINT >> 20))
        AS strip
    FROM edges
),
inside AS (
    SELECT x, y, id
    FROM (SELECT *, (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) AS turn
          FROM points JOIN strips ON strip = py::BIGINT >> 20
          WHERE py BETWEEN least(y1, y2) AND greatest(y1, y2))
    GROUP BY x, y, id
    HAVING count_if((y1 > py) != (y2 > py) AND (turn > 0) = (y2 > y1)) % 2 = 1
       AND NOT bool_or(turn = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2))
)"""


def _to_nanodegrees(degrees: str) -> str:
    return f"CAST(round({degrees} * 1e9) AS HUGEINT)"


# ``zones`` lists the borough features with their area and priority.
ZONES = f"""{polygon_edges("boroughs", "feature_idx")},
zones AS (
    SELECT id, CAST(properties_json ->> 'boroughCode' AS INT) AS code,
           properties_json ->> 'borough' AS zone, area,
           CAST(row_number() OVER (ORDER BY code, area DESC, id) AS INT) AS priority
    FROM boroughs JOIN areas ON id = feature_idx
)"""


def zoned(source: str) -> str:
    """Build the ``zoned`` CTE, which adds ``pickup_zone`` and ``dropoff_zone`` to ``source``."""
    return f"""{ZONES}, {endpoints_in_polygons(source)},
winners AS (
    SELECT x, y, arg_min(zone, priority) AS zone FROM inside JOIN zones USING (id) GROUP BY x, y
),
zoned AS (
    SELECT t.*, coalesce(p.zone, 'NA') AS pickup_zone, coalesce(d.zone, 'NA') AS dropoff_zone
    FROM {source} t
    LEFT JOIN winners p ON p.x = pickup_x AND p.y = pickup_y
    LEFT JOIN winners d ON d.x = dropoff_x AND d.y = dropoff_y
)"""


def select_valid_lines(file_prefix: str, schema: Columns) -> str:
    """Build a complete query for the valid, typed rows of CSV files matching ``file_prefix``."""
    cast_exprs = {
        name: cast_cell(f"f[{position}]", sql_type)
        for position, (name, sql_type) in enumerate(schema.items(), 1)
    }
    validity_checks = [
        f"(f[{position}] = '' OR {name} IS NOT NULL)"
        for position, name in enumerate(schema, 1)
    ]
    return f"""
WITH fields AS (
    SELECT [IF(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM csv_lines
    WHERE starts_with(file_name, '{file_prefix}') AND line_no > 1
)
SELECT * EXCLUDE f
FROM (SELECT f, {", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())} FROM fields)
WHERE len(f) = {len(schema)} AND {" AND ".join(validity_checks)}"""
