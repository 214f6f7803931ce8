"""DuckDB SQL stating what the mart jobs return, used to test them.

Each constant is one query over views named after the stored tables
(raw_points, track_files, mode_labels). They are written independently of the
Spark code and share only these common table expressions.
"""

# Raw points with UTC wall-clock timestamps.
RAW_UTC = """
raw_utc AS (
  SELECT user_id, activity_id, latitude, longitude, altitude_ft, timezone('UTC', "timestamp") AS "timestamp"
  FROM raw_points
)"""

# Staged points: valid coordinates, 2007 on, altitude in metres.
_STAGED = """
staged AS (
  SELECT user_id, activity_id,
         latitude AS latitude_deg, longitude AS longitude_deg,
         CASE WHEN altitude_ft = -777 THEN NULL ELSE altitude_ft {alt_op} 0.3048 END AS altitude,
         "timestamp" AS activity_timestamp
  FROM {source}
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND "timestamp" >= TIMESTAMP '2007-01-01 00:00:00'
)"""

_HAVERSINE = """CASE WHEN {plat} IS NULL OR {plon} IS NULL THEN NULL ELSE
  2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin((radians(latitude_deg) - radians({plat})) / 2), 2)
    + cos(radians({plat})) * cos(radians(latitude_deg))
      * pow(sin((radians(longitude_deg) - radians({plon})) / 2), 2)))) END"""

_OWN_WINDOW = "PARTITION BY user_id, activity_id ORDER BY activity_timestamp, latitude_deg, longitude_deg"
_SHARED_WINDOW = "PARTITION BY activity_id ORDER BY activity_timestamp, user_id, latitude_deg, longitude_deg"

_SEGMENTS = """
ordered AS (
  SELECT *,
         lag(latitude_deg) OVER (%(w)s) AS prev_latitude_deg,
         lag(longitude_deg) OVER (%(w)s) AS prev_longitude_deg,
         lag(activity_timestamp) OVER (%(w)s) AS prev_timestamp,
         row_number() OVER (%(own)s) AS rn,
         lead(1) OVER (%(own)s) AS nxt
  FROM staged
),
segments AS (
  SELECT *, %(hav)s AS distance_from_prev_point_km FROM ordered
)"""

_LABEL = "regexp_replace(CAST(CAST({c} AS DECIMAL(10,6)) AS VARCHAR), '\\.?0+$', '')"

_ACTIVITIES = """
rolled AS (
  SELECT user_id, activity_id,
         min(activity_timestamp) AS s, max(activity_timestamp) AS e,
         count(*) AS n, sum(distance_from_prev_point_km) AS km,
         max(CASE WHEN rn = 1 THEN latitude_deg END) AS latitude_start,
         max(CASE WHEN rn = 1 THEN longitude_deg END) AS longitude_start,
         max(CASE WHEN nxt IS NULL THEN latitude_deg END) AS latitude_end,
         max(CASE WHEN nxt IS NULL THEN longitude_deg END) AS longitude_end
  FROM segments GROUP BY user_id, activity_id
),
activities AS (
  SELECT md5(coalesce(user_id, '_dbt_utils_surrogate_key_null_') || '-'
             || coalesce(activity_id, '_dbt_utils_surrogate_key_null_')) AS activity_sk,
         activity_id, user_id,
         s AS activity_started_timestamp, e AS activity_ended_timestamp,
         CAST(s AS DATE) AS activity_started_date, CAST(e AS DATE) AS activity_ended_date,
         km AS total_distance_km,
         CAST(floor((epoch_us(e) - epoch_us(s)) / 60000000.0) AS BIGINT) AS duration_minutes,
         CAST(n AS BIGINT) AS total_gps_points,
         km / nullif((epoch_us(e) - epoch_us(s)) / 3600000000.0, 0) AS avg_speed_kph,
         latitude_start, longitude_start, latitude_end, longitude_end,
         %(ls)s || ',' || %(lo)s AS coord_start,
         %(le)s || ',' || %(leo)s AS coord_end
  FROM rolled
)""" % {
    "ls": _LABEL.format(c="latitude_start"),
    "lo": _LABEL.format(c="longitude_start"),
    "le": _LABEL.format(c="latitude_end"),
    "leo": _LABEL.format(c="longitude_end"),
}

_USERS = """
users AS (
  SELECT user_id,
         min(activity_started_timestamp) AS first_activity_timestamp,
         max(activity_ended_timestamp) AS last_activity_timestamp,
         min(activity_started_date) AS first_activity_date,
         max(activity_ended_date) AS last_activity_date,
         CAST(count(DISTINCT activity_id) AS BIGINT) AS total_activity_count,
         avg(total_distance_km) AS avg_distance_per_activity_km,
         sum(total_distance_km) AS lifetime_distance_km
  FROM activities GROUP BY user_id
)"""

_COHORTS = """
cohort_activity AS (
  SELECT a.user_id, a.activity_id,
         CAST(date_trunc('month', u.first_activity_date) AS DATE) AS cohort_month,
         CAST(date_trunc('month', a.activity_started_date) AS DATE) AS activity_month
  FROM activities a LEFT JOIN users u ON a.user_id = u.user_id
),
retention AS (
  SELECT cohort_month,
         CAST((year(activity_month) * 12 + month(activity_month))
              - (year(cohort_month) * 12 + month(cohort_month)) AS BIGINT) AS month_number,
         CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
  FROM cohort_activity GROUP BY 1, 2
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"


_with = with_ctes


def _segments(compat: bool) -> str:
    w = _SHARED_WINDOW if compat else _OWN_WINDOW
    hav = _HAVERSINE.format(plat="prev_latitude_deg", plon="prev_longitude_deg")
    return _SEGMENTS % {"w": w, "own": _OWN_WINDOW, "hav": hav}


_STAGED_OK = RAW_UTC + "," + _STAGED.format(alt_op="*", source="raw_utc")
_BASE = (_STAGED_OK, _segments(False), _ACTIVITIES)
_BASE_COMPAT = (_STAGED_OK, _segments(True), _ACTIVITIES)


def activity_ctes_over(source: str) -> tuple[str, ...]:
    """Staged points through activities and users, over a raw-shaped relation with UTC times."""
    return (_STAGED.format(alt_op="*", source=source), _segments(False), _ACTIVITIES, _USERS)
_ALL = _BASE + (_USERS, _COHORTS)

# Building blocks for other SQL: staged points through activities, users and
# retention, as common table expressions.
ACTIVITY_CTES = _BASE
COHORT_CTES = _ALL
STAGED_CTES = (_STAGED_OK,)
SEGMENT_CTES = (_STAGED_OK, _segments(False))
_RAW_COLS = "user_id, activity_id, latitude, longitude, altitude_ft, timezone('UTC', \"timestamp\") AS \"timestamp\""

VALID_COORDINATE_POINTS_SQL = f"""
SELECT {_RAW_COLS} FROM raw_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"""

POINTS_AFTER_MIN_YEAR_SQL = f"""
SELECT {_RAW_COLS} FROM raw_points
WHERE "timestamp" >= TIMESTAMPTZ '2007-01-01 00:00:00+00'"""

CLEAN_ALTITUDE_SQL = """
SELECT user_id, activity_id, latitude, longitude,
       CASE WHEN altitude_ft = -777 THEN NULL ELSE altitude_ft * 0.3048 END AS altitude,
       timezone('UTC', "timestamp") AS "timestamp"
FROM raw_points"""

STAGED_POINTS_SQL = _with(_STAGED_OK) + "SELECT * FROM staged"
STAGED_POINTS_COMPAT_SQL = _with(RAW_UTC, _STAGED.format(alt_op="/", source="raw_utc")) + "SELECT * FROM staged"

PREVIOUS_POINT_SQL = _with(_STAGED_OK, _segments(False)) + """
SELECT user_id, activity_id, activity_timestamp, latitude_deg, longitude_deg,
       prev_latitude_deg, prev_longitude_deg FROM ordered"""

_SEGMENT_SELECT = """
SELECT activity_id, user_id, activity_timestamp, distance_from_prev_point_km,
       latitude_deg, longitude_deg FROM segments"""
SEGMENT_DISTANCES_SQL = _with(_STAGED_OK, _segments(False)) + _SEGMENT_SELECT
SEGMENT_DISTANCES_COMPAT_SQL = _with(_STAGED_OK, _segments(True)) + _SEGMENT_SELECT

SEGMENT_SPEED_OUTLIERS_SQL = _with(_STAGED_OK, _segments(False)) + """
, speeds AS (
  SELECT user_id, activity_id, activity_timestamp, distance_from_prev_point_km AS distance_km,
         CAST(epoch(activity_timestamp) - epoch(prev_timestamp) AS BIGINT) AS seconds
  FROM segments WHERE distance_from_prev_point_km IS NOT NULL
)
SELECT user_id, activity_id, activity_timestamp, distance_km, seconds,
       CASE WHEN seconds > 0 THEN distance_km / (seconds / 3600.0) END AS speed_kph
FROM speeds
WHERE (seconds > 0 AND distance_km / (seconds / 3600.0) > 1000) OR (seconds = 0 AND distance_km > 0)"""

ACTIVITIES_SQL = _with(*_BASE) + "SELECT * FROM activities"
ACTIVITIES_COMPAT_SQL = _with(*_BASE_COMPAT) + "SELECT * FROM activities"

ACTIVITY_TIMING_SQL = _with(*_BASE) + """
SELECT user_id, activity_id, activity_started_timestamp, activity_ended_timestamp,
       activity_started_date, activity_ended_date, duration_minutes, total_gps_points
FROM activities"""

ACTIVITY_DISTANCE_SPEED_SQL = _with(*_BASE) + """
SELECT user_id, activity_id, total_distance_km, avg_speed_kph FROM activities"""

ACTIVITY_ENDPOINTS_SQL = _with(*_BASE) + """
SELECT user_id, activity_id, latitude_start, longitude_start, latitude_end, longitude_end
FROM activities"""

ACTIVITY_COORDINATE_LABELS_SQL = _with(*_BASE) + """
SELECT user_id, activity_id, coord_start, coord_end FROM activities"""

ACTIVITY_SURROGATE_KEYS_SQL = _with(*_BASE) + """
SELECT user_id, activity_id, activity_sk FROM activities"""

SHARED_ACTIVITY_IDS_SQL = _with(*_BASE) + """
SELECT activity_id, CAST(count(*) AS BIGINT) AS n_users FROM activities
WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1"""

DISTANCE_LEAK_REPORT_SQL = (
    "WITH base AS (" + ACTIVITIES_SQL + "), compat AS (" + ACTIVITIES_COMPAT_SQL + ")\n"
    + """
SELECT b.user_id, b.activity_id,
       CAST(count(*) OVER (PARTITION BY b.activity_id) AS BIGINT) AS sharing_users,
       b.total_distance_km AS distance_km, c.total_distance_km AS compat_distance_km,
       c.total_distance_km - b.total_distance_km AS extra_km
FROM base b JOIN compat c ON b.user_id = c.user_id AND b.activity_id = c.activity_id
QUALIFY count(*) OVER (PARTITION BY b.activity_id) >= 2"""
)

USERS_SQL = _with(*_BASE, _USERS) + "SELECT * FROM users"

USERS_COMPAT_SQL = _with(*_BASE_COMPAT, _USERS) + "SELECT * FROM users"

COHORT_ACTIVITY_SQL = _with(*_ALL) + "SELECT * FROM cohort_activity"

RETENTION_SQL = _with(*_ALL) + "SELECT * FROM retention"

RETENTION_RATES_SQL = _with(*_ALL) + """
SELECT r.cohort_month, r.month_number, r.active_users, z.active_users AS cohort_size,
       r.active_users / z.active_users AS rate
FROM retention r JOIN retention z ON r.cohort_month = z.cohort_month AND z.month_number = 0"""

COHORT_SUMMARY_SQL = _with(*_ALL) + """
SELECT cohort_month,
       CAST(sum(CASE WHEN month_number = 0 THEN active_users END) AS BIGINT) AS new_users,
       CAST(coalesce(sum(CASE WHEN month_number = 1 THEN active_users END), 0) AS BIGINT)
         AS next_month_active,
       coalesce(sum(CASE WHEN month_number = 1 THEN active_users END), 0)
         / sum(CASE WHEN month_number = 0 THEN active_users END) AS next_month_share
FROM retention GROUP BY cohort_month"""

DEDUPE_RAW_POINTS_SQL = f"SELECT DISTINCT {_RAW_COLS} FROM raw_points"

REUPLOADED_ACTIVITIES_SQL = """
WITH per_row AS (
  SELECT user_id, activity_id, count(*) AS n
  FROM raw_points GROUP BY ALL_COLUMNS
)
SELECT user_id, activity_id, CAST(min(n) AS BIGINT) AS loads, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY user_id, activity_id HAVING min(n) >= 2""".replace(
    "GROUP BY ALL_COLUMNS",
    'GROUP BY user_id, activity_id, latitude, longitude, altitude_ft, "timestamp"',
)

TRIP_SPLITS_SQL = _with(_STAGED_OK, _segments(False)) + """
, flagged AS (
  SELECT *, CASE WHEN prev_timestamp IS NOT NULL
                  AND epoch_us(activity_timestamp) - epoch_us(prev_timestamp) > 1200000000 THEN 1 ELSE 0 END AS gap
  FROM segments
), numbered AS (
  SELECT *, 1 + sum(gap) OVER (PARTITION BY user_id, activity_id
                               ORDER BY activity_timestamp, latitude_deg, longitude_deg
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM flagged
)
SELECT user_id, activity_id, CAST(trip_no AS INT) AS trip_no,
       min(activity_timestamp) AS trip_started_timestamp, max(activity_timestamp) AS trip_ended_timestamp,
       CAST(count(*) AS BIGINT) AS points,
       sum(CASE WHEN gap = 0 THEN distance_from_prev_point_km END) AS distance_km,
       CAST(floor((epoch_us(max(activity_timestamp)) - epoch_us(min(activity_timestamp))) / 60000000.0) AS BIGINT)
         AS duration_minutes
FROM numbered GROUP BY user_id, activity_id, trip_no"""

STAYS_SQL = _with(_STAGED_OK, _segments(False)) + """
, flagged AS (
  SELECT *, CASE WHEN prev_latitude_deg IS NOT NULL
                  AND (floor(latitude_deg * 500.0) <> floor(prev_latitude_deg * 500.0)
                       OR floor(longitude_deg * 500.0) <> floor(prev_longitude_deg * 500.0)) THEN 1 ELSE 0 END AS brk
  FROM segments
), numbered AS (
  SELECT *, 1 + sum(brk) OVER (PARTITION BY user_id, activity_id
                               ORDER BY activity_timestamp, latitude_deg, longitude_deg
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged
)
SELECT user_id, activity_id, CAST(run_no AS INT) AS stay_no,
       CAST(min(floor(latitude_deg * 500.0)) AS BIGINT) AS cell_lat,
       CAST(min(floor(longitude_deg * 500.0)) AS BIGINT) AS cell_lon,
       min(activity_timestamp) AS arrived_at, max(activity_timestamp) AS left_at,
       CAST(floor((epoch_us(max(activity_timestamp)) - epoch_us(min(activity_timestamp))) / 60000000.0) AS BIGINT)
         AS minutes,
       CAST(count(*) AS BIGINT) AS points, avg(latitude_deg) AS latitude, avg(longitude_deg) AS longitude
FROM numbered GROUP BY user_id, activity_id, run_no
HAVING epoch_us(max(activity_timestamp)) - epoch_us(min(activity_timestamp)) >= 1200000000"""
