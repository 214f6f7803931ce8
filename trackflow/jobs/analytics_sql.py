"""DuckDB SQL stating what the analytics jobs return, used to test them."""

from trackflow.jobs.marts_sql import ACTIVITY_CTES, COHORT_CTES, SEGMENT_CTES, STAGED_CTES, with_ctes

_ACTS = with_ctes(*ACTIVITY_CTES)
_ALL = with_ctes(*COHORT_CTES)

_SPANS = """
spans AS (
  SELECT DISTINCT user_id, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
         lower(regexp_replace(mode, '^\\s+|\\s+$', '', 'g')) AS mode
  FROM mode_labels
  WHERE lower(regexp_replace(mode, '^\\s+|\\s+$', '', 'g')) IN
        ('walk', 'run', 'bike', 'bus', 'car', 'taxi', 'subway', 'train', 'airplane', 'boat', 'motorcycle')
    AND ended_at >= started_at
)"""

_LABELLED = """
span_hits AS (
  SELECT a.user_id, a.activity_id, s.mode
  FROM activities a JOIN spans s
    ON a.user_id = s.user_id AND s.started_at <= a.activity_ended_timestamp
   AND s.ended_at >= a.activity_started_timestamp
),
labelled AS (
  SELECT user_id, activity_id, min(mode) AS mode FROM span_hits
  GROUP BY user_id, activity_id HAVING count(DISTINCT mode) = 1
)"""

CHECK_IDS_NOT_NULL_SQL = with_ctes(*STAGED_CTES) + """
SELECT * FROM staged WHERE user_id IS NULL OR activity_id IS NULL"""

CHECK_ORPHAN_ACTIVITIES_SQL = _ALL + """
SELECT activity_sk, user_id, activity_id FROM activities a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id)"""

CHECK_DISTANCE_PRESENT_SQL = _ACTS + """
SELECT CAST(count(total_distance_km) AS BIGINT) AS non_null_distances FROM activities
HAVING count(total_distance_km) = 0"""

CHECK_DISTANCE_RANGE_SQL = _ACTS + """
SELECT activity_sk, user_id, activity_id, total_distance_km FROM activities
WHERE total_distance_km < 0 OR total_distance_km > 5000"""

CHECK_RAW_COORDINATES_SQL = """
SELECT user_id, activity_id, latitude, longitude, altitude_ft, timezone('UTC', "timestamp") AS "timestamp"
FROM raw_points
WHERE latitude < -90 OR latitude > 90 OR isnan(latitude)
   OR longitude < -180 OR longitude > 180 OR isnan(longitude)"""

QUALITY_REPORT_SQL = _ALL + """
, checks AS (
  SELECT 'staged_points' AS relation, 'activity_id' AS "column", 'not_null' AS "check", 'error' AS severity,
         (SELECT count(*) FROM staged WHERE activity_id IS NULL) AS failures
  UNION ALL SELECT 'staged_points', 'user_id', 'not_null', 'error',
         (SELECT count(*) FROM staged WHERE user_id IS NULL)
  UNION ALL SELECT 'staged_points', 'coordinates', 'valid_coordinates', 'error',
         (SELECT count(*) FROM staged WHERE latitude_deg < -90 OR latitude_deg > 90 OR isnan(latitude_deg)
            OR longitude_deg < -180 OR longitude_deg > 180 OR isnan(longitude_deg))
  UNION ALL SELECT 'activities', 'activity_sk', 'unique', 'error',
         (SELECT count(*) FROM (SELECT activity_sk FROM activities WHERE activity_sk IS NOT NULL
                                GROUP BY activity_sk HAVING count(*) > 1))
  UNION ALL SELECT 'activities', 'activity_sk', 'not_null', 'error',
         (SELECT count(*) FROM activities WHERE activity_sk IS NULL)
  UNION ALL SELECT 'activities', 'activity_id', 'not_null', 'error',
         (SELECT count(*) FROM activities WHERE activity_id IS NULL)
  UNION ALL SELECT 'activities', 'user_id', 'not_null', 'error',
         (SELECT count(*) FROM activities WHERE user_id IS NULL)
  UNION ALL SELECT 'activities', 'user_id', 'relationships', 'error',
         (SELECT count(*) FROM activities a WHERE user_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id))
  UNION ALL SELECT 'activities', 'total_distance_km', 'at_least_one', 'error',
         (SELECT CASE WHEN count(total_distance_km) = 0 THEN 1 ELSE 0 END FROM activities)
  UNION ALL SELECT 'activities', 'total_distance_km', 'between', 'warn',
         (SELECT count(*) FROM activities WHERE total_distance_km < 0 OR total_distance_km > 5000)
  UNION ALL SELECT 'users', 'user_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING count(*) > 1))
  UNION ALL SELECT 'users', 'user_id', 'not_null', 'error',
         (SELECT count(*) FROM users WHERE user_id IS NULL)
)
SELECT relation, "column", "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks"""

ENGAGEMENT_SUMMARY_SQL = _ACTS + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS activities,
       avg(total_distance_km) AS avg_distance_km, avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM activities"""

TOP_USERS_SQL = _ALL + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_distance_km DESC NULLS LAST, user_id) AS INT) AS distance_rank,
       user_id, lifetime_distance_km, total_activity_count,
       CAST(1 + (SELECT count(*) FROM users v WHERE v.total_activity_count > u.total_activity_count) AS BIGINT)
         AS activity_rank
FROM users u
ORDER BY lifetime_distance_km DESC NULLS LAST, user_id LIMIT 10"""

ACTIVITY_DENSITY_SQL = _ACTS + """
SELECT CAST(floor(latitude_start * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude_start * 10) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS activities, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM activities GROUP BY 1, 2"""

MONTHLY_ACTIVE_USERS_SQL = _ALL + """
, m AS (
  SELECT CAST(date_trunc('month', activity_started_date) AS DATE) AS month,
         CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS activities,
         sum(total_distance_km) AS distance_km
  FROM activities GROUP BY 1
), n AS (
  SELECT CAST(date_trunc('month', first_activity_date) AS DATE) AS month, count(*) AS new_users
  FROM users GROUP BY 1
)
SELECT m.month, active_users, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users, activities, distance_km
FROM m LEFT JOIN n ON m.month = n.month"""

GROWTH_ACCOUNTING_SQL = _ACTS + """
, m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', activity_started_date) AS DATE) AS month FROM activities),
calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
),
here AS (
  SELECT month, EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.month < a.month) AS known,
         EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH) AS stayed
  FROM m a
),
gone AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM m a
  WHERE NOT EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH)
)
SELECT month, (SELECT count(*) FROM here h WHERE h.month = c.month) AS active_users,
       (SELECT count(*) FROM here h WHERE h.month = c.month AND NOT known) AS new_users,
       (SELECT count(*) FROM here h WHERE h.month = c.month AND stayed) AS retained_users,
       (SELECT count(*) FROM here h WHERE h.month = c.month AND known AND NOT stayed) AS returning_users,
       (SELECT count(*) FROM gone g WHERE g.month = c.month) AS lost_users
FROM calendar c"""

USER_MONTHLY_ACTIVITY_SQL = _ACTS + """
SELECT user_id, CAST(date_trunc('month', activity_started_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS activities, sum(total_distance_km) AS distance_km,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM activities GROUP BY 1, 2"""

USER_HOME_CELLS_SQL = _ACTS + """
, c AS (
  SELECT user_id, CAST(floor(latitude_start * 100) AS BIGINT) AS cell_lat,
         CAST(floor(longitude_start * 100) AS BIGINT) AS cell_lon, count(*) AS n
  FROM activities GROUP BY 1, 2, 3
)
SELECT user_id, cell_lat, cell_lon, CAST(n AS BIGINT) AS activities_in_cell,
       CAST(sum(n) OVER (PARTITION BY user_id) AS BIGINT) AS total_activities
FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, cell_lat, cell_lon) = 1"""

POPULAR_ROUTES_SQL = _ACTS + """
, r AS (
  SELECT CAST(floor(latitude_start * 100) AS BIGINT) AS start_lat, CAST(floor(longitude_start * 100) AS BIGINT) AS start_lon,
         CAST(floor(latitude_end * 100) AS BIGINT) AS end_lat, CAST(floor(longitude_end * 100) AS BIGINT) AS end_lon,
         CAST(count(*) AS BIGINT) AS activities, CAST(count(DISTINCT user_id) AS BIGINT) AS users
  FROM activities WHERE total_gps_points > 1 GROUP BY 1, 2, 3, 4
)
SELECT CAST(row_number() OVER (ORDER BY activities DESC, start_lat, start_lon, end_lat, end_lon) AS INT) AS route_rank,
       start_lat, start_lon, end_lat, end_lon, activities, users
FROM r ORDER BY route_rank LIMIT 20"""

TRAVEL_MODE_BY_SPEED_SQL = _ACTS + """
SELECT user_id, activity_id, avg_speed_kph,
       CASE WHEN avg_speed_kph IS NULL THEN 'unknown' WHEN avg_speed_kph < 7 THEN 'walking'
            WHEN avg_speed_kph < 20 THEN 'cycling' WHEN avg_speed_kph < 150 THEN 'driving' ELSE 'flying' END
         AS travel_type
FROM activities"""

CLEAN_MODE_LABELS_SQL = "WITH" + _SPANS + "\nSELECT * FROM spans"

SEGMENT_MODE_LABELS_SQL = with_ctes(*SEGMENT_CTES, _SPANS) + """
, seg AS MATERIALIZED (SELECT *, row_number() OVER () AS rowid_ FROM segments),
hits AS (
  SELECT g.rowid_ AS seg, count(DISTINCT s.mode) AS modes, min(s.mode) AS mode
  FROM seg g JOIN spans s ON g.user_id = s.user_id AND g.activity_timestamp BETWEEN s.started_at AND s.ended_at
  GROUP BY 1
)
SELECT g.user_id, g.activity_id, g.activity_timestamp, g.distance_from_prev_point_km, g.latitude_deg, g.longitude_deg,
       CASE WHEN modes IS NULL THEN 'none' WHEN modes = 1 THEN 'single' ELSE 'conflicting' END AS label_status,
       CASE WHEN modes = 1 THEN h.mode END AS mode
FROM seg g LEFT JOIN hits h ON h.seg = g.rowid_"""

LABELLED_MODE_DISTANCE_SQL = with_ctes(*SEGMENT_CTES, _SPANS) + """
, seg AS MATERIALIZED (SELECT *, row_number() OVER () AS rowid_ FROM segments),
hits AS (
  SELECT DISTINCT s.mode, g.rowid_ AS seg
  FROM seg g JOIN spans s ON g.user_id = s.user_id AND g.activity_timestamp BETWEEN s.started_at AND s.ended_at
)
SELECT h.mode, CAST(count(*) AS BIGINT) AS segments, sum(g.distance_from_prev_point_km) AS distance_km,
       CAST(count(DISTINCT g.user_id) AS BIGINT) AS users
FROM hits h JOIN seg g ON h.seg = g.rowid_ GROUP BY h.mode"""

MODE_SPEED_PROFILE_SQL = with_ctes(*ACTIVITY_CTES, _SPANS, _LABELLED) + """
SELECT l.mode, CAST(count(*) AS BIGINT) AS activities, avg(a.avg_speed_kph) AS mean_kph,
       median(a.avg_speed_kph) AS median_kph, max(a.avg_speed_kph) AS max_kph
FROM labelled l JOIN activities a ON a.user_id = l.user_id AND a.activity_id = l.activity_id
WHERE a.avg_speed_kph IS NOT NULL GROUP BY l.mode"""

SUSPICIOUS_ACTIVITIES_SQL = with_ctes(*ACTIVITY_CTES, _SPANS) + """
SELECT user_id, activity_id, avg_speed_kph, total_distance_km, duration_minutes FROM activities a
WHERE avg_speed_kph > 20 AND EXISTS (
  SELECT 1 FROM spans s WHERE s.user_id = a.user_id AND s.mode = 'run'
    AND s.started_at <= a.activity_ended_timestamp AND s.ended_at >= a.activity_started_timestamp)"""
