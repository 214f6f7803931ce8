"""DuckDB SQL stating what the store jobs return, used to test them."""

from trackflow.jobs.landing_sql import LANDING_CTES
from trackflow.jobs.marts_sql import COHORT_CTES, RAW_UTC, activity_ctes_over, with_ctes

# The raw table after a plain append of every landing point.
LOADED = """
loaded AS (
  SELECT user_id, activity_id, latitude, longitude, altitude_ft, "timestamp" FROM raw_utc
  UNION ALL
  SELECT user_id, activity_id, latitude, longitude, altitude_ft, "timestamp" FROM points
)"""

_AFTER_LOAD = with_ctes(LANDING_CTES, RAW_UTC, LOADED, *activity_ctes_over("loaded"))

INCREMENTAL_ACTIVITIES_MERGE_SQL = _AFTER_LOAD + "SELECT * FROM activities"

INCREMENTAL_USERS_MERGE_SQL = _AFTER_LOAD + "SELECT * FROM users"

LATE_FILE_COHORT_CHANGES_SQL = with_ctes(LANDING_CTES, RAW_UTC, LOADED) + """
, firsts AS (
  SELECT 'before' AS side, user_id, min("timestamp") AS t FROM raw_utc
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND "timestamp" >= TIMESTAMP '2007-01-01 00:00:00'
  GROUP BY user_id
  UNION ALL
  SELECT 'after', user_id, min("timestamp") FROM loaded
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND "timestamp" >= TIMESTAMP '2007-01-01 00:00:00'
  GROUP BY user_id
)
SELECT b.user_id, CAST(date_trunc('month', b.t) AS DATE) AS cohort_before,
       CAST(date_trunc('month', a.t) AS DATE) AS cohort_after
FROM firsts b JOIN firsts a ON a.user_id = b.user_id AND a.side = 'after'
WHERE b.side = 'before' AND date_trunc('month', a.t) <> date_trunc('month', b.t)"""

BUILD_MARTS_SQL = with_ctes(*COHORT_CTES) + """
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM activities
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'retention', count(*) FROM retention
UNION ALL SELECT 'retention_matrix', count(DISTINCT cohort_month) FROM retention"""

PARALLEL_TRACK_LOADS_SQL = with_ctes(LANDING_CTES) + """
SELECT user_id, activity_id, latitude, longitude, altitude_ft, "timestamp" FROM points"""
