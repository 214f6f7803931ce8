"""DuckDB SQL stating what the recording jobs return, used to test them."""

from trackflow.jobs.landing_sql import LANDING_CTES
from trackflow.jobs.marts_sql import RAW_UTC, activity_ctes_over, with_ctes
from trackflow.jobs.stores_sql import LOADED

COPIED_ACTIVITIES_SQL = with_ctes(LANDING_CTES, RAW_UTC, LOADED, activity_ctes_over("loaded")[0]) + """
, p AS (SELECT DISTINCT user_id u, activity_id a, activity_timestamp, latitude_deg, longitude_deg FROM staged),
sizes AS (SELECT u, a, count(*) AS n FROM p GROUP BY u, a),
common AS (
  SELECT x.u AS u1, x.a AS a1, y.u AS u2, y.a AS a2, count(*) AS n
  FROM p x JOIN p y USING (activity_timestamp, latitude_deg, longitude_deg)
  WHERE (x.u, x.a) < (y.u, y.a)
  GROUP BY ALL
)
SELECT u1, a1, u2, a2, s1.n, s2.n, c.n
FROM common c JOIN sizes s1 ON s1.u = u1 AND s1.a = a1 JOIN sizes s2 ON s2.u = u2 AND s2.a = a2
WHERE c.n >= 10 AND 10 * c.n >= 9 * least(s1.n, s2.n)"""

# Equal points are numbered on both sides, so that each meets at most one row.
RECONCILE_LOADS_SQL = with_ctes(LANDING_CTES, RAW_UTC) + """
, f AS (
  SELECT path, user_id, activity_id, latitude, longitude, altitude_ft, "timestamp",
         row_number() OVER (PARTITION BY path, latitude, longitude, altitude_ft, "timestamp") AS k
  FROM points
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, activity_id, latitude, longitude, altitude_ft, "timestamp") AS k
  FROM raw_utc
),
matched AS (
  SELECT f.path, count(*) AS n FROM f JOIN r
  ON f.user_id = r.user_id AND f.activity_id = r.activity_id AND f.k = r.k AND f."timestamp" = r."timestamp"
   AND f.latitude = r.latitude AND f.longitude = r.longitude AND f.altitude_ft IS NOT DISTINCT FROM r.altitude_ft
  GROUP BY f.path
),
counts AS (
  SELECT path, user_id, activity_id,
         (SELECT count(*) FROM points p WHERE p.path = t.path) AS file_points,
         (SELECT count(*) FROM raw_utc r WHERE r.user_id = t.user_id AND r.activity_id = t.activity_id) AS raw_rows,
         coalesce((SELECT n FROM matched m WHERE m.path = t.path), 0) AS matched_points
  FROM tracks t
)
SELECT *, CASE WHEN file_points = 0 THEN 'empty' WHEN matched_points = 0 THEN 'missing'
               WHEN matched_points < file_points THEN 'partial' WHEN raw_rows > file_points THEN 'surplus'
               ELSE 'complete' END
FROM counts"""
