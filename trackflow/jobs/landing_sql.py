"""DuckDB SQL stating what the landing jobs return, used to test them."""

_TRACKS_TEMPLATE = r"""
tracks AS (
  SELECT path,
         split_part(path, '/', 2) AS user_id,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '^(.*[^.].*)\.[^.]*$', '\1') AS activity_id,
         PICKGEN(generation) AS generation,
         PICK(timezone('UTC', uploaded_at), generation) AS uploaded_at,
         PICK(content, generation) AS content
  FROM track_files
  WHERE starts_with(path, 'Data/') AND ends_with(path, '.plt')
  GROUP BY path
)"""
_TRACKS = _TRACKS_TEMPLATE.replace("PICKGEN", "max").replace("PICK", "arg_max")
_FIRST_TRACKS = _TRACKS_TEMPLATE.replace("PICKGEN", "min").replace("PICK", "arg_min")

_LINES = r"""
arrays AS (
  SELECT path, user_id, activity_id, uploaded_at,
         regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r') AS ls
  FROM tracks
),
numbered AS (
  SELECT path, user_id, activity_id, uploaded_at,
         unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS pos
  FROM arrays
),
body AS (
  SELECT path, user_id, activity_id, uploaded_at, CAST(pos - 6 AS BIGINT) AS line_no, line,
         string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM numbered WHERE pos > 6
),
judged AS (
  SELECT *,
    CASE
      WHEN len(f) <> 7 THEN 'field_count'
      WHEN NOT (coalesce(regexp_full_match(f[1], '%(num)s'), false)
            AND coalesce(regexp_full_match(f[2], '%(num)s'), false)
            AND coalesce(regexp_full_match(f[4], '%(num)s'), false)) THEN 'bad_number'
      WHEN NOT (regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND regexp_full_match(f[7], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND CAST(substr(f[7], 1, 2) AS INT) <= 23
            AND try_strptime(f[6] || ' ' || f[7], '%%Y-%%m-%%d %%H:%%M:%%S') IS NOT NULL)
        THEN 'bad_timestamp'
    END AS reason
  FROM body
),
points AS (
  SELECT path, line_no, user_id, activity_id,
         CASE WHEN regexp_full_match(f[1], '\s*[+-]?(?i:nan)\s*') THEN 'nan'::DOUBLE ELSE TRY_CAST(trim(f[1]) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?(?i:nan)\s*') THEN 'nan'::DOUBLE ELSE TRY_CAST(trim(f[2]) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(f[4], '\s*[+-]?(?i:nan)\s*') THEN 'nan'::DOUBLE ELSE TRY_CAST(trim(f[4]) AS DOUBLE) END AS altitude_ft,
         CAST(strptime(f[6] || ' ' || f[7], '%%Y-%%m-%%d %%H:%%M:%%S') AS TIMESTAMP) AS "timestamp",
         uploaded_at
  FROM judged WHERE reason IS NULL
)""" % {
    "num": r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*"
}

SCAN_TRACK_FILES_SQL = "WITH" + _TRACKS + "\nSELECT path, user_id, activity_id, generation, uploaded_at, content FROM tracks"

PARSE_TRACK_POINTS_SQL = (
    "WITH" + _TRACKS + "," + _LINES
    + """
SELECT path, line_no, user_id, activity_id, latitude, longitude, altitude_ft, "timestamp" FROM points"""
)

REJECTED_TRACK_LINES_SQL = (
    "WITH" + _TRACKS + "," + _LINES + "\nSELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL"
)

AUDIT_TRACK_FILES_SQL = (
    "WITH" + _TRACKS + "," + _LINES
    + """
SELECT t.path, CAST(count(b.line_no) AS BIGINT) AS body_lines,
       CAST(count(b.line_no) FILTER (WHERE len(b.f) <> 7) AS BIGINT) AS bad_lines,
       count(b.line_no) FILTER (WHERE len(b.f) <> 7) = 0 AS is_valid
FROM tracks t LEFT JOIN body b ON t.path = b.path GROUP BY t.path"""
)

LANDING_INVENTORY_SQL = """
SELECT path,
       CAST(count(DISTINCT generation) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS deliveries,
       max(generation) AS latest_generation,
       arg_max(timezone('UTC', uploaded_at), generation) AS latest_uploaded_at,
       arg_max(size_bytes, generation) AS latest_size_bytes,
       starts_with(path, 'Data/') AND ends_with(path, '.plt') AS is_track_file
FROM track_files GROUP BY path"""

LATE_ARRIVALS_SQL = (
    "WITH" + _TRACKS + "," + _LINES
    + """
, firsts AS (
  SELECT path, user_id, activity_id, uploaded_at, min("timestamp") AS first_point
  FROM points WHERE "timestamp" >= TIMESTAMP '2007-01-01 00:00:00'
  GROUP BY path, user_id, activity_id, uploaded_at
)
SELECT path, user_id, activity_id, first_point, uploaded_at,
       CAST(trunc((epoch_us(uploaded_at) - epoch_us(first_point)) / 86400000000.0) AS BIGINT) AS lag_days
FROM firsts
WHERE trunc((epoch_us(uploaded_at) - epoch_us(first_point)) / 86400000000.0) >= 30"""
)

# The current track files through their parsed points, as common table
# expressions (tracks, arrays, numbered, body, judged, points).
LANDING_CTES = _TRACKS + "," + _LINES

# The same, taking each path's first generation, as a stream of notices does.
FIRST_LANDING_CTES = _FIRST_TRACKS + "," + _LINES
