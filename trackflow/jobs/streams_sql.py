"""DuckDB SQL stating what the streaming jobs return, used to test them."""

from trackflow.jobs.landing_sql import FIRST_LANDING_CTES
from trackflow.jobs.marts_sql import activity_ctes_over, with_ctes

INGEST_TRACK_STREAM_SQL = with_ctes(FIRST_LANDING_CTES) + """
SELECT user_id, activity_id, latitude, longitude, altitude_ft, "timestamp" FROM points"""

STREAM_REJECTED_LINES_SQL = with_ctes(FIRST_LANDING_CTES) + """
SELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

STREAM_ACTIVITY_ROLLUP_SQL = with_ctes(FIRST_LANDING_CTES, *activity_ctes_over("points")) + """
SELECT * FROM activities"""
