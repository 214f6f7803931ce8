"""Fixed schemas of the stored relations and their column orders."""

from pyspark.sql import types as T

RAW_POINTS = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("activity_id", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("altitude_ft", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_POINTS.fields]
RAW_REQUIRED = [f.name for f in RAW_POINTS.fields if not f.nullable]

TRACK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

MODE_LABELS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
    ]
)

STAGED_COLUMNS = [
    "user_id",
    "activity_id",
    "latitude_deg",
    "longitude_deg",
    "altitude",
    "activity_timestamp",
]

SEGMENT_COLUMNS = [
    "activity_id",
    "user_id",
    "activity_timestamp",
    "distance_from_prev_point_km",
    "latitude_deg",
    "longitude_deg",
]

ACTIVITIES = T.StructType(
    [
        T.StructField("activity_sk", T.StringType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("activity_started_timestamp", T.TimestampType()),
        T.StructField("activity_ended_timestamp", T.TimestampType()),
        T.StructField("activity_started_date", T.DateType()),
        T.StructField("activity_ended_date", T.DateType()),
        T.StructField("total_distance_km", T.DoubleType()),
        T.StructField("duration_minutes", T.LongType()),
        T.StructField("total_gps_points", T.LongType()),
        T.StructField("avg_speed_kph", T.DoubleType()),
        T.StructField("latitude_start", T.DoubleType()),
        T.StructField("longitude_start", T.DoubleType()),
        T.StructField("latitude_end", T.DoubleType()),
        T.StructField("longitude_end", T.DoubleType()),
        T.StructField("coord_start", T.StringType()),
        T.StructField("coord_end", T.StringType()),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITIES.fields]

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_activity_timestamp", T.TimestampType()),
        T.StructField("last_activity_timestamp", T.TimestampType()),
        T.StructField("first_activity_date", T.DateType()),
        T.StructField("last_activity_date", T.DateType()),
        T.StructField("total_activity_count", T.LongType()),
        T.StructField("avg_distance_per_activity_km", T.DoubleType()),
        T.StructField("lifetime_distance_km", T.DoubleType()),
    ]
)
USER_COLUMNS = [f.name for f in USERS.fields]

RETENTION = T.StructType(
    [
        T.StructField("cohort_month", T.DateType()),
        T.StructField("month_number", T.LongType()),
        T.StructField("active_users", T.LongType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# The travel modes a label may name, as written in cleaned labels.
TRAVEL_MODES = [
    "walk",
    "run",
    "bike",
    "bus",
    "car",
    "taxi",
    "subway",
    "train",
    "airplane",
    "boat",
    "motorcycle",
]
