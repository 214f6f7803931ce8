"""Comparing delivered track files with what the raw point table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.sources.track_files import parse_track_points

VALUES = ["latitude", "longitude", "altitude_ft", "timestamp"]


def reconcile_loads(files: DataFrame, raw: DataFrame) -> DataFrame:
    """For each track file, how many of its points the raw table has.

    files is the output of scan_track_files. A point matches a raw row of the same
    activity with equal values (NULL equals NULL, NaN equals NaN), and each is used
    once: of a point that stands m times in the file and n times in the table, the
    smaller number match. Equal rows are counted before they are joined. status is
    'empty' for a file without points, 'missing' if none is in the table, 'partial'
    if some are missing, 'surplus' if the table has more rows than the file has
    points, else 'complete'.
    """
    ids = ["user_id", "activity_id"]
    tracks = files.select("path", *ids)
    delivered = parse_track_points(files).groupBy("path", *ids, *VALUES).agg(F.count("*").alias("in_file"))
    rows = raw.join(tracks.select(*ids).distinct(), ids, "left_semi").groupBy(*ids, *VALUES).agg(F.count("*").alias("in_table"))
    # A NULL altitude gets a value of its own beside a flag, so that the join stays a plain equality.
    known = {"has_altitude": F.col("altitude_ft").isNotNull(), "altitude_ft": F.coalesce("altitude_ft", F.lit(0.0))}
    matches = (
        delivered.withColumns(known)
        .join(rows.withColumns(known), [*ids, *VALUES, "has_altitude"], "left")
        .groupBy("path")
        .agg(F.sum("in_file").alias("file_points"), F.sum(F.least("in_file", F.coalesce("in_table", F.lit(0)))).alias("matched_points"))
    )
    totals = rows.groupBy(*ids).agg(F.sum("in_table").alias("raw_rows"))
    counts = ["file_points", "raw_rows", "matched_points"]
    status = (
        F.when(F.col("file_points") == 0, "empty")
        .when(F.col("matched_points") == 0, "missing")
        .when(F.col("matched_points") < F.col("file_points"), "partial")
        .when(F.col("raw_rows") > F.col("file_points"), "surplus")
        .otherwise("complete")
    )
    return (
        tracks.join(matches, "path", "left").join(totals, ids, "left").na.fill(0, counts)
        .select("path", *ids, *counts, status.alias("status"))
    )
