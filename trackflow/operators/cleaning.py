"""Cleaning raw points into staged points, and raw-table hygiene."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.schemas import RAW_COLUMNS, STAGED_COLUMNS

# Marker the loggers write when they have no altitude fix.
NO_ALTITUDE_FT = -777.0
FEET_TO_METRES = 0.3048
DEFAULT_MIN_YEAR = 2007


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included.

    NaN sorts above every number, so it fails the upper bound; NULL yields NULL,
    which a filter drops. Plain range comparisons reach the Parquet reader as
    pushed filters.
    """
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def off_globe(lat: Column, lon: Column) -> Column:
    """True when a coordinate lies outside its range or is NaN.

    A NULL coordinate alone is not a violation; it only reports with a
    companion coordinate that is itself off the globe.
    """
    return (
        (lat < -90.0) | (lat > 90.0) | F.isnan(lat) | (lon < -180.0) | (lon > 180.0) | F.isnan(lon)
    )


def filter_valid_coordinates(raw: DataFrame) -> DataFrame:
    """Raw points whose coordinates are on the globe."""
    return raw.where(valid_coordinates(F.col("latitude"), F.col("longitude")))


def min_year_bound(min_year: int = DEFAULT_MIN_YEAR) -> Column:
    """1 January of min_year, 00:00 UTC, as a timestamp literal.

    A plain timestamp bound (rather than ``year(ts) >= n``) is pushed down to
    the Parquet reader, which skips row groups of unset device clocks.
    """
    return F.lit(f"{min_year:04d}-01-01T00:00:00Z").cast("timestamp")


def filter_min_year(raw: DataFrame, min_year: int = DEFAULT_MIN_YEAR, ts: str = "timestamp") -> DataFrame:
    """Points recorded on or after 1 January of min_year."""
    return raw.where(F.col(ts) >= min_year_bound(min_year))


def altitude_metres(altitude_ft: Column, compat: bool = False) -> Column:
    """Feet to metres; the no-altitude marker and NULL become NULL, NaN stays NaN.

    ``compat`` divides by the factor instead, reproducing the published model's
    inverted conversion.
    """
    known = F.nullif(altitude_ft, F.lit(NO_ALTITUDE_FT))
    return known / FEET_TO_METRES if compat else known * FEET_TO_METRES


def clean_altitude(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Every raw row, with altitude_ft replaced by altitude in metres."""
    return raw.select(
        "user_id",
        "activity_id",
        "latitude",
        "longitude",
        altitude_metres(F.col("altitude_ft"), compat).alias("altitude"),
        "timestamp",
    )


def stage_points(raw: DataFrame, compat: bool = False, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Staged points: valid coordinates, no points before min_year, altitude in metres.

    Repeated rows stay repeated; nothing is de-duplicated here.
    """
    kept = raw.where(
        valid_coordinates(F.col("latitude"), F.col("longitude"))
        & (F.col("timestamp") >= min_year_bound(min_year))
    )
    return kept.select(
        "user_id",
        "activity_id",
        F.col("latitude").alias("latitude_deg"),
        F.col("longitude").alias("longitude_deg"),
        altitude_metres(F.col("altitude_ft"), compat).alias("altitude"),
        F.col("timestamp").alias("activity_timestamp"),
    ).select(*STAGED_COLUMNS)


def dedupe_raw_points(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row over all six columns (NULL = NULL, NaN = NaN)."""
    return raw.select(*RAW_COLUMNS).dropDuplicates()


def reuploaded_activities(raw: DataFrame) -> DataFrame:
    """Activities whose rows all occur at least twice: a track loaded more than once.

    ``loads`` is the smallest multiplicity of any distinct row of the activity.
    Repeats of a row are counted first, grouped by the whole row and combined
    in every task before the shuffle, so neither a row repeated very many times
    nor a very large activity is gathered in one task; the per-activity roll-up
    then sees one row per distinct point, again partially aggregated.
    """
    per_row = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("user_id", "activity_id")
        .agg(
            F.min("n").alias("loads"),
            F.sum("n").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("loads") >= 2)
        .select(
            "user_id",
            "activity_id",
            F.col("loads").cast("bigint"),
            F.col("total_rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
        )
    )
