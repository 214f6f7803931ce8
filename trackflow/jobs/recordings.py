"""Jobs that look at whole recordings: diaries, places, thinner tracks, copies, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.config import configure
from trackflow.operators import copies, heatmap, places, reconcile, track_scan
from trackflow.operators.cleaning import stage_points
from trackflow.schemas import RAW_COLUMNS
from trackflow.sources.tables import load_day_points, load_raw_points, load_track_files
from trackflow.sources.track_files import parse_track_points, scan_track_files


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track thinned to the points that keep its shape within 20 m."""
    configure(spark)
    return track_scan.simplified_tracks(stage_points(load_raw_points(spark, data_dir)))


def fastest_kilometre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest kilometre of every activity, for personal bests and impossible runs."""
    configure(spark)
    return track_scan.fastest_kilometre(stage_points(load_raw_points(spark, data_dir)))


def travel_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities and users in every map cell at eleven zoom levels."""
    configure(spark)
    return heatmap.travel_heatmap(stage_points(load_raw_points(spark, data_dir)))


def travel_diary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and moves of every all-day recording."""
    configure(spark)
    return track_scan.travel_diary(stage_points(load_day_points(spark, data_dir)))


def user_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places where each user stays, the most important first."""
    return places.user_places(travel_diary(spark, data_dir).where("kind = 'stay'"))


def copied_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of recordings with nearly the same points, once the landing files are loaded."""
    configure(spark)
    arriving = parse_track_points(scan_track_files(load_track_files(spark, data_dir)))
    loaded = load_raw_points(spark, data_dir).unionByName(arriving.select(*RAW_COLUMNS))
    return copies.copied_activities(stage_points(loaded))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every landing track file the raw table holds."""
    configure(spark)
    files = scan_track_files(load_track_files(spark, data_dir))
    return reconcile.reconcile_loads(files, load_raw_points(spark, data_dir))
