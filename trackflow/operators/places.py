"""Places that users return to: stays near each other, linked into groups.

Positions become points in space, in metres, and fall into cubes so small that all
stays in one are near each other. So only pairs of neighbouring cubes are looked
at, which works across the poles and the date line too. They meet in blocks of
cubes: each cube stands in its own and looks into those it reaches. Two are linked if
their first stays are near enough, ruled out if the boxes around their stays are
too far apart, and otherwise compared by the stays that can decide it.
"""

from __future__ import annotations

from functools import reduce
from math import sin, sqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import EARTH_RADIUS_KM
from trackflow.operators.components import connected_components, stored

AXES = ("x", "y", "z")
REACH = 2  # cubes in each direction that may hold a stay near enough
BLOCK = 4  # cubes along each side of a block


def _total(parts) -> Column:
    return reduce(add, parts)


def _box_gap(a: str, b: str) -> Column:
    """Squared distance between two boxes given by their lowest and highest corners."""
    return _total(
        F.pow(F.greatest(F.col(f"{a}.low.{i}") - F.col(f"{b}.high.{i}"), F.col(f"{b}.low.{i}") - F.col(f"{a}.high.{i}"), F.lit(0.0)), 2)
        for i in AXES
    )


def _gap(a: str, b: str) -> Column:
    return _total(F.pow(F.col(f"{a}.{i}") - F.col(f"{b}.{i}"), 2) for i in AXES)


def user_places(stays: DataFrame, reach_m: float = 200.0) -> DataFrame:
    """Each user's places, from their stays in travel diaries.

    Stays of a user at most reach_m apart belong to one place, also through other
    stays between them. Returns for each place the number of stays, the UTC days on
    which one began, their minutes in all, mean position, first arrival and last
    departure. place_no counts from the place with the most time.
    """
    radius = 1000 * EARTH_RADIUS_KM
    chord = 2 * radius * sin(reach_m / (2 * radius))  # the straight way through the ground
    side = 0.999 * chord / sqrt(3)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = F.struct(
        (radius * F.cos(lat) * F.cos(lon)).alias("x"), (radius * F.cos(lat) * F.sin(lon)).alias("y"), (radius * F.sin(lat)).alias("z")
    )
    cube = F.struct(*(F.floor(F.col(f"at.{i}") / side).alias(i) for i in AXES))
    stays = stays.withColumn("at", at).withColumn("cube", cube).withColumn("node", F.xxhash64("user_id", "cube"))
    stays = stored(stays, "stays")

    def corner(of) -> Column:
        return F.struct(*(of(f"at.{i}").alias(i) for i in AXES))

    cubes = stored(
        stays.groupBy("user_id", "cube", "node").agg(F.min("at").alias("one"), corner(F.min).alias("low"), corner(F.max).alias("high")),
        "cubes",
    )

    def block(shift: int) -> list[Column]:
        return [F.floor((F.col(f"cube.{i}") + shift) / BLOCK) for i in AXES]

    reaching = cubes
    for i, first, last in zip(AXES, block(-REACH), block(REACH)):
        reaching = reaching.withColumn(f"block_{i}", F.explode(F.sequence(first, last)))
    placed = cubes.withColumns({f"block_{i}": at for i, at in zip(AXES, block(0))})
    # Spark takes exploded rows for as small as the table they come from, and would broadcast them.
    pairs = stored(
        reaching.hint("merge").alias("a")
        .join(placed.alias("b"), ["user_id", *(f"block_{i}" for i in AXES)])
        .where((F.col("a.node") < F.col("b.node")) & (_box_gap("a", "b") <= chord**2))
        .select(
            "user_id",
            *(F.struct(*(F.col(f"{s}.{c}") for c in ("node", "low", "high"))).alias(s) for s in "ab"),
            (_gap("a.one", "b.one") <= chord**2).alias("linked"),
        ),
        "cube-pairs",
    )

    def deciding(side: str, other: str) -> DataFrame:
        """The stays of one cube of each open pair that are near the box around the other's."""
        spot = F.struct(F.col("at").alias("low"), F.col("at").alias("high"))
        opened = pairs.where("not linked").select("a", "b", F.col(f"{side}.node").alias("node"))
        return (
            stays.select("node", "at", spot.alias("spot")).distinct().join(opened, "node")
            .where(_box_gap("spot", other) <= chord**2)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("at").alias(f"at_{side}"))
        )

    links = (
        deciding("a", "b").join(deciding("b", "a"), ["a", "b"]).where(_gap("at_a", "at_b") <= chord**2).select("a", "b").distinct()
        .union(pairs.where("linked").select("a.node", "b.node"))
    )
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    places = (
        stays.join(connected_components(links), "node", "left")
        .groupBy("user_id", F.coalesce("component", "node").alias("place"))
        .agg(
            F.count("*").alias("stays"),
            F.countDistinct(F.to_date("started_at")).alias("days"),
            F.sum(micros).alias("micros"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.min("started_at").alias("first_arrival"),
            F.max("ended_at").alias("last_departure"),
        )
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("micros"), "first_arrival", "latitude", "longitude")
    return places.select(
        "user_id",
        F.row_number().over(order).cast("long").alias("place_no"),
        "stays",
        "days",
        F.expr("micros div 60000000").alias("minutes"),
        "latitude",
        "longitude",
        "first_arrival",
        "last_departure",
    )
