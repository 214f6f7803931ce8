"""Work that needs a whole activity in order: stays, thinner tracks, fastest stretches.

Points are shuffled once by activity, sorted within their partition and streamed
to functions over arrays, an activity at a time. An activity is held as three
numbers a point, so one of millions of points fits in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackflow.functions.geo import EARTH_RADIUS_KM
from trackflow.operators.ordering import motion, point_ordering

#: Metres in a degree of latitude on the plane that tracks are thinned on.
METRES_PER_DEGREE = 111_195.08

Track = tuple[np.ndarray, np.ndarray, np.ndarray]  # microseconds, latitudes, longitudes


def _activities(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], Track]]:
    """Ids and points of each activity in a sorted partition, repeated points once."""
    key, parts = None, []

    def whole() -> Track:
        columns = [np.concatenate(c) for c in zip(*parts)]
        new = np.ones(len(columns[0]), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return tuple(c[new] for c in columns)

    for batch in batches:
        ids = pa.StructArray.from_arrays([batch.column("user_id"), batch.column("activity_id")], ["u", "a"])
        coded = [c.dictionary_encode(null_encoding="encode").indices.to_numpy() for c in (ids.field(0), ids.field(1))]
        borders = np.nonzero((np.diff(coded[0]) != 0) | (np.diff(coded[1]) != 0))[0] + 1
        times = batch.column("activity_timestamp").cast(pa.int64()).to_numpy()
        points = times, batch.column("latitude_deg").to_numpy(), batch.column("longitude_deg").to_numpy()
        for start, end in zip([0, *borders], [*borders, len(batch)]):
            if start == end:
                continue
            found = ids.field(0)[start].as_py(), ids.field(1)[start].as_py()
            if parts and found != key:
                yield key, whole()
                parts = []
            key = found
            parts.append([c[start:end] for c in points])
    if parts:
        yield key, whole()


def scan_activities(staged: DataFrame, work: Callable[[Track], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """The rows that work makes of each activity's points, after its two ids.

    schema names work's columns and their types. Points are in order of time,
    then latitude, then longitude; points equal in all three count once.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (user, activity), track in _activities(batches):
            made = work(track)
            columns = [pa.array(made[name], from_pandas=True) for name in names]
            columns = [c.cast(pa.timestamp("us", "UTC")) if n.endswith(("_at", "_timestamp")) else c for n, c in zip(names, columns)]
            n = len(columns[0])
            ids = [pa.array([x] * n, pa.string()) for x in (user, activity)]
            yield pa.RecordBatch.from_arrays([*ids, *columns], names=["user_id", "activity_id", *names])

    keys, order = point_ordering()
    return motion(staged).repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(
        run, f"user_id string, activity_id string, {schema}"
    )


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Haversine distance between points in degrees."""
    a, b = np.radians(lat1), np.radians(lat2)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def jumps(track: Track, max_kph: float) -> np.ndarray:
    """Which segments are GPS jumps: faster than max_kph, or covering distance in no time."""
    times, lats, lons = track
    km = distances_km(lats[:-1], lons[:-1], lats[1:], lons[1:])
    seconds = np.diff(times // 1_000_000)
    return np.where(seconds > 0, km * 3.6e9 > max_kph * np.diff(times), km > 0)


def find_stays(track: Track, radius_km: float, min_minutes: float) -> list[tuple[int, int]]:
    """First and last point of each stay.

    A point opens a stay if it and the points after it, up to the first that is
    farther away than the radius, last long enough. The next stay starts after it.
    """
    times, lats, lons = track
    n = len(times)

    def apart(k: int | np.ndarray, others: slice | np.ndarray) -> np.ndarray:
        return distances_km(lats[k], lons[k], lats[others], lons[others])

    late = np.searchsorted(times, times + int(min_minutes * 60_000_000))  # the first point late enough
    openers = np.nonzero(late < n)[0]
    for share in (1.0, 0.5, 0.25):  # most points on the way are already far off at one of these
        openers = openers[apart(openers, openers + (share * (late[openers] - openers)).astype(int)) <= radius_km]
    stays, at = [], 0
    while at < len(openers):
        first = openers[at]
        end, step = late[first] + 1, 1024
        if (apart(first, slice(first, end)) > radius_km).any():
            at += 1
            continue
        while end < n:
            gone = apart(first, slice(end, end + step)) > radius_km
            if gone.any():
                end += int(gone.argmax())
                break
            end, step = min(end + step, n), 2 * step
        stays.append((int(first), int(end) - 1))
        at = np.searchsorted(openers, end)
    return stays


def travel_diary(staged: DataFrame, radius_km: float = 0.2, min_minutes: float = 20.0) -> DataFrame:
    """Each recording as a diary of stays and the moves between them.

    A stay is a place where the recording remains within radius_km of the stay's
    first point for min_minutes or more. Moves link the first point, the stays and
    the last point; a recording without stays is one move. A stay has the mean
    position of its points, a move the distance along its own.
    """

    def entries(track: Track) -> dict[str, np.ndarray]:
        times, lats, lons = track
        legs = np.concatenate([[0.0], np.cumsum(distances_km(lats[:-1], lons[:-1], lats[1:], lons[1:]))])
        found, here = [], 0
        stays = find_stays(track, radius_km, min_minutes)
        for first, last in stays:
            if here < first:
                found.append(("move", here, first))
            found.append(("stay", first, last))
            here = last
        if here < len(times) - 1 or not stays:
            found.append(("move", here, len(times) - 1))
        kinds, first, last = zip(*found)
        first, last = np.array(first), np.array(last)
        stay = np.array(kinds) == "stay"
        means = [np.array([c[a : b + 1].mean() if s else np.nan for s, a, b in zip(stay, first, last)]) for c in (lats, lons)]
        return {
            "entry_no": np.arange(1, len(found) + 1),
            "kind": np.array(kinds, object),
            "started_at": times[first],
            "ended_at": times[last],
            "distance_km": np.where(stay, np.nan, legs[last] - legs[first]),
            "latitude": means[0],
            "longitude": means[1],
        }

    return scan_activities(
        staged,
        entries,
        "entry_no long, kind string, started_at timestamp, ended_at timestamp,"
        " distance_km double, latitude double, longitude double",
    )


def shape_points(track: Track, tolerance_m: float) -> np.ndarray:
    """Which points keep a track's shape: the two ends, and between two kept points the
    one farthest from the straight line between them, while any is beyond the tolerance."""
    _, lats, lons = track
    x = (lons - lons[0] + 180) % 360 - 180
    x, y = METRES_PER_DEGREE * np.cos(np.radians(lats[0])) * x, METRES_PER_DEGREE * (lats - lats[0])
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    todo = [(0, len(x) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a < 2:
            continue
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        dx, dy = x[b] - x[a], y[b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        off = np.hypot(px - along * dx, py - along * dy)
        far = int(off.argmax())
        if off[far] > tolerance_m:
            keep[a + 1 + far] = True
            todo += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def simplified_tracks(staged: DataFrame, tolerance_m: float = 20.0) -> DataFrame:
    """Each track thinned to the points that keep its shape within tolerance_m, for maps."""

    def kept(track: Track) -> dict[str, np.ndarray]:
        keep = shape_points(track, tolerance_m)
        return {
            "point_no": np.arange(1, keep.sum() + 1),
            "activity_timestamp": track[0][keep],
            "latitude_deg": track[1][keep],
            "longitude_deg": track[2][keep],
        }

    return scan_activities(
        staged, kept, "point_no long, activity_timestamp timestamp, latitude_deg double, longitude_deg double"
    )


def fastest_stretch(track: Track, length_km: float, max_kph: float) -> tuple[int, int, float] | None:
    """First point, last point and km of the stretch of length_km or more that takes the
    least time; of equally fast ones the first to begin. None crosses a jump."""
    times, lats, lons = track
    n = len(times)
    along = np.concatenate([[0.0], np.cumsum(distances_km(lats[:-1], lons[:-1], lats[1:], lons[1:]))])
    jumped = np.concatenate([[0], np.cumsum(jumps(track, max_kph))])
    ends = np.searchsorted(along, along + length_km)  # a longer stretch takes no less time
    starts = np.flatnonzero(ends < n)
    starts = starts[jumped[ends[starts]] == jumped[starts]]
    if not len(starts):
        return None
    seconds = times // 1_000_000
    start = int(starts[(seconds[ends[starts]] - seconds[starts]).argmin()])
    end = int(ends[start])
    return start, end, float(along[end] - along[start])


def fastest_kilometre(staged: DataFrame, length_km: float = 1.0, max_kph: float = 1000.0) -> DataFrame:
    """The fastest stretch of a kilometre or more within each activity that has one.

    Stretches run from point to point, so they can be a little longer. Those with a
    segment faster than max_kph don't count.
    """

    def fastest(track: Track) -> dict[str, np.ndarray]:
        found = fastest_stretch(track, length_km, max_kph)
        start, end, km = (np.array([x]) for x in found) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
        seconds = track[0][end] // 1_000_000 - track[0][start] // 1_000_000
        return {
            "started_at": track[0][start],
            "seconds": seconds,
            "distance_km": km,
            "speed_kph": km / (seconds / 3600),
        }

    return scan_activities(
        staged, fastest, "started_at timestamp, seconds long, distance_km double, speed_kph double"
    )
