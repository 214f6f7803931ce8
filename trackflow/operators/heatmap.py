"""Which map cells tracks pass through, at several zoom levels.

At level n a cell is 1 / 2**n degrees wide and high, so four cells of a level fill one
of the level above. Lines are traced on the finest grid alone; the larger cells follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.operators.track_scan import Track, jumps, scan_activities

FINEST = 10
SLICE_CELLS = 2_000_000  # lines are traced in slices that touch about so many cells
NEAR = 1e-6  # a crossing this near to a cell's corner, in cells, is computed exactly
_SORTED_SETTING = "spark.sql.execution.replaceHashWithSortAgg"


def _crossings(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each line where x = at, and whether it is there on the row's lower edge."""
    with np.errstate(all="ignore"):
        y = np.where(x1 > x0, y0 + (at - x0) * ((y1 - y0) / (x1 - x0)), y0)
    row, edge = np.floor(y), np.zeros(len(y), bool)
    for k in np.flatnonzero(np.abs(y - np.round(y)) < NEAR):
        if x1[k] > x0[k]:
            a, b, c, d = (Fraction(float(v[k])) for v in (x0, y0, x1, y1))
            exact = b + (int(at[k]) - a) * (d - b) / (c - a)
            row[k], edge[k] = exact.numerator // exact.denominator, exact.denominator == 1
    return row.astype(np.int64), edge


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items repeated by counts: the item's number and the repeat's, both from 0."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def line_cells(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column and row of every unit cell that straight lines touch, with repeats.

    A cell has its lower and left edge, and the corner between them. Lines are cut into
    columns; within one, a line touches all rows between those of its two ends there.
    """
    turned = x1 < x0
    x0, x1, y0, y1 = np.where(turned, x1, x0), np.where(turned, x0, x1), np.where(turned, y1, y0), np.where(turned, y0, y1)
    left, right = np.floor(x0).astype(np.int64), np.floor(x1).astype(np.int64)
    line, step = _each(right - left + 1)
    column = left[line] + step
    ends = x0[line], y0[line], x1[line], y1[line]
    enter, _ = _crossings(*ends, column)
    leave, edge = _crossings(*ends, column + 1)
    first, last = column == left[line], column == right[line]
    enter = np.where(first, np.floor(ends[1]), enter).astype(np.int64)
    # The column's right edge belongs to the next one: a line that rises to a corner there stays below it.
    leave = np.where(last, np.floor(ends[3]), leave - (edge & (ends[3] > ends[1]))).astype(np.int64)
    low = np.minimum(enter, leave)
    part, up = _each(np.maximum(enter, leave) - low + 1)
    return column[part], low[part] + up


def _slices(cells: np.ndarray) -> Iterator[slice]:
    ends = np.unique(np.searchsorted(np.cumsum(cells), np.arange(SLICE_CELLS, cells.sum() + SLICE_CELLS, SLICE_CELLS)) + 1)
    yield from (slice(a, b) for a, b in zip([0, *ends], ends))


def touched_cells(track: Track, max_kph: float) -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude numbers of the finest cells that a track touches.

    Jumps are not drawn, but their points count. Lines take the short way round the
    globe, and longitude 180 is the same as -180.
    """
    scale, around = 2**FINEST, 360 * 2**FINEST
    lats, lons = track[1] * scale, track[2] * scale  # exact, as the scale is a power of two
    turn = np.diff(lons)
    x1 = lons[1:] - around * (turn > around / 2) + around * (turn < -around / 2)
    x0, y0, y1 = lons[:-1], lats[:-1], lats[1:]
    leaves = (np.floor(x0) != np.floor(x1)) | (np.floor(y0) != np.floor(y1))  # others stay in the cell of their points
    drawn = np.flatnonzero(leaves & ~jumps(track, max_kph))

    def numbered(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.unique(rows.astype(np.int64) * around + (columns.astype(np.int64) + around // 2) % around)

    found = numbered(np.floor(lons), np.floor(lats))
    x0, y0, x1, y1 = (v[drawn] for v in (x0, y0, x1, y1))
    for part in _slices(np.abs(x1 - x0) + np.abs(y1 - y0) + 3):
        found = np.union1d(found, numbered(*line_cells(x0[part], y0[part], x1[part], y1[part])))
    return found // around, found % around - around // 2


def sum_sorted_rows_in_order(spark: SparkSession) -> None:
    """Let Spark aggregate rows that are already sorted by their group one group at a time.

    Otherwise it holds all groups of a task in a hash table. The setting stays with the
    session and changes no results; a value that the session already has is kept.
    """
    if spark.conf.get(_SORTED_SETTING, None) is None:
        spark.conf.set(_SORTED_SETTING, "true")


def travel_heatmap(staged: DataFrame, max_kph: float = 1000.0) -> DataFrame:
    """Activities and users passing through every map cell at levels 0 to 10.

    Each activity is scanned once and gives each of its cells once. Nearly all of these
    rows differ, so they are sorted by cell and user rather than gathered in hash tables,
    and a user counts with the first activity in a cell. A cell that everybody passes is
    spread over tasks by user, and summed up in every task first.
    """
    sum_sorted_rows_in_order(staged.sparkSession)

    def cells(track: Track) -> dict[str, np.ndarray]:
        lat, lon = touched_cells(track, max_kph)
        levels = []
        for level in range(FINEST, -1, -1):
            levels.append((np.full(len(lat), level, np.int32), lat, lon))
            lat, lon = np.unique(np.stack([lat >> 1, lon >> 1]), axis=1)
        return dict(zip(("level", "cell_lat", "cell_lon"), map(np.concatenate, zip(*levels))))

    passed = scan_activities(staged, cells, "level int, cell_lat long, cell_lon long")
    cell = ["cell_lat", "cell_lon", "level"]  # sorting is faster with the levels, of which there are few, last
    nth = F.row_number().over(Window.partitionBy(*cell, "user_id").orderBy(F.lit(1)))
    counts = passed.withColumn("nth", nth).groupBy(*cell).agg(
        F.count("*").alias("activities"), F.count_if(F.col("nth") == 1).alias("users")
    )
    return counts.select("level", "cell_lat", "cell_lon", "activities", "users")
