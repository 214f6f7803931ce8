"""The line parser against a plain-Python reading of the same rules, on generated lines."""

import datetime as dt
import math
import random
import re

from trackflow.schemas import TRACK_FILES
from trackflow.sources import track_files as tf

NUMBER = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*")

# Made-up field values, valid and not, mixed at random into lines.
NUMBERS = ["40.0", "-116.3", "0", "1e3", ".5", "5.", " 7 ", "nan", "-Inf", "+nan", "Infinity", "1E-2"]
NOT_NUMBERS = ["", "x", "1d", "0x1p3", "1_0", "1.2.3", "--1", "north", "e5"]
DATES = ["2008-10-23", "2012-02-29", "2011-02-29", "2012-04-31", "2012-13-01", "2012-1-01", "20121001", ""]
TIMES = ["02:53:04", "23:59:59", "24:00:00", "12:60:00", "7:00:00", "12:00", ""]


def _reference(line: str):
    fields = line.strip().split(",")
    if len(fields) != 7:
        return "field_count", None
    if not all(NUMBER.fullmatch(fields[i]) for i in (0, 1, 3)):
        return "bad_number", None
    date, time = fields[5], fields[6]
    if not (re.fullmatch(r"\d{4}-\d{2}-\d{2}", date) and re.fullmatch(r"\d{2}:\d{2}:\d{2}", time)):
        return "bad_timestamp", None
    try:
        stamp = dt.datetime.strptime(f"{date} {time}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_timestamp", None
    return None, (float(fields[0]), float(fields[1]), float(fields[3]), stamp)


def _line(rng):
    def pick(pool):
        return pool[rng.randrange(len(pool))]

    n = rng.choice([7, 7, 7, 7, 6, 8, 1, 4])
    fields = []
    for i in range(n):
        if i in (0, 1, 3):
            fields.append(pick(NUMBERS if rng.random() < 0.85 else NOT_NUMBERS))
        elif i == 5:
            fields.append(pick(DATES[:2] if rng.random() < 0.7 else DATES))
        elif i == 6:
            fields.append(pick(TIMES[:2] if rng.random() < 0.7 else TIMES))
        else:
            fields.append(pick(["0", "x", "39744.1"]))
    line = ",".join(fields)
    return rng.choice([line, line, " " + line + "\t", ""])


def test_parser_agrees_with_reference_rules(spark):
    rng = random.Random(11)
    files, expected = [], {}
    for f in range(40):
        lines = [_line(rng) for _ in range(60)]
        path = f"Data/{f:03d}/Trajectory/t{f}.plt"
        files.append((path, 1, dt.datetime(2012, 5, 1), 0, "\n".join(["h"] * 6 + lines) + "\n"))
        for i, line in enumerate(lines, start=1):
            expected[(path, i)] = _reference(line)
    scanned = tf.scan_track_files(spark.createDataFrame(files, TRACK_FILES))
    got = {(r.path, r.line_no): r for r in tf.body_lines(scanned).collect()}
    assert got.keys() == expected.keys()
    for key, (reason, values) in expected.items():
        row = got[key]
        assert row.reason == reason, (key, row.line)
        if values is not None:
            for a, b in zip((row.latitude, row.longitude, row.altitude_ft, row.timestamp), values):
                assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (key, row.line)
