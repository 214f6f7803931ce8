"""Track-file parsing on small files built here, covering headers, line ends and bad lines."""

import datetime as dt

import pytest

from trackflow.schemas import TRACK_FILES
from trackflow.sources import track_files as tf

# A made-up track file: the sixth header line looks like a point, and the body
# holds one example of every kind of bad line.
HEADER = ["synthetic track", "WGS 84", "altitude in feet", "reserved", "0,2,255,track,0,0,2,0",
          "1.0,1.0,0,1,39744.0,2008-10-23,00:00:00"]
BODY = [
    "40.0,116.3,0,492,39744.12,2008-10-23,02:53:04",
    "400.0,116.3,0,492,39744.12,2008-10-23,02:53:30",
    "40.01,116.3,x,-777,x,2008-10-23,02:54:04",
    "40.01,116.3,0,492",
    "north,116.3,0,492,39744.12,2008-10-23,02:54:20",
    "40.01,116.3,0,,39744.12,2008-10-23,02:54:30",
    "40.01,116.3,0,492,39744.12,2008-02-30,02:54:40",
    "40.01,116.3,0,492,39744.12,2008-10-23,02:54:50,",
    "",
    "  1e1,-inf,0,NaN,0,2008-10-23,23:59:59  ",
    "1,2,0,3,0,2008-10-23,24:00:00",
]
EXPECTED_REJECTS = {4: "field_count", 5: "bad_number", 6: "bad_number", 7: "bad_timestamp",
                    8: "field_count", 9: "field_count", 11: "bad_timestamp"}
UPLOADED = dt.datetime(2012, 5, 1)


def _file(path, lines, eol="\n", final=True, generation=1):
    text = eol.join(lines) + (eol if final else "")
    return (path, generation, UPLOADED, len(text.encode()), text)


@pytest.fixture(scope="module")
def landing(spark):
    rows = []
    for i, (eol, final) in enumerate([("\n", True), ("\r\n", True), ("\n", False), ("\r\n", False)]):
        rows.append(_file(f"Data/00{i}/Trajectory/20081023025304.plt", HEADER + BODY, eol, final))
    rows += [
        _file("Data/009/Trajectory/ok.plt", HEADER + BODY[:3]),
        _file("Data/009/Trajectory/short.plt", HEADER[:3]),
        _file("Data/009/Trajectory/header.plt", HEADER),
        _file("Data/009/labels.txt", ["start,end,mode"]),
        _file("Data/009/a.PLT", HEADER + BODY[:1]),
        _file("Other/009/a.plt", HEADER + BODY[:1]),
        _file("Data/x.plt", HEADER + BODY[:1]),
        _file("Data/009/Trajectory/a (1).plt", HEADER + BODY[:1]),
        _file("Data/009/Trajectory/new.plt", HEADER + BODY[:1], generation=1),
        _file("Data/009/Trajectory/new.plt", HEADER + BODY[:2], generation=2),
        _file("Data/009/Trajectory/new.plt", HEADER + BODY[:2], generation=2),
    ]
    return spark.createDataFrame(rows, TRACK_FILES)


def test_scan_selects_tracks_and_latest_generation(landing):
    rows = {r.path: r for r in tf.scan_track_files(landing).collect()}
    assert "Data/009/labels.txt" not in rows and "Data/009/a.PLT" not in rows and "Other/009/a.plt" not in rows
    assert rows["Data/x.plt"].user_id == "x.plt" and rows["Data/x.plt"].activity_id == "x"
    assert rows["Data/009/Trajectory/a (1).plt"].activity_id == "a (1)"
    assert rows["Data/009/Trajectory/new.plt"].generation == 2
    assert len(rows) == 10


def test_points_and_rejects_partition_body_lines(landing):
    files = tf.scan_track_files(landing)
    points = tf.parse_track_points(files).collect()
    rejects = tf.rejected_track_lines(files).collect()
    audit = {r.path: r for r in tf.audit_track_files(files).collect()}
    for path, a in audit.items():
        n_points = sum(1 for p in points if p.path == path)
        n_rejects = sum(1 for r in rejects if r.path == path)
        assert n_points + n_rejects == a.body_lines
    for i in range(4):
        path = f"Data/00{i}/Trajectory/20081023025304.plt"
        got = {r.line_no: r.reason for r in rejects if r.path == path}
        assert got == EXPECTED_REJECTS
        pts = sorted((p.line_no, p.latitude) for p in points if p.path == path)
        assert [n for n, _ in pts] == [1, 2, 3, 10]
        assert pts[3][1] == 10.0
        assert audit[path].body_lines == 11 and audit[path].bad_lines == 3 and not audit[path].is_valid
    assert audit["Data/009/Trajectory/ok.plt"].is_valid and audit["Data/009/Trajectory/ok.plt"].body_lines == 3
    assert audit["Data/009/Trajectory/short.plt"].body_lines == 0 and audit["Data/009/Trajectory/short.plt"].is_valid
    assert audit["Data/009/Trajectory/header.plt"].body_lines == 0


def test_parsed_values(landing):
    files = tf.scan_track_files(landing)
    p = {(r.path, r.line_no): r for r in tf.parse_track_points(files).collect()}
    first = p[("Data/000/Trajectory/20081023025304.plt", 1)]
    assert (first.user_id, first.activity_id) == ("000", "20081023025304")
    assert first.timestamp == dt.datetime(2008, 10, 23, 2, 53, 4)
    assert first.altitude_ft == 492.0
    odd = p[("Data/000/Trajectory/20081023025304.plt", 10)]
    assert odd.longitude == float("-inf") and odd.altitude_ft != odd.altitude_ft
    rejects = tf.rejected_track_lines(files).where("line_no = 9").collect()
    assert all(r.line == "" for r in rejects)


def test_track_table_keeps_valid_files_only(landing):
    rows = tf.track_table(tf.scan_track_files(landing)).collect()
    users = {r.user_id for r in rows}
    assert "000" not in users
    assert len([r for r in rows if r.activity_id == "ok"]) == 3
    assert rows[0]["days since 18891230"] is not None


def test_landing_inventory_counts_versions_and_deliveries(landing):
    inv = {r.path: r for r in tf.landing_inventory(landing).collect()}
    new = inv["Data/009/Trajectory/new.plt"]
    assert (new.versions, new.deliveries, new.latest_generation) == (2, 3, 2)
    assert inv["Data/009/labels.txt"].is_track_file is False
    assert inv["Data/009/a.PLT"].is_track_file is False
    assert len(inv) == 13
