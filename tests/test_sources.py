import math

from pyspark.sql import functions as F

from densityscan.sources import sinks, traces
from densityscan.sources.fixes import clean_fixes, fix_rejections

# Invented tracker export lines for the tests: quoting, decimal commas, a
# byte-order mark, CR line ends, a repeated header and junk are all made up.
EXPORT_A = [
    '\ufeff"ts";"lat";"lon";"alt";"heading";"speed"',
    '"2026-03-05 10:50:35.763269";"41.248169";"1.867711";"-0.3";"25";"48.6"',
    '"2026-03-05 10:51:05.819269";"41,250946";"1,871453";"11,7";"45";"52,6"\r',
    "",
    "\r",
    '"ts";"lat";"lon";"alt";"heading";"speed"',
    "2026-03-05 10:52:05;41.255039;1.876849;41.0;x;37.6",
    '"2026-03-05 10:53:06.178269";"";"1.883373";"120.2";"60";"3.8"',
    '"2026-03-05 10:54:06.267269";"41.257958";"1.883635";"141.2";"49";"NaN"',
    '"2026-03-05 10:54:35.939269";"41.260785',
    "#ERR modem buffer overflow " + "x0F" * 500,
    'yesterday;"41.1";"2.2";"1";"2";"30.0"',
    '"2026-03-05 10:50:35.763269";"41.248169";"1.867711";"-0.3";"25";"48.6"',
]
EXPORT_B = [
    '"ts";"lat";"lon";"alt";"heading";"speed";" RPM "',
    '"2026-03-06 08:00:00";"41.3";"2.1";"10";"90";"20.5";"3100"',
    '"2026-03-06 08:00:05";"41.3001";"2.1002";"10";"90";"21.5";"n/a"',
]


def line_table(spark):
    rows = []
    lid = 0
    for name, lines in (("exports/dev_1/a.csv", EXPORT_A), ("exports/dev_2/b.csv", EXPORT_B)):
        for no, text in enumerate(lines, start=1):
            rows.append((lid, name, no, text))
            lid += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_ingest_classifies_every_line(spark):
    got = {r["line_id"]: r for r in traces.ingest_trace_exports(line_table(spark)).collect()}
    # headers (0, 5, 13) and blanks (3, 4) give no row
    assert sorted(got) == [1, 2, 6, 7, 8, 9, 10, 11, 12, 14, 15]
    assert got[1]["ok"] and got[1]["lat"] == 41.248169 and got[1]["speed"] == 48.6
    assert got[2]["ok"] and got[2]["lat"] == 41.250946 and got[2]["altitude"] == 11.7
    assert got[6]["ok"] and got[6]["heading"] is None and got[6]["lon"] == 1.876849
    assert (got[7]["ok"], got[7]["reason"]) == (False, "number")
    assert (got[8]["ok"], got[8]["reason"]) == (False, "number")
    assert (got[9]["ok"], got[9]["reason"]) == (False, "fields")
    assert (got[10]["ok"], got[10]["reason"]) == (False, "fields")
    assert (got[11]["ok"], got[11]["reason"]) == (False, "timestamp")
    assert got[12]["ok"] and got[1]["ts"] == got[12]["ts"]
    assert all(got[i]["lat"] is None for i in (7, 8, 9, 10, 11))


def test_quality_report_adds_up(spark):
    rows = {r["file_name"]: r for r in traces.export_quality_report(line_table(spark)).collect()}
    a = rows["exports/dev_1/a.csv"]
    assert (a["n_lines"], a["n_headers"], a["n_blank"], a["n_ok"], a["n_rejected"]) == (13, 2, 2, 4, 5)
    assert a["decimal_comma"] is True
    assert rows["exports/dev_2/b.csv"]["decimal_comma"] is False


def test_read_geo_csv_needs_only_position_and_speed(spark):
    pts, rejects = traces.read_geo_csv_with_rejects(line_table(spark))
    ids = sorted(r["point_id"] for r in pts.collect())
    # line 11 has an unreadable time but a usable position and speed
    assert ids == [1, 2, 6, 11, 12, 14, 15]
    assert {r["line_id"]: r["reason"] for r in rejects.collect()} == {
        7: "number", 8: "number", 9: "fields", 10: "fields"
    }


def test_read_geo3_csv_takes_measure_by_header_name(spark):
    pts, rejects = traces.read_geo3_csv_with_rejects(line_table(spark), "rpm")
    got = {r["point_id"]: (r["coords"], r["measure"]) for r in pts.collect()}
    assert got == {14: ([41.3, 2.1, 20.5], 3100.0)}
    reasons = {r["line_id"]: r["reason"] for r in rejects.collect()}
    assert reasons[15] == "number" and reasons[1] == "no_measure_field"


def test_sink_round_trips(spark, out_dir):
    pts = spark.createDataFrame(
        [(0, [0.1, 1e-300, -5.25], 0.0, 3), (1, [math.pi, 2.0 / 3.0, 1e17], 0.0, 0)],
        "point_id long, coords array<double>, measure double, cluster_id long",
    )
    sinks.write_labeled_points(pts, f"{out_dir}/lp", 3)
    back = sinks.read_labeled_points(spark, f"{out_dir}/lp", 3)
    assert sorted(map(tuple, back.collect())) == sorted(
        (r["coords"], r["measure"], r["cluster_id"]) for r in pts.collect()
    )
    hist = spark.createDataFrame([(0, 0.1, 0.2, 5), (1, 0.2, 0.30000000000000004, 7)], "bucket int, lower double, upper double, n long")
    sinks.write_histogram(hist, f"{out_dir}/h")
    assert sorted(map(tuple, sinks.read_histogram(spark, f"{out_dir}/h").collect())) == [
        (0.1, 0.2, 5), (0.2, 0.30000000000000004, 7)
    ]


def test_clean_fixes_and_rejections(spark):
    rows = [
        (1, 7, 41.0, 2.0, 50.0),
        (1, 7, 41.0, 2.0, 50.0),  # resent copy
        (2, 7, None, None, 10.0),
        (3, 7, 0.0, 0.0, 10.0),
        (4, 7, 95.0, 2.0, 10.0),
        (5, 7, 41.1, 2.1, 999.9),
        (6, 7, 41.2, 2.2, float("nan")),
        (7, 7, 41.3, 2.3, None),
        (8, 7, float("inf"), 2.0, 1.0),
    ]
    fx = spark.createDataFrame(rows, "fix_id long, device_id long, lat double, lon double, speed double").withColumn(
        "ts", F.current_timestamp()
    )
    got = {r["point_id"]: r["measure"] for r in clean_fixes(fx).collect()}
    assert got == {1: 50.0, 5: None, 6: None, 7: None}
    rej = {r["reason"]: r["n_rows"] for r in fix_rejections(fx).collect()}
    assert rej == {"duplicate": 1, "no_position": 2, "zero_position": 1, "out_of_range": 1, "bad_speed": 2}
