"""Jobs that read a folder by its path, on small files made up for the test."""

import pathlib

import pytest

from densityscan.plans.jobs import cluster_point_folder
from densityscan.sources import sinks, traces
from densityscan.sources.lines import read_lines
from densityscan.sources.traces import load_trace_folder

HEADER = '"ts";"lat";"lon";"alt";"heading";"speed"'


def put(folder, name, text):
    path = pathlib.Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_line_numbers_of_split_files(spark, out_dir):
    """Files much larger than a task's part, with odd names and line ends."""
    texts = {
        "a b+c%20.txt": "".join(f"line {k} {'x' * (k % 50)}\n" for k in range(3000)),
        "deep/er/é.txt": "\n\nthird\r\nno newline at the end",
        "deep/one.txt": "\n",
        "empty.txt": "",
    }
    for name, text in texts.items():
        put(out_dir, name, text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        rows = read_lines(spark, out_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(n, k + 1, line) for n, t in texts.items() for k, line in enumerate(t.removesuffix("\n").split("\n")) if t}
    assert {(r.file_name, r.line_no, r.line) for r in rows} == want
    assert len(rows) == len(want) == len({r.line_id for r in rows})
    assert min(r.line_id for r in rows) >= 0


def test_report_per_point_file(spark, out_dir):
    put(out_dir, "in/a.csv", "0,0\n0,1\n1,0\n\nn/a,3\n")
    put(out_dir, "in/b.csv", "1,1\n50,50\n1,2,3\n")
    put(out_dir, "in/c.csv", "")
    put(out_dir, "in/d.csv", "NaN,0\n")
    got = cluster_point_folder(spark, f"{out_dir}/in", f"{out_dir}/out", eps=1.0, min_pts=3)
    assert sorted(map(tuple, got.collect())) == [("a.csv", 3, 2, 3, 0), ("b.csv", 2, 1, 1, 1), ("d.csv", 0, 1, 0, 0)]
    points = sinks.read_labeled_points(spark, f"{out_dir}/out/points", 2).collect()
    assert {tuple(p.coords) for p in points if p.cluster_id == 0} == {(50.0, 50.0)}
    assert len({p.cluster_id for p in points}) == 2
    assert spark.read.parquet(f"{out_dir}/out/rejected").where("reason = 'number'").count() == 2
    with pytest.raises(ValueError):
        cluster_point_folder(spark, f"{out_dir}/in", f"{out_dir}/bad", eps=-1.0)


def test_deliveries_of_exports(spark, out_dir):
    """A later run adds only the new files."""
    folder, table = f"{out_dir}/exports", f"{out_dir}/table"
    pathlib.Path(folder).mkdir()
    assert load_trace_folder(spark, folder, table).count() == 0
    put(folder, "dev_1/x.csv", f'{HEADER}\n"2026-03-02 08:00:00.5";"37,1";"-8.9";"";"x";"50"\r\n\n"bad"\n')
    first = {tuple(r) for r in load_trace_folder(spark, folder, table).collect()}
    assert {(r[1], r[2], r[3], r[5]) for r in first} == {(2, True, None, 37.1), (4, False, "fields", None)}
    put(folder, "dev_2/x.csv", f'{HEADER}\n"2026-03-02 08:00:00";"1";"2";"3";"4";"5"\n')
    for _ in range(2):
        rows = load_trace_folder(spark, folder, table).collect()
        assert len(rows) == 3
        assert first < {tuple(r) for r in rows}


def test_first_load_takes_the_folder_and_later_ones_the_new_files(spark, out_dir, monkeypatch):
    """Many thousand files are not listed one by one when all of them are new."""
    asked = []

    def recorded(session, folder, paths=None):
        asked.append(paths and [p.rsplit("/", 1)[1] for p in paths])
        return read_lines(session, folder, paths)

    monkeypatch.setattr(traces, "read_lines", recorded)
    for name in ("x.csv", "y.csv"):
        put(f"{out_dir}/in", name, f'{HEADER}\n"2026-03-02 08:00:00";"1";"2";"3";"4";"5"\n')
        load_trace_folder(spark, f"{out_dir}/in", f"{out_dir}/table")
    assert asked == [None, ["y.csv"]]
