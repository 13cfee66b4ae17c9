"""Physical plans: distance joins are equi-joins, scans read only the columns they need."""

import os

import pytest

from densityscan.operators.neighbors import neighbor_pairs, position_pairs
from densityscan.operators.points import collapse_positions, normalize
from densityscan.sources.fixes import clean_fixes, read_table

NESTED = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev", "canberra"])
def test_distance_self_join_is_an_equi_join(spark, metric):
    df = spark.createDataFrame([(i, float(i), float(i % 7)) for i in range(50)], "point_id long, x double, y double")
    norm, layout = normalize(df, ["x", "y"])
    pairs = position_pairs(collapse_positions(norm, layout), layout, 0.5, metric)
    plan = plan_of(pairs)
    assert not any(n in plan for n in NESTED)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    fixes = read_table(spark, os.path.join(data_dir, "sf0.001"), "gps_fixes")
    pts = clean_fixes(fixes).select("point_id", "lat", "lon")
    plan = plan_of(pts)
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("provider", "accuracy_m", "altitude", "heading", "satellites", "trip_id"):
        assert unused not in read
    pairs = neighbor_pairs(pts, ["lat", "lon"], 1e-4)
    assert not any(n in plan_of(pairs) for n in NESTED)
