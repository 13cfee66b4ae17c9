import random

import pytest
from pyspark.sql import functions as F

from densityscan.operators import clustering
from densityscan.operators.components import connected_components
from densityscan.operators.neighbors import neighbor_pairs, pair_count
from densityscan.settings import DbscanSettings

from . import brute


def line(spark, xs, ys=None):
    ys = ys or [0.0] * len(xs)
    return spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))], "point_id long, x double, y double"
    )


def labels_of(df):
    return {r["point_id"]: r["cluster_id"] for r in df.collect()}


def test_contested_border_does_not_fuse(spark):
    pts = line(spark, [-1.75, -1.5, -1.25, -1, 0, 1, 1.25, 1.5, 1.75])
    got = labels_of(clustering.dbscan(pts, ["x", "y"], DbscanSettings(eps=1.0, min_pts=4)))
    assert [got[i] for i in range(9)] == [1, 1, 1, 1, 1, 6, 6, 6, 6]


def test_coincident_points_count_each_other(spark):
    pts = line(spark, [5, 5, 5])
    s = DbscanSettings(eps=1.0, min_pts=3)
    roles = clustering.point_roles(pts, ["x", "y"], s).collect()
    assert {r["n_neighbors"] for r in roles} == {3}
    assert set(labels_of(clustering.dbscan(pts, ["x", "y"], s)).values()) == {1}


def test_invalid_settings():
    for eps in (0.0, -1.0, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            DbscanSettings(eps=eps)
    with pytest.raises(ValueError):
        DbscanSettings(min_pts=0)


def test_empty_input_gives_empty_output(spark):
    pts = spark.createDataFrame([], "point_id long, x double, y double")
    assert clustering.dbscan(pts, ["x", "y"], DbscanSettings(eps=1.0)).count() == 0


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev", "canberra"])
@pytest.mark.parametrize("dims", [1, 2, 3])
def test_matches_brute_force(spark, metric, dims):
    rng = random.Random(dims * 7 + len(metric))
    pts = {}
    for i in range(160):
        # a few dense blobs plus noise, with repeated points
        if i % 9 == 0 and i:
            pts[i] = pts[i - 1]
            continue
        c = rng.choice([1.0, 4.0, 9.0])
        pts[i] = tuple(c + rng.gauss(0, 0.6) for _ in range(dims))
    eps, min_pts = (0.02 if metric == "canberra" else 0.5), 4
    cols = [f"c{j}" for j in range(dims)]
    df = spark.createDataFrame([(i, *p) for i, p in pts.items()], ["point_id", *cols])
    s = DbscanSettings(eps=eps, min_pts=min_pts, metric=metric)
    expect = brute.dbscan(pts, eps, min_pts, metric)
    assert labels_of(clustering.dbscan(df, cols, s)) == expect
    expect_noise = brute.dbscan(pts, eps, min_pts, metric, border_as_noise=True)
    assert labels_of(clustering.dbscan(df, cols, s.with_border_as_noise())) == expect_noise


def test_high_dimensional_array_coordinates(spark):
    rng = random.Random(5)
    dims = 8
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(3)]
    pts = {i: tuple(rng.choice(centres)[j] + rng.gauss(0, 0.15) for j in range(dims)) for i in range(120)}
    df = spark.createDataFrame([(i, list(p)) for i, p in pts.items()], "point_id long, coords array<double>")
    s = DbscanSettings(eps=0.45, min_pts=4)
    assert labels_of(clustering.dbscan(df, "coords", s, dims=dims)) == brute.dbscan(pts, 0.45, 4)


def test_labels_do_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    rows = [(i, rng.uniform(0, 10), rng.uniform(0, 10)) for i in range(400)]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    s = DbscanSettings(eps=0.6, min_pts=3)
    a = labels_of(clustering.dbscan(df, ["x", "y"], s))
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(13)
    assert labels_of(clustering.dbscan(shuffled, ["x", "y"], s)) == a


def test_grouped_clustering_keeps_groups_apart(spark):
    rows = [(i, i % 2, float(i // 2), 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "point_id long, g int, x double, y double")
    got = labels_of(clustering.dbscan(df, ["x", "y"], DbscanSettings(eps=1.0, min_pts=2), by=["g"]))
    assert got == {i: 1 + (i % 2) for i in range(10)}


def test_long_chain_is_one_cluster(spark):
    n = 20_000
    df = spark.range(n).select(F.col("id").alias("point_id"), F.col("id").cast("double").alias("x"))
    lab = clustering.dbscan(df, ["x"], DbscanSettings(eps=1.0, min_pts=2))
    assert lab.agg(F.min("cluster_id"), F.max("cluster_id")).first() == (1, 1)


def test_dense_spot_without_pairs(spark):
    n = 100_000
    df = spark.range(n).select(F.col("id").alias("point_id"), F.lit(3.0).alias("x"), F.lit(4.0).alias("y"))
    lab = clustering.dbscan(df, ["x", "y"], DbscanSettings(eps=1.0, min_pts=3))
    assert lab.agg(F.min("cluster_id"), F.max("cluster_id"), F.count("*")).first() == (1, 1, n)
    assert pair_count(df, ["x", "y"], 1.0).first()["n_pairs"] == n * (n - 1) // 2


def test_neighbor_pairs_expand_coincident_points(spark):
    pts = line(spark, [0, 0, 0.5, 3])
    got = sorted(tuple(r) for r in neighbor_pairs(pts, ["x", "y"], 1.0).collect())
    assert got == [(0, 1, 0.0), (0, 2, 0.5), (1, 2, 0.5)]


def test_connected_components_of_a_shuffled_path(spark):
    rng = random.Random(3)
    ids = list(range(3000))
    rng.shuffle(ids)
    edges = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(len(ids) - 1)], "src long, dst long")
    cc = connected_components(edges)
    assert cc.count() == 3000
    assert cc.agg(F.max("root")).first()[0] == 0


def test_dense_cells_linked_only_through_non_witness_points(spark):
    # cells of side eps/sqrt(2) = 0.707 split into sub-cells of 0.177: the
    # lowest ids (the witnesses) sit far apart, the linking pair does not
    pts = {1: (0.54, 0.0), 5: (0.70, 0.0), 2: (1.68, 0.0), 6: (1.60, 0.0), 9: (5.0, 5.0)}
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in pts.items()], "point_id long, x double, y double")
    s = DbscanSettings(eps=1.0, min_pts=2)
    assert labels_of(clustering.dbscan(df, ["x", "y"], s)) == brute.dbscan(pts, 1.0, 2) == {1: 2, 5: 2, 2: 2, 6: 2, 9: 0}


def test_dense_spot_next_to_sparse_points(spark):
    rng = random.Random(12)
    pts = {}
    for i in range(300):
        pts[i] = (round(rng.gauss(0, 0.05), 3), round(rng.gauss(0, 0.05), 3))
    for i in range(300, 360):
        pts[i] = (rng.uniform(-2, 2), rng.uniform(-2, 2))
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in pts.items()], "point_id long, x double, y double")
    for mp in (3, 5):
        s = DbscanSettings(eps=0.3, min_pts=mp)
        assert labels_of(clustering.dbscan(df, ["x", "y"], s)) == brute.dbscan(pts, 0.3, mp)


def test_settings_are_compared_on_one_table(spark):
    pts = line(spark, [0, 1, 2, 3, 10, 11.5])
    choices = [DbscanSettings(eps=e, min_pts=m) for e, m in ((1.0, 3), (1.5, 2), (0.5, 2))]
    got = {tuple(r) for r in clustering.compare_settings(pts, ["x", "y"], choices).collect()}
    assert got == {(1.0, 3, 1, 2, 2, 2, 4), (1.5, 2, 2, 6, 0, 0, 4), (0.5, 2, 0, 0, 0, 6, 0)}
