"""A trained clustering: every labelled point plus the settings, saved as a folder.

Layout of a saved model: ``<path>/points`` (Parquet: ``point_id``, the
coordinate columns, ``measure``, ``cluster_id``) and ``<path>/settings``
(one JSON line). Both are written through Spark, so the folder can live on
any shared file system.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.functions.distance import Metric
from densityscan.operators import clustering, predict as predict_mod
from densityscan.settings import DbscanSettings


@dataclass
class DbscanModel:
    points: DataFrame
    settings: DbscanSettings
    coords: str | tuple[str, ...] = ("lat", "lon")
    dims: int | None = None  # of an array column of coordinates

    def predict(
        self, queries: DataFrame, query_coords: str | Sequence[str] | None = None, query_id: str = "probe_id"
    ) -> DataFrame:
        """Cluster each query row would join, -1 for a new cluster, 0 for noise."""
        return predict_mod.predict(
            self.points, queries, self.settings, self.coords, query_coords, query_id, self.dims
        )

    def noise_points(self) -> DataFrame:
        return clustering.noise_points(self.points)

    def clustered_points(self) -> DataFrame:
        return clustering.clustered_points(self.points)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write points and settings; an existing folder is an error unless ``overwrite``."""
        mode = "overwrite" if overwrite else "errorifexists"
        self.points.write.mode(mode).parquet(f"{path}/points")
        meta = dict(self.settings.to_dict(), coords=self.coords, dims=self.dims)
        spark = self.points.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(mode).text(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, metric: Metric | None = None) -> DbscanModel:
        """Read a saved model. ``metric`` is needed if it was trained with one that is not built in."""
        meta = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        coords = meta["coords"] if isinstance(meta["coords"], str) else tuple(meta["coords"])
        points = spark.read.parquet(f"{path}/points")
        return cls(points, DbscanSettings.from_dict(meta, metric), coords, meta.get("dims"))


def train(
    points: DataFrame,
    settings: DbscanSettings | None = None,
    coords: str | Sequence[str] = ("lat", "lon"),
    measure: str | None = "measure",
    dims: int | None = None,
) -> DbscanModel:
    """Cluster ``points`` (``point_id`` + coordinates [+ measure]) into a model.

    Coordinates are named columns, or one array column of ``dims`` entries.
    """
    settings = settings or DbscanSettings()
    coords = coords if isinstance(coords, str) else tuple(coords)
    cols = ["point_id", *([coords] if isinstance(coords, str) else coords)] + ([measure] if measure else [])
    labelled = clustering.dbscan(points.select(*cols), coords, settings, dims)
    if measure and measure != "measure":
        labelled = labelled.withColumnRenamed(measure, "measure")
    elif not measure:
        labelled = labelled.withColumn("measure", F.lit(0.0))
    return DbscanModel(labelled, settings, coords, dims)
