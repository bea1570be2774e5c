"""k-means on pickup coordinates: split, fit, refine, score.

Features are (lat, lon) in raw degrees, unscaled; distance is squared
Euclidean.  Only centres ever travel to the driver (k rows per iteration).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.geo import (Centers, usable_point, center_coordinate, nearest_center_id, nearest_distance2,
                                    squared_distance)
from ridegrid.operators.enrich import assign_with_center

SPLIT_SEED = 5043


def split_label(file_name: str = "file_name", line_no: str = "line_no", seed: int = SPLIT_SEED,
                train_percent: int = 70):
    """'train' or 'test' from a hash of the row's identity, independent of partitioning.

    h = first 8 hex digits of md5('<seed>:<file_name>:<line_no>') as an unsigned
    integer; train when h mod 100 < train_percent.
    """
    ident = F.concat(F.lit(f"{seed}:"), F.col(file_name), F.lit(":"), F.col(line_no).cast("string"))
    h = F.conv(F.substring(F.md5(ident), 1, 8), 16, 10).cast("long")
    return F.when(h % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def with_split(history: DataFrame, seed: int = SPLIT_SEED, train_percent: int = 70) -> DataFrame:
    return history.withColumn("split", split_label(seed=seed, train_percent=train_percent))


def with_value_split(points: DataFrame) -> DataFrame:
    """Split rows that have no line identity by a hash of their own values; equal rows share a side."""
    named = points.select("*", F.lit("").alias("file_name"), F.xxhash64("dt", "lat", "lon", "base").alias("line_no"))
    return with_split(named).drop("file_name", "line_no")


def features(df: DataFrame, cols=("lat", "lon"), out: str = "features") -> DataFrame:
    """Assemble the unscaled feature vector [lat, lon]."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def fit_kmeans(train: DataFrame, k: int = 10, max_iter: int = 10, seed: int = SPLIT_SEED):
    """Fit MLlib k-means on [lat, lon]; the input is persisted while fitting."""
    from pyspark.ml.clustering import KMeans
    data = features(train.select("lat", "lon")).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                       predictionCol="cid", distanceMeasure="euclidean").fit(data)
    finally:
        data.unpersist()
    return model


def save_model(model, path: str) -> None:
    """Save the model in the folder ``path``, in place of the one that is there.

    The new model is written beside the folder first and swapped in by renaming, so a write that fails leaves the
    old one in place.  The old model is kept beside it as ``<path>.before-<id>``; nothing is deleted.
    """
    spark = SparkSession.getActiveSession()
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    model.write().save(f"{path}.new-{run}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(target) and not system.rename(target, hadoop.Path(f"{path}.before-{run}")):
        raise RuntimeError(f"cannot move the old model away from {path}")
    if not system.rename(hadoop.Path(f"{path}.new-{run}"), target):
        raise RuntimeError(f"cannot move the new model to {path}")


def model_of(spark: SparkSession, centers: Centers):
    """A ``KMeansModel`` with given centres, whose positions are the centres' places in order of cid."""
    from pyspark.ml.clustering import KMeansModel
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    vectors = jvm.java.util.ArrayList()
    for _, lat, lon in centers.rows:
        values = gateway.new_array(jvm.double, 2)
        values[0], values[1] = lat, lon
        vectors.add(jvm.org.apache.spark.mllib.linalg.Vectors.dense(values))
    inner = jvm.org.apache.spark.mllib.clustering.KMeansModel(vectors)
    model = KMeansModel(jvm.org.apache.spark.ml.clustering.KMeansModel(f"KMeans_{uuid.uuid4().hex[:12]}", inner))
    return model.setFeaturesCol("features").setPredictionCol("cid")


def nearest_sums(points: DataFrame, centers: Centers) -> list:
    """``cid, points, lat, lon`` per centre that has points: how many are nearest to it, and their coordinate sums.

    The centres go to the tasks as data and each batch of points is reduced there, so steps with other centres
    share one compiled plan.  Ties go to the lower cid; coordinates must be neither NULL nor NaN.
    """
    cids, clat, clon = (np.array(column) for column in zip(*centers.rows, strict=True))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lat, lon = batch["lat"].to_numpy(), batch["lon"].to_numpy()
            least, nearest = np.full(len(batch), np.inf), np.zeros(len(batch), np.int64)
            for i in range(len(cids)):
                dlat, dlon = lat - clat[i], lon - clon[i]
                distance = dlat * dlat + dlon * dlon
                closer = distance < least
                least[closer], nearest[closer] = distance[closer], i
            yield pd.DataFrame({"cid": cids, "points": np.bincount(nearest, minlength=len(cids)),
                                "lat": np.bincount(nearest, lat, len(cids)),
                                "lon": np.bincount(nearest, lon, len(cids))})

    return (points.mapInPandas(reduce, "cid int, points long, lat double, lon double").where("points > 0")
            .groupBy("cid").agg(F.sum("points").alias("points"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
            .collect())


def lloyd_refine(points: DataFrame, start: Centers, iterations: int = 10) -> tuple[Centers, DataFrame]:
    """Exactly ``iterations`` Lloyd steps from ``start``; empty clusters keep their centre.

    Each step is one distributed aggregation; only a sum per centre comes back to the driver.
    Returns the final centres and the per-cluster point counts under them.
    """
    data = (points.select("lat", "lon").where(usable_point(F.col("lat"), F.col("lon")))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        centers = start
        for _ in range(iterations):
            moved = {r["cid"]: (r["lat"] / r["points"], r["lon"] / r["points"]) for r in nearest_sums(data, centers)}
            centers = Centers.of((cid, *moved.get(cid, (clat, clon))) for cid, clat, clon in centers.rows)
        counts = {r["cid"]: r["points"] for r in nearest_sums(data, centers)}
        rows = [(*center, counts.get(center[0], 0)) for center in centers.rows]
        result = points.sparkSession.createDataFrame(rows, "cid int, clat double, clon double, points bigint")
    finally:
        data.unpersist()
    return centers, result


def cost_by_model(points: DataFrame, models: dict[str, Centers]) -> DataFrame:
    """Test-point count and summed squared distance to the nearest centre, per model.

    All models are scored in one pass over the points (one column each).
    """
    lat, lon = F.col("lat"), F.col("lon")
    cols = [nearest_distance2(lat, lon, c).alias(f"_d{i}") for i, c in enumerate(models.values())]
    sums = points.select(*cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_d{i}").alias(f"_s{i}") for i in range(len(models))])
    rows = F.array(*(F.struct(F.lit(mid).alias("model_id"), F.col(f"_s{i}").cast("double").alias("cost"))
                     for i, mid in enumerate(models)))
    return sums.select(F.explode(rows).alias("row"), "_n").select(
        "row.model_id", F.col("_n").cast("long").alias("points"), "row.cost")


def cluster_spread(points: DataFrame, centers: Centers) -> DataFrame:
    """Size, mean and largest distance (degrees) from the centre, per cluster."""
    usable = points.where(usable_point(F.col("lat"), F.col("lon")))
    scored = assign_with_center(usable, centers).withColumn("dist", F.sqrt("d2"))
    return (scored.groupBy("cid")
            .agg(F.count(F.lit(1)).alias("points"), F.avg("dist").alias("mean_dist"),
                 F.max("dist").alias("max_dist")))


def center_drift(new: DataFrame, old: Centers) -> DataFrame:
    """Each new centre's nearest old centre and the distance between them."""
    old_cid = nearest_center_id(F.col("clat"), F.col("clon"), old)
    matched = new.select("cid", "clat", "clon", old_cid.alias("old_cid"))
    olat = center_coordinate(F.col("old_cid"), old, "clat")
    olon = center_coordinate(F.col("old_cid"), old, "clon")
    return matched.select("cid", "old_cid",
                          F.sqrt(squared_distance(F.col("clat"), F.col("clon"), olat, olon)).alias("shift"))
