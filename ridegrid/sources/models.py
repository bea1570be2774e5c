"""Saved clustering models: a table of centre sets, or an MLlib model folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.geo import Centers


def model_centers(center_sets: DataFrame, model_id: str) -> DataFrame:
    """Centres of one model as a dimension table ``(cid, clat, clon)``.

    The row count is the model's own size, whatever k it was trained with.
    """
    return (center_sets.where(F.col("model_id") == model_id)
            .select(F.col("cid").cast("int"), F.col("clat").cast("double"), F.col("clon").cast("double"))
            .dropDuplicates(["cid"]))


def load_centers(center_sets: DataFrame, model_id: str) -> Centers:
    """Collect one model's centres (size-checked) for use in column expressions."""
    centers = Centers.from_frame(model_centers(center_sets, model_id))
    if len(centers) == 0:
        raise ValueError(f"no centres saved for model {model_id!r}")
    return centers


def model_ids(center_sets: DataFrame) -> list[str]:
    """Ids of the saved models, oldest first (by ``trained_at``)."""
    rows = (center_sets.groupBy("model_id").agg(F.min("trained_at").alias("t"))
            .orderBy("t", "model_id").collect())
    return [r["model_id"] for r in rows]


def load_model(spark: SparkSession, model_dir: str):
    """The ``KMeansModel`` saved in ``model_dir``."""
    from pyspark.ml.clustering import KMeansModel
    return KMeansModel.load(model_dir)


def load_model_centers(spark: SparkSession, model_dir: str) -> Centers:
    """Centres of the saved ``KMeansModel`` in ``model_dir``; loaded once."""
    return Centers.from_model(load_model(spark, model_dir))
