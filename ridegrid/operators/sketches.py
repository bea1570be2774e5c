"""Approximate per-cluster statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_spots(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (lat, lon) pairs per cluster."""
    spot = F.xxhash64("lat", "lon")
    return df.groupBy("cid").agg(F.approx_count_distinct(spot, rsd).cast("double").alias("spots"))


def approx_distance_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of distance to the stored centre, per cluster.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data; rank error is at most 1/accuracy of the group.
    """
    dist = F.sqrt((F.col("lat") - F.col("clat")) * (F.col("lat") - F.col("clat"))
                  + (F.col("lon") - F.col("clon")) * (F.col("lon") - F.col("clon")))
    q = F.percentile_approx(dist, [0.5, 0.9], accuracy)
    return (df.groupBy("cid").agg(q.alias("q"))
            .select("cid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
