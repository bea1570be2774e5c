"""Counts behind the pickup reports.

Every report is one hash aggregation: Spark counts partially in each task and
shuffles only partial counts, so a very busy cluster, base or stand coordinate
does not concentrate rows in one task.  Ties are always broken by the group
keys so repeated runs return the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_of(dt: str = "dt") -> Column:
    return F.hour(F.col(dt)).alias("hr")


def day_of(dt: str = "dt") -> Column:
    return F.dayofmonth(F.col(dt)).alias("day")


def grouped_counts(df: DataFrame, *keys: Column | str, name: str = "ct") -> DataFrame:
    """Rows per group (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked(counts: DataFrame, keys: list[str], count: str = "ct", n: int | None = None) -> DataFrame:
    """Most first, ties by the group keys; ``n`` keeps a top-n (a TakeOrderedAndProject)."""
    out = counts.orderBy(F.col(count).desc(), *[F.col(k).asc_nulls_first() for k in keys])
    return out.limit(n) if n else out


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def cluster_counts(df: DataFrame) -> DataFrame:
    return ranked(grouped_counts(df, "cid"), ["cid"])


def cluster_counts_sql(spark, view: str) -> DataFrame:
    """Rows per cluster through SQL on a registered view (``count(cid)`` skips NULL ids)."""
    return spark.sql(f"SELECT cid, count(cid) AS count FROM {view} GROUP BY cid")


def cluster_peak_hours(df: DataFrame, cid: int = 0) -> DataFrame:
    """Hours of day ranked by pickups for one cluster, selected by its key prefix.

    Cluster 0 is exactly the keys at or below '1'; other clusters use the
    prefix ``<cid>_``.  Both reach the Parquet scan as pushed filters.
    """
    from ridegrid.operators.lookups import key_range
    selected = key_range(df, hi="1") if cid == 0 else df.where(F.col("_id").startswith(f"{cid}_"))
    return hour_cluster_counts(selected)


def cluster_base_counts(df: DataFrame) -> DataFrame:
    return ranked(grouped_counts(df, "cid", "base"), ["cid", "base"])


def hour_cluster_counts(df: DataFrame) -> DataFrame:
    return ranked(grouped_counts(df, hour_of(), "cid"), ["hr", "cid"])


def hour_counts(df: DataFrame) -> DataFrame:
    return grouped_counts(df, hour_of())


def day_cluster_counts(df: DataFrame) -> DataFrame:
    return grouped_counts(df, day_of(), "cid")


def day_hour_cluster_counts(df: DataFrame) -> DataFrame:
    return ranked(grouped_counts(df, day_of(), hour_of(), "cid"), ["day", "hr", "cid"])


def date_cluster_counts(df: DataFrame) -> DataFrame:
    """Per calendar date (months kept apart) and cluster."""
    return grouped_counts(df, F.to_date("dt").alias("date"), "cid")


def timestamp_cluster_counts(df: DataFrame, limit: int = 100) -> DataFrame:
    """Per exact time and cluster; the first ``limit`` groups by time, then cluster."""
    counts = grouped_counts(df, "dt", "cid")
    return counts.orderBy(F.col("dt").asc_nulls_first(), F.col("cid").asc_nulls_first()).limit(limit)


def windowed_cluster_counts(df: DataFrame, length: str = "1 hour") -> DataFrame:
    """Tumbling event-time windows over absolute time; rows without a time are left out."""
    w = F.window("dt", length)
    return (df.where(F.col("dt").isNotNull())
            .groupBy("cid", w.alias("w")).agg(F.count(F.lit(1)).alias("ct"))
            .select("cid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct"))


def peak_hour_per_cluster(df: DataFrame) -> DataFrame:
    """Busiest hour of day per cluster; ties go to the lower hour.

    Two aggregations (hour counts, then a ``max`` over ``(ct, -hr)``) instead of
    a ranking window, so no cluster's rows are gathered into one task.
    """
    counts = grouped_counts(df.where(F.col("dt").isNotNull()), hour_of(), "cid")
    best = F.max(F.struct(F.col("ct"), (-F.col("hr")).alias("neg_hr"))).alias("b")
    return (counts.groupBy("cid").agg(best)
            .select("cid", (-F.col("b.neg_hr")).cast("int").alias("hr"), F.col("b.ct").alias("ct")))


def top_spots(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` exact coordinates with most pickups; ties by lat, then lon."""
    counts = grouped_counts(df, "lat", "lon")
    return counts.orderBy(F.col("ct").desc(), F.col("lat").asc(), F.col("lon").asc()).limit(n)


def crosstab(df: DataFrame, row: Column | str, column: str, values: list, prefix: str = "c",
             row_name: str | None = None) -> DataFrame:
    """Counts pivoted to one column per value of ``column``; empty cells are 0.

    ``values`` are given, so the pivot needs no extra job to discover them.
    """
    grouped = df.groupBy(row).pivot(column, values).agg(F.count(F.lit(1)))
    row_cols = [c for c in grouped.columns if c not in {str(v) for v in values}]
    out = grouped.select(*row_cols, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long")
                                      .alias(f"{prefix}{v}") for v in values])
    if row_name:
        out = out.withColumnRenamed(row_cols[0], row_name)
    return out
