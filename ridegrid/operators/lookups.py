"""Lookups on the keyed table.

Row keys compare as text: ``_id <= '1'`` keeps only cluster 0 (``1_...`` and
``10_...`` both sort above ``'1'``), and a prefix ``'9'`` also matches
cluster 90.  Use ``cid`` for an exact cluster.  All of these predicates reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_bbox(df: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Points strictly inside the box; edges, NULL and NaN are outside."""
    lat, lon = F.col("lat"), F.col("lon")
    inside = (lat > lat_min) & (lat < lat_max) & (lon > lon_min) & (lon < lon_max)
    return df.where(inside & ~F.isnan(lat) & ~F.isnan(lon))


def key_range(df: DataFrame, lo: str | None = None, hi: str | None = "1") -> DataFrame:
    """Rows whose key lies in ``[lo, hi]`` as text (binary order)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("_id") >= lo)
    if hi is not None:
        cond = cond & (F.col("_id") <= hi)
    return df.where(cond)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, so results repeat)."""
    return df.orderBy("_id").limit(n)


def find_by_cluster(df: DataFrame, cid: int = 9, limit: int = 10) -> DataFrame:
    return first_rows(df.where(F.col("cid") == cid), limit)


def find_by_base_and_key(df: DataFrame, base: str = "Q10058", prefix: str = "9", limit: int = 10) -> DataFrame:
    """Exact base AND key starting with ``prefix`` (a plain prefix, no wildcards)."""
    return first_rows(df.where((F.col("base") == base) & F.col("_id").startswith(prefix)), limit)


def to_key_value(df: DataFrame, key: str = "base", value: str = "lat") -> DataFrame:
    """Two columns as outgoing text ``key`` and ``value``; doubles as shortest text."""
    from ridegrid.functions.keys import shortest_double_text
    field_type = dict(df.dtypes)[value]
    v = shortest_double_text(F.col(value)) if field_type == "double" else F.col(value).cast("string")
    return df.select(F.col(key).cast("string").alias("key"), v.alias("value"))
