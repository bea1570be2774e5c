"""Exports: JSON lines and time-ordered scored pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_by_time(scored: DataFrame) -> DataFrame:
    """Scored pickups ``dt, lat, lon, base, cid`` in ascending time (NULL first).

    The other columns order pickups of one time, so that many without a time are spread over tasks.
    """
    return scored.select("dt", "lat", "lon", "base", "cid").orderBy(
        F.col("dt").asc_nulls_first(), "lat", "lon", "base", "cid")


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON lines to a new folder; one file only on request (it funnels the write into one task)."""
    (df.coalesce(1) if single_file else df).write.mode("errorifexists").json(path)
