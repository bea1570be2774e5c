"""Enrichment: nearest centre, centre coordinates and row key.

``enrich`` is one stateless DataFrame -> DataFrame function, so the batch
backfill and the live stream share exactly the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.geo import (Centers, center_coordinate, nearest_center_id, squared_distance,
                                    usable_point)
from ridegrid.functions.keys import row_key
from ridegrid.schemas import ENRICHED_COLUMNS


def assign_nearest(df: DataFrame, centers: Centers, lat: str = "lat", lon: str = "lon",
                   out: str = "cid") -> DataFrame:
    """Add the id of the nearest centre (NULL for NULL or NaN coordinates)."""
    return df.withColumn(out, nearest_center_id(F.col(lat), F.col(lon), centers))


def with_center_coordinates(df: DataFrame, centers: Centers, cid: str = "cid") -> DataFrame:
    """Add ``clat``/``clon`` of each row's centre by lookup in the model's k centres.

    This is the join with the cluster dimension table written as an
    expression: the table has k rows, so a CASE on the id replaces a broadcast
    join and costs nothing per micro-batch.
    """
    return (df.withColumn("clat", center_coordinate(F.col(cid), centers, "clat"))
            .withColumn("clon", center_coordinate(F.col(cid), centers, "clon")))


def assign_with_center(df: DataFrame, centers: Centers, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``cid``, ``clat``, ``clon`` and the squared distance ``d2`` of the nearest centre."""
    scored = with_center_coordinates(assign_nearest(df, centers, lat, lon), centers)
    return scored.withColumn("d2", squared_distance(F.col(lat), F.col(lon), F.col("clat"), F.col("clon")))


def attach_centers(df: DataFrame, centers: DataFrame, size_bound: int = 100_000) -> DataFrame:
    """Inner equi-join on ``cid`` with the centre table; rows without a centre drop out.

    A centre table of up to ``size_bound`` rows is broadcast, so the pickups
    are not shuffled; beyond that Spark chooses the join.
    """
    centers = centers.select("cid", "clat", "clon")
    small = centers.limit(size_bound + 1).count() <= size_bound
    return df.join(F.broadcast(centers) if small else centers, "cid", "inner")


def with_row_key(joined: DataFrame, tiebreak: str | None = None) -> DataFrame:
    """Add ``_id = <cid>_<rdt>`` (optionally ``_<tiebreak>``)."""
    tb = F.col(tiebreak) if tiebreak else None
    return joined.withColumn("_id", row_key(F.col("cid"), F.col("rdt"), tb))


def enrich(messages: DataFrame, centers: Centers, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages -> enriched rows ``_id, dt, lat, lon, base, cid, clat, clon``.

    ``keep`` names extra input columns to carry along (e.g. partition, offset).
    """
    keep = keep or []
    usable = messages.where(usable_point(F.col("lat"), F.col("lon")))
    assigned = assign_nearest(usable, centers)
    keyed = with_row_key(with_center_coordinates(assigned, centers))
    return keyed.select(*keep, *ENRICHED_COLUMNS)
