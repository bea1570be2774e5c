"""Nearest-centre assignment on raw degrees.

Distance is squared Euclidean distance on (latitude, longitude) in degrees,
unscaled, exactly as k-means trained it.  Ties go to the lower cluster id.
Points with a NULL or NaN coordinate get no centre (NULL), never cluster 0.

A model is a handful of centres, so they are held on the driver as literals and
compiled into one ``array_min`` expression: no join, no Python, and the
expression lives inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.schemas import CENTER


@dataclass(frozen=True)
class Centers:
    """The centres of one model: ``(cid, clat, clon)`` ordered by cid."""

    rows: tuple[tuple[int, float, float], ...]

    def __post_init__(self):
        ids = [r[0] for r in self.rows]
        if len(set(ids)) != len(ids):
            raise ValueError("cluster ids must be unique within a model")

    def __len__(self) -> int:
        return len(self.rows)

    @classmethod
    def of(cls, rows) -> "Centers":
        return cls(tuple(sorted((int(c), float(a), float(b)) for c, a, b in rows)))

    @classmethod
    def from_frame(cls, centers: DataFrame) -> "Centers":
        """Collect a ``(cid, clat, clon)`` frame: one row per centre of a model."""
        rows = centers.select("cid", "clat", "clon").collect()
        return cls.of((r["cid"], r["clat"], r["clon"]) for r in rows)

    @classmethod
    def from_model(cls, model) -> "Centers":
        """Centres of a fitted ``KMeansModel``; cid is the position in the model."""
        return cls.of((i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The centres as a small cluster dimension table ``(cid, clat, clon)``."""
        return spark.createDataFrame(list(self.rows), CENTER)


def usable_point(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not NaN."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def squared_distance(lat: Column, lon: Column, clat: Column, clon: Column) -> Column:
    """(lat - clat)^2 + (lon - clon)^2, written as products so results are exact."""
    dlat = lat - clat
    dlon = lon - clon
    return dlat * dlat + dlon * dlon


def nearest_center(lat: Column, lon: Column, centers: Centers) -> Column:
    """Struct ``(d2, cid, clat, clon)`` of the nearest centre, or NULL.

    ``array_min`` orders structs field by field, so equal distances resolve to
    the lower cid.  Extract one field only per expression (see
    ``nearest_center_id``): Catalyst inlines this expression once per
    extracted field.
    """
    if len(centers) == 0:
        raise ValueError("a model needs at least one centre")
    candidates = [
        F.struct(squared_distance(lat, lon, F.lit(clat), F.lit(clon)).alias("d2"),
                 F.lit(cid).cast("int").alias("cid"),
                 F.lit(clat).alias("clat"),
                 F.lit(clon).alias("clon"))
        for cid, clat, clon in centers.rows
    ]
    return F.when(usable_point(lat, lon), F.array_min(F.array(*candidates)))


def nearest_center_id(lat: Column, lon: Column, centers: Centers) -> Column:
    """Id of the nearest centre (ties to the lower id); NULL for NULL or NaN points."""
    return nearest_center(lat, lon, centers).getField("cid")


def center_coordinate(cid: Column, centers: Centers, axis: str) -> Column:
    """``clat`` or ``clon`` of centre ``cid`` by lookup in the model (NULL if unknown)."""
    index = 1 if axis == "clat" else 2
    out = None
    for row in centers.rows:
        branch = (F.when if out is None else out.when)(cid == F.lit(row[0]), F.lit(row[index]))
        out = branch
    return out


def nearest_distance2(lat: Column, lon: Column, centers: Centers) -> Column:
    """Squared distance to the nearest centre, NULL for unusable points."""
    return nearest_center(lat, lon, centers).getField("d2")
