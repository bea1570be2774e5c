"""Historical pickups from landed CSV files.

Landed files arrive as a table of physical lines ``(file_name, line_no, line)``.
Line 1 of each file is the header ``pickup_time,lat,lon,base``.  Lines can be
landed twice; a ``(file_name, line_no)`` pair always carries the same text, so
each pair is read once.

Parsing and projection happen before the de-duplication: copies are
identical lines, so a ``distinct`` over the typed columns removes them.  The
shuffle then carries only typed values (not the raw line), it is a hash
aggregate with no buffers, and partial aggregation collapses copies map-side,
so even a file landed many times does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.parsing import (field, parse_once, split_fields, strip_cr, to_coordinate,
                                        to_pickup_time, unquote)
from ridegrid.schemas import TRIP

HISTORY_COLUMNS = ["file_name", "line_no", "dt", "lat", "lon", "base"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with the carriage return removed: no header, no blank lines.

    Adds ``text`` (the line without a trailing ``\\r``) and ``fields`` (its
    comma-separated fields; quotes are removed per field where one is read).
    """
    text = strip_cr(F.col("line"))
    return (lines
            .where(F.col("line_no") > 1)
            .withColumn("text", text)
            .where(~F.col("text").rlike(r"^ *\z"))
            .withColumn("fields", split_fields(F.col("text"))))


def _pickup(dt: Column, lat: Column, lon: Column, base: Column) -> dict[str, Column]:
    """Typed values of a line's first four fields."""
    base = unquote(base)
    return {"dt": to_pickup_time(unquote(dt)), "lat": to_coordinate(unquote(lat)), "lon": to_coordinate(unquote(lon)),
            "base": F.when(base != "", base)}


def _typed(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    parsed = _pickup(*(field(fields, i) for i in range(4))) | {"nfields": F.size(fields)}
    return parse_once(lines, parsed, ["file_name", "line_no", "text"])


def read_trip_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed pickups ``(file_name, line_no, dt, lat, lon, base)``, one per landed line.

    Fields go by position; extra fields are ignored and missing ones are NULL.
    A bad field becomes NULL and never drops the row: times not in
    ``yyyy-MM-dd HH:mm:ss`` form, non-numeric coordinates, empty bases.
    ``columns`` keeps only some typed columns (the line identity is always
    kept), so the copy-removing shuffle carries no more than a job needs.
    """
    keep = ["file_name", "line_no", *(columns or HISTORY_COLUMNS[2:])]
    return _typed(data_lines(lines)).select(*keep).distinct()


def reject_reason(nfields, dt, lat, lon, base):
    """First failing check of a data line, or NULL when the line is good."""
    return (F.when(nfields < 4, F.lit("fields"))
            .when(dt.isNull(), F.lit("dt"))
            .when(lat.isNull() | F.isnan(lat), F.lit("lat"))
            .when(lon.isNull() | F.isnan(lon), F.lit("lon"))
            .when(base.isNull(), F.lit("base")))


def trip_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation ``(file_name, line_no, line, reason)``.

    The reason is the first of: fewer than four fields, a bad time, a bad
    latitude (NaN included), a bad longitude, an empty base.
    """
    typed = _typed(data_lines(lines))
    reason = reject_reason(F.col("nfields"), F.col("dt"), F.col("lat"), F.col("lon"), F.col("base"))
    return (typed
            .select("file_name", "line_no", F.col("text").alias("line"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header into ``(dt, lat, lon, base)``, folders with all that lies below them.

    The four columns are declared, not inferred, and go by position.  Their text is parsed as that of landed
    lines is, so both ways give the same rows; quotes are removed per field and never join lines.
    """
    fields = (spark.read
              .schema(", ".join(f"{name} string" for name in TRIP.names))
              .option("header", True)
              .option("enforceSchema", True)
              .option("quote", "")
              .option("recursiveFileLookup", True)
              .csv(path))
    return parse_once(fields, _pickup(*map(F.col, TRIP.names)), [])


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed-lines table ``(file_name, line_no, line)``."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def history_points(history: DataFrame) -> DataFrame:
    """History rows with both coordinates present and not NaN."""
    return history.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                         & ~F.isnan("lat") & ~F.isnan("lon"))
