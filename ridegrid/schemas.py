"""Record shapes used across the library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# A pickup as read from the historical CSV files (header pickup_time,lat,lon,base).
TRIP = StructType([
    StructField("dt", TimestampType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("base", StringType()),
])

# One record of the pickup topic.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# One cluster centre.
CENTER = StructType([
    StructField("cid", IntegerType()),
    StructField("clat", DoubleType()),
    StructField("clon", DoubleType()),
])

# A row of the keyed pickup table.
ENRICHED = StructType([
    StructField("_id", StringType()),
    StructField("dt", TimestampType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("base", StringType()),
    StructField("cid", IntegerType()),
    StructField("clat", DoubleType()),
    StructField("clon", DoubleType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# Ordering columns kept next to each keyed-table row so the latest record per
# key can be chosen at read time: publish time, then topic partition, then offset.
SEQUENCE = StructType([
    StructField("timestamp", TimestampType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
])
SEQUENCE_COLUMNS = [f.name for f in SEQUENCE.fields]

# The keyed table as stored by the stream: enriched columns plus the sequence.
ENRICHED_LOG = StructType(ENRICHED.fields + SEQUENCE.fields)

# A record that the enrichment refused, with the reason.
QUARANTINE = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])

# Pickups per minute, chart and group; columns that a chart does not group by are NULL.
CHART_COUNTS = StructType([
    StructField("minute", TimestampType()),
    StructField("chart", StringType()),
    StructField("hr", IntegerType()),
    StructField("day", IntegerType()),
    StructField("cid", IntegerType()),
    StructField("base", StringType()),
    StructField("ct", LongType()),
])


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and type columns to match ``schema``; ``renames`` maps old names to new ones."""
    source_of = {target: source for source, target in (renames or {}).items()}
    return df.select([F.col(source_of.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
