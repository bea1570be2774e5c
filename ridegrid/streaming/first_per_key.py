"""Pass each row key through the stream once.

The state holds the earliest record of each key by (timestamp, partition, offset), as a built-in streaming
minimum.  A micro-batch emits the keys that it has touched; readers keep the earliest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.geo import Centers
from ridegrid.schemas import ENRICHED_COLUMNS
from ridegrid.streaming.enrich_stream import enriched_records

OUTPUT_SCHEMA = ("partition int, offset bigint, _id string, dt timestamp, lat double, lon double, base string, "
                 "cid int, clat double, clon double, timestamp timestamp")
OUTPUT_COLUMNS = ["partition", "offset", *ENRICHED_COLUMNS, "timestamp"]


def first_per_key(records: DataFrame, centers: Centers) -> DataFrame:
    """The earliest record of each row key so far, for the update output mode."""
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in OUTPUT_COLUMNS if c not in (*order, "_id")]
    enriched = enriched_records(records, centers)
    return enriched.groupBy("_id").agg(F.min(F.struct(*order, *rest)).alias("first")).select(
        *(F.col(c) if c == "_id" else F.col(f"first.{c}") for c in OUTPUT_COLUMNS))
