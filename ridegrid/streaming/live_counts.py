"""Live pickup counts while the topic streams in.

Each count is a streaming aggregation: Spark keeps running counts in its state
store (checkpointed), so every micro-batch updates them and a restart from
the checkpoint neither loses nor doubles counts.  Records are counted once
per topic position: a topic holds each position once, and ``repeats_within``
drops repeats of feeds that resend records (watermark-bounded state).  The
result table is one row per group and small, so it is kept in a named
in-memory table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.geo import Centers
from ridegrid.sources.feed import once_per_position, with_decoded
from ridegrid.streaming.enrich_stream import enriched_records

GROUPINGS = {
    "hour_cluster": lambda: [F.hour("dt").alias("hr"), F.col("cid")],
    "cluster": lambda: [F.col("cid")],
    "hour": lambda: [F.hour("dt").alias("hr")],
    "day_cluster": lambda: [F.dayofmonth("dt").alias("day"), F.col("cid")],
    "base_cluster": lambda: [F.col("base"), F.col("cid")],
}


def live_counts(records: DataFrame, centers: Centers, keys: list[Column],
                repeats_within: str | None = None) -> DataFrame:
    """Streaming counts of enriched records per ``keys``."""
    enriched = enriched_records(once_per_position(records, repeats_within), centers)
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("ct"))


def start_counts(counts: DataFrame, name: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``counts`` as the complete table ``name``, updated every micro-batch."""
    writer = (counts.writeStream.format("memory").queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_per_minute(records: DataFrame, repeats_within: str | None = None) -> DataFrame:
    """Records and valid messages per minute of publish time."""
    decoded = with_decoded(once_per_position(records, repeats_within))
    minute = F.date_trunc("minute", F.col("timestamp")).alias("minute")
    return decoded.groupBy(minute).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid"))


def hourly_windows(records: DataFrame, centers: Centers, delay: str = "2 hours",
                   repeats_within: str | None = None) -> DataFrame:
    """Counts per cluster in one-hour event-time windows, final once the watermark passes.

    Pickups more than ``delay`` older than the latest seen are too late and
    are not counted.  Windows that grow are written with every micro-batch, and for the last time when they close.
    """
    enriched = enriched_records(once_per_position(records, repeats_within), centers).where(F.col("dt").isNotNull())
    w = F.window("dt", "1 hour")
    return (enriched.withWatermark("dt", delay)
            .groupBy(w.alias("w"), "cid").agg(F.count(F.lit(1)).alias("ct"))
            .select("cid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct"))
