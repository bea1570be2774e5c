"""Checks on the pickup topic: duplicates, offset holes, late and re-sent pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.keys import publish_time
from ridegrid.operators.ordered import missing_ranges, running_max_before
from ridegrid.sources.feed import RECORD_KEYS, distinct_records, with_decoded


def duplicate_records(envelopes: DataFrame) -> DataFrame:
    """Topic positions held by more than one row of a dump."""
    return (envelopes.groupBy(*RECORD_KEYS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Missing offset ranges between each partition's first and last offset."""
    return missing_ranges(envelopes.select("partition", "offset"), ["partition"], "offset")


def fault_counts(envelopes: DataFrame) -> DataFrame:
    """Records per partition and decode outcome: ok, bad_dt, or the quarantine reason."""
    decoded = with_decoded(envelopes)
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("dt").isNull(), F.lit("bad_dt"))
               .otherwise(F.lit("ok")))
    once = distinct_records(decoded.select("partition", "offset", outcome.alias("outcome")))
    return once.groupBy("partition", "outcome").agg(F.count(F.lit(1)).alias("records"))


def late_pickups(messages: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Messages whose pickup time is more than ``slack`` behind the latest earlier one.

    ``prior_max`` is the running maximum of ``dt`` over earlier offsets of the
    same partition, computed block-wise so no partition is scanned by one task.
    Copies of a record may be present: they share an offset, so they do not
    see each other as earlier, and only the (few) late rows are de-duplicated.
    """
    timed = messages.where(F.col("dt").isNotNull()).select("partition", "offset", "dt")
    scanned = running_max_before(timed, ["partition"], "offset", "dt", out="prior_max")
    late = scanned.where(F.col("dt") < F.col("prior_max") - F.expr(f"INTERVAL {slack_seconds} SECONDS"))
    lag = F.unix_seconds("prior_max") - F.unix_seconds("dt")
    return late.select("partition", "offset", "dt", "prior_max", lag.cast("long").alias("lag_seconds")).distinct()


def publish_delays(messages: DataFrame) -> DataFrame:
    """Publish time decoded from ``rdt`` and the record timestamp's delay after it."""
    published = publish_time(F.col("rdt"))
    delay = F.unix_millis("timestamp") - F.unix_millis(published)
    return (messages.where(F.col("rdt").rlike(r"^[0-9]+\z"))
            .select("partition", "offset", published.alias("published"), delay.alias("delay_ms")))


def key_conflicts(log: DataFrame) -> DataFrame:
    """Keys produced by several records; ``variants`` counts distinct payloads.

    A NULL time or base counts as one value (the payload is compared as a struct).
    """
    payload = F.struct("dt", "lat", "lon", "base")
    return (log.groupBy("_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(payload).alias("variants"))
            .where(F.col("records") >= 2))
