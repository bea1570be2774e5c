"""The pickup topic: envelopes, message decoding and quarantine.

A topic record carries a UTF-8 message ``dt,lat,lon,base,rdt``.  Decoding splits
on every comma with no quote handling and no trimming.  A message is invalid
when it has fewer than five fields, an empty ``rdt``, or a coordinate that is
not a decimal number (``NaN`` counts as a number).  A bad pickup time is not a
fault: the time becomes NULL and the message is kept.

The same expressions work on a batch read of the topic and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.parsing import (field, is_coordinate, parse_once, split_fields, to_coordinate,
                                        to_pickup_time)
from ridegrid.schemas import ENVELOPE

RECORD_KEYS = ["topic", "partition", "offset"]


def message_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text."""
    return value.cast("string")


def decode_reason(fields: Column) -> Column:
    """Why a split message is invalid, or NULL: fields, rdt, lat, lon in that order."""
    return (F.when(F.size(fields) < 5, F.lit("fields"))
            .when(field(fields, 4) == "", F.lit("rdt"))
            .when(~is_coordinate(field(fields, 1)), F.lit("lat"))
            .when(~is_coordinate(field(fields, 2)), F.lit("lon")))


def with_decoded(envelopes: DataFrame) -> DataFrame:
    """Add ``text``, ``reason`` and the five typed message fields to each record."""
    keep = [c for c in envelopes.columns]
    split = envelopes.withColumn("_fields", split_fields(message_text(F.col("value"))))
    fields = F.col("_fields")
    parsed = {
        "text": message_text(F.col("value")),
        "reason": decode_reason(fields),
        "dt": to_pickup_time(field(fields, 0)),
        "lat": to_coordinate(field(fields, 1)),
        "lon": to_coordinate(field(fields, 2)),
        "base": field(fields, 3),
        "rdt": field(fields, 4),
    }
    return parse_once(split, parsed, keep)


def decode_messages(envelopes: DataFrame, on_error: str = "drop") -> DataFrame:
    """Decode records into ``partition, offset, timestamp, dt, lat, lon, base, rdt``.

    ``on_error``: ``"drop"`` skips invalid messages, ``"flag"`` keeps them with
    a ``reason`` column, ``"fail"`` raises on the first one.
    """
    decoded = with_decoded(envelopes)
    columns = ["partition", "offset", "timestamp", "dt", "lat", "lon", "base", "rdt"]
    if on_error == "drop":
        return decoded.where(F.col("reason").isNull()).select(*columns)
    if on_error == "flag":
        return decoded.select(*columns, "reason")
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("undecodable message: "), F.col("text"))).cast("boolean")
        return decoded.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure)).select(*columns)
    raise ValueError(f"unknown on_error: {on_error}")


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Invalid records ``(partition, offset, value, reason)`` with the message text."""
    return (with_decoded(envelopes)
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("text").alias("value"), "reason"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic position; a dump can hold a record more than once.

    Copies of a position are identical rows, so a plain ``distinct`` over the
    projected columns (which must include partition and offset) removes them.
    Project first: the shuffle then carries only the needed columns, and a
    distinct is a hash aggregate with no buffers, where ``dropDuplicates`` on
    the position would keep the payload in a sort-based ``first()``.
    """
    return records.distinct()


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump (or a folder of envelope rows), one row per record."""
    return distinct_records(spark.read.schema(ENVELOPE).parquet(path))


def decoded_records(envelopes: DataFrame, on_error: str = "drop") -> DataFrame:
    """``decode_messages`` once per topic position (dump copies removed after projecting)."""
    return distinct_records(decode_messages(envelopes, on_error))


def read_topic(spark: SparkSession, topic: str, fmt: str = "parquet",
               bootstrap_servers: str | None = None) -> DataFrame:
    """Batch read of every retained record of a topic, from the beginning.

    ``fmt="kafka"`` reads a broker topic; ``fmt="parquet"`` reads a folder of
    envelope rows.
    """
    if fmt == "kafka":
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .load())
    return read_feed(spark, topic)


def topic_messages(envelopes: DataFrame) -> DataFrame:
    """``(partition, offset, timestamp, value)`` with the message as text, once per record."""
    return distinct_records(envelopes.select(
        "partition", "offset", "timestamp", message_text(F.col("value")).alias("value")))


def once_per_position(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Drop repeated records (same topic, partition, offset) from a stream.

    A broker topic holds one record per position, so by default nothing is
    done and the stream keeps no state.  For a feed known to repeat records,
    ``within`` (e.g. ``"10 minutes"``) drops repeats arriving within that
    publish-time delay of the first copy; the watermark bounds the state.
    """
    if within is None:
        return stream
    return stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(RECORD_KEYS)


def read_topic_stream(spark: SparkSession, topic: str, fmt: str = "parquet",
                      max_per_trigger: int | None = 1000, start: str = "earliest",
                      fail_on_data_loss: bool = False,
                      bootstrap_servers: str | None = None) -> DataFrame:
    """Stream the records of a topic.

    With ``fmt="kafka"`` the cap is ``maxOffsetsPerTrigger`` records per
    micro-batch.  With ``fmt="parquet"`` the topic is a folder of envelope
    files; the cap is files per trigger, so a folder landed with at most N
    records per file (see ``streaming.topic_folder``) gives batches of at most
    N records with ``max_per_trigger=1`` file.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", start)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE).option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(topic)
