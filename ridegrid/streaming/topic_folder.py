"""A topic as a folder of envelope rows, for Spark's file source and sink.

Where no broker is available the topic is a folder of Parquet files holding
``ENVELOPE`` rows.  ``sources.topic_positions`` streams it with a cap on records;
Spark's own file source takes whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.schemas import ENVELOPE, conform


#: Records of a row group, the least that a reader of positions takes from a file.
GROUP_RECORDS = 20_000


def write_messages(messages: DataFrame, folder: str, topic: str = "pickups",
                   records_per_file: int | None = None) -> None:
    """Publish ``(n, publish_ms, value)`` messages as keyless records of one partition.

    ``n`` is the message's position (its offset) and ``publish_ms`` the
    publisher clock (the record's create time).
    """
    envelopes = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("n").cast("long").alias("offset"),
        F.timestamp_millis(F.col("publish_ms")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    land_records(envelopes, folder, records_per_file)


def land_records(envelopes: DataFrame, folder: str, records_per_file: int | None = None) -> None:
    """Append envelope rows to a topic folder, at most ``records_per_file`` per file if given.

    Rows are range-partitioned by position so each file holds a run of
    consecutive offsets of one partition, as a broker's fetch would.
    """
    (conform(envelopes, ENVELOPE).repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .write.mode("append").option("maxRecordsPerFile", records_per_file or 0)
     .option("parquet.block.row.count.limit", GROUP_RECORDS).parquet(folder))
