"""Live enrichment of the pickup topic into the keyed table.

One stateless plan per micro-batch: decode, nearest centre, attach its
coordinates, build the row key.  One write per batch adds a part to the keyed
table and one to the quarantine, which holds every record that the table does
not take, with the reason.  Parts count once they are listed, and
a batch that is repeated after a failure replaces its own part, so a restart
neither adds nor loses rows.  Parts of finished batches are merged by cluster.
Readers keep the latest row per key (``sources.table.read_table``).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.geo import Centers
from ridegrid.operators.enrich import assign_nearest, enrich, with_center_coordinates, with_row_key
from ridegrid.operators.feed_quality import offset_gaps
from ridegrid.schemas import ENRICHED_COLUMNS, QUARANTINE, SEQUENCE_COLUMNS
from ridegrid.sources import table
from ridegrid.sources.feed import once_per_position, with_decoded
from ridegrid.sources.parts import Parts


def valid_messages(records: DataFrame) -> DataFrame:
    decoded = with_decoded(records)
    return decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", "dt", "lat", "lon", "base", "rdt")


def enriched_records(records: DataFrame, centers: Centers) -> DataFrame:
    """Enriched rows with their sequence columns, for a batch or a stream."""
    return enrich(valid_messages(records), centers, keep=SEQUENCE_COLUMNS) \
        .select(*ENRICHED_COLUMNS, *SEQUENCE_COLUMNS)


def quarantined_records(records: DataFrame) -> DataFrame:
    decoded = with_decoded(records)
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("text").alias("value"), "reason")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


#: Finished micro-batches whose parts are merged together.
MERGED_BATCHES = 50


def judged_records(records: DataFrame, centers: Centers) -> DataFrame:
    """Every record with its enriched columns, or with the reason why it gets no row in the table.

    Reasons are those of undecodable messages, and ``point`` where no centre can be found.
    """
    scored = with_center_coordinates(assign_nearest(with_decoded(records), centers), centers)
    reason = F.coalesce("reason", F.when(F.col("cid").isNull(), F.lit("point")))
    return with_row_key(scored).select(*ENRICHED_COLUMNS, *SEQUENCE_COLUMNS, F.col("text").alias("value"), reason.alias("reason"))


class Target(NamedTuple):
    """A table that each micro-batch adds a part to.

    Parts of finished batches are merged by one column and sorted by another.
    """

    parts: Parts
    merged_by: tuple[str, str]


def write_parts(rows: DataFrame, targets: list[Target], save: Callable[[DataFrame, str], list[str | None]],
                checkpoint_dir: str, after: Callable[[int], None] | None = None,
                available_now: bool = False, prefix: str = "batch=") -> StreamingQuery:
    """Add a part to every target for each micro-batch of ``rows``; parts of this stream begin with ``prefix``.

    ``save`` writes a batch under a name and returns the folder for each target, or None for no rows; ``after`` is
    called with the batch number once its parts count.
    """
    def write(batch: DataFrame, number: int) -> None:
        name = f"{prefix}{number}"
        for parts, merged_by in targets:
            # All earlier batches are finished now; this one may still be repeated.
            finished = [n for n in parts.current() if n.startswith(prefix) and n != name]
            if len(finished) >= MERGED_BATCHES:
                parts.merge(finished, *merged_by, ratio=2)
        for (parts, _), folder in zip(targets, save(batch, name), strict=True):
            parts.replace([name], {name: folder} if folder else {})
        if after:
            after(number)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def start_enrichment(records: DataFrame | list[DataFrame], centers: Centers, table_path: str, checkpoint_dir: str,
                     quarantine_path: str | None = None, create: bool = False,
                     available_now: bool = False) -> list[StreamingQuery]:
    """Start the enrichment stream into a keyed table, and a quarantine if a path is given.

    The keyed table must exist unless ``create`` is set: a missing table is a
    configuration error, not something to paper over.  Several streams that share a topic fill the table together;
    each keeps its own progress below ``checkpoint_dir``.
    """
    shares = records if isinstance(records, list) else [records]
    spark = shares[0].sparkSession
    if not table.table_exists(spark, table_path):
        if not create:
            raise FileNotFoundError(f"keyed table {table_path} does not exist")
        table.create_table(spark, table_path)
    stored = table.table_parts(spark, table_path)
    targets, judged = [Target(stored, ("cid", "_id"))], [judged_records(share, centers) for share in shares]
    if quarantine_path:
        quarantine = Parts(spark, quarantine_path, QUARANTINE)
        if quarantine.number() is None:
            quarantine.publish({})
        targets.append(Target(quarantine, ("partition", "offset")))
    else:
        judged = [rows.where(F.col("reason").isNull()) for rows in judged]
    split = F.when(F.col("reason").isNull(), "table").otherwise("quarantine")

    def save(batch: DataFrame, name: str) -> list[str | None]:
        # One write for both: each row goes to one of them.
        folders = stored.write_split(batch, name)
        return [folders.get("table"), folders.get("quarantine")][:len(targets)]

    if not isinstance(records, list):
        return [write_parts(judged[0].withColumn("_part", split), targets, save, checkpoint_dir, available_now=available_now)]
    return [write_parts(rows.withColumn("_part", split), targets, save, f"{checkpoint_dir}/{i}", available_now=available_now,
                        prefix=f"batch={i}-") for i, rows in enumerate(judged)]


def merge_finished(spark: SparkSession, table_path: str) -> None:
    """Merge what a stopped stream has left in parts of single batches."""
    parts = table.table_parts(spark, table_path)
    parts.merge([n for n in parts.current() if n.startswith("batch=")], "cid", "_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Records that the enrichment stream refused, with their reasons."""
    return Parts(spark, path, QUARANTINE).read()


def lost_offsets(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Offset ranges that expired before the stream read them: in neither the table nor the quarantine."""
    kept = table.read_log(spark, table_path).select("partition", "offset")
    return offset_gaps(kept.union(read_quarantine(spark, quarantine_path).select("partition", "offset")))


def register_log(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Make the folder of an append-only log a table that can be queried while the log grows."""
    columns = spark.createDataFrame([], schema)
    columns.write.parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=columns.schema)


def start_append_log(records: DataFrame, centers: Centers, log_path: str, checkpoint_dir: str,
                     table_name: str | None = None, available_now: bool = False,
                     repeats_within: str | None = None) -> StreamingQuery:
    """Append every enriched record, once per topic position, to a queryable table.

    The table is registered under ``table_name`` when given.  See
    ``once_per_position`` for feeds that repeat records.
    """
    distinct = once_per_position(records, repeats_within)
    rows = enriched_records(distinct, centers).select("partition", "offset", *ENRICHED_COLUMNS, "timestamp")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", log_path))
    query = _trigger(writer, available_now)
    return query.toTable(table_name) if table_name else query.start()


def run_to_end(queries) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    queries = queries if isinstance(queries, list) else [queries]
    try:
        while running := [q for q in queries if q.isActive]:
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
            running[0].awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def drain(queries: list[StreamingQuery]) -> None:
    """Let continuous queries read all that has arrived, then stop them; for sources that cap their batches."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def stop_after(query: StreamingQuery, batches: int) -> int:
    """Stop a query once it has finished this many batches in this run, or all that has arrived; returns their number."""
    done: set[int] = set()
    while query.isActive and len(done) < batches:
        waiting = query.status["message"] == "Waiting for data to arrive"
        done |= {p.batchId for p in query.recentProgress if p.numInputRows}
        if waiting:
            break
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return len(done)
