"""Streaming jobs over the pickup topic.

The topic's retained records (a dump of it) are replayed into a topic folder
and streamed from the earliest record, in micro-batches as large as what has
arrived.  Jobs with a cap on records per batch read the folder by record positions
(``sources.topic_positions``).  All partitions of a replay arrive together, so
no partition's event times run ahead of another's.  Streams use model m1 loaded once at start.  A topic holds one record per position, so the
replay writes each dumped position once (a dump can repeat a record); the
streams then keep no per-position state.  Each job drains the topic
(``availableNow``) and returns its final table.  With a broker, pass ``fmt="kafka"`` to
``sources.feed.read_topic_stream`` instead; the plans are the same.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.keys import shortest_double_text
from ridegrid.operators import reports
from ridegrid.plans.feed import envelopes
from ridegrid.plans.history import SCORING_MODEL, centers_of, train_pickup_clusters
from ridegrid.plans.keyed import publish_trip_messages
from ridegrid.schemas import ENRICHED_COLUMNS
from ridegrid.session import ensure_utc, fresh_dir
from ridegrid.sources import table
from ridegrid.sources.feed import distinct_records, read_topic_stream
from ridegrid.sources.models import load_model_centers
from ridegrid.sources.topic_positions import read_positions
from ridegrid.streaming import enrich_stream, first_per_key, live_counts, state_partitions
from ridegrid.streaming.live_charts import LiveCharts
from ridegrid.streaming.sinks import write_topic_stream, write_updates
from ridegrid.streaming.topic_folder import land_records


MAX_RECORDS_PER_BATCH = 1000
#: Streams that share the topic's partitions where batches are capped.
MEMBERS = 4
#: Least number of records between two updates of the live charts.
RECORDS_PER_UPDATE = 20_000
#: Updates in which the charts catch up with what the topic retains.
UPDATES = 24


def _unique(name: str) -> str:
    """A per-run table name, so concurrent runs in one session never share a live table."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def replay_topic(spark: SparkSession, data_dir: str, folder: str | None = None,
                 records_per_file: int | None = None) -> str:
    """Land the retained topic records in a topic folder; returns the folder."""
    folder = folder or fresh_dir(spark, "topic")
    land_records(retained(spark, data_dir), folder, records_per_file)
    return folder


def retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped records, one per topic position."""
    return distinct_records(envelopes(spark, data_dir))


def topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The topic folder as a stream; by default a micro-batch takes all that has arrived."""
    return read_topic_stream(spark, folder, fmt="parquet", max_per_trigger=files_per_batch)


def shared_stream(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The topic folder as streams with capped batches, each of some of its partitions."""
    return [read_positions(spark, folder, MAX_RECORDS_PER_BATCH, member=i, members=MEMBERS) for i in range(MEMBERS)]


def run_enrichment(spark: SparkSession, data_dir: str, work: str | None = None) -> tuple[str, str]:
    """Stream the whole topic into a fresh keyed table; returns (table path, quarantine path)."""
    ensure_utc(spark)
    work = work or fresh_dir(spark, "enrich")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    table_path, quarantine_path = f"{work}/table", f"{work}/quarantine"
    table.create_table(spark, table_path)
    enrich_stream.drain(enrich_stream.start_enrichment(
        shared_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL), table_path, f"{work}/checkpoint",
        quarantine_path))
    enrich_stream.merge_finished(spark, table_path)
    return table_path, quarantine_path


def quarantine_feed_messages(spark, data_dir):
    """Undecodable records with their reason, as the running enrichment stream quarantines them."""
    ensure_utc(spark)
    work = fresh_dir(spark, "quarantine")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    rows = enrich_stream.quarantined_records(topic_stream(spark, topic))
    enrich_stream.run_to_end(rows.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
                             .option("path", f"{work}/out").trigger(availableNow=True).start())
    return spark.read.schema("partition int, offset bigint, timestamp timestamp, value string, reason string") \
        .parquet(f"{work}/out").select("partition", "offset", "value", "reason")


def enrich_feed_to_table(spark, data_dir):
    """Keyed table after streaming the whole topic: one row per ``_id``, latest record wins."""
    table_path, _ = run_enrichment(spark, data_dir)
    return table.read_table(spark, table_path)


def enrich_restart_equivalence(spark, data_dir, stops=(1, 3)):
    """Stream the topic, stopping and restarting from the checkpoint with records unread; same table as one run.

    ``stops`` gives the batches of the first stream after which each run but the last is stopped.
    """
    ensure_utc(spark)
    work = fresh_dir(spark, "enrich-restart")
    topic, table_path = replay_topic(spark, data_dir, f"{work}/topic"), f"{work}/table"
    table.create_table(spark, table_path)
    centers = centers_of(spark, data_dir, SCORING_MODEL)
    for batches in [*stops, None]:
        queries = enrich_stream.start_enrichment(shared_stream(spark, topic), centers, table_path, f"{work}/checkpoint",
                                                 f"{work}/quarantine")
        if batches:
            try:
                enrich_stream.stop_after(queries[0], batches)
            finally:
                for query in queries[1:]:
                    query.stop()
        else:
            enrich_stream.drain(queries)
    return table.read_table(spark, table_path)


APPEND_LOG_SCHEMA = ("partition int, offset bigint, _id string, dt timestamp, lat double, lon double, base string, "
                     "cid int, clat double, clon double, timestamp timestamp")


def run_append_log(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream the topic into an append-only enriched log; returns its folder.

    The log is the table ``name`` from before the first micro-batch on.  After ``refreshTable``, a query
    sees all batches written so far.
    """
    ensure_utc(spark)
    work = fresh_dir(spark, "append-log")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    enrich_stream.register_log(spark, name, f"{work}/log", APPEND_LOG_SCHEMA)
    q = enrich_stream.start_append_log(topic_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL),
                                       f"{work}/log", f"{work}/checkpoint", available_now=True)
    enrich_stream.run_to_end(q)
    spark.catalog.refreshTable(name)
    return f"{work}/log"


def enrich_feed_append_log(spark, data_dir):
    """Every enriched record, once per topic position, in a queryable append-only table."""
    name = _unique("enriched_log")
    run_append_log(spark, data_dir, name)
    return spark.table(name).select("partition", "offset", *ENRICHED_COLUMNS)


def compact_enriched_log(spark, data_dir):
    """Compact the append-only log into a new keyed folder: one row per key, by cluster."""
    log_path = run_append_log(spark, data_dir, _unique("enriched_log"))
    out = fresh_dir(spark, "compacted")
    table.compact(spark.read.schema(APPEND_LOG_SCHEMA).parquet(log_path), out)
    return table.read_docs(spark, out)


def _counts(spark, data_dir, grouping: str, name: str):
    ensure_utc(spark)
    work = fresh_dir(spark, f"counts-{grouping}")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    counts = live_counts.live_counts(topic_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL),
                                     live_counts.GROUPINGS[grouping]())
    name = _unique(name)
    with state_partitions(spark):
        q = live_counts.start_counts(counts, name, f"{work}/checkpoint")
    enrich_stream.run_to_end(q)
    return spark.table(name)


def stream_hour_cluster_counts(spark, data_dir):
    """Live counts per UTC hour and cluster, final after the whole topic."""
    return _counts(spark, data_dir, "hour_cluster", "live_hour_cluster_counts")


def stream_cluster_counts(spark, data_dir):
    """Live counts per cluster."""
    return _counts(spark, data_dir, "cluster", "live_cluster_counts")


def stream_hour_counts(spark, data_dir):
    """Live counts per UTC hour of day."""
    return _counts(spark, data_dir, "hour", "live_hour_counts")


def stream_day_cluster_counts(spark, data_dir):
    """Live counts per UTC day of month and cluster."""
    return _counts(spark, data_dir, "day_cluster", "live_day_cluster_counts")


def stream_base_cluster_counts(spark, data_dir):
    """Live counts per base (as decoded) and cluster."""
    return _counts(spark, data_dir, "base_cluster", "live_base_cluster_counts").select("base", "cid", "ct")


def stream_ingest_per_minute(spark, data_dir):
    """Records and valid messages per minute of publish time, from the stream."""
    ensure_utc(spark)
    work = fresh_dir(spark, "ingest")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    name = _unique("live_ingest_per_minute")
    with state_partitions(spark):
        q = live_counts.start_counts(live_counts.ingest_per_minute(topic_stream(spark, topic)), name,
                                     f"{work}/checkpoint")
    enrich_stream.run_to_end(q)
    return spark.table(name)


def stream_hourly_windows_watermarked(spark, data_dir):
    """One-hour windows per cluster; pickups over two hours late are not counted.

    A window is final once the watermark has passed it.  Windows still open when the topic has been read
    are reported with what they have.
    """
    ensure_utc(spark)
    work = fresh_dir(spark, "windows")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    windows = live_counts.hourly_windows(topic_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL))
    with state_partitions(spark):
        q = write_updates(windows, f"{work}/out", f"{work}/checkpoint")
    enrich_stream.run_to_end(q)
    updates = spark.read.schema("cid int, window_start timestamp, window_end timestamp, ct bigint").parquet(f"{work}/out")
    return updates.groupBy("cid", "window_start", "window_end").agg(F.max("ct").alias("ct"))


def stream_dedup_keys(spark, data_dir):
    """One row per key: the earliest record (timestamp, partition, offset) passed by the stream."""
    ensure_utc(spark)
    work = fresh_dir(spark, "first-per-key")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    firsts = first_per_key.first_per_key(topic_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL))
    with state_partitions(spark):
        q = write_updates(firsts, f"{work}/out", f"{work}/checkpoint")
    enrich_stream.run_to_end(q)
    emitted = spark.read.schema(first_per_key.OUTPUT_SCHEMA).parquet(f"{work}/out")
    cols = ["partition", "offset", *[c for c in ENRICHED_COLUMNS if c != "_id"]]
    return table.latest_per_key(emitted, ["timestamp", "partition", "offset"], keys=("_id",),
                                columns=cols, earliest=True).select("partition", "offset", *ENRICHED_COLUMNS)


def republish_base_lat(spark, data_dir):
    """Each enriched record republished as key/value text (base, latitude) to an outgoing topic folder."""
    ensure_utc(spark)
    work = fresh_dir(spark, "republish")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    enriched = enrich_stream.enriched_records(topic_stream(spark, topic), centers_of(spark, data_dir, SCORING_MODEL))
    out = enriched.select("partition", "offset", F.col("base").alias("key"),
                          shortest_double_text(F.col("lat")).alias("value"))
    q = write_topic_stream(out, f"{work}/out", f"{work}/checkpoint", fmt="json", available_now=True)
    enrich_stream.run_to_end(q)
    return spark.read.schema("partition int, offset bigint, key string, value string").json(f"{work}/out")


def run_live_charts(spark, data_dir, name: str, records_per_batch: int | None = None, after=None) -> LiveCharts:
    """Stream enriched pickups into the live table ``name``, whose charts are up to date after every batch.

    By default, batches are so large that a long topic is caught up with in ``UPDATES`` of them.
    """
    ensure_utc(spark)
    work = fresh_dir(spark, "live-charts")
    topic = replay_topic(spark, data_dir, f"{work}/topic")
    if records_per_batch is None:
        records_per_batch = max(RECORDS_PER_UPDATE, -(-spark.read.parquet(topic).count() // UPDATES))
    live = LiveCharts(spark, work, name)
    enrich_stream.drain([live.start(read_positions(spark, topic, records_per_batch),
                                    centers_of(spark, data_dir, SCORING_MODEL), f"{work}/checkpoint", after)])
    return live


def notebook_live_reports(spark, data_dir):
    """Stream enriched pickups into a live table and chart counts by hour, cluster, day and base while it grows.

    Returns the charts as they stand at the end in one long table ``chart, hr, day, cid, base, ct``.
    """
    return run_live_charts(spark, data_dir, _unique("live_pickups")).now()


def live_chart_updates(spark, data_dir):
    """Keep the five charts current while pickups stream in; returns how they stood at each minute.

    ``minute, chart, hr, day, cid, base, ct``: one row per minute, chart and group that grew in that minute.  After
    each batch, the clusters of the live table are counted in SQL and logged.
    """
    name = _unique("live_pickups")

    def count_clusters(number: int) -> None:
        counts = {r["cid"]: r["count"] for r in reports.cluster_counts_sql(spark, name).collect()}
        logging.getLogger(__name__).info("pickups per cluster after batch %d: %s", number, counts)

    return run_live_charts(spark, data_dir, name, after=count_clusters).history()


def train_publish_enrich_report(spark, data_dir, work: str | None = None):
    """The whole flow: train and save a model, publish the history, stream it into a keyed table, rank its hours.

    The stream loads the saved model and quarantines invalid messages.  Returns ``hr, cid, clat, clon, ct``.
    """
    ensure_utc(spark)
    work = work or fresh_dir(spark, "whole-flow")
    topic, table_path = f"{work}/topic", f"{work}/table"
    train_pickup_clusters(spark, data_dir, f"{work}/model")
    publish_trip_messages(spark, data_dir, topic)
    table.create_table(spark, table_path)
    queries = enrich_stream.start_enrichment(topic_stream(spark, topic), load_model_centers(spark, f"{work}/model"),
                                             table_path, f"{work}/checkpoint", f"{work}/quarantine", available_now=True)
    enrich_stream.run_to_end(queries)
    counts = reports.grouped_counts(table.read_table(spark, table_path), reports.hour_of(), "cid", "clat", "clon")
    return reports.ranked(counts, ["hr", "cid"])
