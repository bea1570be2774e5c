"""Command-line jobs for ``spark-submit``: train, enrich and report.

    spark-submit --py-files ridegrid.zip ridegrid/jobs.py train  <history> <model_dir> [--landed]
    spark-submit --py-files ridegrid.zip ridegrid/jobs.py enrich <topic> <model_dir> <table> <checkpoint>
                                         [--quarantine DIR]
                                         [--format kafka --servers HOST:PORT] [--max-per-trigger N]
                                         [--available-now]
    spark-submit --py-files ridegrid.zip ridegrid/jobs.py report <table>

``train`` reads CSV files with the declared four-column schema (or, with
``--landed``, a table of landed lines), keeps rows with usable coordinates,
splits 70/30 by a seeded hash, fits k-means (k=10, at most 10 iterations),
saves the model in place of any old one and prints its centres.
``enrich`` loads the model once, streams the topic into an existing keyed
table partitioned by cluster, quarantines undecodable records, and
checkpoints so a restart neither adds nor loses rows.  ``report`` prints the
table's row count, first 100 time-cluster counts, cluster 0's peak hours,
the cluster ranking and the day-hour ranking.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from ridegrid.operators import clustering, lookups, reports
from ridegrid.session import build_session, ensure_utc
from ridegrid.plans.history import train_and_report
from ridegrid.sources import table
from ridegrid.sources.feed import read_topic_stream
from ridegrid.sources.models import load_model_centers
from ridegrid.sources.topic_positions import read_positions
from ridegrid.sources.trips import history_points, read_landed_lines, read_trip_lines, read_trips_csv
from ridegrid.streaming import enrich_stream


def train(spark, history_path: str, model_dir: str, landed: bool = False, k: int = 10, max_iter: int = 10):
    """Fit and save the model, print the reports under it; returns its centres ``(cid, clat, clon)``."""
    if landed:
        rows = read_trip_lines(read_landed_lines(spark, history_path))
        train_rows = clustering.with_split(history_points(rows)).where(F.col("split") == "train")
    else:
        rows = read_trips_csv(spark, history_path)
        train_rows = clustering.with_value_split(history_points(rows)).where(F.col("split") == "train")
    reports = train_and_report(train_rows, rows, model_dir, k=k, max_iter=max_iter).cache()
    for name in ("cluster", "cluster_base", "hour_cluster", "hour"):
        reports.where(F.col("report") == name).show(truncate=False)
    return reports.where("report = 'cluster'").select("cid", "clat", "clon")


def enrich(spark, topic: str, model_dir: str, table_path: str, checkpoint: str, quarantine: str | None = None,
           fmt: str = "parquet", servers: str | None = None, max_per_trigger: int = 1000,
           available_now: bool = False):
    """Run the enrichment stream; with ``available_now`` it drains what is there and stops.

    ``max_per_trigger`` caps the records of a micro-batch, for a broker's topic and for a folder alike.
    """
    centers = load_model_centers(spark, model_dir)
    if fmt == "kafka":
        records = read_topic_stream(spark, topic, fmt=fmt, max_per_trigger=max_per_trigger, bootstrap_servers=servers)
    else:
        records = read_positions(spark, topic, max_per_trigger)
    queries = enrich_stream.start_enrichment(records, centers, table_path, checkpoint, quarantine,
                                             available_now=available_now and fmt == "kafka")
    if available_now and fmt != "kafka":
        enrich_stream.drain(queries)
    else:
        enrich_stream.run_to_end(queries)


def report(spark, table_path: str):
    """Print the standard reports of a keyed table."""
    docs = table.read_table(spark, table_path)
    print("rows:", docs.count())
    reports.timestamp_cluster_counts(docs, 100).show(100, truncate=False)
    reports.hour_cluster_counts(lookups.key_range(docs, hi="1")).show(24, truncate=False)
    reports.cluster_counts(docs).show(truncate=False)
    reports.day_hour_cluster_counts(docs).show(truncate=False)


def main(argv=None):
    parser = argparse.ArgumentParser(prog="ridegrid.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    t = sub.add_parser("train")
    t.add_argument("history")
    t.add_argument("model_dir")
    t.add_argument("--landed", action="store_true")
    e = sub.add_parser("enrich")
    e.add_argument("topic")
    e.add_argument("model_dir")
    e.add_argument("table")
    e.add_argument("checkpoint")
    e.add_argument("--quarantine")
    e.add_argument("--format", default="parquet", choices=["parquet", "kafka"])
    e.add_argument("--servers")
    e.add_argument("--max-per-trigger", type=int, default=1000)
    e.add_argument("--available-now", action="store_true")
    r = sub.add_parser("report")
    r.add_argument("table")
    args = parser.parse_args(argv)
    spark = build_session(f"ridegrid-{args.job}")
    ensure_utc(spark)
    if args.job == "train":
        train(spark, args.history, args.model_dir, args.landed)
    elif args.job == "enrich":
        enrich(spark, args.topic, args.model_dir, args.table, args.checkpoint, args.quarantine, args.format,
               args.servers, args.max_per_trigger, args.available_now)
    else:
        report(spark, args.table)


if __name__ == "__main__":
    main()
