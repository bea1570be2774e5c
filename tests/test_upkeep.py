"""Merging by cluster, refreshing the model, and charts that follow the stream, against plain counts."""

import pytest
from pyspark.ml.clustering import KMeansModel
from ridegrid.plans import streams
from ridegrid.plans.docs import docs


def test_charts_change_between_batches(spark, small_dir):
    seen = []
    name = "watched_pickups"
    live = None

    def look(number):
        seen.append({r.cid: r.ct for r in spark.sql(f"SELECT cid, count(*) AS ct FROM {name} GROUP BY cid").collect()})

    live = streams.run_live_charts(spark, small_dir, name, records_per_batch=900, after=look)
    assert len(seen) >= 3 and all(sum(a.values()) < sum(b.values()) for a, b in zip(seen, seen[1:]))
    assert {r.cid: r.ct for r in live.now().where("chart = 'cluster'").collect()} == seen[-1]


def test_charts_catch_up_in_a_few_updates(spark, small_dir, monkeypatch):
    monkeypatch.setattr(streams, "RECORDS_PER_UPDATE", 10)
    monkeypatch.setattr(streams, "UPDATES", 3)
    seen = []
    streams.run_live_charts(spark, small_dir, "catching_up", after=seen.append)
    assert 2 <= len(seen) <= 4
