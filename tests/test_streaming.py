"""Streams give the batch answer, survive restarts, and keep keys once."""

import datetime as dt

from ridegrid.plans import streams
from ridegrid.plans.history import centers_of
from ridegrid.session import fresh_dir
from ridegrid.streaming import enrich_stream, first_per_key, live_counts, state_partitions
from ridegrid.streaming.topic_folder import land_records


def test_state_is_kept_on_disk(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    with state_partitions(spark, 3):
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get(key) == before


def test_repeats_within_a_delay_are_dropped(spark, small_dir):
    """Made-up feed that sends one record twice, seconds apart."""
    rows = [(None, b"2025-03-01 01:17:00,41.8511,-87.7507,Q1,9223370258969574907", "pickups", 0, 1,
             dt.datetime(2026, 5, 4, 9, 0, 0), 0)] * 2 + [
        (None, b"2025-03-01 01:19:00,41.8511,-87.7507,Q1,9223370258969574807", "pickups", 0, 2,
         dt.datetime(2026, 5, 4, 9, 0, 1), 0)]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    work = fresh_dir(spark, "repeats")
    land_records(spark.createDataFrame(rows, schema), f"{work}/topic", 1000)
    counts = live_counts.live_counts(streams.topic_stream(spark, f"{work}/topic"), centers_of(spark, small_dir, "m1"),
                                     live_counts.GROUPINGS["cluster"](), repeats_within="10 minutes")
    enrich_stream.run_to_end(live_counts.start_counts(counts, "repeat_counts", f"{work}/ck"))
    assert sum(r.ct for r in spark.table("repeat_counts").collect()) == 2
