"""Readers, writers and SQL functions round-trip on small files the tests write (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from ridegrid import jobs
from ridegrid.functions.sql import register, register_sql_functions
from ridegrid.functions.keys import publish_time
from ridegrid.plans import feed
from ridegrid.sources.feed import read_feed
from ridegrid.sources.trips import read_trips_csv
from ridegrid.streaming.topic_folder import land_records
from tests.helpers import rows_of

CSV = ("pickup_time,lat,lon,base\n"
       "2025-01-16 23:36:00,41.8111,-87.6139,Q21288\n"
       "2025-01-17 13:12:00,41.8478,-87.7599,Q42946\n"
       "2025-01-18 13:12:00,41.9478,-87.6599,Q10058\n"
       "2025-01-19 13:12:00,41.7478,-87.7099,Q10058\n"
       "bad,41.7,-87.7,Q1\n")


def test_read_trips_csv_uses_fixed_schema(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(CSV)
    rows = read_trips_csv(spark, str(path)).collect()
    assert [f.name for f in read_trips_csv(spark, str(path)).schema.fields] == ["dt", "lat", "lon", "base"]
    assert rows[0].dt == dt.datetime(2025, 1, 16, 23, 36) and rows[0].lat == 41.8111
    assert rows[4].dt is None and rows[4].base == "Q1"


def test_train_job_saves_and_reloads(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(CSV)
    centers = jobs.train(spark, str(path), str(tmp_path / "model"), k=2).collect()
    assert 1 <= len(centers) <= 2
    from ridegrid.sources.models import load_model_centers
    assert len(load_model_centers(spark, str(tmp_path / "model"))) == len(centers)


def test_sql_decoder_matches_dataframe_decoder(spark, small_dir):
    register_sql_functions(spark)
    env = feed.envelopes(spark, small_dir)
    register(env, "feed_records")
    via_sql = spark.sql("""
        SELECT partition, `offset`, timestamp, m.dt, m.lat, m.lon, m.base, m.rdt
        FROM (SELECT partition, `offset`, timestamp, deserialize(CAST(value AS STRING)) AS m,
                     message_fault(CAST(value AS STRING)) AS fault FROM feed_records)
        WHERE fault IS NULL""").distinct()
    assert rows_of(via_sql.collect()) == rows_of(feed.decode_feed_messages(spark, small_dir).collect())


def test_topic_folder_round_trip(spark, small_dir, tmp_path):
    folder = str(tmp_path / "topic")
    land_records(feed.envelopes(spark, small_dir), folder, 100)
    back = read_feed(spark, folder)
    assert back.count() == feed.envelopes(spark, small_dir).distinct().count()
    sizes = [r.n for r in spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.count("*").alias("n"))
             .collect()]
    assert max(sizes) <= 100


def test_cluster_counts_through_sql_and_peak_hours(spark, small_dir):
    from ridegrid.operators import reports
    from ridegrid.plans import docs as docs_plans
    d = docs_plans.docs(spark, small_dir)
    register(d, "pickups_view")
    via_sql = {r.cid: r["count"] for r in reports.cluster_counts_sql(spark, "pickups_view").collect()}
    assert via_sql == {r.cid: r.ct for r in reports.cluster_counts(d).collect()}
    peak = reports.cluster_peak_hours(d, 0).collect()
    assert {r.cid for r in peak} == {0}
    peak3 = reports.cluster_peak_hours(d, 3).collect()
    assert {r.cid for r in peak3} <= {3}
    assert sum(r.ct for r in peak3) == d.where(F.col("_id").startswith("3_")).count()


def test_publish_time_of_short_numbers_is_null(spark):
    keys = spark.createDataFrame([("12",), ("9223370258969574907",), ("x",)], "rdt string")
    times = [r[0] for r in keys.select(publish_time(F.col("rdt"))).collect()]
    assert times[0] is None and times[1] is not None and times[2] is None
