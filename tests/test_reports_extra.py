"""Approximate and chart jobs against exact brute-force answers."""

import datetime as dt
import math
from collections import Counter, defaultdict

from ridegrid.plans import docs, streams
from ridegrid.plans.history import centers_of
from ridegrid.session import fresh_dir
from ridegrid.streaming import enrich_stream, live_counts
from ridegrid.streaming.topic_folder import land_records


def _docs(spark, folder):
    return docs.docs(spark, folder).collect()


def test_approx_distinct_spots_within_five_percent(spark, mid_dir):
    exact = defaultdict(set)
    for r in _docs(spark, mid_dir):
        exact[r.cid].add((r.lat, r.lon))
    got = {r.cid: r.spots for r in docs.approx_distinct_spots(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for cid, spots in exact.items():
        assert abs(got[cid] - len(spots)) <= 0.05 * len(spots)


def test_approx_quantiles_are_actual_values_near_the_rank(spark, mid_dir):
    dists = defaultdict(list)
    for r in _docs(spark, mid_dir):
        dists[r.cid].append(math.sqrt((r.lat - r.clat) ** 2 + (r.lon - r.clon) ** 2))
    for r in docs.approx_distance_quantiles(spark, mid_dir).collect():
        values = sorted(dists[r.cid])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_crosstab_by_base_matches_counts(spark, small_dir):
    rows = _docs(spark, small_dir)
    want = Counter((r.cid, "no_base" if r.base is None else r.base.strip().replace('"', "").upper()) for r in rows)
    folder = fresh_dir(spark, "crosstab")
    docs.crosstab_cluster_by_base(spark, small_dir).write.parquet(folder)
    table = spark.read.parquet(folder).collect()
    assert {(r.cid, b): n for r in table for b, n in r.asDict().items() if b != "cid" and n} == dict(want)
    few = docs.crosstab_cluster_by_base(spark, small_dir, columns=2)
    assert len(few.columns) == 5
    assert sum(sum(r[1:]) for r in few.collect()) == len(rows)


def test_trip_table_reports_bundle(spark, small_dir):
    got = docs.trip_table_reports(spark, small_dir).collect()
    by = defaultdict(list)
    for r in got:
        by[r.report].append(r)
    assert by["row_count"][0].ct == len(_docs(spark, small_dir))
    assert len(by["timestamp_cluster_top100"]) == 100
    assert all(r.cid == 0 for r in by["cluster0_peak_hours"])
    assert sum(r.ct for r in by["cluster_ranking"]) == by["row_count"][0].ct


def test_watermarked_windows_drop_only_late_pickups(spark, small_dir):
    """Hand-built messages (made up): one pickup arrives more than two hours behind the latest."""
    centers = centers_of(spark, small_dir, "m1")
    times = ["2025-03-01 01:10:00", "2025-03-01 01:20:00", "2025-03-01 02:05:00",
             "2025-03-01 05:30:00", "2025-03-01 01:50:00", "2025-03-01 09:00:00", "2025-03-01 01:30:00"]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    work = fresh_dir(spark, "windows-test")
    for i, t in enumerate(times):
        msg = f"{t},41.8838,-87.6423,Q1,{9223370258969574907 - i}".encode()
        land_records(spark.createDataFrame([(None, msg, "pickups", 0, i, dt.datetime(2026, 5, 4, 9, 0, i), 0)],
                                           schema), f"{work}/topic", 1)
    windows = live_counts.hourly_windows(streams.topic_stream(spark, f"{work}/topic", 1), centers)
    q = (windows.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    enrich_stream.run_to_end(q)
    got = sorted((r.window_start, r.ct) for r in spark.read.parquet(f"{work}/out").collect())
    # Each closed window is written once; the 01:30 pickup arrives after its window closed and is
    # not counted; the 09:00 window is still open when the stream ends.
    assert got == [(dt.datetime(2025, 3, 1, 1), 3), (dt.datetime(2025, 3, 1, 2), 1), (dt.datetime(2025, 3, 1, 5), 1)]
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p["stateOperators"])
    assert dropped == 1
