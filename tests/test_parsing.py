"""Parsing and column rules on small hand-built rows (all rows are made up for the tests)."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.geo import Centers, nearest_center_id
from ridegrid.functions.keys import publish_time, rdt_of_key, row_key, shortest_double_text
from ridegrid.functions.text import canonical_base, is_canonical_base
from ridegrid.operators.clustering import split_label
from ridegrid.operators.lookups import find_by_base_and_key, key_range, within_bbox
from ridegrid.sources.feed import decode_messages, quarantine
from ridegrid.sources.trips import read_trip_lines, trip_line_rejects

LINES = [
    ("a.csv", 1, "﻿pickup_time,lat,lon,base"),
    ("a.csv", 2, "2025-01-16 23:36:00,41.8111,-87.6139,Q21288"),
    ("a.csv", 2, "2025-01-16 23:36:00,41.8111,-87.6139,Q21288"),
    ("a.csv", 3, "2025-01-16 23:36:00,41.8111,-87.6139,Q21288\r"),
    ("a.csv", 4, "2/1/2025 21:53:00,41.8440,-87.7208,Q78622"),
    ("a.csv", 5, "2025-02-30 10:00:00,41.8,-87.6,Q1"),
    ("a.csv", 6, "2025-02-12 14:07:00,N/A,-87.9048,Q46069"),
    ("a.csv", 7, "2025-02-12 14:07:00,NaN,-87.9048,Q46069"),
    ("a.csv", 8, "2025-02-18 08:48:00,41.7531,-87.6472\r"),
    ("a.csv", 9, '2025-02-18 03:12:00,41.7914,-87.6111,"Q76093"'),
    ("a.csv", 10, "2025-02-18 03:12:00,41.7914,-87.6111, q76093  ,extra,more"),
    ("a.csv", 11, "   \r"),
    ("a.csv", 12, ""),
    ("a.csv", 13, "2025-02-18 03:12:00,41.7914,,"),
    ("a.csv", 14, "2025-02-18 03:12:00,--87.6,41.8x12,Q1"),
    ("b.csv", 1, "pickup_time,lat,lon,base\r"),
    ("b.csv", 2, "2025-02-03 24:00:00,41.8,-87.6,Q1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_trip_lines_parse_each_landed_line_once(lines):
    got = {(r.file_name, r.line_no): r for r in read_trip_lines(lines).collect()}
    assert len(got) == 12
    assert ("a.csv", 1) not in got and ("a.csv", 11) not in got and ("a.csv", 12) not in got
    r = got[("a.csv", 3)]
    assert r.dt == dt.datetime(2025, 1, 16, 23, 36) and r.base == "Q21288"
    assert got[("a.csv", 4)].dt is None and got[("a.csv", 4)].lat == 41.844
    assert got[("a.csv", 5)].dt is None
    assert got[("b.csv", 2)].dt is None
    assert got[("a.csv", 6)].lat is None
    assert math.isnan(got[("a.csv", 7)].lat)
    assert got[("a.csv", 8)].base is None
    assert got[("a.csv", 9)].base == "Q76093"
    assert got[("a.csv", 10)].base == " q76093  "
    assert got[("a.csv", 13)].lon is None and got[("a.csv", 13)].base is None
    assert got[("a.csv", 14)].lat is None and got[("a.csv", 14)].lon is None


def test_trip_line_rejects_first_reason(lines):
    got = {(r.file_name, r.line_no): (r.reason, r.line) for r in trip_line_rejects(lines).collect()}
    assert got[("a.csv", 4)][0] == "dt"
    assert got[("a.csv", 5)][0] == "dt"
    assert got[("a.csv", 6)][0] == "lat"
    assert got[("a.csv", 7)][0] == "lat"
    assert got[("a.csv", 8)] == ("fields", "2025-02-18 08:48:00,41.7531,-87.6472")
    assert got[("a.csv", 13)][0] == "lon"
    assert got[("a.csv", 14)][0] == "lat"
    assert ("a.csv", 10) not in got and ("a.csv", 9) not in got and ("a.csv", 3) not in got


MESSAGES = [
    (0, 0, "2025-03-01 01:17:00,41.8511,-87.7507,Q61123,9223370258969574907"),
    (0, 1, "2025-03-09 20:42:00,41.8624,-87.7114,Q94221"),
    (0, 2, "2025-03-02 21:25:00,41.9221,-87.9337,Q27916,"),
    (0, 3, "3/27/2025 13:18:00,41.8714,-87.7131,Q59111,9223370258942141207"),
    (0, 4, "2025-03-04 01:20:00,41.8x12,-87.6450,Q80963,9223370258966423507"),
    (0, 5, "2025-03-04 01:20:00,41.8,NaN,Q80963,9223370258966423507"),
    (0, 6, '2025-03-17 07:22:00,41.7378,-87.6193,"Q94221",9223370258952708907,late'),
    (0, 7, "2025-03-15 07:17:00,,-87.7066,Q94221,9223370258954815207"),
    (0, 8, '2025-03-15 07:17:00,"41.7",-87.7066,Q94221,9223370258954815207'),
]


@pytest.fixture(scope="module")
def envelopes(spark):
    rows = [(None, v.encode("utf-8"), "pickups", p, o, dt.datetime(2026, 5, 4, 9, 0, o), 0) for p, o, v in MESSAGES]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_decode_is_strict_about_fields_and_numbers(envelopes):
    got = {r.offset: r for r in decode_messages(envelopes).collect()}
    assert sorted(got) == [0, 3, 5, 6]
    assert got[3].dt is None
    assert math.isnan(got[5].lon)
    assert got[6].base == '"Q94221"' and got[6].rdt == "9223370258952708907"


def test_quarantine_reasons(envelopes):
    got = {r.offset: r.reason for r in quarantine(envelopes).collect()}
    assert got == {1: "fields", 2: "rdt", 4: "lat", 7: "lat", 8: "lat"}


def test_decode_fail_mode_raises(envelopes):
    with pytest.raises(Exception):
        decode_messages(envelopes, on_error="fail").collect()


CENTERS = Centers.of([(0, 0.0, 0.0), (1, 2.0, 0.0), (2, 10.0, 10.0)])


def test_nearest_centre_ties_and_missing_points(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, float("nan"), 0.0), (3, None, 0.0), (4, 1.9, 0.1)],
                               "id int, lat double, lon double")
    got = dict(df.select("id", nearest_center_id(F.col("lat"), F.col("lon"), CENTERS).alias("cid")).collect())
    assert got == {1: 0, 2: None, 3: None, 4: 1}


def test_keys_compare_as_text(spark):
    df = spark.createDataFrame([("0_9",), ("1_9",), ("10_9",), ("11_1",), ("9_1",), ("90_1",)], "_id string")
    assert sorted(r._id for r in key_range(df, hi="1").collect()) == ["0_9"]
    df2 = df.withColumn("base", F.lit("Q1"))
    assert sorted(r._id for r in find_by_base_and_key(df2, "Q1", "9", 10).collect()) == ["90_1", "9_1"]


def test_row_key_and_rdt(spark):
    df = spark.createDataFrame([(3, "9223370258969574707")], "cid int, rdt string")
    r = df.select(row_key(F.col("cid"), F.col("rdt")).alias("k")).first()
    assert r.k == "3_9223370258969574707"
    back = df.select(rdt_of_key(F.lit("10_123_4")).alias("r")).first()
    assert back.r == "123_4"


def test_publish_time_decodes_reverse_timestamp(spark):
    ms = 1746349200123
    df = spark.createDataFrame([(str(9223372036854775807 - ms),), ("12a",)], "rdt string")
    got = [r.t for r in df.select(publish_time(F.col("rdt")).alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 5, 4, 9, 0, 0, 123000) and got[1] is None


def test_shortest_double_text(spark):
    values = [41.8750, 41.0, -87.6231, 41.889612, 0.1 + 0.2, 1e-4, 1e-20, -1.25e-19, 0.0012345678901234567, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(shortest_double_text(F.col("v")).alias("t")).collect()]
    for v, text in zip(values, got):
        assert float(text) == v and "E" not in text
    assert got[0] == "41.875" and got[1] == "41.0" and got[4] == "0.30000000000000004"
    assert got[6] == "0." + "0" * 19 + "1" and got[7] == "-0." + "0" * 18 + "125"


def test_canonical_bases(spark):
    df = spark.createDataFrame([("Q1",), (" Q1",), ("q1",), ('"Q1"',), ("Q1 ",), (None,)], "base string")
    got = df.select("base", is_canonical_base(F.col("base")).alias("ok"), canonical_base(F.col("base")).alias("c"))
    rows = {r.base: (r.ok, r.c) for r in got.collect()}
    assert rows["Q1"] == (True, "Q1")
    assert rows[" Q1"] == (False, "Q1") and rows["q1"] == (False, "Q1")
    assert rows['"Q1"'] == (False, "Q1") and rows["Q1 "] == (False, "Q1")


def test_split_label_matches_md5_rule(spark):
    rows = [("trips/a.csv", n) for n in range(1, 200)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint")
    got = {r.line_no: r.split for r in df.select("line_no", split_label().alias("split")).collect()}
    for name, n in rows:
        h = int(hashlib.md5(f"5043:{name}:{n}".encode()).hexdigest()[:8], 16)
        assert got[n] == ("train" if h % 100 < 70 else "test")


def test_bbox_is_strict(spark):
    df = spark.createDataFrame([(41.80, -87.7), (41.85, -87.7), (41.85, -87.60), (float("nan"), -87.7), (None, -87.7)],
                               "lat double, lon double")
    got = within_bbox(df, 41.80, 41.90, -87.75, -87.60).collect()
    assert [(r.lat, r.lon) for r in got] == [(41.85, -87.7)]


def test_tiebreak_keeps_keys_apart_when_the_clock_repeats(spark):
    from ridegrid.operators.enrich import with_row_key
    df = spark.createDataFrame([(4, "9223370331530367166", 48653), (4, "9223370331530367166", 48654)],
                               "cid int, rdt string, seq bigint")
    plain = {r._id for r in with_row_key(df).collect()}
    tied = {r._id for r in with_row_key(df, tiebreak="seq").collect()}
    assert plain == {"4_9223370331530367166"}
    assert tied == {"4_9223370331530367166_48653", "4_9223370331530367166_48654"}
