"""Ten saved messages go from text to keyed rows exactly (centres and rows from a saved notebook run)."""

import datetime as dt

from ridegrid.functions.geo import Centers
from ridegrid.streaming.enrich_stream import enriched_records

# Ten fixed cluster centres (cid, clat, clon) of the saved model.
GOLDEN_CENTERS = [
    (0, 40.7564201526695, -73.98253669425347),
    (1, 40.69774864372469, -74.1746190485833),
    (2, 40.65913663371848, -73.77616609142027),
    (3, 40.727167721391965, -73.99996932251409),
    (4, 40.76353997924329, -73.86457868292527),
    (5, 40.687090541492736, -73.93082539975063),
    (6, 40.68442577627514, -73.98240710059163),
    (7, 40.722999595221516, -73.95202518341551),
    (8, 40.63872788232504, -73.98280701524538),
    (9, 40.78630539643714, -73.95464630711642),
]
# Messages dt,lat,lon,base,rdt and the expected cluster of each.
GOLDEN_ROWS = [
    ("2014-08-01 00:00:00,40.7476,-73.9871,B02598,9223370505601502336", 0),
    ("2014-08-01 00:00:00,40.7424,-74.0044,B02598,9223370505601500625", 3),
    ("2014-08-01 00:00:00,40.751,-73.9869,B02598,9223370505601500564", 0),
    ("2014-08-01 00:00:00,40.7406,-73.9902,B02598,9223370505601500504", 3),
    ("2014-08-01 00:00:00,40.6994,-73.9591,B02617,9223370505601500443", 7),
    ("2014-08-01 00:00:00,40.6917,-73.9398,B02617,9223370505601500383", 5),
    ("2014-08-01 00:00:00,40.7063,-73.9223,B02617,9223370505601500322", 5),
    ("2014-08-01 00:00:00,40.6759,-74.0168,B02617,9223370505601500262", 6),
    ("2014-08-01 00:00:00,40.7617,-73.9847,B02617,9223370505601500202", 0),
    ("2014-08-01 00:00:00,40.6969,-73.9064,B02617,9223370505601500141", 5),
]


def test_golden_rows(spark):
    centers = Centers.of(GOLDEN_CENTERS)
    rows = [(None, text.encode(), "t", 0, i, dt.datetime(2018, 7, 1), 0) for i, (text, _) in enumerate(GOLDEN_ROWS)]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp, timestampType int")
    got = {r.offset: r for r in enriched_records(env, centers).collect()}
    assert len(got) == 10
    by_id = {c: (a, b) for c, a, b in GOLDEN_CENTERS}
    for i, (text, cid) in enumerate(GOLDEN_ROWS):
        r = got[i]
        rdt = text.split(",")[4]
        assert r.cid == cid
        assert r._id == f"{cid}_{rdt}"
        assert (r.clat, r.clon) == by_id[cid]
        assert r.dt == dt.datetime(2014, 8, 1)
