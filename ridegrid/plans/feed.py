"""Jobs over a dump of the pickup topic (``pickup_feed``).

Records are distinct topic positions ``(topic, partition, offset)``: a dump
may hold the same record twice, and the copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import canonical_base, is_canonical_base
from ridegrid.operators import feed_quality
from ridegrid.schemas import ENVELOPE
from ridegrid.sources.feed import (decode_messages, decoded_records, distinct_records, quarantine,
                                  topic_messages)
from ridegrid.session import ensure_utc, table_path


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump as stored, copies included."""
    ensure_utc(spark)
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, "pickup_feed"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded messages, one per record."""
    return decoded_records(envelopes(spark, data_dir), on_error="drop")


# DuckDB: each distinct record decoded, with the first reason it is invalid (or NULL).
DECODED_SQL = r"""
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM pickup_feed),
m AS (SELECT partition, "offset", timestamp, decode(value) AS text, string_split(decode(value), ',') AS fs FROM r)
SELECT partition, "offset", timestamp, text,
  CASE WHEN regexp_full_match(fs[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(fs[1], '%Y-%m-%d %H:%M:%S') END AS dt,
  CASE WHEN fs[2] = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(fs[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN fs[2]::DOUBLE END AS lat,
  CASE WHEN fs[3] = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN fs[3]::DOUBLE END AS lon,
  fs[4] AS base, fs[5] AS rdt,
  CASE WHEN len(fs) < 5 THEN 'fields' WHEN fs[5] = '' THEN 'rdt'
       WHEN NOT coalesce(fs[2] = 'NaN' OR regexp_full_match(fs[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         THEN 'lat'
       WHEN NOT coalesce(fs[3] = 'NaN' OR regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         THEN 'lon' END AS reason
FROM m"""


def decode_feed_messages(spark, data_dir):
    """Valid messages as ``partition, offset, timestamp, dt, lat, lon, base, rdt``."""
    return messages(spark, data_dir)


DECODE_FEED_MESSAGES_SQL = f"""
SELECT partition, "offset", timestamp, dt, lat, lon, base, rdt FROM ({DECODED_SQL}) WHERE reason IS NULL"""


def quarantine_feed_messages(spark, data_dir):
    """Invalid records with their message text and the first reason."""
    return distinct_records(quarantine(envelopes(spark, data_dir)))


QUARANTINE_FEED_MESSAGES_SQL = f"""
SELECT partition, "offset", text AS value, reason FROM ({DECODED_SQL}) WHERE reason IS NOT NULL"""


def feed_fault_counts(spark, data_dir):
    """Records per partition and decode outcome (ok, bad_dt, or quarantine reason)."""
    return feed_quality.fault_counts(envelopes(spark, data_dir))


FEED_FAULT_COUNTS_SQL = f"""
SELECT partition, coalesce(reason, CASE WHEN dt IS NULL THEN 'bad_dt' ELSE 'ok' END) AS outcome,
       count(*) AS records
FROM ({DECODED_SQL}) GROUP BY 1, 2"""


def duplicate_dump_records(spark, data_dir):
    """Topic positions the dump holds more than once, with the number of copies."""
    return feed_quality.duplicate_records(envelopes(spark, data_dir))


DUPLICATE_DUMP_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM pickup_feed GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def offset_gaps(spark, data_dir):
    """Missing offset ranges inside each partition."""
    return feed_quality.offset_gaps(envelopes(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT partition, "offset" FROM pickup_feed),
l AS (SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev FROM o)
SELECT partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end FROM l WHERE "offset" - prev > 1"""


def late_pickups_in_feed(spark, data_dir):
    """Messages more than an hour behind the latest pickup time seen earlier in their partition."""
    every = decode_messages(envelopes(spark, data_dir), on_error="drop")
    return feed_quality.late_pickups(every, 3600)


LATE_PICKUPS_IN_FEED_SQL = f"""
WITH m AS (SELECT partition, "offset", dt FROM ({DECODED_SQL}) WHERE reason IS NULL AND dt IS NOT NULL),
w AS (SELECT *, max(dt) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT partition, "offset", dt, prior_max, CAST(epoch(prior_max) - epoch(dt) AS BIGINT) AS lag_seconds
FROM w WHERE dt < prior_max - INTERVAL 1 HOUR"""


def publish_time_from_key(spark, data_dir):
    """Publish time decoded from the reverse-timestamp key, and the record's delay after it."""
    return feed_quality.publish_delays(messages(spark, data_dir))


PUBLISH_TIME_FROM_KEY_SQL = f"""
SELECT partition, "offset",
       make_timestamp(CAST((9223372036854775807 - CAST(rdt AS HUGEINT)) * 1000 AS BIGINT)) AS published,
       CAST(epoch_ms(timestamp) - (9223372036854775807 - CAST(rdt AS HUGEINT)) AS BIGINT) AS delay_ms
FROM ({DECODED_SQL}) WHERE reason IS NULL AND regexp_full_match(rdt, '[0-9]+')"""


def print_topic_messages(spark, data_dir):
    """Every retained record from the beginning, with its message text."""
    return topic_messages(envelopes(spark, data_dir))


PRINT_TOPIC_MESSAGES_SQL = f"""SELECT partition, "offset", timestamp, text AS value FROM ({DECODED_SQL})"""


def dirty_base_values(spark, data_dir):
    """Base spellings not in canonical form, per source (history, feed, docs), with counts."""
    from ridegrid.plans import docs as docs_plans
    from ridegrid.plans import history as history_plans
    sources = [
        history_plans.history(spark, data_dir, ["base"]).select(F.lit("history").alias("source"), "base"),
        messages(spark, data_dir).select(F.lit("feed").alias("source"), "base"),
        docs_plans.docs(spark, data_dir).select(F.lit("docs").alias("source"), "base"),
    ]
    bases = sources[0].unionByName(sources[1]).unionByName(sources[2])
    dirty = bases.where(F.col("base").isNotNull() & ~is_canonical_base(F.col("base")))
    return (dirty.groupBy("source", "base").agg(F.count(F.lit(1)).alias("ct"))
            .select("source", "base", canonical_base(F.col("base")).alias("canonical"), "ct"))


STREAM_INGEST_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', timestamp) AS minute, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid
FROM ({DECODED_SQL}) GROUP BY 1"""


# Unicode white space, as Java's (?U)\s: tab to carriage return, space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _dirty_base_values_sql() -> str:
    from ridegrid.plans.history import HISTORY_SQL
    ws = WHITE_SPACE_CLASS
    return f"""
WITH b AS (
  SELECT 'history' AS source, base FROM ({HISTORY_SQL})
  UNION ALL SELECT 'feed' AS source, base FROM ({DECODED_SQL}) WHERE reason IS NULL
  UNION ALL SELECT 'docs' AS source, base FROM trip_docs)
SELECT source, base, upper(replace(regexp_replace(base, '^{ws}+|{ws}+$', '', 'g'), '"', '')) AS canonical,
       count(*) AS ct
FROM b
WHERE base IS NOT NULL AND (regexp_matches(base, '^{ws}|{ws}$') OR contains(base, '"') OR base <> upper(base))
GROUP BY 1, 2"""


DIRTY_BASE_VALUES_SQL = _dirty_base_values_sql()
