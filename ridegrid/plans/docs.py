"""Reports and lookups on the keyed pickup table (``trip_docs``), read as stored.

``cid`` is the stored cluster, including rows an older model assigned.  Hour
and day are UTC calendar fields, so the same hour of every day is one group;
rows without a time form the NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.keys import shortest_double_text
from ridegrid.functions.text import canonical_base
from ridegrid.operators import lookups, reports, sketches
from ridegrid.schemas import ENRICHED_COLUMNS
from ridegrid.session import ensure_utc, table_path

CLUSTER_IDS = list(range(12))


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "trip_docs")).select(*ENRICHED_COLUMNS)


def docs_row_count(spark, data_dir):
    """Number of rows of the keyed table."""
    return reports.row_count(docs(spark, data_dir))


DOCS_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM trip_docs"


def cluster_counts(spark, data_dir):
    """Rows per stored cluster, most first."""
    return reports.cluster_counts(docs(spark, data_dir))


CLUSTER_COUNTS_SQL = "SELECT cid, count(*) AS ct FROM trip_docs GROUP BY cid ORDER BY ct DESC, cid"


def cluster_base_counts(spark, data_dir):
    """Rows per cluster and base exactly as stored, most first."""
    return reports.cluster_base_counts(docs(spark, data_dir))


CLUSTER_BASE_COUNTS_SQL = """
SELECT cid, base, count(*) AS ct FROM trip_docs GROUP BY cid, base
ORDER BY ct DESC, cid, base NULLS FIRST"""


def hour_cluster_counts(spark, data_dir):
    """Rows per UTC hour of day and cluster, most first."""
    return reports.hour_cluster_counts(docs(spark, data_dir))


HOUR_CLUSTER_COUNTS_SQL = """
SELECT CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS hr, cid, count(*) AS ct
FROM trip_docs GROUP BY 1, 2 ORDER BY ct DESC, hr NULLS FIRST, cid"""


def hour_counts(spark, data_dir):
    """Rows per UTC hour of day."""
    return reports.hour_counts(docs(spark, data_dir))


HOUR_COUNTS_SQL = """
SELECT CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS hr, count(*) AS ct FROM trip_docs GROUP BY 1"""


def day_cluster_counts(spark, data_dir):
    """Rows per UTC day of month and cluster."""
    return reports.day_cluster_counts(docs(spark, data_dir))


DAY_CLUSTER_COUNTS_SQL = """
SELECT CAST(day(dt AT TIME ZONE 'UTC') AS INTEGER) AS day, cid, count(*) AS ct FROM trip_docs GROUP BY 1, 2"""


def day_hour_cluster_counts(spark, data_dir):
    """Rows per day of month, hour and cluster, most first."""
    return reports.day_hour_cluster_counts(docs(spark, data_dir))


DAY_HOUR_CLUSTER_COUNTS_SQL = """
SELECT CAST(day(dt AT TIME ZONE 'UTC') AS INTEGER) AS day, CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS hr,
       cid, count(*) AS ct
FROM trip_docs GROUP BY 1, 2, 3 ORDER BY ct DESC, day NULLS FIRST, hr NULLS FIRST, cid"""


def daily_counts_by_date(spark, data_dir):
    """Rows per UTC calendar date and cluster (months kept apart)."""
    return reports.date_cluster_counts(docs(spark, data_dir))


DAILY_COUNTS_BY_DATE_SQL = """
SELECT CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date, cid, count(*) AS ct FROM trip_docs GROUP BY 1, 2"""


def timestamp_cluster_top100(spark, data_dir):
    """Rows per exact time and cluster; the first 100 groups by time (NULL first), then cluster."""
    return reports.timestamp_cluster_counts(docs(spark, data_dir), 100)


TIMESTAMP_CLUSTER_TOP100_SQL = """
SELECT dt, cid, count(*) AS ct FROM trip_docs GROUP BY dt, cid ORDER BY dt NULLS FIRST, cid LIMIT 100"""


def cluster_peak_hours_by_key_range(spark, data_dir):
    """Hours of day ranked by pickups for keys at or below '1' (cluster 0)."""
    selected = lookups.key_range(docs(spark, data_dir), hi="1")
    counts = reports.grouped_counts(selected, reports.hour_of(), "cid")
    return counts.orderBy(F.col("ct").desc(), F.col("hr").asc_nulls_first(), F.col("cid"))


CLUSTER_PEAK_HOURS_BY_KEY_RANGE_SQL = """
SELECT CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS hr, cid, count(*) AS ct
FROM trip_docs WHERE _id <= '1' GROUP BY 1, 2 ORDER BY ct DESC, hr NULLS FIRST, cid"""


def hourly_window_cluster_counts(spark, data_dir):
    """Rows per cluster in tumbling one-hour windows of absolute UTC time."""
    return reports.windowed_cluster_counts(docs(spark, data_dir), "1 hour")


HOURLY_WINDOW_CLUSTER_COUNTS_SQL = """
SELECT cid, time_bucket(INTERVAL 1 HOUR, dt) AS window_start,
       time_bucket(INTERVAL 1 HOUR, dt) + INTERVAL 1 HOUR AS window_end, count(*) AS ct
FROM trip_docs WHERE dt IS NOT NULL GROUP BY 1, 2"""


def crosstab_hour_by_cluster(spark, data_dir):
    """Hour of day by cluster 0-11 (the grouped bar chart table); rows without time left out."""
    d = docs(spark, data_dir).where(F.col("dt").isNotNull())
    return reports.crosstab(d, reports.hour_of(), "cid", CLUSTER_IDS)


CROSSTAB_HOUR_BY_CLUSTER_SQL = """
SELECT CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS hr, """ + ", ".join(
    f"count(*) FILTER (WHERE cid = {c}) AS c{c}" for c in CLUSTER_IDS) + """
FROM trip_docs WHERE dt IS NOT NULL GROUP BY 1"""


def crosstab_day_by_cluster(spark, data_dir):
    """Day of month by cluster 0-11; rows without time left out."""
    d = docs(spark, data_dir).where(F.col("dt").isNotNull())
    return reports.crosstab(d, reports.day_of(), "cid", CLUSTER_IDS)


CROSSTAB_DAY_BY_CLUSTER_SQL = """
SELECT CAST(day(dt AT TIME ZONE 'UTC') AS INTEGER) AS day, """ + ", ".join(
    f"count(*) FILTER (WHERE cid = {c}) AS c{c}" for c in CLUSTER_IDS) + """
FROM trip_docs WHERE dt IS NOT NULL GROUP BY 1"""


def crosstab_cluster_by_base(spark, data_dir, columns: int = 100):
    """Cluster by dispatch base, one column per canonical base spelling; empty cells 0.

    The ``columns`` most frequent bases have their own column.  All others are counted in ``other_bases``
    and pickups without a base in ``no_base``, so each row adds up to its cluster's pickups.
    """
    d = docs(spark, data_dir).select("cid", canonical_base(F.col("base")).alias("base"))
    reserved = ["CID", "OTHER_BASES", "NO_BASE", ""]
    top = (d.where(F.col("base").isNotNull() & ~F.col("base").isin(reserved)).groupBy("base").count()
           .orderBy(F.desc("count"), "base").limit(columns).collect())
    bases = sorted(r["base"] for r in top)
    count = lambda which, name: F.count(F.when(which, F.lit(1))).alias(name)
    return d.groupBy("cid").agg(
        *(count(F.col("base") == base, base) for base in bases),
        count(F.col("base").isNotNull() & ~F.col("base").isin(bases), "other_bases"),
        count(F.col("base").isNull(), "no_base"))


def canonical_base_cluster_counts(spark, data_dir):
    """Rows per canonical base spelling and cluster: dirty spellings of one base counted together.

    ``base`` is trimmed of white space, stripped of double quotes and
    upper-cased; rows without a base form the NULL group.
    """
    d = docs(spark, data_dir).withColumn("base", canonical_base(F.col("base")))
    return reports.cluster_base_counts(d)


def top_pickup_spots(spark, data_dir):
    """The 20 exact coordinates with most rows; ties by lat, then lon."""
    return reports.top_spots(docs(spark, data_dir), 20)


TOP_PICKUP_SPOTS_SQL = """
SELECT lat, lon, count(*) AS ct FROM trip_docs GROUP BY lat, lon ORDER BY ct DESC, lat, lon LIMIT 20"""


def peak_hour_per_cluster(spark, data_dir):
    """Busiest UTC hour per stored cluster; ties to the lower hour."""
    return reports.peak_hour_per_cluster(docs(spark, data_dir))


PEAK_HOUR_PER_CLUSTER_SQL = """
SELECT cid, CAST(arg_max(hr, ct * 100 - hr) AS INTEGER) AS hr, max(ct) AS ct FROM (
  SELECT cid, hour(dt AT TIME ZONE 'UTC') AS hr, count(*) AS ct FROM trip_docs
  WHERE dt IS NOT NULL GROUP BY 1, 2) GROUP BY cid"""


def key_range_lookup(spark, data_dir):
    """Rows whose key sorts at or below '1' as text: cluster 0's keys."""
    return lookups.key_range(docs(spark, data_dir), hi="1")


KEY_RANGE_LOOKUP_SQL = "SELECT * FROM trip_docs WHERE _id <= '1'"


def find_by_cluster(spark, data_dir):
    """First ten rows of stored cluster 9 in key order."""
    return lookups.find_by_cluster(docs(spark, data_dir), 9, 10)


FIND_BY_CLUSTER_SQL = "SELECT * FROM trip_docs WHERE cid = 9 ORDER BY _id LIMIT 10"


def find_by_base_and_key(spark, data_dir):
    """First ten rows of base Q10058 whose key starts with '9', in key order."""
    return lookups.find_by_base_and_key(docs(spark, data_dir), "Q10058", "9", 10)


FIND_BY_BASE_AND_KEY_SQL = """
SELECT * FROM trip_docs WHERE base = 'Q10058' AND starts_with(_id, '9') ORDER BY _id LIMIT 10"""


def first_rows(spark, data_dir):
    """First five rows in key order."""
    return lookups.first_rows(docs(spark, data_dir), 5)


FIRST_ROWS_SQL = "SELECT * FROM trip_docs ORDER BY _id LIMIT 5"


def key_value_from_table(spark, data_dir):
    """Outgoing key/value text per row: base as key, latitude (shortest text) as value."""
    d = docs(spark, data_dir)
    return d.select("_id", F.col("base").alias("key"), shortest_double_text(F.col("lat")).alias("value"))


def approx_distinct_spots(spark, data_dir):
    """Estimated distinct (lat, lon) pairs per stored cluster (within a few percent)."""
    return sketches.approx_distinct_spots(docs(spark, data_dir))


def approx_distance_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of distance to the stored centre, per cluster."""
    return sketches.approx_distance_quantiles(docs(spark, data_dir))


def trip_table_reports(spark, data_dir):
    """The table report set in one long table ``report, dt, day, hr, cid, ct``.

    Row count, first 100 time-cluster counts, cluster 0's hours, cluster
    ranking and day-hour ranking, as printed by the query job.
    """
    d = docs(spark, data_dir)
    cols = ["report", "dt", "day", "hr", "cid", "ct"]

    def shape(df, name):
        present = set(df.columns)
        types = {"dt": "timestamp", "day": "int", "hr": "int", "cid": "int", "ct": "bigint"}
        return df.select(F.lit(name).alias("report"),
                         *[(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in cols[1:]])

    parts = [
        shape(reports.row_count(d).withColumnRenamed("rows", "ct"), "row_count"),
        shape(reports.timestamp_cluster_counts(d, 100), "timestamp_cluster_top100"),
        shape(reports.hour_cluster_counts(lookups.key_range(d, hi="1")), "cluster0_peak_hours"),
        shape(reports.cluster_counts(d), "cluster_ranking"),
        shape(reports.day_hour_cluster_counts(d), "day_hour_ranking"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_VALUE_FROM_TABLE_SQL = "SELECT _id, base AS key, CAST(lat AS VARCHAR) AS value FROM trip_docs"


def _canonical_base_cluster_counts_sql() -> str:
    from ridegrid.plans.feed import WHITE_SPACE_CLASS as ws
    return f"""
SELECT cid, upper(replace(regexp_replace(base, '^{ws}+|{ws}+$', '', 'g'), '"', '')) AS base, count(*) AS ct
FROM trip_docs GROUP BY 1, 2 ORDER BY ct DESC, cid, base NULLS FIRST"""


CANONICAL_BASE_CLUSTER_COUNTS_SQL = _canonical_base_cluster_counts_sql()
