"""Jobs over the historical pickups landed as CSV lines (``trip_csv``).

History rows are the typed data lines, one per ``(file_name, line_no)``.
"Scored" rows carry the nearest centre of model ``m1`` (the model that writes
the keyed table); rows without usable coordinates get no centre and drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.geo import Centers, usable_point
from ridegrid.operators import clustering, lookups, reports
from ridegrid.operators.enrich import assign_nearest, assign_with_center
from ridegrid.sources.models import load_centers, load_model_centers, model_centers, model_ids
from ridegrid.sources.trips import (HISTORY_COLUMNS, history_points, read_landed_lines, read_trip_lines,
                                    read_trips_csv, trip_line_rejects)
from ridegrid.session import ensure_utc, fresh_dir, table_path
from ridegrid.sources.export import export_by_time, write_json

SCORING_MODEL = "m1"
NEWEST_MODEL = "m2"
BOX = dict(lat_min=41.80, lat_max=41.90, lon_min=-87.75, lon_max=-87.60)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_landed_lines(spark, table_path(data_dir, "trip_csv"))


def history(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed history rows, one per landed line; ``columns`` narrows the typed columns kept."""
    return read_trip_lines(lines(spark, data_dir), columns)


def center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "center_sets"))


def centers_of(spark: SparkSession, data_dir: str, model_id: str) -> Centers:
    return load_centers(center_sets(spark, data_dir), model_id)


def scored(spark: SparkSession, data_dir: str, model_id: str = SCORING_MODEL) -> DataFrame:
    """History rows with the nearest centre of ``model_id``; no centre, no row."""
    centers = centers_of(spark, data_dir, model_id)
    out = assign_with_center(history_points(history(spark, data_dir)), centers)
    return out.select(*HISTORY_COLUMNS, "cid", "clat", "clon")


# DuckDB: typed history rows, one per (file_name, line_no).
HISTORY_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM trip_csv WHERE line_no > 1
), t AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM l
), f AS (
  SELECT file_name, line_no, text,
         list_transform(string_split(text, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS fs
  FROM t WHERE NOT regexp_full_match(text, ' *')
)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(fs[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(fs[1], '%Y-%m-%d %H:%M:%S') END AS dt,
  CASE WHEN fs[2] = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(fs[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN fs[2]::DOUBLE END AS lat,
  CASE WHEN fs[3] = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN fs[3]::DOUBLE END AS lon,
  CASE WHEN fs[4] <> '' THEN fs[4] END AS base,
  len(fs) AS nfields
FROM f"""


def _scored_sql(model_id: str = SCORING_MODEL) -> str:
    return f"""
WITH h AS ({HISTORY_SQL}),
c AS (SELECT cid, clat, clon FROM center_sets WHERE model_id = '{model_id}'),
p AS (SELECT * FROM h WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
SELECT p.file_name, p.line_no, p.dt, p.lat, p.lon, p.base,
       arg_min(c.cid, ((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid)) AS cid,
       arg_min(c.clat, ((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid)) AS clat,
       arg_min(c.clon, ((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid)) AS clon
FROM p CROSS JOIN c GROUP BY ALL"""


def read_trip_csv(spark, data_dir):
    """Landed CSV lines as typed pickups ``file_name, line_no, dt, lat, lon, base``."""
    return history(spark, data_dir)


READ_TRIP_CSV_SQL = f"SELECT file_name, line_no, dt, lat, lon, base FROM ({HISTORY_SQL})"


def trip_csv_rejects(spark, data_dir, quarantine_path: str | None = None):
    """Write data lines failing validation, with the first reason, to a quarantine table; return it."""
    quarantine_path = quarantine_path or fresh_dir(spark, "trip-csv-quarantine")
    return write_rejects(spark, data_dir, quarantine_path)


TRIP_CSV_REJECTS_SQL = f"""
WITH h AS ({HISTORY_SQL}), r AS (
  SELECT file_name, line_no,
    CASE WHEN nfields < 4 THEN 'fields' WHEN dt IS NULL THEN 'dt'
         WHEN lat IS NULL OR isnan(lat) THEN 'lat' WHEN lon IS NULL OR isnan(lon) THEN 'lon'
         WHEN base IS NULL THEN 'base' END AS reason
  FROM h)
SELECT r.file_name, r.line_no, (SELECT any_value(regexp_replace(line, '\r$', '')) FROM trip_csv t
   WHERE t.file_name = r.file_name AND t.line_no = r.line_no) AS line, reason
FROM r WHERE reason IS NOT NULL"""


def write_rejects(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    trip_line_rejects(lines(spark, data_dir)).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.schema("file_name string, line_no bigint, line string, reason string").parquet(quarantine_path)


def history_distinct_bases(spark, data_dir):
    """Distinct base values as read (spellings kept apart; NULL is one value)."""
    return reports.distinct_values(history(spark, data_dir, ["base"]), "base")


HISTORY_DISTINCT_BASES_SQL = f"SELECT DISTINCT base FROM ({HISTORY_SQL})"


def pickups_in_box(spark, data_dir):
    """History rows strictly inside the study box."""
    return lookups.within_bbox(history(spark, data_dir), **BOX)


PICKUPS_IN_BOX_SQL = f"""
SELECT file_name, line_no, dt, lat, lon, base FROM ({HISTORY_SQL})
WHERE lat > 41.80 AND lat < 41.90 AND lon > -87.75 AND lon < -87.60 AND NOT isnan(lat) AND NOT isnan(lon)"""


def assign_history_clusters(spark, data_dir):
    """Each usable history row with its nearest m1 centre and that centre's coordinates."""
    return scored(spark, data_dir)


ASSIGN_HISTORY_CLUSTERS_SQL = _scored_sql()


def export_scored_history(spark, data_dir, out_dir: str | None = None, single_file: bool = False):
    """Write scored history as JSON lines in ascending time order (NULL first); return it.

    One output file only when ``single_file`` is asked for: it funnels the
    write through one task.
    """
    out_dir = out_dir or fresh_dir(spark, "scored-history-json")
    write_json(export_by_time(scored(spark, data_dir)), out_dir, single_file)
    back = spark.read.schema("dt timestamp, lat double, lon double, base string, cid int").json(out_dir)
    return back.orderBy(F.col("dt").asc_nulls_first())


EXPORT_SCORED_HISTORY_SQL = f"SELECT dt, lat, lon, base, cid FROM ({_scored_sql()}) ORDER BY dt NULLS FIRST"


def history_cluster_counts(spark, data_dir):
    """Scored history rows per cluster, most first."""
    return reports.cluster_counts(scored(spark, data_dir))


HISTORY_CLUSTER_COUNTS_SQL = f"SELECT cid, count(*) AS ct FROM ({_scored_sql()}) GROUP BY cid ORDER BY ct DESC, cid"


def history_cluster_base_counts(spark, data_dir):
    """Scored history rows per cluster and base as read, most first."""
    return reports.cluster_base_counts(scored(spark, data_dir))


HISTORY_CLUSTER_BASE_COUNTS_SQL = f"""
SELECT cid, base, count(*) AS ct FROM ({_scored_sql()}) GROUP BY cid, base ORDER BY ct DESC, cid, base NULLS FIRST"""


def history_hour_cluster_counts(spark, data_dir):
    """Scored history rows per UTC hour and cluster, most first."""
    return reports.hour_cluster_counts(scored(spark, data_dir))


HISTORY_HOUR_CLUSTER_COUNTS_SQL = f"""
SELECT CAST(hour(dt) AS INTEGER) AS hr, cid, count(*) AS ct FROM ({_scored_sql()})
GROUP BY 1, 2 ORDER BY ct DESC, hr NULLS FIRST, cid"""


def history_hour_counts(spark, data_dir):
    """Scored history rows per UTC hour of day."""
    return reports.hour_counts(scored(spark, data_dir))


HISTORY_HOUR_COUNTS_SQL = f"SELECT CAST(hour(dt) AS INTEGER) AS hr, count(*) AS ct FROM ({_scored_sql()}) GROUP BY 1"


def split_history(spark, data_dir):
    """Reproducible 70/30 train/test label per history row (seed 5043)."""
    return clustering.with_split(history(spark, data_dir)).select("file_name", "line_no", "split")


SPLIT_SQL = ("CASE WHEN ('0x' || substr(md5('5043:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))"
             "::UBIGINT % 100 < 70 THEN 'train' ELSE 'test' END")
SPLIT_HISTORY_SQL = f"SELECT file_name, line_no, {SPLIT_SQL} AS split FROM ({HISTORY_SQL})"


def training_points(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Usable history points labelled ``split``."""
    points = history_points(history(spark, data_dir, ["lat", "lon"]))
    return clustering.with_split(points).where(F.col("split") == split)


def train_pickup_clusters(spark, data_dir, model_dir: str | None = None, k: int = 10, max_iter: int = 10):
    """Fit k-means (k=10, at most 10 iterations) on the training split; save it; return its centres."""
    train = training_points(spark, data_dir, "train")
    model = clustering.fit_kmeans(train, k=k, max_iter=max_iter)
    model_dir = model_dir or fresh_dir(spark, "kmeans-model")
    clustering.save_model(model, model_dir)
    return Centers.from_model(model).to_frame(spark)


def train_and_report(train: DataFrame, points: DataFrame, model_dir: str, k: int = 10, max_iter: int = 10) -> DataFrame:
    """Fit and save a model, assign all ``points`` to it, and count them in four reports.

    ``report, cid, clat, clon, base, hr, ct``: ``cluster`` has a row per centre, also without pickups;
    ``cluster_base``, ``hour_cluster`` and ``hour`` have the groups that occur.  Each report comes most first.
    """
    spark = points.sparkSession
    model = clustering.fit_kmeans(train, k=k, max_iter=max_iter)
    clustering.save_model(model, model_dir)
    # The centres that every later job will load.
    centers = load_model_centers(spark, model_dir)
    usable = points.where(usable_point(F.col("lat"), F.col("lon")))
    assigned = assign_nearest(usable, centers).select("cid", "base", F.hour("dt").alias("hr"))
    # One pass over the points; the reports add up its groups.
    counts = assigned.groupBy("cid", "base", "hr").agg(F.count(F.lit(1)).alias("ct"))
    columns = {"report": "string", "cid": "int", "clat": "double", "clon": "double", "base": "string", "hr": "int",
               "ct": "bigint"}

    def shaped(name: str, rows: DataFrame) -> DataFrame:
        named = rows.withColumn("report", F.lit(name))
        return named.select(*((F.col(c) if c in named.columns else F.lit(None)).cast(t).alias(c)
                              for c, t in columns.items()))

    total = F.sum("ct").alias("ct")
    per_center = (centers.to_frame(spark).join(counts.groupBy("cid").agg(total), "cid", "left")
                  .withColumn("ct", F.coalesce("ct", F.lit(0))))
    out = shaped("cluster", per_center)
    for name, keys in (("cluster_base", ["cid", "base"]), ("hour_cluster", ["hr", "cid"]), ("hour", ["hr"])):
        out = out.unionByName(shaped(name, counts.groupBy(*keys).agg(total)))
    return out.orderBy("report", F.desc("ct"), "cid", "base", "hr")


def train_and_report_history(spark, data_dir, model_dir: str | None = None):
    """Train on the history's training split, save the model, and report all usable pickups under it."""
    return train_and_report(training_points(spark, data_dir, "train"), history(spark, data_dir),
                            model_dir or fresh_dir(spark, "kmeans-model"))


def train_on_raw_csv(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Train on raw CSV files and save the model; its centres with the number of usable pickups nearest to each.

    Raw rows have no line number, so the split follows a hash of their values.
    """
    ensure_utc(spark)
    pickups = read_trips_csv(spark, path)
    train = clustering.with_value_split(history_points(pickups)).where(F.col("split") == "train")
    found = train_and_report(train, pickups, model_dir or fresh_dir(spark, "kmeans-model"))
    return found.where("report = 'cluster'").select("cid", "clat", "clon", F.col("ct").alias("points"))


def compare_models_by_k(spark, data_dir, counts: tuple[int, ...] = (5, 10, 15, 20)):
    """Fit a model per cluster count on the training split; held-out points and cost of each, with its centres."""
    points = clustering.with_split(history_points(history(spark, data_dir, ["lat", "lon"]))).select("lat", "lon", "split")
    # All models read the same points: parse the lines once.
    path = fresh_dir(spark, "split-points")
    points.write.partitionBy("split").parquet(path)
    points = spark.read.schema(points.schema).parquet(path)
    train, test = (points.where(F.col("split") == side) for side in ("train", "test"))
    models = {str(k): Centers.from_model(clustering.fit_kmeans(train, k=k)) for k in counts}
    fitted = spark.createDataFrame([(int(k), [row[1:] for row in centers.rows]) for k, centers in models.items()],
                                   "k int, centers array<struct<clat:double,clon:double>>")
    costs = clustering.cost_by_model(test, models).withColumn("k", F.col("model_id").cast("int"))
    return fitted.join(costs, "k").select("k", "centers", "points", F.coalesce("cost", F.lit(0.0)).alias("cost"))


def list_model_centers(spark, data_dir, model_id: str = SCORING_MODEL):
    """Centres of one saved model as a cluster dimension table."""
    return model_centers(center_sets(spark, data_dir), model_id)


LIST_MODEL_CENTERS_SQL = "SELECT cid, clat, clon FROM center_sets WHERE model_id = 'm1'"


def lloyd_refine_from_model(spark, data_dir, model_id: str = SCORING_MODEL, iterations: int = 10):
    """Ten Lloyd iterations from m1's centres on the training split; final centres and counts."""
    train = training_points(spark, data_dir, "train")
    _, result = clustering.lloyd_refine(train, centers_of(spark, data_dir, model_id), iterations)
    return result


def holdout_cost_by_model(spark, data_dir):
    """Test-split point count and summed squared distance to the nearest centre, per saved model."""
    sets = center_sets(spark, data_dir)
    models = {mid: load_centers(sets, mid) for mid in model_ids(sets)}
    return clustering.cost_by_model(training_points(spark, data_dir, "test"), models)


HOLDOUT_COST_BY_MODEL_SQL = f"""
WITH p AS (SELECT * FROM ({HISTORY_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat)
           AND NOT isnan(lon) AND {SPLIT_SQL} = 'test'),
d AS (SELECT c.model_id, p.file_name, p.line_no,
             min((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon)) AS d2
      FROM p CROSS JOIN center_sets c GROUP BY ALL)
SELECT model_id, count(*) AS points, sum(d2) AS cost FROM d GROUP BY model_id"""


def cluster_spread(spark, data_dir, model_id: str = SCORING_MODEL):
    """Points, mean and largest distance from the centre per m1 cluster on the history."""
    points = history_points(history(spark, data_dir, ["lat", "lon"]))
    return clustering.cluster_spread(points, centers_of(spark, data_dir, model_id))


CLUSTER_SPREAD_SQL = f"""
SELECT cid, count(*) AS points, avg(sqrt((lat - clat) * (lat - clat) + (lon - clon) * (lon - clon))) AS mean_dist,
       max(sqrt((lat - clat) * (lat - clat) + (lon - clon) * (lon - clon))) AS max_dist
FROM ({_scored_sql()}) GROUP BY cid"""


def center_drift(spark, data_dir, new_model: str = NEWEST_MODEL, old_model: str = SCORING_MODEL):
    """Each centre of the newest model matched to the nearest centre of the model it replaces."""
    sets = center_sets(spark, data_dir)
    return clustering.center_drift(model_centers(sets, new_model), load_centers(sets, old_model))


CENTER_DRIFT_SQL = """
SELECT n.cid, arg_min(o.cid, ((n.clat - o.clat) * (n.clat - o.clat) + (n.clon - o.clon) * (n.clon - o.clon), o.cid))
         AS old_cid,
       sqrt(min((n.clat - o.clat) * (n.clat - o.clat) + (n.clon - o.clon) * (n.clon - o.clon))) AS shift
FROM (SELECT * FROM center_sets WHERE model_id = 'm2') n
CROSS JOIN (SELECT * FROM center_sets WHERE model_id = 'm1') o GROUP BY n.cid"""
