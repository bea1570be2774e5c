"""Training and refinement invariants (no fixed cluster ids are asserted for fitted models)."""

import numpy as np
from pyspark.sql import functions as F

from ridegrid.functions.geo import Centers
from ridegrid.operators import clustering
from ridegrid.operators.enrich import assign_nearest
from ridegrid.plans import history


def test_train_saves_a_model_that_reloads(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    centers = history.train_pickup_clusters(spark, small_dir, model_dir=model_dir).collect()
    assert 1 <= len(centers) <= 10
    assert sorted(r.cid for r in centers) == list(range(len(centers)))
    assert len({(r.clat, r.clon) for r in centers}) == len(centers)
    train = history.training_points(spark, small_dir, "train")
    bounds = train.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    for r in centers:
        assert bounds[0] <= r.clat <= bounds[1] and bounds[2] <= r.clon <= bounds[3]
    from ridegrid.sources.models import load_model
    reloaded = load_model(spark, model_dir)
    scored = reloaded.transform(clustering.features(train)).select("lat", "lon", F.col("cid").alias("model_cid"))
    ours = assign_nearest(scored, Centers.of((r.cid, r.clat, r.clon) for r in centers))
    assert ours.where(F.col("cid") != F.col("model_cid")).count() == 0


def test_lloyd_refine_matches_numpy(spark, small_dir):
    train = history.training_points(spark, small_dir, "train")
    start = history.centers_of(spark, small_dir, "m1")
    final, counts = clustering.lloyd_refine(train, start, 10)
    pts = np.array([(r.lat, r.lon) for r in train.select("lat", "lon").collect()])
    ids = [c for c, _, _ in start.rows]
    cs = np.array([(a, b) for _, a, b in start.rows])
    for _ in range(10):
        d2 = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
        near = d2.argmin(axis=1)
        for k in range(len(cs)):
            if (near == k).any():
                cs[k] = pts[near == k].mean(axis=0)
    got = {r.cid: r for r in counts.collect()}
    d2 = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
    near = d2.argmin(axis=1)
    for k, cid in enumerate(ids):
        assert abs(got[cid].clat - cs[k][0]) < 1e-9 and abs(got[cid].clon - cs[k][1]) < 1e-9
        assert got[cid].points == int((near == k).sum())


def test_holdout_cost_matches_numpy(spark, small_dir):
    got = {r.model_id: r for r in history.holdout_cost_by_model(spark, small_dir).collect()}
    test = history.training_points(spark, small_dir, "test")
    pts = np.array([(r.lat, r.lon) for r in test.select("lat", "lon").collect()])
    sets = history.center_sets(spark, small_dir)
    for mid in ("m0", "m1", "m2"):
        cs = np.array([(a, b) for _, a, b in history.centers_of(spark, small_dir, mid).rows])
        cost = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert got[mid].points == len(pts)
        assert abs(got[mid].cost - cost) < 1e-9
    assert sets.count() > 0


def test_two_distinct_points_give_at_most_two_centres(spark):
    rows = [(41.80, -87.60)] * 20 + [(41.90, -87.70)] * 20
    train = spark.createDataFrame(rows, "lat double, lon double")
    model = clustering.fit_kmeans(train, k=10, max_iter=10)
    centers = Centers.from_model(model)
    assert 1 <= len(centers) <= 2
    assert {(round(a, 6), round(b, 6)) for _, a, b in centers.rows} <= {(41.8, -87.6), (41.9, -87.7)}


def test_saving_again_replaces_the_model(spark, tmp_path):
    from pyspark.ml.clustering import KMeansModel
    path = str(tmp_path / "model")
    for shift in (0.0, 0.5):
        centers = Centers.of([(0, 41.9 + shift, -87.7), (1, 41.8 + shift, -87.6)])
        clustering.save_model(clustering.model_of(spark, centers), path)
        assert Centers.from_model(KMeansModel.load(path)) == centers
    assert len([f for f in tmp_path.iterdir() if f.name.startswith("model.before-")]) == 1
    assert not [f for f in tmp_path.iterdir() if f.name.startswith("model.new-")]
