"""Physical plans: pushed filters, pruned columns and partitions, no Python in the hot path."""

from pyspark.sql import functions as F

from ridegrid.plans import docs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_push_filters_and_prune_columns(spark, small_dir):
    plan = _plan(docs.key_range_lookup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(_id), LessThanOrEqual(_id,1)]" in plan
    counts = _plan(docs.hour_counts(spark, small_dir))
    assert "ReadSchema: struct<dt:timestamp>" in counts


def test_broadcast_join_form_equals_the_lookup(spark, small_dir):
    from ridegrid.operators.enrich import assign_nearest, attach_centers, with_center_coordinates
    from ridegrid.plans.history import centers_of
    centers = centers_of(spark, small_dir, "m1")
    assigned = assign_nearest(docs.docs(spark, small_dir).select("_id", "lat", "lon"), centers)
    joined = attach_centers(assigned, centers.to_frame(spark), len(centers))
    looked = with_center_coordinates(assigned, centers).where(F.col("cid").isNotNull())
    cols = ["_id", "cid", "clat", "clon"]
    assert sorted(joined.select(cols).collect()) == sorted(looked.select(cols).collect())
    assert "BroadcastHashJoin" in _plan(joined)
