"""Jobs whose output has no fixed form, checked against brute force on the same tables."""

from collections import Counter

import pytest

from ridegrid.plans import history
from ridegrid.plans.docs import docs
from ridegrid.session import fresh_dir
from ridegrid.sources.models import load_model_centers
from ridegrid.sources.trips import history_points


def test_training_reports_follow_the_saved_model(spark, small_dir):
    folder = fresh_dir(spark, "model")
    rows = history.train_and_report_history(spark, small_dir, folder).collect()
    assert load_model_centers(spark, folder).rows == tuple(sorted((r.cid, r.clat, r.clon) for r in rows if r.report == "cluster"))
    points = history_points(history.history(spark, small_dir)).collect()
    by = {name: {(r.cid, r.base, r.hr): r.ct for r in rows if r.report == name}
          for name in ("cluster", "cluster_base", "hour_cluster", "hour")}
    assert {sum(c.values()) for c in by.values()} == {len(points)}
    assert by["hour"] == dict(Counter((None, None, p.dt and p.dt.hour) for p in points))


def test_models_are_compared_on_all_held_out_pickups(spark, small_dir):
    rows = {r.k: r for r in history.compare_models_by_k(spark, small_dir).collect()}
    test = history.training_points(spark, small_dir, "test").collect()
    assert sorted(rows) == [5, 10, 15, 20] and rows[20].cost <= rows[5].cost
    for k, row in rows.items():
        assert 1 <= len(set(row.centers)) == len(row.centers) <= k and row.points == len(test)
        cost = sum(min((p.lat - c.clat) ** 2 + (p.lon - c.clon) ** 2 for c in row.centers) for p in test)
        assert row.cost == pytest.approx(cost)
