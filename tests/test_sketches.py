"""Approximate statistics stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from shardline.plans import application_jobs, examples_jobs, sketch_jobs

FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_estimates_within_five_percent(spark, folder):
    exact = {r["feature"]: r["vocabulary_size"] for r in examples_jobs.feature_spec(spark, folder).collect()}
    est = sketch_jobs.approx_feature_spec(spark, folder).collect()
    assert [r["position"] for r in est] == sorted(r["position"] for r in est)
    assert len(est) == 6
    for r in est:
        assert abs(r["vocabulary_size_estimate"] - exact[r["feature"]]) <= 0.05 * exact[r["feature"]]


def test_item_frequency_within_additive_error(spark, folder):
    exact = {r["item"]: r["n"] for r in examples_jobs.item_frequency(spark, folder).collect()}
    total = sum(exact.values())
    est = {r["item"]: r["n_estimate"] for r in sketch_jobs.approx_item_frequency(spark, folder).collect()}
    assert set(est) == set(exact)
    for item, n in exact.items():
        assert est[item] >= 0
        assert abs(est[item] - n) <= 0.001 * total


def test_heavy_hitters_cover_every_one_percent_merchant(spark, folder):
    apps = application_jobs._apps(spark, folder)
    n = apps.count()
    exact = {r["merchant_id"]: r["c"] for r in apps.groupBy("merchant_id").agg(F.count("*").alias("c")).collect()}
    est = {r["merchant_id"]: r["applications_estimate"] for r in sketch_jobs.approx_top_items(spark, folder).collect()}
    for mid, c in exact.items():
        if c >= 0.01 * n:
            assert mid in est
        if c < 0.005 * n:
            assert mid not in est
    for mid, e in est.items():
        assert abs(e - exact[mid]) <= 0.001 * n
    hot = max(exact, key=exact.get)
    assert hot in est
