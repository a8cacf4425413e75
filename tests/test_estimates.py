"""Approximate queries stay within their error bounds; the fraud model ranks verdicts well."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import fraud_model, reviews
from adpulse.plans import queries as Q
from adpulse.plans.inputs import ClickInputs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    d = os.path.join(data_root(), request.param)
    if not os.path.isdir(d):
        pytest.skip("no such tables")
    return d


def test_approx_reach_within_bound(spark, data_dir):
    est = Q.approx_daily_ad_reach(spark, data_dir)
    exact = Q.daily_ad_reach(spark, data_dir)
    joined = est.join(exact, ["day", "ad_id"], "full").collect()
    assert joined
    for r in joined:
        assert r.approx_users is not None and r.users is not None
        assert abs(r.approx_users - r.users) <= max(0.05 * r.users, 2)
        assert r["clicks"] is not None


def test_heavy_hitters_cover_one_percent(spark, data_dir):
    clicks = ClickInputs(spark, data_dir).clicks.withColumn("day", F.to_date("event_time"))
    per_ad = clicks.groupBy("day", "ad_id").count()
    totals = clicks.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    exact = {(r.day, r.ad_id): (r["count"], r.total) for r in per_ad.join(totals, "day").collect()}
    got = {(r.day, r.ad_id): r for r in Q.approx_top_ads_heavy_hitters(spark, data_dir).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.01 * total:
            assert key in got
    for key, r in got.items():
        n, total = exact[key]
        assert n >= 0.005 * total
        assert abs(r.est_clicks - n) <= max(0.05 * n, 0.001 * total)
        assert abs(r.share - r.est_clicks / total) < 1e-9


def test_quantiles_within_rank_bound(spark, data_dir):
    clicks = ClickInputs(spark, data_dir).clicks.withColumn("day", F.to_date("event_time"))
    per_user = clicks.groupBy("day", "user_id").count().collect()
    by_day = {}
    for r in per_user:
        by_day.setdefault(r.day, []).append(r["count"])
    for r in Q.approx_user_click_quantiles(spark, data_dir).collect():
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.users == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_fraud_scores_cover_every_pair(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    inp = ClickInputs(spark, data_dir)
    features = fraud_model.user_day_features(inp.clicks).cache()
    scores, auc = fraud_model.score_user_days(features, reviews.current_verdicts(inp.table("abuse_reviews")))
    assert scores.count() == features.count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    # Cross-validated by user; about one verdict in sixteen is wrong.
    assert auc >= 0.8
