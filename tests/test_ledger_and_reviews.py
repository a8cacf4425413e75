"""Posting days and applying reviews a second time changes nothing."""

from __future__ import annotations

import datetime as dt

from adpulse.operators import ledger, reviews

DAY = dt.date(2026, 3, 2)


def test_posted_days_are_never_written_again(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([(DAY, DAY, "7", 3, 0)], ledger.LEDGER_SCHEMA)
    assert ledger.post_days(first, path).collect() == first.collect()
    next_day = (DAY + dt.timedelta(1), DAY, "7", 1, 2)
    again = spark.createDataFrame([(DAY, DAY, "7", 9, 9), next_day], ledger.LEDGER_SCHEMA)
    for _ in range(2):
        assert sorted(map(tuple, ledger.post_days(again, path).collect())) == [(DAY, DAY, "7", 3, 0), next_day]


def test_reviews_clear_a_user_once(spark):
    listed = spark.createDataFrame([("a", -1), ("b", 5), ("c", 5)], "user_id STRING, since_batch BIGINT")
    verdicts = spark.createDataFrame(
        [("a", "legit"), ("b", "legit"), ("b", "fraud"), ("d", "fraud"), ("e", "legit")], "user_id STRING, verdict STRING"
    )
    at = dt.datetime(2026, 3, 2, 12)
    clicks = spark.createDataFrame(
        [("a", at, "7", "p", "c", 4), ("a", at, "7", "p", "c", 9), ("b", at, "7", "p", "c", 9)],
        "user_id STRING, event_time TIMESTAMP, ad_id STRING, province STRING, city STRING, batch BIGINT",
    )
    judged = reviews.judge_listed_users(listed, verdicts)
    assert {r.user_id: r.status for r in judged.collect()} == {"a": "cleared", "b": "kept", "c": "kept", "d": "added"}
    assert [(r.user_id, r.click_count) for r in reviews.restored_clicks(clicks, judged).collect()] == [("a", 2)]

    revised = judged.where("status <> 'cleared'")
    again = reviews.judge_listed_users(revised, verdicts)
    assert {r.user_id: r.status for r in again.collect()} == {"b": "kept", "c": "kept", "d": "kept"}
    assert reviews.restored_clicks(clicks, again).count() == 0
