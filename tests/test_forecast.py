"""Forecasts beat repeating the day before, and never look ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import forecast
from adpulse.plans import queries as Q
from adpulse.plans.inputs import ClickInputs
from tests.conftest import data_root, odd_dir

DAY = dt.date(2026, 3, 2)


def _clicks(spark, rows):
    """One click per (days after DAY, hour, ad), ``n`` times."""
    made = [
        (dt.datetime.combine(DAY + dt.timedelta(day), dt.time(hour), dt.timezone.utc), ad)
        for day, hour, ad, n in rows for _ in range(n)
    ]
    return spark.createDataFrame(made, "broker_time timestamp, ad_id string")


def _forecast(spark, clicks):
    hourly = forecast.hourly_clicks(clicks).persist()
    days = forecast.days_after_clicks(hourly)
    rows = forecast.forecast_clicks(
        forecast.train_ad_levels(hourly, days), forecast.train_hour_shares(hourly, days)
    ).collect()
    found = {((r.day - DAY).days, r.hour, r.ad_id): r.forecast for r in rows}
    assert len(found) == len(rows)
    return found


def test_small_example(spark):
    rows = [(0, 8, "a", 2), (0, 9, "a", 2), (0, 8, "b", 1), (0, 9, "b", 1), (1, 8, "c", 1), (3, 8, "a", 1), (4, 8, "a", 1)]
    found = _forecast(spark, _clicks(spark, rows))
    # Day 3 follows a day without clicks; ad c is new on day 1.
    assert {key[0] for key in found} == {1, 4}
    assert {key[2] for key in found if key[0] == 1} == {"a", "b"}
    assert found[1, 8, "a"] == pytest.approx(2) and found[1, 9, "b"] == pytest.approx(1)
    assert found[1, 10, "a"] == 0 and len(found) == 24 * (2 + 3)
    # Day 4 learns from three days with 5 of 8 clicks at 8 o'clock.
    assert found[4, 8, "a"] == pytest.approx(5 / 3 * 5 / 8)


def test_bursts_are_cut_and_old_ads_fade(spark):
    steady = [(day, hour, "a", 4) for day in range(10) for hour in range(24)]
    found = _forecast(spark, _clicks(spark, [*steady, (0, 3, "old", 1), (8, 5, "b", 1), (8, 6, "b", 500)]))
    assert sum(found[9, hour, "b"] for hour in range(24)) < 10
    assert found[9, 3, "old"] == 0
    assert found[1, 3, "old"] > 0


def test_no_clicks(spark):
    assert _forecast(spark, _clicks(spark, [])) == {}


def test_later_clicks_change_nothing(spark):
    data = ClickInputs(spark, odd_dir()).clicks.select("broker_time", "ad_id").persist()
    days = sorted(r[0] for r in data.select(F.to_date("broker_time")).distinct().collect())
    cut = F.to_date("broker_time") < F.lit(days[-1])
    changed = data.where(cut).unionByName(data.where(~cut).limit(1).withColumn("ad_id", F.lit("new")))
    assert _forecast(spark, data) == _forecast(spark, changed)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_beats_repeating_the_day_before(spark, name):
    data_dir = os.path.join(data_root(), name)
    clicks = ClickInputs(spark, data_dir).clicks
    actual = {
        (r.day, r.hour, r.ad_id): r["count"]
        for r in clicks.groupBy(F.to_date("broker_time").alias("day"), F.hour("broker_time").alias("hour"), "ad_id").count().collect()
    }
    rows = Q.forecast_ad_clicks(spark, data_dir).collect()
    assert rows and all(r.forecast >= 0 for r in rows)
    days = {day for day, _, _ in actual}
    first = {}
    for day, _, ad in actual:
        first[ad] = min(day, first.get(ad, day))
    wanted = {
        (day, hour, ad) for day in days if day - dt.timedelta(1) in days
        for hour in range(24) for ad in first if first[ad] < day
    }
    assert {(r.day, r.hour, r.ad_id) for r in rows} == wanted and len(rows) == len(wanted)
    ours = sum((r.forecast - actual.get((r.day, r.hour, r.ad_id), 0)) ** 2 for r in rows)
    repeated = sum(
        (actual.get((r.day - dt.timedelta(1), r.hour, r.ad_id), 0) - actual.get((r.day, r.hour, r.ad_id), 0)) ** 2
        for r in rows
    )
    assert ours <= 0.8 * repeated
