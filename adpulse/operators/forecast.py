"""Hourly click forecasts per ad, from the week before each day.

The model of a day has two parts: each ad's expected clicks per day, and the share of a day's
clicks that falls in each hour. A forecast is their product. Single ads have too few clicks an
hour for a profile of their own, so all ads share one. Bursts that an ad's other hours do not
explain are cut down before anything is learned, because they rarely come back the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_day, utc_hour

#: Days before the forecast day that its model learns from.
HISTORY_DAYS = 7
#: An hour counts up to this many standard deviations above what the ad's other hours suggest.
BURST_DEVIATIONS = 3


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """(day, hour, ad_id, clicks, steady_clicks) by arrival time in UTC; hours without clicks have no row.

    ``steady_clicks`` is the count without the part that is a burst. It depends on the same day alone.
    """
    cells = clicks.groupBy(
        utc_day("broker_time").alias("day"), utc_hour("broker_time").alias("hour"), "ad_id"
    ).agg(F.count(F.lit(1)).alias("clicks"))
    # At most 24 rows a day, and 24 rows a day and ad, meet in these windows.
    shares = cells.groupBy("day", "hour").agg(F.sum("clicks").alias("n")).select(
        "day", "hour", (F.col("n") / F.sum("n").over(Window.partitionBy("day"))).alias("share")
    )
    other_hours = F.sum("clicks").over(Window.partitionBy("day", "ad_id")) - F.col("clicks")
    expected = other_hours * F.col("share") / (1 - F.col("share"))
    most = F.ceil(expected + BURST_DEVIATIONS * F.sqrt(expected + 1))
    # On a day with clicks in one hour only, nothing tells a burst from the rest.
    steady = F.when(F.col("share") < 1, F.least("clicks", most)).otherwise(F.col("clicks"))
    return cells.join(shares, ["day", "hour"]).select("day", "hour", "ad_id", "clicks", steady.alias("steady_clicks"))


def days_after_clicks(hourly: DataFrame) -> DataFrame:
    """Days with clicks whose day before has clicks too: those a forecast can be compared on."""
    days = hourly.select("day").distinct()
    return days.join(days.select(F.date_add("day", 1).alias("day")), "day", "left_semi")


def _for_later_days(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Each row once for every one of ``days`` that learns from it."""
    later = F.sequence(F.date_add("day", 1), F.date_add("day", HISTORY_DAYS))
    return counts.withColumn("day", F.explode(later)).join(days, "day", "left_semi")


def train_hour_shares(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """(day, hour, share, history_days): the hour profile of each of ``days``, 24 rows each."""
    by_hour = hourly.groupBy("day", "hour").agg(F.sum("steady_clicks").alias("n"))
    learned = _for_later_days(by_hour, days).groupBy("day", "hour").agg(F.sum("n").alias("n"))
    history = _for_later_days(hourly.select("day").distinct(), days).groupBy("day").agg(
        F.count(F.lit(1)).alias("history_days")
    )
    all_hours = history.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    n = F.coalesce("n", F.lit(0))
    return all_hours.join(learned, ["day", "hour"], "left").select(
        "day", "hour", (n / F.sum(n).over(Window.partitionBy("day"))).alias("share"), "history_days"
    )


def train_ad_levels(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """(day, ad_id, steady_clicks): clicks in the history of each of ``days``, for every ad seen before it.

    Ads whose last click is older than the history have 0.
    """
    by_day = hourly.groupBy("day", "ad_id").agg(F.sum("steady_clicks").alias("n"))
    learned = _for_later_days(by_day, days).groupBy("day", "ad_id").agg(F.sum("n").alias("n"))
    last = days.agg(F.max("day")).scalar()
    first = by_day.groupBy("ad_id").agg(F.min("day").alias("first")).where(F.col("first") < last)
    known = first.select("ad_id", F.explode(F.sequence(F.date_add("first", 1), last)).alias("day"))
    return known.join(days, "day", "left_semi").join(learned, ["day", "ad_id"], "left").select(
        "day", "ad_id", F.coalesce("n", F.lit(0)).alias("steady_clicks")
    )


def forecast_clicks(ad_levels: DataFrame, hour_shares: DataFrame) -> DataFrame:
    """(day, hour, ad_id, forecast) from the two parts of the model."""
    expected = F.col("steady_clicks") / F.col("history_days") * F.col("share")
    return ad_levels.join(hour_shares, "day").select("day", "hour", "ad_id", expected.alias("forecast"))
