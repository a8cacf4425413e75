"""Distinct-user reach, per-address checks and click distributions, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_hour
from adpulse.operators.counts import with_day


def daily_ad_reach(clicks: DataFrame) -> DataFrame:
    """(day, ad_id, users, clicks): exact distinct users and clicks per ad and day."""
    return with_day(clicks).groupBy("day", "ad_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")
    )


def approx_daily_ad_reach(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, ad_id, approx_users, clicks) with a HyperLogLog++ estimate of users.

    The sketch is a fixed-size aggregation buffer, so it merges map-side and
    the same expression keeps reach for every ad on a stream.
    """
    return with_day(clicks).groupBy("day", "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("clicks"),
    )


def users_per_ip_daily(clicks: DataFrame) -> DataFrame:
    """(day, ip, users, clicks): accounts behind each address per day."""
    return with_day(clicks).groupBy("day", "ip").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")
    )


def hourly_province_clicks(clicks: DataFrame) -> DataFrame:
    """(day, hour, province, clicks, users) for regional traffic charts."""
    return (
        with_day(clicks)
        .withColumn("hour", utc_hour("event_time"))
        .groupBy("day", "hour", "province")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))
    )


def heavy_hitter_ads(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(day, ad_id, est_clicks, share) for ads with at least ``min_share`` of a day's clicks.

    Per-(day, ad) counts combine map-side into one row per key and task, so
    the count is exact at the cost of a sketch; the key space is days x ads.
    """
    per_ad = with_day(clicks).groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return (
        per_ad.withColumn("day_total", day_total)
        .where(F.col("n") >= F.col("day_total") * min_share)
        .select(
            "day", "ad_id", F.col("n").cast("double").alias("est_clicks"),
            (F.col("n") / F.col("day_total")).alias("share"),
        )
    )


def user_click_quantiles(
    clicks: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """(day, users, q50, q90, q99): quantiles of clicks per user and day.

    ``percentile_approx`` keeps a bounded summary per day and merges it
    map-side; rank error is at most 1/accuracy of the users.
    """
    per_user = with_day(clicks).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("n", list(probabilities), accuracy).alias("q"),
    )
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return agg.select(
        "day", "users", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def ad_audience_overlap(clicks: DataFrame) -> DataFrame:
    """(ad_a, ad_b, users_a, users_b, shared_users) for each two ads with a common user.

    Users who clicked the same set of ads are counted first, so pairs are formed once per
    distinct set. A set holds at most all ads on offer, however many clicks a user sends.
    """
    audience = clicks.select("user_id", "ad_id").distinct()
    sizes = audience.groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))
    sets = audience.groupBy("user_id").agg(F.array_sort(F.collect_set("ad_id")).alias("ads"))
    sets = sets.groupBy("ads").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "ads", F.posexplode("ads").alias("at", "ad_a"))
    pairs = firsts.select("n", "ad_a", F.explode(F.slice("ads", F.col("at") + 2, F.size("ads"))).alias("ad_b"))
    shared = pairs.groupBy("ad_a", "ad_b").agg(F.sum("n").alias("shared_users"))
    return (
        shared.join(sizes.select(F.col("ad_id").alias("ad_a"), F.col("users").alias("users_a")), "ad_a")
        .join(sizes.select(F.col("ad_id").alias("ad_b"), F.col("users").alias("users_b")), "ad_b")
        .select("ad_a", "ad_b", "users_a", "users_b", "shared_users")
    )
