"""Operational reports: lateness, run accounting, blacklist hits, anomalies, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_day, utc_hour
from adpulse.operators.counts import with_day

# Lateness buckets (broker time minus event time), lower bound included, in microseconds.
LATENESS_BUCKETS = [
    ("0-5s", 0),
    ("5s-1m", 5_000_000),
    ("1m-10m", 60_000_000),
    ("10m-1h", 600_000_000),
    ("1h-1d", 3_600_000_000),
    ("1d+", 86_400_000_000),
]


def lateness_bucket(broker_time: str = "broker_time", event_time: str = "event_time"):
    late = F.unix_micros(F.col(broker_time)) - F.unix_micros(F.col(event_time))
    expr = F.when(late < 0, F.lit("early"))
    for (name, low), (_, high) in zip(LATENESS_BUCKETS, LATENESS_BUCKETS[1:]):
        expr = expr.when(late < high, F.lit(name))
    return expr.otherwise(F.lit(LATENESS_BUCKETS[-1][0]))


def late_click_report(clicks: DataFrame) -> DataFrame:
    """(arrival_day, topic, bucket, clicks): how late clicks arrive."""
    return clicks.groupBy(
        utc_day("broker_time").alias("arrival_day"), "topic", lateness_bucket().alias("bucket")
    ).agg(F.count(F.lit(1)).alias("clicks"))


def city_share_per_ad(geo_counts: DataFrame) -> DataFrame:
    """Each location row with its share of the (day, ad_id) total."""
    total = F.sum("click_count").over(Window.partitionBy("day", "ad_id"))
    return geo_counts.withColumn("share", F.col("click_count") / total)


def hourly_click_anomalies(clicks: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours where an ad's clicks exceed its hourly mean by more than ``sigmas`` sd.

    Mean and population sd are over the ad's hours with at least one click.
    The window per ad holds one row per active hour, bounded by the time span.
    """
    hourly = (
        with_day(clicks)
        .groupBy("day", utc_hour("event_time").alias("hour"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    per_ad = Window.partitionBy("ad_id")
    stats = hourly.select(
        "*",
        F.avg("clicks").over(per_ad).alias("mean"),
        F.stddev_pop("clicks").over(per_ad).alias("sd"),
        F.count(F.lit(1)).over(per_ad).alias("_hours"),
    )
    return stats.where(
        (F.col("_hours") > 1) & (F.col("sd") > 0) & (F.col("clicks") > F.col("mean") + sigmas * F.col("sd"))
    ).select("day", "hour", "ad_id", "clicks", "mean", "sd")


def blacklist_hits(blocked: DataFrame, seed: DataFrame, blacklist_table: DataFrame) -> DataFrame:
    """(day, user_id, source, since_batch, blocked_clicks) for clicks the blacklist removed."""
    per_user = with_day(blocked).groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("blocked_clicks")
    )
    seeds = seed.select("user_id", F.lit("seed").alias("_seed"))
    return (
        per_user.join(seeds, "user_id", "left")
        .join(blacklist_table.select("user_id", "since_batch"), "user_id", "left")
        .select(
            "day", "user_id",
            F.coalesce(F.col("_seed"), F.lit("flagged")).alias("source"),
            F.when(F.col("_seed").isNotNull(), F.lit(-1))
            .otherwise(F.col("since_batch")).cast("long").alias("since_batch"),
            "blocked_clicks",
        )
    )


def blacklist_growth(blacklist_table: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """(day, flagged, listed): users flagged per UTC day and the blacklist size after it.

    ``day`` is the date of the flagging batch's start. Seed users form one
    row without a day, which sorts first, so the running sum starts from the
    seed count. The ordered window runs over one row per day.
    """
    flag_day = utc_day(F.timestamp_seconds(F.col("since_batch") * batch_seconds))
    per_day = blacklist_table.groupBy(
        F.when(F.col("since_batch") >= 0, flag_day).alias("day")
    ).agg(F.count(F.lit(1)).alias("flagged"))
    running = F.sum("flagged").over(
        Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.select("day", "flagged", running.cast("long").alias("listed")).where(
        F.col("day").isNotNull()
    )
