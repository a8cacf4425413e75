"""Click counts per time grain, user, ad and location.

All counts are a single hash aggregation with map-side partial combine, so
what crosses the shuffle is one row per key and input partition, never the
clicks themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.timeparts import batch_of, utc_day, wall_clock_parts
from adpulse.schema import BATCH_SECONDS, RECORD_KEY


def with_day(clicks: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add ``day``, the UTC date of the event, so late clicks count on their own day."""
    return clicks.withColumn("day", utc_day(ts))


def with_batch(clicks: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch``: the logical micro-batch cut from the arrival (broker) time."""
    return clicks.withColumn("batch", batch_of("broker_time", seconds))


def with_time_parts(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Record position and event time plus day, hour and minute on a wall clock in ``tz``."""
    day, hour, minute = wall_clock_parts("event_time", tz)
    return clicks.select(
        *RECORD_KEY, "event_time", day.alias("day"), hour.alias("hour"), minute.alias("minute")
    )


def count_by(clicks: DataFrame, keys: list[str], name: str = "click_count") -> DataFrame:
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _time_key(clicks: DataFrame, grain: str) -> tuple[DataFrame, str]:
    if grain == "day":
        return with_day(clicks), "day"
    if grain == "raw":
        return clicks, "event_time"
    raise ValueError(f"grain must be 'day' or 'raw', not {grain!r}")


def user_ad_counts(clicks: DataFrame, grain: str = "day") -> DataFrame:
    """Clicks per (day, user_id, ad_id); ``grain='raw'`` keys by the exact millisecond."""
    df, t = _time_key(clicks, grain)
    return count_by(df, [t, "user_id", "ad_id"])


def geo_ad_counts(clicks: DataFrame, grain: str = "day") -> DataFrame:
    """Clicks per (day, ad_id, province, city); ``grain='raw'`` keys by the millisecond."""
    df, t = _time_key(clicks, grain)
    return count_by(df, [t, "ad_id", "province", "city"])


def province_ad_counts(counts: DataFrame) -> DataFrame:
    """Sum location or click counts over users, addresses and cities per (day, ad, province).

    Accepts clicks (one row each) or any table with ``click_count``.
    """
    if "click_count" not in counts.columns:
        return count_by(with_day(counts) if "day" not in counts.columns else counts,
                        ["day", "ad_id", "province"])
    return counts.groupBy("day", "ad_id", "province").agg(
        F.sum("click_count").cast("long").alias("click_count")
    )


def count_clicks_per_batch(clicks: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Clicks per logical batch that agree on all six fields, with time cut to the day."""
    df = with_day(with_batch(clicks, seconds)) if "batch" not in clicks.columns else with_day(clicks)
    return count_by(df, ["batch", "day", "ip", "user_id", "ad_id", "province", "city"])
