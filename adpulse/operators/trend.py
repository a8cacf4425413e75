"""Per-minute click trend, the trailing trend, and the event-time watermark rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import MS_PER_MINUTE, minute_index, minute_parts
from adpulse.operators.windows import interval_ms


def minute_counts(clicks: DataFrame, keys: list[str] | tuple[str, ...] = ("ad_id",)) -> DataFrame:
    """(minute index, keys, click_count); calendar parts are derived after the shuffle."""
    return clicks.groupBy(minute_index("event_time").alias("mi"), *keys).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def with_minute_parts(counts: DataFrame, keys: list[str] | tuple[str, ...] = ("ad_id",)) -> DataFrame:
    day, hour, minute = minute_parts("mi")
    return counts.select(
        day.alias("day"), hour.alias("hour"), minute.alias("minute"), *keys, "click_count"
    )


def minute_trend(clicks: DataFrame, keys: list[str] | tuple[str, ...] = ("ad_id",)) -> DataFrame:
    """(day, hour, minute, keys, click_count): the points of the trend line, UTC."""
    return with_minute_parts(minute_counts(clicks, keys), keys)


def trailing_trend(
    clicks: DataFrame, as_of: dt.datetime | str, window: str | int = "30 minutes"
) -> DataFrame:
    """The trend over [as_of - window, as_of): one row per ad and minute."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    end_ms = int(as_of.timestamp() * 1000)
    start_ms = end_ms - interval_ms(window)
    ms = F.unix_millis("event_time")
    return minute_trend(clicks.where((ms >= start_ms) & (ms < end_ms)))


def latest_event_times(clicks: DataFrame) -> DataFrame:
    """(batch, max_ms): the latest event time of each batch."""
    return clicks.groupBy("batch").agg(F.max(F.unix_millis("event_time")).alias("max_ms"))


def batch_watermarks(
    clicks: DataFrame, delay: str | int = "10 minutes", prior: DataFrame | None = None
) -> DataFrame:
    """(batch, watermark_ms): latest event time of earlier batches minus ``delay``.

    One row per batch, so the single ordered window runs over a table whose size
    is the time span divided by the batch length, not the click volume.
    ``prior`` (batch, max_ms) carries the latest event times of batches seen by earlier
    triggers; a batch cut by a trigger may be in both and never raises its own watermark.
    """
    delay_ms = interval_ms(delay)
    per_batch = latest_event_times(clicks)
    if prior is not None:
        per_batch = per_batch.unionByName(prior).groupBy("batch").agg(F.max("max_ms").alias("max_ms"))
    earlier = F.max("max_ms").over(
        Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_batch.select("batch", (earlier - delay_ms).alias("watermark_ms"))


def split_late(
    clicks: DataFrame, delay: str | int = "10 minutes", prior: DataFrame | None = None
) -> DataFrame:
    """Clicks with ``watermark`` and ``late``: the minute ends at or before the watermark."""
    marks = batch_watermarks(clicks, delay, prior)
    minute_end = (minute_index("event_time") + 1) * MS_PER_MINUTE
    return clicks.join(marks, "batch", "left").select(
        *clicks.columns,
        F.timestamp_millis("watermark_ms").alias("watermark"),
        F.coalesce(minute_end <= F.col("watermark_ms"), F.lit(False)).alias("late"),
    )
