"""Sliding-window counts without copying each click into every window.

A plain ``F.window(ts, "30 minutes", "5 seconds")`` copies every row 360
times before aggregating. Here clicks are first counted per slide-sized pane
(partial aggregation keeps that shuffle small), then each pane contributes
+n where its first window starts and -n after its last one. A running sum of
these deltas gives the count of every window; runs of equal count become
intervals, and only the requested output rows are generated from them.

The running sum is split in two levels (within a day-sized block, plus a
carry from earlier blocks), so no task ever holds more than one block of one
key, however long the history or however hot the key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import MS_PER_DAY, floor_div

_UNITS_MS = {
    "millisecond": 1,
    "second": 1000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}


def interval_ms(text: str | int) -> int:
    """Milliseconds of '30 minutes', '5 seconds', ... (an int passes through)."""
    if isinstance(text, int):
        return text
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS_MS:
        raise ValueError(f"unsupported interval {text!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2)]


def window_intervals(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    window: str | int = "30 minutes",
    slide: str | int = "5 seconds",
) -> DataFrame:
    """Runs of windows with equal, positive count.

    Returns (keys, start, stop, click_count): every window whose start is
    ``s * slide`` for ``start <= s < stop`` holds ``click_count`` rows of
    ``df``. Windows are half-open [start, start + window).
    """
    slide_ms = interval_ms(slide)
    pane = floor_div(F.unix_millis(F.col(time_col)), slide_ms)
    panes = df.groupBy(*keys, pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    return intervals_from_panes(panes, keys, window, slide)


def intervals_from_panes(
    panes: DataFrame, keys: list[str], window: str | int = "30 minutes", slide: str | int = "5 seconds"
) -> DataFrame:
    """``window_intervals`` from counts per slide-sized pane: (keys, pane, n).

    Lets a stream keep only pane counts as state and derive every window from them.
    """
    window_ms, slide_ms = interval_ms(window), interval_ms(slide)
    if window_ms % slide_ms:
        raise ValueError("window must be a multiple of slide")
    k = window_ms // slide_ms
    block = max(k, MS_PER_DAY // slide_ms)
    # Each pane gives +n where its first window starts and -n after its last one,
    # plus a zero at the start of each of their blocks, so every block is self-contained.
    first, after = F.col("pane") - (k - 1), F.col("pane") + 1
    events = F.array(
        F.struct(first.alias("s"), F.col("n").alias("d")),
        F.struct(after.alias("s"), (-F.col("n")).alias("d")),
        F.struct((floor_div(first, block) * block).alias("s"), F.lit(0).cast("long").alias("d")),
        F.struct((floor_div(after, block) * block).alias("s"), F.lit(0).cast("long").alias("d")),
    )
    deltas = (
        panes.select(*keys, F.explode(events).alias("e"))
        .groupBy(*keys, F.col("e.s").alias("s"))
        .agg(F.sum("e.d").alias("d"))
        .withColumn("blk", floor_div(F.col("s"), block))
    )

    totals = deltas.groupBy(*keys, "blk").agg(F.sum("d").alias("blk_total"))
    carry = totals.select(
        *keys,
        "blk",
        F.coalesce(
            F.sum("blk_total").over(
                Window.partitionBy(*keys).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("carry"),
    )
    in_block = Window.partitionBy(*keys, "blk").orderBy("s")
    levels = deltas.select(
        *keys,
        "blk",
        "s",
        F.sum("d").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("level"),
        F.coalesce(F.lead("s").over(in_block), (F.col("blk") + 1) * block).alias("stop"),
    )
    return (
        levels.join(carry, [*keys, "blk"])
        .select(*keys, F.col("s").alias("start"), "stop", (F.col("level") + F.col("carry")).alias("click_count"))
        .where((F.col("click_count") > 0) & (F.col("stop") > F.col("start")))
    )


def sliding_counts(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    window: str | int = "30 minutes",
    slide: str | int = "5 seconds",
) -> DataFrame:
    """(window_start, window_end, keys, click_count) for every window with a row in it."""
    return expand_windows(window_intervals(df, time_col, keys, window, slide), keys, window, slide)


def expand_windows(
    runs: DataFrame, keys: list[str], window: str | int = "30 minutes", slide: str | int = "5 seconds"
) -> DataFrame:
    """One row per window of each run: (window_start, window_end, keys, click_count)."""
    window_ms, slide_ms = interval_ms(window), interval_ms(slide)
    # Runs are few but expand into many rows; spread them so the expansion is parallel.
    spark = runs.sparkSession
    width = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    starts = runs.repartition(width).select(
        *keys, "click_count", F.explode(F.sequence(F.col("start"), F.col("stop") - 1)).alias("s")
    )
    start_ts = F.timestamp_millis(F.col("s") * slide_ms)
    return starts.select(
        start_ts.alias("window_start"),
        F.timestamp_millis(F.col("s") * slide_ms + window_ms).alias("window_end"),
        *keys,
        F.col("click_count").cast("long").alias("click_count"),
    )


def window_peaks(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    window: str | int = "30 minutes",
    slide: str | int = "5 seconds",
) -> DataFrame:
    """(keys, max_clicks, first_window_start): the busiest window of each key.

    Works on the runs directly, so no window rows are generated.
    """
    slide_ms = interval_ms(slide)
    runs = window_intervals(df, time_col, keys, window, slide_ms)
    best = runs.groupBy(*keys).agg(
        F.max(F.struct(F.col("click_count"), (-F.col("start")).alias("neg_start"))).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.click_count").cast("long").alias("max_clicks"),
        F.timestamp_millis(-F.col("b.neg_start") * slide_ms).alias("first_window_start"),
    )
