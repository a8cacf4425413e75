"""What other daily limits of the feedback blacklist would have done, measured by the analysts' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.counts import count_by, with_day
from adpulse.operators.fraud import drop_blacklisted

THRESHOLDS = tuple(range(10, 201, 10))


def flags_by_threshold(clicks: DataFrame, seed: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """(threshold, user_id, since_batch): when each threshold would have flagged a user, in one pass over the clicks.

    Clicks before a flag are all admitted, whatever the threshold, so one running count serves them all.
    """
    per_batch = drop_blacklisted(count_by(with_day(clicks), ["user_id", "day", "ad_id", "batch"], "n"), seed)
    so_far = Window.partitionBy("user_id", "day", "ad_id").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_batch.withColumn("running", F.sum("n").over(so_far))
    limits = F.array(*[F.lit(t) for t in thresholds])
    # Those that this batch passed: each is passed once per user, day and ad.
    passed = F.filter(limits, lambda t: (t < F.col("running")) & (t >= F.col("running") - F.col("n")))
    crossed = running.select("user_id", "batch", F.explode(passed).alias("threshold"))
    return crossed.groupBy("threshold", "user_id").agg(F.min("batch").alias("since_batch"))


def backtest_thresholds(
    clicks: DataFrame, seed: DataFrame, verdicts: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS
) -> DataFrame:
    """(threshold, flagged_users, blocked_clicks, fraud_users, legit_users, missed_users), one row per threshold.

    ``verdicts`` hold the standing (user_id, day, verdict). A user is guilty if any day's verdict is 'fraud'.
    """
    flags = flags_by_threshold(clicks, seed, thresholds)
    # A user's clicks after each of their batches; a flag always falls on such a batch.
    later = Window.partitionBy("user_id").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    after = count_by(clicks, ["user_id", "batch"], "n").select(
        "user_id", F.col("batch").alias("since_batch"), F.coalesce(F.sum("n").over(later), F.lit(0)).alias("blocked")
    )
    judged = verdicts.groupBy("user_id").agg(F.max(F.col("verdict") == "fraud").alias("guilty"))
    none = F.lit(0).cast("long")
    flagged = flags.join(after, ["user_id", "since_batch"]).join(judged, "user_id", "left").select(
        "threshold", F.lit(1).alias("flagged"), "blocked", F.coalesce(F.col("guilty").cast("long"), none).alias("fraud"),
        F.coalesce((~F.col("guilty")).cast("long"), none).alias("legit"), none.alias("guilty"),
    )
    # Every threshold has to find the same guilty users; this also gives each threshold its row.
    to_find = drop_blacklisted(judged.where("guilty"), seed).agg(F.count(F.lit(1)).alias("guilty"))
    per_threshold = to_find.select(
        F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold"),
        none.alias("flagged"), none.alias("blocked"), none.alias("fraud"), none.alias("legit"), "guilty",
    )
    return flagged.unionByName(per_threshold).groupBy("threshold").agg(
        F.sum("flagged").alias("flagged_users"), F.sum("blocked").alias("blocked_clicks"),
        F.sum("fraud").alias("fraud_users"), F.sum("legit").alias("legit_users"),
        (F.sum("guilty") - F.sum("fraud")).alias("missed_users"),
    )
