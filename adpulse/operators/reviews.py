"""Analyst reviews of suspected click fraud: standing verdicts and blacklist agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.counts import count_by, with_day
from adpulse.schema import GEO_TOTALS_KEY


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """(user_id, day, verdict, review_id): the latest non-null verdict per user and day.

    Ties on reviewed_at go to the larger review_id. A max over a struct is a
    hash aggregation with partial combine, so no sort is needed.
    """
    latest = (
        reviews.where(F.col("verdict").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("v"))
    )
    return latest.select(
        "user_id", "day", F.col("v.verdict").alias("verdict"), F.col("v.review_id").alias("review_id")
    )


def blacklist_vs_reviews(verdicts: DataFrame, blacklist_table: DataFrame) -> DataFrame:
    """(day, verdict, listed, pairs): reviewed pairs by whether the blacklist holds the user."""
    listed = blacklist_table.select("user_id").distinct().withColumn("_listed", F.lit(True))
    return (
        verdicts.join(listed, "user_id", "left")
        .groupBy("day", "verdict", F.coalesce("_listed", F.lit(False)).alias("listed"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def judge_listed_users(blacklist_table: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(user_id, since_batch, status) for users who are listed or found guilty on some day.

    A listed user with verdicts, none of them fraud, is ``cleared``; other listed users are
    ``kept``; guilty users who are not listed are ``added``, with a null since_batch because
    none of their clicks was dropped so far.
    """
    listed = blacklist_table.select("user_id", "since_batch", F.lit(True).alias("listed"))
    guilt = verdicts.groupBy("user_id").agg(F.max(F.col("verdict") == "fraud").alias("guilty"))
    status = F.when(F.col("listed").isNull(), "added").when(~F.col("guilty"), "cleared").otherwise("kept")
    users = listed.join(guilt, "user_id", "full").where("listed or guilty")
    return users.select("user_id", "since_batch", status.alias("status"))


def restored_clicks(clicks: DataFrame, judged: DataFrame) -> DataFrame:
    """Clicks of cleared users that the blacklist dropped, counted per user and location key.

    ``clicks`` carry ``batch``. They are counted before users are looked up, so a user with
    very many clicks brings few rows to the join.
    """
    keys = ["user_id", *GEO_TOTALS_KEY]
    counted = count_by(with_day(clicks), [*keys, "batch"])
    cleared = judged.where("status = 'cleared'").select("user_id", "since_batch")
    dropped = counted.join(cleared, "user_id").where("batch > since_batch")
    return dropped.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))
