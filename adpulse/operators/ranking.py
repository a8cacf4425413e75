"""Rankings: top ads per day and province, the global top list, peak minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.schema import DEFAULT_TOP_N


def top_ads_per_province(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top ``n`` ads of each (day, province) by clicks, ties by ad_id code point.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy("day", "province").orderBy(
        F.col("click_count").desc(), F.col("ad_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("day", "province", "ad_id", "click_count", F.col("rank").cast("int"))
    )


def top_ads_global(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` largest (day, ad, province) totals overall, with a total order.

    Planned as TakeOrderedAndProject: each task keeps its own top ``n``.
    """
    return counts.orderBy(
        F.col("click_count").desc(), F.col("day").asc(), F.col("province").asc(), F.col("ad_id").asc()
    ).limit(n).select("day", "ad_id", "province", "click_count")


def trend_peak_minutes(trend: DataFrame) -> DataFrame:
    """For each (day, ad_id), the minute with most clicks; the earliest wins ties.

    A max over a struct is a hash aggregation with partial combine: no sort.
    """
    best = trend.groupBy("day", "ad_id").agg(
        F.max(
            F.struct(
                F.col("click_count"),
                (-(F.col("hour") * 60 + F.col("minute"))).alias("neg_minute"),
                F.col("hour"),
                F.col("minute"),
            )
        ).alias("best")
    )
    return best.select(
        "day", "ad_id", F.col("best.hour").alias("hour"), F.col("best.minute").alias("minute"),
        F.col("best.click_count").alias("click_count"),
    )
