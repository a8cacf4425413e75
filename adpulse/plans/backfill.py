"""Rebuild every store table from the topic's full history in one batch run.

Used after a bug fix, or to replace what a stream wrote: the result equals
what the streaming job publishes, because both use the same operators and the
same feedback rule. Tables are written to a new folder, so readers switch to
it only once all of it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_day
from adpulse.operators import counts, fraud, merge, ranking, trend
from adpulse.plans.inputs import ClickInputs
from adpulse.schema import CLICK_FIELDS, GEO_TOTALS_KEY, TOP_ADS_GROUP, TREND_KEY, USER_CLICKS_KEY


def store_tables(
    inputs: ClickInputs, admitted: DataFrame, blacklist_table: DataFrame, top_n: int = 5
) -> dict[str, DataFrame]:
    """The five store tables after applying all admitted clicks to the stored ones."""
    # Repeats and daily counts are both found within these columns, so the clicks are shuffled once for both.
    dealt = admitted.select("batch", *CLICK_FIELDS).repartition(*[k for k in USER_CLICKS_KEY if k != "day"])
    once = fraud.valid_clicks(dealt, 1, "batch")
    return {
        "blacklist": blacklist_table,
        "user_clicks": merge.merge_counts(
            inputs.table("store_user_clicks"), counts.count_by(counts.with_day(once), USER_CLICKS_KEY),
            USER_CLICKS_KEY,
        ),
        "geo_totals": merge.merge_counts(
            inputs.table("store_geo_totals"), counts.geo_ad_counts(admitted), GEO_TOTALS_KEY
        ),
        "top_ads": merge.replace_groups(
            inputs.table("store_top_ads"),
            ranking.top_ads_per_province(counts.province_ad_counts(admitted), top_n),
            TOP_ADS_GROUP,
        ),
        "ad_trend": merge.upsert_points(inputs.table("store_ad_trend"), trend.minute_trend(admitted), TREND_KEY),
    }


def write_backfill(spark: SparkSession, data_dir: str, out_dir: str, threshold: int = 50) -> dict[str, str]:
    """Compute and write all store tables below ``out_dir``; returns their paths.

    The parsed clicks, the blacklist and the admitted clicks are written one after
    the other and read back, so every record is parsed once and the other tables do not
    each recompute the feedback loop.
    """
    inputs = ClickInputs(spark, data_dir, threshold)
    clicks_path, admitted_path, blacklist_path = (f"{out_dir}/{n}" for n in ("clicks", "admitted_clicks", "blacklist"))
    inputs.batched.write.mode("errorifexists").parquet(clicks_path)
    clicks = spark.read.parquet(clicks_path)
    _, blacklist_table = fraud.dynamic_blacklist(clicks, inputs.seed, threshold)
    blacklist_table.write.mode("errorifexists").parquet(blacklist_path)
    admitted = fraud.admit_clicks(clicks, inputs.seed, spark.read.parquet(blacklist_path))
    (
        admitted.withColumn("day", utc_day("event_time"))
        .write.mode("errorifexists").partitionBy("day").parquet(admitted_path)
    )
    admitted = spark.read.parquet(admitted_path).drop("day")
    paths = {"blacklist": blacklist_path}
    tables = store_tables(inputs, admitted, spark.read.parquet(blacklist_path))
    for name, df in tables.items():
        if name in paths:
            continue
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows, click_total) of store tables, computed by Spark."""
    parts = []
    for name, df in tables.items():
        total = F.sum("click_count").cast("long") if "click_count" in df.columns else F.lit(None).cast("long")
        parts.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"), total.alias("click_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summarize(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table, rows, click_total) of written store tables."""
    return summarize_tables({name: spark.read.parquet(path) for name, path in paths.items()})
