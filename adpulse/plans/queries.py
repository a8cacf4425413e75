"""Batch queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Every query reads
the whole tables; nothing is sampled or capped except where a top-k list is
the result itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_day
from adpulse.operators import (
    address_links, counts, forecast, fraud, fraud_model, ledger, limits, merge, places, ranking, reach, reports, reviews,
    trend, windows,
)
from adpulse.plans.inputs import ClickInputs
from adpulse.schema import CLICK_FIELDS, GEO_TOTALS_KEY, RECORD_KEY, TOP_ADS_GROUP, TREND_KEY, USER_CLICKS_KEY
from adpulse.session import new_run_folder
from adpulse.sources import records as rec

# Moment at which the trailing trend is taken when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)

CLICK_OUT = RECORD_KEY + CLICK_FIELDS


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as a new version in the shared work folder and read it back.

    The version holds the whole table, so writing a batch again cannot count it twice.
    """
    path = f"{new_run_folder(spark, name)}/table"
    table.write.parquet(path)
    return spark.read.parquet(path)


# --- records -------------------------------------------------------------------------------

def decode_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's key and value as text, one row per distinct record."""
    return rec.decode_records(ClickInputs(spark, data_dir).records)


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records as typed clicks."""
    return ClickInputs(spark, data_dir).clicks


def click_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be parsed, with the first reason."""
    return _written(spark, rec.click_rejects(ClickInputs(spark, data_dir).records), "click-rejects")


def encode_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks turned back into wire lines."""
    return rec.encode_clicks(ClickInputs(spark, data_dir).clicks)


def with_time_parts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Day, hour and minute of each click on a wall clock in ``tz``."""
    return counts.with_time_parts(ClickInputs(spark, data_dir).clicks, tz)


def read_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blacklist's user IDs as stored."""
    return ClickInputs(spark, data_dir).seed


# --- counts --------------------------------------------------------------------------------

def user_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.user_ad_counts(ClickInputs(spark, data_dir).clicks)


def geo_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.geo_ad_counts(ClickInputs(spark, data_dir).clicks)


def province_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.province_ad_counts(ClickInputs(spark, data_dir).clicks)


def raw_grain_geo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.geo_ad_counts(ClickInputs(spark, data_dir).clicks, grain="raw")


def count_clicks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_clicks_per_batch(ClickInputs(spark, data_dir).batched)


def city_share_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_share_per_ad(counts.geo_ad_counts(ClickInputs(spark, data_dir).clicks))


def users_per_ip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.users_per_ip_daily(ClickInputs(spark, data_dir).clicks)


def daily_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.daily_ad_reach(ClickInputs(spark, data_dir).clicks)


def approx_daily_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_daily_ad_reach(ClickInputs(spark, data_dir).clicks)


def approx_top_ads_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.heavy_hitter_ads(ClickInputs(spark, data_dir).clicks)


def approx_user_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.user_click_quantiles(ClickInputs(spark, data_dir).clicks)


def hourly_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.hourly_province_clicks(ClickInputs(spark, data_dir).clicks)


def hourly_click_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_click_anomalies(ClickInputs(spark, data_dir).clicks)


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_click_report(ClickInputs(spark, data_dir).clicks)


# --- ranking -------------------------------------------------------------------------------

def top_ads_per_province(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The top ``n`` ads per day and province: the flagship ranking."""
    return ranking.top_ads_per_province(counts.province_ad_counts(ClickInputs(spark, data_dir).clicks), n)


def top_ads_global(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.top_ads_global(counts.province_ad_counts(ClickInputs(spark, data_dir).clicks), n)


# --- trend ---------------------------------------------------------------------------------

def minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.minute_trend(ClickInputs(spark, data_dir).clicks)


def trailing_trend(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return trend.trailing_trend(ClickInputs(spark, data_dir).clicks, as_of)


def trend_peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.trend_peak_minutes(trend.minute_trend(ClickInputs(spark, data_dir).clicks))


def sliding_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_counts(ClickInputs(spark, data_dir).clicks, "event_time", ["ad_id"])


def arrival_window_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_counts(ClickInputs(spark, data_dir).clicks, "broker_time", ["ad_id"])


def sliding_user_bursts(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """(user, ad) pairs whose clicks exceed ``threshold`` within some 30-minute window.

    A window never holds more than the pair's total, so only pairs with more
    than ``threshold`` clicks in all are windowed: an exact pruning that
    leaves the expensive step to a handful of candidates.
    """
    clicks = ClickInputs(spark, data_dir).clicks
    keys = ["user_id", "ad_id"]
    candidates = counts.count_by(clicks, keys).where(F.col("click_count") > threshold).select(*keys)
    peaks = windows.window_peaks(clicks.join(candidates, keys, "left_semi"), "event_time", keys)
    return peaks.where(F.col("max_clicks") > threshold)


def watermarked_trend_batch(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Batch form of the watermarked trend: kept clicks per ad and minute."""
    marked = trend.split_late(ClickInputs(spark, data_dir).batched, delay)
    return trend.minute_trend(marked.where(~F.col("late")))


def late_clicks_batch(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Batch form of the watermark's side output: the clicks it drops."""
    marked = trend.split_late(ClickInputs(spark, data_dir).batched, delay)
    return marked.where(F.col("late")).select(*RECORD_KEY, "event_time", "ad_id", "batch", "watermark")


# --- repeats, offenders and the blacklist --------------------------------------------------

def valid_clicks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = fraud.valid_clicks(ClickInputs(spark, data_dir).batched, 1, "batch")
    return kept.select(*CLICK_OUT, "batch")


def valid_clicks_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.valid_clicks(ClickInputs(spark, data_dir).clicks, 1, None).select(*CLICK_OUT)


def repeated_clicks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.repeated_clicks(ClickInputs(spark, data_dir).batched)


def daily_offenders(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return fraud.daily_offenders(ClickInputs(spark, data_dir).clicks, threshold)


def offender_users(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return fraud.offender_users(fraud.daily_offenders(ClickInputs(spark, data_dir).clicks, threshold))


def drop_blacklisted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    return fraud.drop_blacklisted(inp.clicks, inp.seed).select(*CLICK_OUT)


def admitted_clicks(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Batch form of the feedback loop: clicks that pass the dynamic blacklist."""
    return ClickInputs(spark, data_dir, threshold).admitted.select(*CLICK_OUT, "batch")


def blacklist_after_run(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Batch form of the blacklist store after the stream: seeds plus flagged users."""
    return ClickInputs(spark, data_dir, threshold).blacklist_table


def ad_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted clicks and distinct users per ad and day."""
    return reach.daily_ad_reach(ClickInputs(spark, data_dir).admitted).select("day", "ad_id", "clicks", "users")


def ad_trend_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.minute_trend(ClickInputs(spark, data_dir).admitted, ("province", "ad_id"))


def blacklist_hits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    blocked = inp.batched.join(inp.admitted.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    return reports.blacklist_hits(blocked, inp.seed, inp.blacklist_table)


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: every record read, and where it went.

    All flags are computed on the one table of distinct records: the repeat
    test is a window over the click's fields within its batch, and admission
    looks users up in the seed list and the flag table (both small, broadcast
    when their measured size allows), so no join on the record key is needed.
    """
    inp = ClickInputs(spark, data_dir)
    records = counts.with_batch(inp.tagged)
    accepted = F.col("reason").isNull()
    same_click = Window.partitionBy("reason", "batch", *CLICK_FIELDS)
    seeds = inp.seed.select("user_id", F.lit(True).alias("_seed"))
    flags = inp.blacklist_table.where(F.col("since_batch") >= 0)
    per_record = (
        records.join(seeds, "user_id", "left")
        .join(flags, "user_id", "left")
        .select(
            utc_day("broker_time").alias("arrival_day"),
            "copies",
            accepted.cast("long").alias("accepted"),
            (accepted & (F.count(F.lit(1)).over(same_click) <= 1)).cast("long").alias("valid"),
            (accepted & F.col("_seed").isNull()
             & (F.col("since_batch").isNull() | (F.col("batch") <= F.col("since_batch"))))
            .cast("long").alias("admitted"),
        )
    )
    s = per_record.groupBy("arrival_day").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("records"),
        F.sum("accepted").alias("accepted"),
        F.sum("valid").alias("valid"),
        F.sum("admitted").alias("admitted"),
    )
    return s.select(
        "arrival_day",
        F.col("rows_read").cast("long").alias("rows_read"),
        "records",
        (F.col("rows_read") - F.col("records")).cast("long").alias("redelivered"),
        (F.col("records") - F.col("accepted")).cast("long").alias("rejected"),
        F.col("accepted").cast("long").alias("accepted"),
        (F.col("accepted") - F.col("valid")).cast("long").alias("repeated"),
        (F.col("accepted") - F.col("admitted")).cast("long").alias("blocked"),
        F.col("admitted").cast("long").alias("admitted"),
    )


def ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each two ads share, over all admitted clicks."""
    return reach.ad_audience_overlap(ClickInputs(spark, data_dir).admitted)


def place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a province and city with its canonical spelling."""
    return places.place_dimension(ClickInputs(spark, data_dir).clicks)


def campaign_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable clicks per ad by arrival day, with credits for users flagged later."""
    inp = ClickInputs(spark, data_dir)
    entries = ledger.ledger_entries(fraud.valid_clicks(inp.admitted), inp.blacklist_table)
    return ledger.post_days(entries, f"{new_run_folder(spark, 'campaign-ledger')}/table")


# --- merges into stored tables -------------------------------------------------------------

def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    return merge.classify_changes(counts.geo_ad_counts(inp.clicks), inp.table("store_geo_totals"), GEO_TOTALS_KEY)


def merge_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    valid = fraud.valid_clicks(inp.batched, 1, "batch")
    new = counts.count_by(counts.with_day(valid), USER_CLICKS_KEY)
    merged = merge.merge_counts(inp.table("store_user_clicks"), new, USER_CLICKS_KEY)
    return _written(spark, merged, "user-clicks")


def merge_geo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    merged = merge.merge_counts(inp.table("store_geo_totals"), counts.geo_ad_counts(inp.clicks), GEO_TOTALS_KEY)
    return _written(spark, merged, "geo-totals")


def append_blacklist(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    offenders = fraud.offender_users(fraud.daily_offenders(inp.clicks, threshold))
    merged = merge.append_new_users(inp.table("blacklist_users"), offenders)
    return _written(spark, merged, "blacklist")


def replace_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    ranked = ranking.top_ads_per_province(counts.province_ad_counts(inp.clicks))
    merged = merge.replace_groups(inp.table("store_top_ads"), ranked, TOP_ADS_GROUP)
    return _written(spark, merged, "top-ads")


def upsert_ad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    merged = merge.upsert_points(inp.table("store_ad_trend"), trend.minute_trend(inp.clicks), TREND_KEY)
    return _written(spark, merged, "ad-trend")


# --- analyst reviews -----------------------------------------------------------------------

def current_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.current_verdicts(ClickInputs(spark, data_dir).table("abuse_reviews"))


def blacklist_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = ClickInputs(spark, data_dir)
    return reviews.blacklist_vs_reviews(reviews.current_verdicts(inp.table("abuse_reviews")), inp.blacklist_table)


def apply_reviews_to_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release cleared users, restore their dropped clicks, and list users found guilty.

    Writes the revised blacklist and the location totals with the restored clicks. Cleared
    users are no longer on the revised list, so the same reviews restore nothing again.
    """
    inp = ClickInputs(spark, data_dir)
    verdicts = reviews.current_verdicts(inp.table("abuse_reviews"))
    judged = _written(spark, reviews.judge_listed_users(inp.blacklist_table, verdicts), "judged-users")
    restored = _written(spark, reviews.restored_clicks(inp.batched, judged), "restored-clicks")
    _written(spark, merge.merge_counts(inp.table("store_geo_totals"), restored, GEO_TOTALS_KEY), "geo-totals")
    _written(spark, judged.where("status <> 'cleared'").select("user_id", "since_batch"), "blacklist")
    per_user = restored.groupBy("user_id").agg(F.sum("click_count").alias("n"))
    return judged.join(per_user, "user_id", "left").select(
        "user_id", "status", F.coalesce("n", F.lit(0)).cast("long").alias("restored_clicks")
    )


def fraud_user_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud score per (user, day) from a model trained on analyst verdicts.

    Features are written below the run folder first, so the five cross-fitted
    models and the final one read them instead of recomputing them; the final
    model is saved beside them.
    """
    inp = ClickInputs(spark, data_dir)
    run = new_run_folder(spark, "fraud-model")
    fraud_model.user_day_features(inp.clicks).write.parquet(f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    verdicts = reviews.current_verdicts(inp.table("abuse_reviews"))
    scores, _ = fraud_model.score_user_days(features, verdicts, model_path=f"{run}/model")
    scores.write.parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def blacklist_growth(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Users flagged per day by the feedback rule, and the blacklist size after each day."""
    return reports.blacklist_growth(ClickInputs(spark, data_dir, threshold).blacklist_table)


def blacklist_threshold_backtest(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = limits.THRESHOLDS
) -> DataFrame:
    """What the feedback blacklist would have blocked under each daily limit, against the analysts' verdicts."""
    inputs = ClickInputs(spark, data_dir)
    verdicts = reviews.current_verdicts(inputs.table("abuse_reviews"))
    return limits.backtest_thresholds(inputs.batched, inputs.seed, verdicts, thresholds)


def suspicion_by_shared_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users for review by how closely they share addresses with users found guilty of fraud."""
    inputs = ClickInputs(spark, data_dir)
    verdicts = reviews.current_verdicts(inputs.table("abuse_reviews"))
    return address_links.shared_address_suspicion(inputs.clicks, verdicts.where("verdict = 'fraud'"))


# --- planning ------------------------------------------------------------------------------

def forecast_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clicks per ad and hour of each day, learned from the clicks that arrived before it.

    The models of all days are kept in the work folder: the level of each ad and the profile of the hours.
    """
    hourly = _written(spark, forecast.hourly_clicks(ClickInputs(spark, data_dir).clicks), "hourly-clicks")
    days = forecast.days_after_clicks(hourly)
    levels = _written(spark, forecast.train_ad_levels(hourly, days), "forecast-ad-levels")
    shares = _written(spark, forecast.train_hour_shares(hourly, days), "forecast-hour-shares")
    return forecast.forecast_clicks(levels, shares)
