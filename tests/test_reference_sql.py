"""Every batch query equals its reference SQL, on regular and on odd rows."""

from __future__ import annotations

import pytest

from adpulse.plans import queries as Q
from adpulse.plans import reference_sql as R
from tests.conftest import assert_same_rows, data_root, duck, odd_dir

PAIRS = {
    "parse_click_lines": (Q.parse_click_lines, R.PARSED_CLICKS),
    "click_rejects_quarantine": (Q.click_rejects_quarantine, R.CLICK_REJECTS),
    "decode_click_records": (Q.decode_click_records, R.DECODED_RECORDS),
    "encode_click_lines": (Q.encode_click_lines, R.ENCODED_LINES),
    "with_time_parts": (Q.with_time_parts, R.TIME_PARTS_UTC),
    "read_blacklist": (Q.read_blacklist, R.BLACKLIST_IDS),
    "user_ad_daily_counts": (Q.user_ad_daily_counts, R.USER_AD_DAILY_COUNTS),
    "geo_ad_daily_counts": (Q.geo_ad_daily_counts, R.GEO_AD_DAILY_COUNTS),
    "province_ad_daily_counts": (Q.province_ad_daily_counts, R.PROVINCE_AD_DAILY_COUNTS),
    "raw_grain_geo_counts": (Q.raw_grain_geo_counts, R.RAW_GRAIN_GEO_COUNTS),
    "count_clicks_per_batch": (Q.count_clicks_per_batch, R.CLICKS_PER_BATCH),
    "top_ads_per_province": (Q.top_ads_per_province, R.TOP_ADS_PER_PROVINCE),
    "top_ads_global": (Q.top_ads_global, R.TOP_ADS_GLOBAL),
    "minute_trend": (Q.minute_trend, R.MINUTE_TREND),
    "trailing_trend": (Q.trailing_trend, R.TRAILING_TREND),
    "trend_peak_minutes": (Q.trend_peak_minutes, R.TREND_PEAK_MINUTES),
    "valid_clicks_per_batch": (Q.valid_clicks_per_batch, R.VALID_CLICKS_PER_BATCH),
    "valid_clicks_all_time": (Q.valid_clicks_all_time, R.VALID_CLICKS_ALL_TIME),
    "repeated_clicks_per_batch": (Q.repeated_clicks_per_batch, R.REPEATED_CLICKS_PER_BATCH),
    "daily_offenders": (Q.daily_offenders, R.DAILY_OFFENDERS),
    "offender_users": (Q.offender_users, R.OFFENDER_USERS),
    "drop_blacklisted_clicks": (Q.drop_blacklisted_clicks, R.DROP_BLACKLISTED),
    "admitted_clicks": (Q.admitted_clicks, R.ADMITTED_CLICKS),
    "blacklist_after_run": (Q.blacklist_after_run, R.BLACKLIST_AFTER_RUN),
    "ad_daily_clicks": (Q.ad_daily_clicks, R.AD_DAILY_CLICKS),
    "ad_trend_per_province": (Q.ad_trend_per_province, R.AD_TREND_PER_PROVINCE),
    "blacklist_hits_report": (Q.blacklist_hits_report, R.BLACKLIST_HITS),
    "daily_run_summary": (Q.daily_run_summary, R.DAILY_RUN_SUMMARY),
    "daily_ad_reach": (Q.daily_ad_reach, R.DAILY_AD_REACH),
    "users_per_ip_daily": (Q.users_per_ip_daily, R.USERS_PER_IP_DAILY),
    "hourly_province_clicks": (Q.hourly_province_clicks, R.HOURLY_PROVINCE_CLICKS),
    "city_share_per_ad": (Q.city_share_per_ad, R.CITY_SHARE_PER_AD),
    "hourly_click_anomalies": (Q.hourly_click_anomalies, R.HOURLY_CLICK_ANOMALIES),
    "late_click_report": (Q.late_click_report, R.LATE_CLICK_REPORT),
    "classify_changes": (Q.classify_changes, R.CLASSIFY_CHANGES),
    "merge_geo_totals": (Q.merge_geo_totals, R.MERGE_GEO_TOTALS),
    "merge_user_clicks": (Q.merge_user_clicks, R.MERGE_USER_CLICKS),
    "append_blacklist": (Q.append_blacklist, R.APPEND_BLACKLIST),
    "replace_top_ads": (Q.replace_top_ads, R.REPLACE_TOP_ADS),
    "upsert_ad_trend": (Q.upsert_ad_trend, R.UPSERT_AD_TREND),
    "sliding_ad_counts": (Q.sliding_ad_counts, R.SLIDING_AD_COUNTS),
    "arrival_window_ad_counts": (Q.arrival_window_ad_counts, R.ARRIVAL_WINDOW_AD_COUNTS),
    "sliding_user_bursts": (Q.sliding_user_bursts, R.SLIDING_USER_BURSTS),
    "watermarked_trend_batch": (Q.watermarked_trend_batch, R.WATERMARKED_MINUTE_TREND),
    "late_clicks_batch": (Q.late_clicks_batch, R.LATE_CLICKS_DROPPED),
    "current_review_verdicts": (Q.current_review_verdicts, R.CURRENT_REVIEW_VERDICTS),
    "blacklist_vs_reviews": (Q.blacklist_vs_reviews, R.BLACKLIST_VS_REVIEWS),
    "ad_audience_overlap": (Q.ad_audience_overlap, R.AD_AUDIENCE_OVERLAP),
    "place_dimension": (Q.place_dimension, R.PLACE_DIMENSION),
    "campaign_ledger": (Q.campaign_ledger, R.CAMPAIGN_LEDGER),
    "apply_reviews_to_blacklist": (Q.apply_reviews_to_blacklist, R.REVIEWED_BLACKLIST),
    "blacklist_threshold_backtest": (Q.blacklist_threshold_backtest, R.THRESHOLD_BACKTEST),
    "blacklist_growth": (Q.blacklist_growth, R.BLACKLIST_GROWTH),
}

# Plain-window oracles generate 360 rows per click; they run on the smallest tables.
HEAVY = {"sliding_ad_counts", "arrival_window_ad_counts", "sliding_user_bursts"}


@pytest.fixture(scope="module")
def cons():
    import os

    dirs = {
        "sf0.001": os.path.join(data_root(), "sf0.001"),
        "sf0.01": os.path.join(data_root(), "sf0.01"),
        "odd": odd_dir(),
    }
    return {k: (v, duck(v)) for k, v in dirs.items() if os.path.isdir(v)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, cons, name, folder):
    if folder not in cons:
        pytest.skip(f"no {folder} tables")
    if name in HEAVY:
        if folder == "odd":
            pytest.skip("plain-window oracle runs on the regular tables only")
        folder = "sf0.001"
    data_dir, con = cons[folder]
    fn, sql = PAIRS[name]
    assert_same_rows(fn(spark, data_dir), con, sql)
