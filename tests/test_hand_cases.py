"""Small hand-worked inputs: repeats, ties, midnight, late rows, the feedback rule, bad lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.lines import encode_line
from adpulse.operators import counts, fraud, ranking, trend
from adpulse.sources.records import click_rejects, parse_clicks

# Made-up clicks for these tests: (row, batch, epoch ms, ip, user, ad, province, city).
STREAM = [
    (1, 0, 1704153480000, "192.0.2.1", "1", "7", "Arvell", "Tolmar"),
    (2, 0, 1704153480000, "192.0.2.1", "1", "7", "Arvell", "Tolmar"),
    (3, 0, 1704153481000, "192.0.2.1", "2", "7", "Arvell", "Quenby"),
    (4, 0, 1704153482000, "192.0.2.2", "3", "8", "Brisk", "Osmere"),
    (5, 0, 1704153483000, "192.0.2.2", "9", "8", "Brisk", "Osmere"),
    (6, 1, 1704153540000, "192.0.2.1", "1", "7", "Arvell", "Tolmar"),
    (7, 1, 1704153541000, "192.0.2.1", "4", "8", "Arvell", "Tolmar"),
    (8, 1, 1704153542000, "192.0.2.2", "3", "10", "Brisk", "Pellow"),
    (9, 1, 1704153482000, "192.0.2.2", "3", "8", "Brisk", "Osmere"),
    (10, 2, 1704153600000, "192.0.2.1", "1", "7", "Arvell", "Tolmar"),
    (11, 2, 1704153601000, "192.0.2.1", "2", "7", "Arvell", "Quenby"),
    (12, 2, 1704153484000, "192.0.2.3", "5", "10", "Arvell", "Tolmar"),
    (13, 3, 1704155310000, "192.0.2.3", "5", "7", "Cordane", "Wick"),
]


@pytest.fixture(scope="module")
def clicks(spark):
    df = spark.createDataFrame(
        STREAM,
        "row INT, batch BIGINT, ms BIGINT, ip STRING, user_id STRING, ad_id STRING, province STRING, city STRING",
    )
    return df.select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("row").cast("long").alias("kafka_offset"),
        F.timestamp_millis("ms").alias("event_time"), "ip", "user_id", "ad_id", "province", "city", "batch", "row",
    )


@pytest.fixture(scope="module")
def feedback(spark, clicks):
    seed = spark.createDataFrame([("9",)], "user_id STRING")
    return fraud.dynamic_blacklist(clicks, seed, threshold=2)


def rows(df):
    return sorted(r["row"] for r in df.select("row").collect())


def test_admitted_and_blacklist(feedback):
    admitted, table = feedback
    assert rows(admitted) == [r for r in range(1, 14) if r not in (5, 10)]
    assert sorted(map(tuple, table.collect())) == [("1", 1), ("9", -1)]


def test_repeat_filters(feedback):
    admitted, _ = feedback
    assert rows(fraud.valid_clicks(admitted, 1, "batch")) == [r for r in range(3, 14) if r not in (5, 10)]
    assert rows(fraud.valid_clicks(admitted, 1, None)) == [r for r in range(3, 14) if r not in (4, 5, 9, 10)]


def test_user_counts_on_valid_rows(feedback):
    admitted, _ = feedback
    got = counts.user_ad_counts(fraud.valid_clicks(admitted, 1, "batch"))
    got = sorted((str(r.day), r.user_id, r.ad_id, r.click_count) for r in got.collect())
    day1, day2 = "2024-01-01", "2024-01-02"
    assert got == sorted([
        (day1, "1", "7", 1), (day1, "2", "7", 1), (day1, "3", "8", 2), (day1, "3", "10", 1),
        (day1, "4", "8", 1), (day1, "5", "10", 1), (day2, "2", "7", 1), (day2, "5", "7", 1),
    ])


def test_ranking_breaks_ties_by_code_point(feedback):
    admitted, _ = feedback
    top = ranking.top_ads_per_province(counts.province_ad_counts(admitted), 2)
    got = sorted((str(r.day), r.province, r.rank, r.ad_id, r.click_count) for r in top.collect())
    assert got == sorted([
        ("2024-01-01", "Arvell", 1, "7", 4), ("2024-01-01", "Arvell", 2, "10", 1),
        ("2024-01-01", "Brisk", 1, "8", 2), ("2024-01-01", "Brisk", 2, "10", 1),
        ("2024-01-02", "Arvell", 1, "7", 1), ("2024-01-02", "Cordane", 1, "7", 1),
    ])
    best = ranking.top_ads_global(counts.province_ad_counts(admitted), 2).collect()
    assert [(r.ad_id, r.province, r.click_count) for r in best] == [("7", "Arvell", 4), ("8", "Brisk", 2)]


def test_minute_and_trailing_trend(feedback):
    admitted, _ = feedback
    got = sorted((r.hour, r.minute, r.ad_id, r.click_count) for r in trend.minute_trend(admitted).collect())
    assert got == sorted([
        (23, 58, "7", 3), (23, 58, "8", 2), (23, 58, "10", 1), (23, 59, "7", 1), (23, 59, "8", 1),
        (23, 59, "10", 1), (0, 0, "7", 1), (0, 28, "7", 1),
    ])
    as_of = dt.datetime(2024, 1, 2, 0, 29, tzinfo=dt.timezone.utc)
    trailing = sorted((r.hour, r.minute, r.ad_id) for r in trend.trailing_trend(admitted, as_of).collect())
    assert trailing == sorted([(23, 59, "7"), (23, 59, "8"), (23, 59, "10"), (0, 0, "7"), (0, 28, "7")])


def test_time_parts_follow_daylight_saving(spark):
    # 2024-03-31 01:30 UTC is 03:30 in Berlin (summer time), 00:30 the day before it is 01:30.
    df = spark.createDataFrame([(1711848600000,), (1711758600000,)], "ms BIGINT").select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("ms").alias("kafka_offset"),
        F.timestamp_millis("ms").alias("event_time"),
    )
    got = sorted((str(r.day), r.hour, r.minute) for r in counts.with_time_parts(df, "Europe/Berlin").collect())
    assert got == [("2024-03-30", 1, 30), ("2024-03-31", 3, 30)]


# Made-up wire lines for the parser, including deliberately broken ones.
LINES = [
    ("1704153480000\t192.0.2.1\t1\t7\tArvell\tTolmar\textra", None),
    ("1704153480000\t192.0.2.1\tu-1\tad_7\tInner-Mongolia\tA,B", None),
    ("1704153480000\t192.0.2.1\t1\t7\t广东\t深圳", None),
    ("0001704153480000\t192.0.2.1\t 1\t7\tx \tcity\r", None),
    ("253402300799999\t192.0.2.1\t1\t7\tArvell\t ", None),
    ("1704153480000\t192.0.2.1\t1", "too_few_fields"),
    ("1704153480000,192.0.2.1,1,7,Arvell,Tolmar", "too_few_fields"),
    ("1704153480000\t192.0.2.1\t1\t7\tArvell\t", "empty_field"),
    ("abc\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("-1\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("1.5\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("253402300800000\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("9223372036854775807\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("99999999999999999999999\t192.0.2.1\t1\t7\tArvell\tTolmar", "bad_time"),
    ("", "empty"),
    (None, "empty"),
]


@pytest.fixture(scope="module")
def records(spark):
    data = [("t", 0, i, dt.datetime(2024, 1, 1), None, line) for i, (line, _) in enumerate(LINES)]
    data.append(data[0])  # a redelivered copy of the first record
    return spark.createDataFrame(
        data, "topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_time TIMESTAMP, "
        "record_key BINARY, value STRING"
    )


def test_parser_accepts_and_rejects(records):
    reasons = {r.kafka_offset: r.reason for r in click_rejects(records).collect()}
    accepted = {r.kafka_offset: r for r in parse_clicks(records).collect()}
    for i, (line, reason) in enumerate(LINES):
        if reason is None:
            assert i in accepted and i not in reasons, line
        else:
            assert reasons.get(i) == reason, line
    assert len(accepted) + len(reasons) == len(LINES)
    odd = accepted[3]
    assert (odd.user_id, odd.province, odd.city) == (" 1", "x ", "city\r")
    assert accepted[2].province == "广东"


def test_encode_round_trip(records):
    clicks = parse_clicks(records)
    lines = {r.kafka_offset: r.line for r in clicks.select("kafka_offset", encode_line().alias("line")).collect()}
    assert lines[2] == LINES[2][0]
    assert lines[0] == LINES[0][0].rsplit("\textra", 1)[0]
    assert lines[3].startswith("1704153480000\t")
