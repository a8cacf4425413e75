"""Round trips through the replay folder and a JDBC database."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adpulse.functions.lines import encode_line
from adpulse.plans import queries as Q
from adpulse.plans import streams as S
from adpulse.sources.records import parse_clicks
from tests.conftest import data_root, normalize


def test_replay_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="adpulse-replay-")
    first = S.replay_click_topic(spark, data_dir, destination=f"{out}/a")
    second = S.replay_click_topic(spark, data_dir, destination=f"{out}/b")
    assert normalize(first.collect()) == normalize(second.collect())
    # The written folder is itself a record folder: parsing it gives back the clicks.
    again = parse_clicks(spark.read.parquet(f"{out}/a"))
    want = Q.parse_click_lines(spark, data_dir).select("broker_time", encode_line().alias("line"))
    assert normalize(again.select("broker_time", encode_line().alias("line")).collect()) == normalize(want.collect())
    # Within each written partition, records are in arrival order.
    recs = spark.read.parquet(f"{out}/a").select("kafka_partition", "kafka_offset", "broker_time").collect()
    by_part = {}
    for r in recs:
        by_part.setdefault(r.kafka_partition, []).append((r.kafka_offset, r.broker_time))
    for rows in by_part.values():
        rows.sort()
        assert [t for _, t in rows] == sorted(t for _, t in rows)


def test_jdbc_round_trip_keeps_text(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = S.write_jdbc_results(spark, data_dir)
    want = Q.geo_ad_daily_counts(spark, data_dir)
    assert normalize(got.collect()) == normalize(want.collect())
    assert got.where(F.col("city").contains("\r") | F.col("province").endswith(" ")).count() == \
        want.where(F.col("city").contains("\r") | F.col("province").endswith(" ")).count()
