"""Click scores: cover every click, know only what came before, and rank verdicts well."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import click_scores, counts, reviews
from adpulse.plans import queries as Q
from adpulse.plans import streams as S
from adpulse.plans.inputs import ClickInputs
from adpulse.sources.stream import read_click_stream
from adpulse.streaming.scoring import ClickScorer
from tests.conftest import data_root, normalize


def area_under_curve(pairs: list[tuple[float, str]]) -> float:
    """How often a fraudulent pair ranks before a legitimate one, ties counted half."""
    fraud, legit = ([score for score, verdict in pairs if verdict == v] for v in ("fraud", "legit"))
    return sum((a > b) + (a == b) / 2 for a in fraud for b in legit) / (len(fraud) * len(legit))


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_scores_rank_verdicts(spark, tables):
    folder = os.path.join(data_root(), tables)
    inputs = ClickInputs(spark, folder)
    scores = S.score_clicks_online(spark, folder).persist()
    clicks = inputs.clicks.select("topic", "kafka_partition", "kafka_offset")
    assert normalize(scores.drop("fraud_score").collect()) == normalize(clicks.collect())
    assert scores.where("fraud_score is null or fraud_score < 0 or fraud_score > 1").count() == 0
    by_day = counts.with_day(inputs.clicks).join(scores, clicks.columns).groupBy("user_id", "day", "ad_id").agg(
        F.count("*").alias("n"), F.max("fraud_score").alias("score")
    ).groupBy("user_id", "day").agg(F.max("n").alias("n"), F.max("score").alias("score"))
    pairs = by_day.join(reviews.current_verdicts(inputs.table("abuse_reviews")), ["user_id", "day"]).collect()
    if min(sum(r.verdict == v for r in pairs) for v in ("fraud", "legit")) >= 10:
        bar = area_under_curve([(r.n, r.verdict) for r in pairs]) - 0.05
        assert area_under_curve([(r.score, r.verdict) for r in pairs]) >= bar
    assert tables == "odd" or len(pairs) > 100
    scores.unpersist()


def test_scores_know_no_later_batch(spark, tmp_path):
    """The same scores if files come in any order, and for a stream that ends in between."""
    folder = os.path.join(data_root(), "sf0.001")
    verdicts = S.train_click_models(spark, folder, str(tmp_path / "models"))
    raw = spark.read.parquet(f"{folder}/click_lines.parquet")
    middle = F.lit(Q.DEFAULT_AS_OF) - F.expr("interval 1 day")
    early, late = raw.where(F.col("broker_time") < middle), raw.where(F.col("broker_time") >= middle)

    def score(name: str, *parts) -> list[tuple]:
        scorer = ClickScorer(spark, str(tmp_path / name), str(tmp_path / "models"), verdicts)
        for part in parts:  # a stop and a new start between the parts
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-in"))
            records = read_click_stream(spark, "parquet", str(tmp_path / f"{name}-in"))
            scorer.start(records, str(tmp_path / f"{name}-checkpoint")).awaitTermination()
        return normalize(scorer.scores().collect())

    whole = score("whole", raw)
    assert score("in-order", early, late) == whole
    first = score("early", early)
    assert first and set(first) < set(whole)


def test_one_sided_verdicts_still_give_models(spark, tmp_path):
    # Made-up counts and a single verdict.
    rows = spark.createDataFrame([("7", "3", 1, 5), ("7", "3", 2, 60)], "user_id string, ad_id string, batch long, n long")
    features = click_scores.running_features(rows.withColumn("day", F.to_date(F.lit("2026-03-03"))))
    verdicts = spark.createDataFrame([("7", "legit")], "user_id string, verdict string").withColumn("day", F.to_date(F.lit("2026-03-03")))
    click_scores.train_models(click_scores.labelled_days(features, verdicts), str(tmp_path / "models"))
    models = click_scores.load_models(str(tmp_path / "models"))
    few, many = [r.fraud_score for r in click_scores.score(features, verdicts, models).orderBy("batch").collect()]
    assert 0 <= few < many <= 1


def test_a_busy_day_is_ordered_by_batch_and_not_by_click(spark):
    """No window takes in all ads of a user's day at once. The user and the counts are made up."""
    ads, batches = 40, 30
    rows = spark.range(ads * batches).select(
        F.lit("7").alias("user_id"), (F.col("id") % ads).cast("string").alias("ad_id"), F.floor(F.col("id") / ads).alias("batch"),
        (F.col("id") % 3 + 1).alias("n"), F.to_date(F.lit("2026-03-03")).alias("day"),
    )
    features = click_scores.running_features(rows)
    known = rows.collect()
    for r in features.where("batch in (0, 17, 29)").collect():
        before = [k for k in known if k.batch <= r.batch]
        by_ad = {ad: sum(k.n for k in before if k.ad_id == ad) for ad in {k.ad_id for k in before}}
        assert (r.day_clicks, r.ad_clicks, r.most_ad_clicks) == (sum(by_ad.values()), by_ad[r.ad_id], max(by_ad.values()))
    plan = features._jdf.queryExecution().optimizedPlan().toString().splitlines()
    of_day = [at for at, line in enumerate(plan) if "Window [" in line and "ad_id" not in line.split("], [")[1]]
    assert of_day and all("Aggregate [" in plan[at + 1] for at in of_day)  # one row for each batch
    assert features.count() == ads * batches
