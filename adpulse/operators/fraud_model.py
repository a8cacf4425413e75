"""Click-fraud scoring per user and day, learned from analyst verdicts.

Features are click-behaviour aggregates per (user, day): volume, repeats,
concentration on one ad, bursts per hour and minute, and the spread over
addresses, cities and hours. All of them are Spark aggregations (distinct
counts use HyperLogLog, so no row expansion); the model is a Spark ML
logistic regression on log-scaled features, trained where the data lives.

Labelled pairs get out-of-fold scores (five folds split by user, each fold
scored by a model trained on the other four), so their scores can be used to
measure quality honestly; unlabelled pairs are scored by a model trained on
all labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timeparts import minute_index, utc_hour
from adpulse.operators.counts import with_day

DAY_FEATURES = [
    "clicks", "repeats", "ads", "max_ad_clicks", "top_ad_share", "max_hour_ad_clicks",
    "max_minute_clicks", "ips", "cities", "hours", "clicks_per_hour",
]
# The same user's behaviour over all of their days: verdicts follow the user.
USER_FEATURES = ["user_days", "user_clicks", "user_max_ad_clicks", "user_max_hour_ad_clicks",
                 "user_max_minute_clicks", "user_max_cities", "user_repeats"]
FEATURES = DAY_FEATURES + USER_FEATURES
# Inputs of the model: the user-level features and the day's volume, burst and spread.
MODEL_FEATURES = USER_FEATURES + ["clicks", "max_hour_ad_clicks", "cities"]
KEY = ["user_id", "day"]


def user_day_features(clicks: DataFrame) -> DataFrame:
    """One row per (user_id, day) with at least one click, and the FEATURES columns."""
    fine = (
        with_day(clicks)
        .withColumn("hour", utc_hour("event_time"))
        .withColumn("mi", minute_index("event_time"))
        .groupBy(*KEY, "hour", "mi", "ad_id", "event_time", "ip", "province", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    base = fine.groupBy(*KEY).agg(
        F.sum("n").alias("clicks"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.approx_count_distinct("ip").alias("ips"),
        F.approx_count_distinct("city").alias("cities"),
        F.approx_count_distinct("hour").alias("hours"),
    )
    hour_ad = fine.groupBy(*KEY, "hour", "ad_id").agg(F.sum("n").alias("n"))
    per_ad = hour_ad.groupBy(*KEY, "ad_id").agg(F.sum("n").alias("n")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("ads"), F.max("n").alias("max_ad_clicks")
    )
    bursts = hour_ad.groupBy(*KEY).agg(F.max("n").alias("max_hour_ad_clicks"))
    minutes = fine.groupBy(*KEY, "mi").agg(F.sum("n").alias("n")).groupBy(*KEY).agg(
        F.max("n").alias("max_minute_clicks")
    )
    per_day = (
        base.join(per_ad, KEY).join(bursts, KEY).join(minutes, KEY)
        .withColumn("top_ad_share", F.col("max_ad_clicks") / F.col("clicks"))
        .withColumn("clicks_per_hour", F.col("clicks") / F.col("hours"))
    )
    # One row per active day of a user, so this window is bounded by the time span.
    user = Window.partitionBy("user_id")
    with_user = per_day.select(
        "*",
        F.count(F.lit(1)).over(user).alias("user_days"),
        F.sum("clicks").over(user).alias("user_clicks"),
        F.max("max_ad_clicks").over(user).alias("user_max_ad_clicks"),
        F.max("max_hour_ad_clicks").over(user).alias("user_max_hour_ad_clicks"),
        F.max("max_minute_clicks").over(user).alias("user_max_minute_clicks"),
        F.max("cities").over(user).alias("user_max_cities"),
        F.sum("repeats").over(user).alias("user_repeats"),
    )
    return with_user.select(*KEY, *[F.col(f).cast("double").alias(f) for f in FEATURES])


def labelled(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Features with ``label`` (fraud 1, legit 0) where a verdict stands, else null."""
    labels = verdicts.select(*KEY, F.when(F.col("verdict") == "fraud", 1.0).otherwise(0.0).alias("label"))
    return features.join(labels, KEY, "left")


def _pipeline() -> Pipeline:
    logs = VectorAssembler(inputCols=[f"log_{f}" for f in MODEL_FEATURES], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    # Strong ridge penalty: labels are few and about one in sixteen is wrong.
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=2.0, elasticNetParam=0.0)
    return Pipeline(stages=[logs, scale, model])


def _with_logs(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(f)).alias(f"log_{f}") for f in MODEL_FEATURES])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("fraud_score", vector_to_array("probability")[1])


def score_user_days(
    features: DataFrame, verdicts: DataFrame, folds: int = 5, model_path: str | None = None
) -> tuple[DataFrame, float]:
    """(user_id, day, fraud_score) for every pair, and the cross-validated AUC.

    ``features`` should be a written table (each fit reads it again). The full
    model is saved to ``model_path`` when given.
    """
    data = _with_logs(labelled(features, verdicts)).withColumn(
        "fold", F.pmod(F.xxhash64("user_id"), F.lit(folds))
    )
    train = data.where(F.col("label").isNotNull())
    out_of_fold = None
    for k in range(folds):
        model = _pipeline().fit(train.where(F.col("fold") != k))
        part = _score(model, train.where(F.col("fold") == k)).select(*KEY, "label", "fraud_score")
        out_of_fold = part if out_of_fold is None else out_of_fold.unionByName(part)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol="label", metricName="areaUnderROC"
    ).evaluate(out_of_fold)
    full = _pipeline().fit(train)
    if model_path:
        full.write().overwrite().save(model_path)
    unlabelled = _score(full, data.where(F.col("label").isNull())).select(*KEY, "fraud_score")
    return out_of_fold.select(*KEY, "fraud_score").unionByName(unlabelled), auc
