"""A fraud score for every click, from what its user had done up to the click's own batch.

The features are running counts per user and day: clicks, clicks on the ad, and the most clicks on any ad.
They are sums over 5-second batches, so a very busy user takes at most one row per batch and ad. Models are
logistic regressions on analyst verdicts, trained on each labelled user's day as it stood at its
last click. A user with a verdict is scored by a model that has not seen any of that user's verdicts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.counts import count_by, with_day
from adpulse.schema import DEFAULT_THRESHOLD

FEATURES = ["day_clicks", "ad_clicks", "most_ad_clicks"]
FOLDS = 5
#: The model for users without a verdict.
ALL_LABELS = -1
#: Parts of a user's rows that are joined with the verdicts apart from each other.
SLICES = 16


def batch_counts(clicks: DataFrame) -> DataFrame:
    """(day, user_id, ad_id, batch, n): the clicks that features are made of."""
    return count_by(with_day(clicks), ["day", "user_id", "ad_id", "batch"], "n")


def running_features(per_batch: DataFrame) -> DataFrame:
    """``per_batch`` with each row's FEATURES as of its batch; later batches have no part in them.

    What holds for a user's whole day is summed up by batch first, so no task orders more rows
    of a user than a day has batches, however many ads the user clicks.
    """
    in_order = lambda *keys: Window.partitionBy(*keys).orderBy("batch")  # all rows of the same batch count
    with_ad = per_batch.withColumn("ad_clicks", F.sum("n").over(in_order("user_id", "day", "ad_id")))
    batches = with_ad.groupBy("user_id", "day", "batch").agg(F.sum("n").alias("_n"), F.max("ad_clicks").alias("_most"))
    day = in_order("user_id", "day")
    so_far = batches.select(
        "user_id", "day", "batch", F.sum("_n").over(day).alias("day_clicks"), F.max("_most").over(day).alias("most_ad_clicks")
    )
    return with_ad.join(so_far, ["user_id", "day", "batch"]).select(*with_ad.columns, "day_clicks", "most_ad_clicks")


def labelled_days(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Features of each (user, day) with a verdict at its last click, with ``label`` (fraud 1, legit 0) and ``fold``."""
    last = features.groupBy("user_id", "day").agg(*[F.max(c).alias(c) for c in FEATURES])
    label = (F.col("verdict") == "fraud").cast("double").alias("label")
    return last.join(verdicts.select("user_id", "day", label), ["user_id", "day"]).withColumn("fold", fold_of())


def fold_of() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int")


def _model_input(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in FEATURES])


def train_models(labelled: DataFrame, path: str) -> None:
    """Train one model without each fold and one on all labels, and save them below ``path``.

    Two made-up days of small weight, an idle one and one far beyond the daily limit, take part
    in every training, so that few or one-sided verdicts still give a usable model.
    """
    spark = labelled.sparkSession
    much = 4.0 * DEFAULT_THRESHOLD
    anchors = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (much, much, much, 1.0)], [*FEATURES, "label"])
    columns = [*FEATURES, "label", "fold", "weight"]
    rows = labelled.withColumn("weight", F.lit(1.0)).select(columns).unionByName(
        anchors.withColumn("weight", F.lit(0.5)).withColumn("fold", F.lit(None).cast("int")).select(columns)
    )
    rows = _model_input(rows).persist()
    stages = [
        VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0),
    ]
    for fold in [ALL_LABELS, *range(FOLDS)]:
        Pipeline(stages=stages).fit(rows.where(~F.col("fold").eqNullSafe(fold))).write().overwrite().save(f"{path}/model={fold}")
    rows.unpersist()


def load_models(path: str) -> dict[int, PipelineModel]:
    return {fold: PipelineModel.load(f"{path}/model={fold}") for fold in [ALL_LABELS, *range(FOLDS)]}


def score(features: DataFrame, labelled_users: DataFrame, models: dict[int, PipelineModel]) -> DataFrame:
    """``features`` with ``fraud_score``; users with a verdict get the model of their fold."""
    # By batch, the rows of a very busy user are dealt to several tasks.
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    users = labelled_users.select("user_id").distinct().select("user_id", slices, F.lit(True).alias("known"))
    sliced = features.withColumn("slice", F.pmod("batch", F.lit(SLICES)).cast("int"))
    rows = sliced.join(users, ["user_id", "slice"], "left").withColumn("fold", F.when(F.col("known"), fold_of()).otherwise(ALL_LABELS))
    rows, scored = _model_input(rows), None
    for fold, model in models.items():
        part = model.transform(rows.where(F.col("fold") == fold))
        part = part.select(*features.columns, vector_to_array("probability")[1].alias("fraud_score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored
