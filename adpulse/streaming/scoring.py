"""Scores clicks for fraud as they arrive, with saved models.

Each epoch adds its clicks per batch to the state of their day, and reads only the days it touches.
Files and partitions may arrive in any order: a click's features sum over batches up to its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import click_scores, counts
from adpulse.schema import RECORD_KEY
from adpulse.streaming.epochs import read_epochs, write_epoch
from adpulse.streaming.ingest import start_clicks

COUNTS_SCHEMA = "user_id STRING, ad_id STRING, batch BIGINT, n BIGINT, day DATE"
SCORES_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT, fraud_score DOUBLE"


class ClickScorer:
    """Scores a click stream with the models below ``models``; state and scores lie below ``root``.

    ``labelled_users`` names the users whose verdicts the models were trained on.
    """

    def __init__(self, spark: SparkSession, root: str, models: str, labelled_users: DataFrame):
        self.spark = spark
        self.root = root
        self.models = click_scores.load_models(models)
        self.labelled_users = labelled_users

    def process(self, clicks: DataFrame, epoch: int) -> None:
        """Score one epoch; repeating it writes the same rows again."""
        batched = counts.with_day(counts.with_batch(clicks)).persist()
        try:
            days = [row.day for row in batched.select("day").distinct().collect()]
            if not days:
                return
            write_epoch(click_scores.batch_counts(batched), f"{self.root}/counts", epoch, ("day",))
            known = read_epochs(self.spark, f"{self.root}/counts", COUNTS_SCHEMA, epoch + 1).where(F.col("day").isin(days))
            touched = batched.select("user_id", "day").distinct()
            # The join need not sort the rows of a very busy user, and the next steps deal them by ad.
            state = known.join(touched.hint("shuffle_hash"), ["user_id", "day"], "left_semi")
            state = state.repartition("user_id", "day", "ad_id")
            # Triggers can cut a batch, so its parts are added up.
            state = state.groupBy("day", "user_id", "ad_id", "batch").agg(F.sum("n").alias("n")).persist()
            features = click_scores.running_features(state)
            new = batched.select(*RECORD_KEY, "user_id", "day", "ad_id", "batch").join(features, ["user_id", "day", "ad_id", "batch"])
            new = new.select(*RECORD_KEY, "user_id", "batch", *click_scores.FEATURES).persist()
            scores = click_scores.score(new, self.labelled_users, self.models)
            write_epoch(scores.select(*RECORD_KEY, "fraud_score"), f"{self.root}/scores", epoch)
            new.unpersist()
            state.unpersist()
        finally:
            batched.unpersist()

    def start(self, records: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return start_clicks(records, self.process, f"{self.root}/offsets", checkpoint_dir, trigger)

    def scores(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/scores", SCORES_SCHEMA).drop("epoch")
