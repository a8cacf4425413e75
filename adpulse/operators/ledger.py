"""The campaign ledger: billable clicks per ad, posted by arrival day, with later credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.timeparts import utc_day
from adpulse.operators.counts import with_day
from adpulse.schema import BATCH_SECONDS
from adpulse.streaming.epochs import output_exists

LEDGER_SCHEMA = "posting_day DATE, day DATE, ad_id STRING, clicks BIGINT, credits BIGINT"


def ledger_entries(valid: DataFrame, blacklist_table: DataFrame) -> DataFrame:
    """(posting_day, day, ad_id, clicks, credits) of billable clicks.

    A click is posted on the day it arrived. If its user is flagged later in the run, it is
    credited on the day of the flag. Clicks are counted per user before users are looked up,
    so a user with very many clicks brings few rows to the join.
    """
    keys = ["posting_day", "day", "ad_id"]
    posted = with_day(valid).groupBy("user_id", utc_day("broker_time").alias("posting_day"), "day", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    flagged = blacklist_table.where("since_batch >= 0").select(
        "user_id", utc_day(F.timestamp_seconds(F.col("since_batch") * BATCH_SECONDS)).alias("flag_day")
    )
    credits = posted.join(flagged, "user_id").select(
        F.col("flag_day").alias("posting_day"), "day", "ad_id", F.lit(0).alias("clicks"), F.col("clicks").alias("credits")
    )
    both = posted.select(*keys, "clicks", F.lit(0).alias("credits")).unionByName(credits)
    return both.groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.sum("credits").alias("credits"))


def post_days(entries: DataFrame, path: str) -> DataFrame:
    """Append the days of ``entries`` that the ledger at ``path`` lacks, and read the ledger.

    Posted days are never written again, so a second run posts nothing twice. Post a day once
    all of its records have arrived.
    """
    spark = entries.sparkSession
    if output_exists(spark, path):
        posted = spark.read.schema(LEDGER_SCHEMA).parquet(path).select("posting_day").distinct()
        entries = entries.join(posted, "posting_day", "left_anti")
    entries.repartition("posting_day").write.mode("append").partitionBy("posting_day").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select("posting_day", "day", "ad_id", "clicks", "credits")
