"""Lazily built inputs shared by the queries of one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.counts import with_batch
from adpulse.operators.fraud import dynamic_blacklist
from adpulse.schema import DEFAULT_THRESHOLD
from adpulse.sources.blacklist import read_blacklist
from adpulse.sources.records import CLICK_COLUMNS, parse_records, spread_input
from adpulse.sources.tables import read_table


class ClickInputs:
    """The input tables of one folder and the DataFrames derived from them.

    Each property is a lazy plan; nothing runs until an action. When one query
    uses a property twice, Spark reuses the identical shuffle (ReusedExchange).
    """

    def __init__(self, spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD):
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        return spread_input(self.table("click_lines"))

    @cached_property
    def tagged(self) -> DataFrame:
        """One row per distinct record with its reject reason and ``copies``."""
        return parse_records(self.records)

    @cached_property
    def clicks(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*CLICK_COLUMNS)

    @cached_property
    def batched(self) -> DataFrame:
        return with_batch(self.clicks)

    @cached_property
    def seed(self) -> DataFrame:
        return read_blacklist(self.table("blacklist_users"))

    @cached_property
    def feedback(self) -> tuple[DataFrame, DataFrame]:
        return dynamic_blacklist(self.batched, self.seed, self.threshold)

    @property
    def admitted(self) -> DataFrame:
        return self.feedback[0]

    @property
    def blacklist_table(self) -> DataFrame:
        return self.feedback[1]
