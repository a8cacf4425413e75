"""Which topic offsets a job has read, kept as unbroken ranges.

A topic can deliver a record again, long after the first time. Remembering every record
would need state without end. Offsets of a topic partition follow each other, so this job
remembers ranges instead: one row while nothing is missing, and one more per gap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.schema import RECORD_KEY
from adpulse.streaming.epochs import no_rows, output_exists

PARTITION = ["topic", "kafka_partition"]
RANGE_SCHEMA = "topic STRING, kafka_partition INT, first_offset BIGINT, last_offset BIGINT, deliveries BIGINT"
#: Offsets are compared in blocks of 2^14, so a busy topic partition spreads over many tasks.
BLOCK_BITS = 14
#: Versions of the ranges that are kept; a replayed epoch needs the one before it.
VERSIONS = 4


def offset_ranges(records: DataFrame) -> DataFrame:
    """Unbroken ranges of the offsets in ``records``, cut at the blocks, with their number of rows."""
    offsets = records.select(*RECORD_KEY, F.shiftright("kafka_offset", BLOCK_BITS).alias("block"))
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    # Offset minus position stays the same until an offset is missing; copies share a position.
    runs = offsets.withColumn("run", F.col("kafka_offset") - F.dense_rank().over(in_block))
    return runs.groupBy(*PARTITION, "block", "run").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("deliveries"),
    ).drop("block", "run")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch; their deliveries add up."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > before + 1, F.lit(True)).cast("long")
    numbered = ranges.withColumn("starts", starts).withColumn("number", F.sum("starts").over(in_order))
    return numbered.groupBy(*PARTITION, "number").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries"),
    ).drop("number")


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each record whose offset lies in none of the ``seen`` ranges."""
    block = F.shiftright("kafka_offset", BLOCK_BITS)
    span = records.groupBy(*PARTITION).agg(F.min(block).alias("low"), F.max(block).alias("high"))
    first, last = F.shiftright("first_offset", BLOCK_BITS), F.shiftright("last_offset", BLOCK_BITS)
    # Each range appears in the blocks that it shares with these records.
    shared = seen.join(span, PARTITION).where((first <= F.col("high")) & (last >= F.col("low"))).select(
        *PARTITION, "first_offset", F.col("last_offset").alias("_seen_to"),
        F.explode(F.sequence(F.greatest(first, "low"), F.least(last, "high"))).alias("_block"),
    )
    marks = shared.select(
        *PARTITION, F.greatest("first_offset", F.shiftleft("_block", BLOCK_BITS)).alias("kafka_offset"), "_seen_to", "_block"
    )
    rows = records.withColumn("_block", block).unionByName(marks, allowMissingColumns=True)
    in_block = Window.partitionBy(*PARTITION, "_block").orderBy("kafka_offset", F.col("_seen_to").isNull())
    seen_to = F.max("_seen_to").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A copy follows its record, or the start of a range that holds it.
    copy = F.lag("kafka_offset").over(in_block) == F.col("kafka_offset")
    known = F.coalesce(seen_to >= F.col("kafka_offset"), F.lit(False)) | F.coalesce(copy, F.lit(False))
    return rows.withColumn("_known", known).where("_seen_to is null and not _known").select(*records.columns)


class SeenOffsets:
    """The offsets that one streaming job has read, below ``path``.

    Each epoch writes all ranges anew over the version of four epochs ago, so disk use
    follows the number of gaps, however long the job runs. A replayed epoch starts from the
    ranges before it and hands on the same records again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _ranges(self, before: int | None = None) -> DataFrame:
        if not output_exists(self.spark, self.path):
            return no_rows(self.spark, RANGE_SCHEMA)
        rows = self.spark.read.schema(f"{RANGE_SCHEMA}, epoch BIGINT, version INT").parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("epoch") < before)
        latest = rows.agg(F.max("epoch")).first()[0]
        return rows.where(F.col("epoch") == F.lit(latest)).drop("epoch", "version")

    def ranges(self) -> DataFrame:
        """(topic, kafka_partition, first_offset, last_offset, redelivered) of all records read so far."""
        distinct = F.col("last_offset") - F.col("first_offset") + 1
        return self._ranges().select(
            *PARTITION, "first_offset", "last_offset", (F.col("deliveries") - distinct).alias("redelivered")
        )

    def process(self, records: DataFrame, epoch: int, then: Callable[[DataFrame, int], None] | None = None) -> None:
        """Hand the records that no earlier epoch has read to ``then``, and remember them.

        Only the record keys are read a second time, so ``records`` should come straight from their source.
        """
        if records.isEmpty():
            return
        seen = self._ranges(before=epoch)
        if then is not None:
            then(unseen_records(records, seen), epoch)
        merged = merge_ranges(seen.unionByName(offset_ranges(records)))
        (
            merged.select("*", F.lit(epoch).cast("long").alias("epoch"), F.lit(epoch % VERSIONS).alias("version"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.path)
        )

    def start(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        then: Callable[[DataFrame, int], None] | None = None,
        trigger: dict | None = None,
        first_epoch: int = 0,
    ) -> StreamingQuery:
        """Read a stream of rows with the record key; ``then`` gets each record in exactly one epoch.

        ``then`` must write so that a replayed epoch replaces what it wrote before. A job that
        starts over with a new checkpoint counts its epochs from ``first_epoch``.
        """
        return (
            records.writeStream.foreachBatch(lambda rows, epoch: self.process(rows, first_epoch + epoch, then))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
