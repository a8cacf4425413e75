"""Re-publishing parsed clicks as wire lines, to a Kafka topic or a record folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.lines import encode_line


def clicks_in_span(clicks: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Clicks whose broker_time lies in the half-open range [start, end)."""
    if start is not None:
        clicks = clicks.where(F.col("broker_time") >= F.lit(start))
    if end is not None:
        clicks = clicks.where(F.col("broker_time") < F.lit(end))
    return clicks


def replay_records(clicks: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Wire records of the clicks, range-partitioned and sorted by broker_time.

    Each output partition holds a contiguous span of arrival time in order, and
    offsets number its records from 0, so the output is itself a valid record
    folder for the streaming source.
    """
    ordered = (
        clicks.select("broker_time", encode_line("event_time").alias("line"))
        .repartitionByRange(partitions, "broker_time", "line")
        .sortWithinPartitions("broker_time", "line")
    )
    return ordered.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("kafka_partition"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("kafka_offset"),
        "broker_time",
        F.lit(None).cast("binary").alias("record_key"),
        F.col("line").alias("value"),
    )


def write_replay(
    clicks: DataFrame,
    destination: str,
    topic: str = "clk-events.replay",
    partitions: int = 8,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Write one record per click to a folder (Parquet records) or, with ``kafka_options``, a topic.

    Kafka records carry no key, so the topic's partitioner spreads them; the
    folder form keeps broker_time order within each file.
    """
    records = replay_records(clicks, topic, partitions)
    if kafka_options is not None:
        (
            records.select(F.col("value"))
            .write.format("kafka")
            .option("topic", topic)
            .options(**kafka_options)
            .save()
        )
        return
    records.write.mode("errorifexists").parquet(destination)
