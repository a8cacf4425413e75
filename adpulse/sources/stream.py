"""Streaming sources of topic records: Kafka, or a folder replaying them as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schema import CLICK_TOPICS, RECORD_SCHEMA


def read_click_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    topics: tuple[str, ...] = CLICK_TOPICS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of the click topics as a streaming DataFrame with RECORD_SCHEMA columns.

    ``fmt='kafka'`` subscribes to ``topics``; the caller supplies
    ``kafka.bootstrap.servers`` and any security options. Any other format
    reads a folder of record files (for example a replay written by
    ``replay_clicks``) with the declared schema, no inference.
    """
    options = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", options.pop("startingOffsets", "earliest"))
            .options(**options)
            .load()
        )
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("record_key"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("a file source needs a path")
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**options)
    return reader.format(fmt).load(path).select(*RECORD_SCHEMA.fieldNames())
