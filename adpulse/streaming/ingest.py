"""Ingest: parse every record once, land clicks by day, quarantine the rest.

Redelivered records are recognised by the ranges of offsets read so far
(``SeenOffsets``), which hold however late a record comes again. Each trigger writes both
outputs from one pass, into folders of its own that a replay overwrites, so a stop,
restart or replayed batch never loses or duplicates a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.timeparts import utc_day
from adpulse.schema import CLICK_FIELDS, RECORD_KEY
from adpulse.sources.records import tag_records
from adpulse.streaming.epochs import write_epochs
from adpulse.streaming.offsets import SeenOffsets


#: What parsing needs of a record.
RECORD_COLUMNS = [*RECORD_KEY, "broker_time", "value"]


def distinct_tagged(records: DataFrame) -> DataFrame:
    """Tagged records (reason + parsed fields) with redeliveries dropped by Spark's own state."""
    return tag_records(records).dropDuplicates(RECORD_KEY)


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(*RECORD_KEY, "broker_time", *CLICK_FIELDS)


def quarantined(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "broker_time", "value", "reason")


def start_clicks(
    records: DataFrame,
    process: Callable[[DataFrame, int], None],
    offsets_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    first_epoch: int = 0,
) -> StreamingQuery:
    """Hand the accepted clicks of a record stream to ``process``, each in exactly one epoch.

    Records are parsed after they were dealt by offset, so the number of input files does not matter.
    """

    def then(new: DataFrame, epoch: int) -> None:
        process(accepted(tag_records(new)), epoch)

    seen = SeenOffsets(records.sparkSession, offsets_path)
    return seen.start(records.select(*RECORD_COLUMNS), checkpoint_dir, then, trigger, first_epoch)


def start_ingest(
    records: DataFrame,
    landed_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing clicks (in folders by epoch and day) and quarantining the rest.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``); use ``{"processingTime": "5 seconds"}`` for a live topic.
    """

    def land(new: DataFrame, epoch: int) -> None:
        tagged = tag_records(new).persist()
        try:
            clicks = accepted(tagged).withColumn("day", utc_day("event_time"))
            write_epochs([(clicks, landed_path, ("day",)), (quarantined(tagged), quarantine_path)], epoch)
        finally:
            tagged.unpersist()

    seen = SeenOffsets(records.sparkSession, f"{checkpoint_dir}/offsets")
    return seen.start(records.select(*RECORD_COLUMNS), f"{checkpoint_dir}/query", land, trigger)
