"""Running aggregations and the watermarked trend as streaming queries.

``start_running_counts`` is a native streaming aggregation: Spark keeps the
count per key in the (RocksDB) state store, emits only the keys that changed
in each micro-batch, and restores the state from the checkpoint on restart.
The current table is read from that state. Changed rows are kept for the last
few epochs only, for readers that follow the changes.

``WatermarkedTrend`` applies the watermark rule per logical 5-second batch,
so its result does not depend on how batches are grouped into triggers: the
watermark of batch b is the latest event time of earlier batches minus the
delay, and a click whose minute ends at or before it is dropped into a side
table instead of being counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.timeparts import MS_PER_MINUTE, utc_day
from adpulse.operators import counts, trend
from adpulse.operators.windows import expand_windows, interval_ms, intervals_from_panes
from adpulse.schema import RECORD_KEY
from adpulse.streaming.epochs import read_epochs, write_epoch, write_epochs
from adpulse.streaming.ingest import accepted, distinct_tagged, start_clicks


def parsed_stream(records: DataFrame) -> DataFrame:
    """Accepted clicks of a record stream, each record once."""
    return accepted(distinct_tagged(records))


#: Epochs whose changed keys are kept; each new one replaces the oldest.
EPOCHS_OF_CHANGES = 10


def start_running_counts(
    records: DataFrame,
    keys: list[str],
    changes_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """All-time click count per key (``day`` = UTC date); the keys each epoch changed go to ``changes_path``."""
    trigger = trigger or {"availableNow": True}
    clicks = parsed_stream(records).withColumn("day", utc_day("event_time"))
    running = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))

    def keep_changes(changed: DataFrame, epoch: int) -> None:
        numbered = changed.withColumn("changed_in", F.lit(epoch).cast("long"))
        write_epoch(numbered, changes_path, epoch % EPOCHS_OF_CHANGES)

    return (
        running.writeStream.outputMode("update")
        .foreachBatch(keep_changes)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_running_counts(spark: SparkSession, checkpoint_dir: str, keys: list[str]) -> DataFrame:
    """Count of each key as of the last committed epoch, read from the state of the running query."""
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    counting = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint_dir)
    return state.select(*[F.col("key")[k].alias(k) for k in keys], F.col("value")["count"].alias("click_count"))


def start_pane_counts(
    records: DataFrame,
    keys: list[str],
    out_path: str,
    checkpoint_dir: str,
    time_col: str = "event_time",
    slide: str = "5 seconds",
    watermark: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streaming clicks per slide-sized pane and key: the state behind sliding windows.

    Panes are tumbling windows, so each click updates one state row instead of
    the 360 rows of its 30-minute sliding windows. Without ``watermark`` no
    click is dropped and panes are kept for ever; with one, panes older than
    the watermark are final and Spark evicts them.
    """
    trigger = trigger or {"availableNow": True}
    clicks = parsed_stream(records)
    if watermark:
        clicks = clicks.withWatermark(time_col, watermark)
    panes = clicks.groupBy(F.window(time_col, slide).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("click_count")
    )
    slide_ms = interval_ms(slide)
    rows = panes.select(
        F.call_function("div", F.unix_millis(F.col("w.start")), F.lit(slide_ms)).alias("pane"), *keys, "click_count"
    )
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: write_epoch(df, out_path, epoch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def _latest_rows(spark: SparkSession, out_path: str, schema: str, keys: list[str]) -> DataFrame:
    """Current value of each key: its row from the latest epoch that changed it."""
    rows = read_epochs(spark, out_path, schema)
    latest = rows.groupBy(*keys).agg(F.max_by("click_count", "epoch").alias("click_count"))
    return latest.select(*keys, "click_count")


def read_sliding_counts(
    spark: SparkSession,
    out_path: str,
    keys: list[str],
    key_schema: str,
    window: str = "30 minutes",
    slide: str = "5 seconds",
) -> DataFrame:
    """(window_start, window_end, keys, click_count) from the pane counts written so far."""
    panes = _latest_rows(spark, out_path, f"pane BIGINT, {key_schema}, click_count BIGINT", ["pane", *keys])
    runs = intervals_from_panes(panes.withColumnRenamed("click_count", "n"), keys, window, slide)
    return expand_windows(runs, keys, window, slide)


class WatermarkedTrend:
    """Clicks per ad and minute with a bounded wait for late clicks.

    Outputs, all per epoch below ``root``: ``counts`` (kept clicks per minute
    and ad), ``late`` (dropped clicks with their batch and watermark), ``marks``
    (latest event time per batch), which carries the watermark across epochs and
    restarts, and ``finished`` (minutes emitted when the watermark passes them).
    """

    COUNT_SCHEMA = "mi BIGINT, ad_id STRING, click_count BIGINT"
    LATE_SCHEMA = (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, event_time TIMESTAMP, ad_id STRING, "
        "batch BIGINT, watermark TIMESTAMP"
    )
    MARK_SCHEMA = "batch BIGINT, max_ms BIGINT"

    def __init__(self, spark: SparkSession, root: str, delay: str = "10 minutes"):
        self.spark = spark
        self.root = root
        self.delay = delay

    def _marks(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/marks", self.MARK_SCHEMA, before).drop("epoch")

    def _counts(self) -> DataFrame:
        rows = read_epochs(self.spark, f"{self.root}/counts", self.COUNT_SCHEMA)
        return rows.groupBy("mi", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))

    def process(self, clicks: DataFrame, epoch: int) -> None:
        batched = counts.with_batch(clicks).persist()
        if batched.isEmpty():
            batched.unpersist()
            return
        marked = trend.split_late(batched, self.delay, self._marks(before=epoch)).persist()
        batched.unpersist()
        try:
            kept = trend.minute_counts(marked.where(~F.col("late")))
            late = marked.where(F.col("late")).select(*RECORD_KEY, "event_time", "ad_id", "batch", "watermark")
            latest = trend.latest_event_times(marked)
            write_epochs(
                [(kept, f"{self.root}/counts"), (late, f"{self.root}/late"), (latest, f"{self.root}/marks")],
                epoch,
            )
            self._emit_finished(marked, epoch)
        finally:
            marked.unpersist()

    def _emit_finished(self, marked: DataFrame, epoch: int) -> None:
        """Write the minutes that the watermark passed in this epoch, or that changed behind it."""
        passed, before = self.watermark_ms(epoch + 1), self.watermark_ms(epoch)
        if passed is None:
            return
        end = (F.col("mi") + 1) * MS_PER_MINUTE
        changed = trend.minute_counts(marked.where(~F.col("late"))).select("mi", "ad_id")
        finished = self._counts().where(end <= passed)
        if before is not None:
            new = finished.where(end > before)
            finished = new.unionByName(finished.where(end <= before).join(changed, ["mi", "ad_id"], "left_semi"))
        write_epoch(finished, f"{self.root}/finished", epoch)

    def start(self, records: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return start_clicks(records, self.process, f"{self.root}/offsets", checkpoint_dir, trigger)

    def watermark_ms(self, before: int | None = None) -> int | None:
        """Watermark of the last batch seen (in epochs < ``before``), which may still go on."""
        marks = self._marks(before)
        last = marks.agg(F.max("batch")).first()[0]
        latest = None if last is None else marks.where(F.col("batch") < last).agg(F.max("max_ms")).first()[0]
        return None if latest is None else latest - trend.interval_ms(self.delay)

    def trend(self, final_only: bool = False) -> DataFrame:
        """(day, hour, minute, ad_id, click_count) of kept clicks.

        ``final_only`` keeps the minutes emitted once the watermark had passed
        them; otherwise open minutes are included too.
        """
        if final_only:
            finished = _latest_rows(self.spark, f"{self.root}/finished", self.COUNT_SCHEMA, ["mi", "ad_id"])
            return trend.with_minute_parts(finished)
        return trend.with_minute_parts(self._counts())

    def late_clicks(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/late", self.LATE_SCHEMA).drop("epoch")
