"""The click jobs end to end: one ``foreachBatch`` over the parsed click stream.

For every micro-batch (epoch) of the stream, in order:

1. Cut the clicks into logical 5-second batches by arrival time.
2. Re-read the blacklist store: the seed table plus users flagged by earlier
   epochs, so a flag takes effect from the next batch on.
3. Flag users whose running count of one ad on one day passes the threshold
   (carrying the counts of earlier epochs), and admit the clicks of users not
   blocked at their batch.
4. Write this epoch's outputs into its own ``epoch=N`` partitions: admitted
   clicks, new flags, carried counts, and the count deltas of every store table.

Files and topic partitions may arrive in any order. Clicks of batches before the
last one seen are late. If they bring a user to the threshold, or precede the flag of a
flagged user, the flag moves to the batch where it belongs, and clicks admitted behind
it are taken back: their counts are subtracted from every table. So after each epoch the
tables are those of all clicks so far, as if they had come in order.

Every write is an idempotent overwrite of the epoch's partition, so a replayed
epoch changes nothing, and the checkpoint makes a restart resume where it
stopped. The store tables are read as the original table combined with all
committed deltas (``read_store``).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.timeparts import floor_div
from adpulse.operators import counts, fraud, merge, ranking, trend
from adpulse.schema import (
    CLICK_FIELDS,
    DEFAULT_THRESHOLD,
    DEFAULT_TOP_N,
    GEO_TOTALS_KEY,
    RECORD_KEY,
    TOP_ADS_GROUP,
    TREND_KEY,
    USER_CLICKS_KEY,
)
from adpulse.streaming.board import PER_HOUR, TrendingBoard
from adpulse.streaming.epochs import no_rows, read_epochs, write_epoch, write_epochs
from adpulse.streaming.ingest import start_clicks
from adpulse.streaming.jdbc_store import JdbcStore
from adpulse.streaming.published import PublishedTables

ADMITTED_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, event_time TIMESTAMP, ip STRING, "
    "user_id STRING, ad_id STRING, province STRING, city STRING, batch BIGINT, arrival_day BIGINT"
)
FLAGS_SCHEMA = "user_id STRING, since_batch BIGINT"
CARRY_SCHEMA = "user_id STRING, ad_id STRING, click_count BIGINT, day DATE"
MARKS_SCHEMA = "last_batch BIGINT"
#: Admitted clicks lie in folders by the day of their batch.
BATCHES_PER_DAY = 17_280
DELTA_SCHEMAS = {
    "user_clicks": "day DATE, ip STRING, user_id STRING, ad_id STRING, province STRING, city STRING, "
    "click_count BIGINT",
    "geo_totals": "day DATE, ad_id STRING, province STRING, city STRING, click_count BIGINT",
    "province_ads": "day DATE, province STRING, ad_id STRING, click_count BIGINT",
    "ad_trend": "day DATE, hour INT, minute INT, ad_id STRING, click_count BIGINT",
}


DELTA_KEYS = {
    "user_clicks": USER_CLICKS_KEY,
    "geo_totals": GEO_TOTALS_KEY,
    "province_ads": ["day", "province", "ad_id"],
    "ad_trend": TREND_KEY,
}


#: The feedback rule limits the clicks of a user on one ad and day.
USER_DAY_AD = ["user_id", "day", "ad_id"]

#: Selects rows of a table.
Part = Callable[[DataFrame], DataFrame]


def whole(rows: DataFrame) -> DataFrame:
    return rows


def _keep(rows: DataFrame, until: ExitStack) -> DataFrame:
    """Compute ``rows`` once. Spark then knows their size, and sends small tables to the clicks instead of shuffling these."""
    rows = rows.persist()
    until.callback(rows.unpersist)
    rows.count()
    return rows


@dataclass
class StoreLayout:
    """Where one run of the job keeps its state and outputs.

    ``root`` is a folder below the shared checkpoint directory; the seed tables
    (blacklist and the four stored result tables) are read from their own paths.
    """

    root: str
    blacklist_path: str
    user_clicks_path: str | None = None
    geo_totals_path: str | None = None
    top_ads_path: str | None = None
    ad_trend_path: str | None = None

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"


#: Outputs that exist only once the state beside them was written; then that state must be readable.
WRITTEN_AFTER = {"flags": "admitted", "carry": "delta_geo_totals", "marks": "delta_geo_totals"}


class ClickJob:
    """The feedback job. ``with_user_clicks=False`` is the revised job without the per-user table."""

    def __init__(
        self,
        spark: SparkSession,
        layout: StoreLayout,
        threshold: int = DEFAULT_THRESHOLD,
        top_n: int = DEFAULT_TOP_N,
        with_user_clicks: bool = True,
        preview_rows: int = 0,
        compact_every: int = 100,
        jdbc: JdbcStore | None = None,
        published: PublishedTables | None = None,
        board: TrendingBoard | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.threshold = threshold
        self.top_n = top_n
        self.with_user_clicks = with_user_clicks
        self.preview_rows = preview_rows
        self.compact_every = compact_every
        self.jdbc = jdbc
        self.published = published
        self.board = board
        self.first_epoch = 0

    # -- state of earlier epochs ------------------------------------------------------------

    def seed(self) -> DataFrame:
        """The blacklist table as stored now; re-read for every epoch."""
        return self.spark.read.parquet(self.layout.blacklist_path).select("user_id")

    def _snapshot(self, before: int | None) -> int | None:
        """Latest compaction of the carried state taken after an epoch < ``before``."""
        marks = read_epochs(self.spark, self.layout.out("snapshots"), "upto BIGINT")
        if before is not None:
            marks = marks.where(F.col("upto") < before)
        return marks.agg(F.max("upto")).first()[0]

    def _state(self, name: str, schema: str, before: int | None) -> DataFrame:
        """Compacted snapshot plus the epochs after it (and before ``before``)."""
        snap = self._snapshot(before)
        later = WRITTEN_AFTER.get(name)
        recent = read_epochs(self.spark, self.layout.out(name), schema, before, later and self.layout.out(later))
        if snap is None:
            return recent.drop("epoch")
        base = read_epochs(self.spark, self.layout.out(f"{name}_snapshot"), schema).where(F.col("epoch") == snap)
        return base.drop("epoch").unionByName(recent.where(F.col("epoch") > snap).drop("epoch"))

    def flags(self, before: int | None = None) -> DataFrame:
        """(user_id, since_batch) of users flagged so far; late clicks may have moved a flag to an earlier batch."""
        return self._state("flags", FLAGS_SCHEMA, before).groupBy("user_id").agg(F.min("since_batch").alias("since_batch"))

    def carried_counts(self, before: int) -> DataFrame:
        carry = self._state("carry", CARRY_SCHEMA, before)
        return carry.groupBy("user_id", "day", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))

    def last_batch(self, before: int | None = None) -> int | None:
        """The last 5-second batch that any click has come from."""
        return self._state("marks", MARKS_SCHEMA, before).agg(F.max("last_batch")).first()[0]

    def _arrived(self, before: int) -> DataFrame:
        """Clicks admitted when they arrived, some of which a flag may have taken back since."""
        return read_epochs(self.spark, self.layout.out("admitted"), ADMITTED_SCHEMA, before).drop("epoch")

    def compact(self, upto: int) -> None:
        """Fold the state and store deltas of epochs <= ``upto`` into one snapshot.

        The snapshot is written first and its marker last; epochs after
        ``upto`` read it, while a replay of ``upto`` itself still reads the
        previous one, so compaction never changes a result.
        """
        outputs = [
            (self.flags(before=upto + 1), self.layout.out("flags_snapshot")),
            (self.carried_counts(before=upto + 1), self.layout.out("carry_snapshot"), ("day",)),
            (self._state("marks", MARKS_SCHEMA, upto + 1).agg(F.max("last_batch").alias("last_batch")),
             self.layout.out("marks_snapshot")),
        ]
        for name, keys in DELTA_KEYS.items():
            if name != "user_clicks" or self.with_user_clicks:
                summed = self._deltas(name, keys, before=upto + 1)
                outputs.append((summed, self.layout.out(f"delta_{name}_snapshot")))
        write_epochs(outputs, upto)
        marker = self.spark.range(1).select(F.lit(upto).cast("long").alias("upto"))
        write_epoch(marker, self.layout.out("snapshots"), upto)

    # -- one epoch --------------------------------------------------------------------------

    def process(self, clicks: DataFrame, epoch: int) -> None:
        """Apply one epoch of parsed clicks (RECORD_KEY, broker_time, six fields)."""
        batched = counts.with_batch(clicks).select(*RECORD_KEY, *CLICK_FIELDS, "batch").persist()
        try:
            span = counts.with_day(batched).agg(
                F.min("batch").alias("first"), F.max("batch").alias("last"), F.collect_set("day").alias("days")
            ).first()
            # Spark runs an empty micro-batch when only the watermark moved; it changes nothing.
            if span.last is not None:
                self._process(batched, span, epoch)
        finally:
            batched.unpersist()

    def _process(self, batched: DataFrame, span: Row, epoch: int) -> None:
        with ExitStack() as kept:
            self._apply(batched, span, epoch, lambda rows: _keep(rows, kept))

    def _apply(self, batched: DataFrame, span: Row, epoch: int, keep: Callable[[DataFrame], DataFrame]) -> None:
        """One epoch's flags, admitted clicks and deltas; ``keep`` holds small tables that several steps read."""
        seed = self.seed()
        prior = self.flags(before=epoch)
        counted = fraud.drop_blacklisted(fraud.drop_blacklisted(batched, seed), prior)
        write_epoch(counts.count_by(counts.with_day(counted), USER_DAY_AD), self.layout.out("carry"), epoch, ("day",))
        over, carried = self._over_threshold(span.days, epoch)
        over = keep(over)
        theirs = counts.with_day(batched).join(over, USER_DAY_AD, "left_semi").drop("day")
        carried = carried.join(over, USER_DAY_AD, "left_semi").groupBy(*USER_DAY_AD).agg(
            F.sum("click_count").alias("click_count"))
        new_flags = fraud.flag_users(theirs, seed, self.threshold, prior_counts=carried, prior_flags=prior)

        last = self.last_batch(before=epoch)
        history = None
        if last is not None and span.first < last:
            suspects = keep(self._suspects(batched.where(F.col("batch") < last), over, prior))
            if not suspects.isEmpty():
                history = keep(self._arrived(epoch).drop("arrival_day").join(suspects, "user_id", "left_semi"))
                theirs = batched.join(suspects, "user_id", "left_semi").select(*history.columns)
                moved = fraud.reflag_users(history.unionByName(theirs), prior, self.threshold)
                new_flags = fraud.drop_blacklisted(new_flags, suspects).unionByName(moved)
        write_epoch(new_flags, self.layout.out("flags"), epoch)
        all_flags = self.flags(before=epoch + 1)

        admitted = fraud.admit_clicks(batched, seed, all_flags)
        arrival_day = F.floor(F.col("batch") / BATCHES_PER_DAY).alias("arrival_day")
        mark = self.spark.range(1).select(F.lit(span.last).cast("long").alias("last_batch"))
        write_epochs([
            (admitted.select("*", arrival_day), self.layout.out("admitted"), ("arrival_day",)),
            (mark, self.layout.out("marks")),
        ], epoch)
        admitted = read_epochs(self.spark, self.layout.out("admitted"), ADMITTED_SCHEMA).where(
            F.col("epoch") == epoch
        ).drop("epoch", "arrival_day")
        taken_back = None
        if history is not None:
            # Clicks admitted under the former flags, but not under the present ones.
            taken_back = history.join(prior.withColumnRenamed("since_batch", "_old"), "user_id", "left").where(
                "_old is null or batch <= _old").drop("_old")
            taken_back = keep(taken_back.join(all_flags, "user_id").where("batch > since_batch").drop("since_batch"))
            if taken_back.isEmpty():
                taken_back = None
        self._write_deltas(admitted, taken_back, span, last, epoch)

    def _over_threshold(self, days: list, epoch: int) -> tuple[DataFrame, DataFrame]:
        """The (user, day, ad) groups that this epoch adds to and that now have too many clicks, and the counts before it.

        Few groups get there, so all later steps of the feedback rule read few clicks. Only the folders of ``days`` are read.
        """
        on_days = F.col("day").isin(days)
        carried = self._state("carry", CARRY_SCHEMA, epoch).where(on_days)
        added = read_epochs(self.spark, self.layout.out("carry"), CARRY_SCHEMA).where(F.col("epoch") == epoch)
        totals = carried.withColumn("added", F.lit(0)).unionByName(
            added.where(on_days).drop("epoch").withColumn("added", F.lit(1))
        ).groupBy(*USER_DAY_AD).agg(F.sum("click_count").alias("n"), F.max("added").alias("added"))
        return totals.where((F.col("n") > self.threshold) & (F.col("added") == 1)).select(*USER_DAY_AD), carried

    def _suspects(self, late: DataFrame, over: DataFrame, prior: DataFrame) -> DataFrame:
        """Users whose flag ``late`` clicks may set or move."""
        moved = late.join(prior, "user_id").where("batch <= since_batch").select("user_id")
        passed = late.join(over.select("user_id"), "user_id", "left_semi").select("user_id")
        return fraud.drop_blacklisted(moved.union(passed).distinct(), self.seed())

    def _write_deltas(
        self, admitted: DataFrame, taken_back: DataFrame | None, span: Row, last: int | None, epoch: int
    ) -> None:
        """Write what this epoch changes in each table, and apply it to the stores that follow."""
        def change(count, keys: list[str]) -> DataFrame:
            added = count(admitted)
            if taken_back is None:
                return added
            minus = count(taken_back).withColumn("click_count", -F.col("click_count"))
            return added.unionByName(minus).groupBy(*keys).agg(F.sum("click_count").alias("click_count"))

        deltas = [
            (change(counts.geo_ad_counts, GEO_TOTALS_KEY), self.layout.out("delta_geo_totals")),
            (change(lambda c: counts.count_by(counts.with_day(c), DELTA_KEYS["province_ads"]), DELTA_KEYS["province_ads"]),
             self.layout.out("delta_province_ads")),
            (change(trend.minute_trend, TREND_KEY), self.layout.out("delta_ad_trend")),
        ]
        if self.with_user_clicks:
            # A trigger may cut a batch: earlier clicks of this epoch's batches take part.
            earlier = no_rows(self.spark, ADMITTED_SCHEMA)
            if last is not None and last >= span.first:
                low, high = admitted.agg(F.min("batch"), F.max("batch")).first()
                if low is not None:
                    earlier = self._arrived(epoch).where(F.col("batch").between(low, high)).where(
                        F.col("arrival_day").between(low // BATCHES_PER_DAY, high // BATCHES_PER_DAY))
            changes = fraud.single_click_changes(admitted, earlier)
            if taken_back is not None:
                # A user's clicks of a batch go together, so each single one takes its count back.
                alone = fraud.valid_clicks(taken_back).select("batch", *CLICK_FIELDS, F.lit(-1).cast("long").alias("change"))
                changes = changes.unionByName(alone)
            changed = counts.with_day(changes).groupBy(*USER_CLICKS_KEY).agg(F.sum("change").alias("click_count"))
            deltas.append((changed.where("click_count <> 0"), self.layout.out("delta_user_clicks")))
        if self.board is not None:
            keys = ["hour", "batch", "ad_id"]
            panes = change(lambda c: counts.count_by(c.withColumn("hour", floor_div(F.col("batch"), PER_HOUR)), keys), keys)
            deltas.append((panes, self.layout.out("delta_ad_panes"), ("hour",)))
        write_epochs(deltas, epoch)
        if self.board is not None:
            self.board.update(self, epoch)
        if self.jdbc is not None:
            self.jdbc.apply(self, epoch)
        if self.published is not None:
            self.published.publish(self, epoch)
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            self.compact(epoch)
        if self.preview_rows:
            self.preview(self.preview_rows)

    def changes(self, name: str, epoch: int) -> DataFrame:
        """What one epoch changed: count deltas by key (``province_ads`` for the ranking), or flagged users."""
        schema = FLAGS_SCHEMA if name == "flags" else DELTA_SCHEMAS[name]
        rows = read_epochs(self.spark, self.layout.out(name if name == "flags" else f"delta_{name}"), schema)
        return rows.where(F.col("epoch") == epoch).drop("epoch")

    # -- result tables ----------------------------------------------------------------------
    # ``part`` selects rows by key columns, before anything is merged.

    def _deltas(self, name: str, keys: list[str], before: int | None = None) -> DataFrame:
        """All new counts of one store table so far, summed per key; keys taken back whole are gone."""
        d = self._state(f"delta_{name}", DELTA_SCHEMAS[name], before)
        summed = d.groupBy(*keys).agg(F.sum("click_count").cast("long").alias("click_count"))
        return summed.where("click_count <> 0")

    def _base(self, path: str | None, name: str) -> DataFrame:
        if path is None:
            return no_rows(self.spark, DELTA_SCHEMAS[name] if name != "top_ads" else
                           "day DATE, province STRING, ad_id STRING, click_count BIGINT, rank INT")
        return self.spark.read.parquet(path)

    def _changes_so_far(self, name: str, with_deltas: bool) -> DataFrame:
        """The counts that each epoch added to a store table or took back, not yet summed."""
        schema = DELTA_SCHEMAS[name]
        return self._state(f"delta_{name}", schema, None) if with_deltas else no_rows(self.spark, schema)

    def _new(self, name: str, keys: list[str], with_deltas: bool) -> DataFrame:
        if with_deltas:
            return self._deltas(name, keys)
        return no_rows(self.spark, DELTA_SCHEMAS[name])

    def user_clicks(self, with_deltas: bool = True, part: Part = whole) -> DataFrame:
        return merge.merge_changes(
            part(self._base(self.layout.user_clicks_path, "user_clicks")),
            part(self._changes_so_far("user_clicks", with_deltas)), USER_CLICKS_KEY,
        )

    def geo_totals(self, with_deltas: bool = True, part: Part = whole) -> DataFrame:
        return merge.merge_changes(
            part(self._base(self.layout.geo_totals_path, "geo_totals")),
            part(self._changes_so_far("geo_totals", with_deltas)), GEO_TOTALS_KEY,
        )

    def top_ads(self, with_deltas: bool = True, part: Part = whole) -> DataFrame:
        totals = part(self._new("province_ads", DELTA_KEYS["province_ads"], with_deltas))
        ranked = ranking.top_ads_per_province(totals, self.top_n)
        return merge.replace_groups(part(self._base(self.layout.top_ads_path, "top_ads")), ranked, TOP_ADS_GROUP)

    def ad_trend(self, with_deltas: bool = True, part: Part = whole) -> DataFrame:
        return merge.upsert_points(
            part(self._base(self.layout.ad_trend_path, "ad_trend")), part(self._new("ad_trend", TREND_KEY, with_deltas)),
            TREND_KEY,
        )

    def blacklist(self) -> DataFrame:
        seeds = self.seed().select("user_id", F.lit(-1).cast("long").alias("since_batch"))
        return seeds.unionByName(self.flags())

    def admitted(self, with_epoch: bool = False) -> DataFrame:
        """Admitted clicks, if asked with the epoch that they arrived in."""
        clicks = read_epochs(self.spark, self.layout.out("admitted"), ADMITTED_SCHEMA).drop("arrival_day")
        return fraud.admit_clicks(clicks if with_epoch else clicks.drop("epoch"), self.seed().limit(0), self.flags())

    def last_epoch(self) -> int:
        """The last epoch that had clicks; -1 if none had."""
        last = read_epochs(self.spark, self.layout.out("marks"), MARKS_SCHEMA).agg(F.max("epoch")).first()[0]
        return -1 if last is None else last

    def preview(self, n: int = 10) -> None:
        """Print the first rows of the totals, the ranking and the trend."""
        self.geo_totals().orderBy(F.col("click_count").desc_nulls_last()).show(n, truncate=False)
        self.top_ads().orderBy("day", "province", "rank").show(n, truncate=False)
        self.ad_trend().orderBy(F.col("day").desc_nulls_last(), F.col("hour").desc_nulls_last(),
                                F.col("minute").desc_nulls_last()).show(n, truncate=False)

    # -- running it -------------------------------------------------------------------------

    def start(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        trigger: dict | None = None,
    ) -> StreamingQuery:
        """Start the job over a stream of topic records."""
        return start_clicks(records, self.process, self.layout.out("offsets"), checkpoint_dir, trigger, self.first_epoch)
