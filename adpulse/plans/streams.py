"""Streaming queries, each run over the click table replayed as a record stream.

Each function starts its streaming job on the folder's ``click_lines`` table
(``availableNow``: process what is there, then stop), in a fresh folder below
the session's ``spark.checkpoint.dir``, and returns the resulting table read
back from the job's outputs. On a live topic the same jobs run with
``read_click_stream(spark, "kafka", ...)`` and a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import click_scores, counts, reviews
from adpulse.plans.backfill import summarize, summarize_tables, write_backfill
from adpulse.plans.inputs import ClickInputs
from adpulse.schema import CLICK_FIELDS, GEO_TOTALS_KEY, RECORD_KEY
from adpulse.session import new_run_folder
from adpulse.sources.jdbc import read_jdbc, write_jdbc
from adpulse.sources.records import spread_input
from adpulse.sources.replay import clicks_in_span, write_replay
from adpulse.sources.stream import read_click_stream
from adpulse.sources.tables import read_table, table_path
from adpulse.streaming.aggregates import WatermarkedTrend, read_running_counts, start_running_counts
from adpulse.streaming.board import TrendingBoard
from adpulse.streaming.ingest import start_ingest
from adpulse.streaming.jdbc_store import JdbcStore, database_of, quoted, row_key
from adpulse.streaming.offsets import SeenOffsets
from adpulse.streaming.pipeline import ClickJob, StoreLayout
from adpulse.streaming.published import PublishedTables, published_report
from adpulse.streaming.restore import restore_job
from adpulse.streaming.scoring import ClickScorer

RESULT_TABLES = ("user_clicks", "geo_totals", "blacklist", "top_ads", "ad_trend")
RESULT_COLUMNS = (
    "day date, hour int, minute int, ip string, user_id string, ad_id string, province string, city string, "
    "click_count bigint, rank int, since_batch bigint"
)


def click_record_stream(
    spark: SparkSession, data_dir: str, bytes_per_trigger: int = 8 << 30, spread: bool = False
) -> DataFrame:
    """The folder's click table, one file or a folder of parts, as a stream of topic records.

    A replayed table arrives as few large files, each scanned by one task. Jobs that parse
    while they scan set ``spread``, which deals records round-robin to every core first. A
    missing table is an error.
    """
    read_table(spark, data_dir, "click_lines")
    # As a pattern, the path may name a file as well as a folder.
    path = table_path(data_dir, "click_line[s]")
    records = read_click_stream(spark, "parquet", path, options={"maxBytesPerTrigger": str(bytes_per_trigger)})
    return records.repartition(spark.sparkContext.defaultParallelism) if spread else records


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


# --- ingest and native streaming state ------------------------------------------------------

def ingest_click_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land accepted clicks by day and quarantine the rest; returns the landed table."""
    run = new_run_folder(spark, "ingest")
    _finish(start_ingest(click_record_stream(spark, data_dir), f"{run}/landed", f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/landed").select(*RECORD_KEY, "broker_time", *CLICK_FIELDS, "day")


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken ranges of topic offsets read by a stream; between two ranges of a partition, records are missing."""
    run = new_run_folder(spark, "offset-ranges")
    seen = SeenOffsets(spark, f"{run}/offsets")
    _finish(seen.start(click_record_stream(spark, data_dir).select(*RECORD_KEY), f"{run}/checkpoint"))
    return seen.ranges()


def _running(spark: SparkSession, data_dir: str, name: str, keys: list[str]) -> DataFrame:
    run = new_run_folder(spark, name)
    _finish(start_running_counts(click_record_stream(spark, data_dir, spread=True), keys, f"{run}/changes", f"{run}/checkpoint"))
    return read_running_counts(spark, f"{run}/checkpoint", keys)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time clicks per (day, ad, province, city) kept as streaming state."""
    return _running(spark, data_dir, "running-totals", GEO_TOTALS_KEY)


def running_user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time clicks per (day, user, ad) kept as streaming state."""
    return _running(spark, data_dir, "running-user-ad", ["day", "user_id", "ad_id"])


def _watermarked(spark: SparkSession, data_dir: str) -> WatermarkedTrend:
    run = new_run_folder(spark, "watermarked-trend")
    job = WatermarkedTrend(spark, f"{run}/out")
    _finish(job.start(click_record_stream(spark, data_dir), f"{run}/checkpoint"))
    return job


def watermarked_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watermarked(spark, data_dir).trend()


def late_clicks_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watermarked(spark, data_dir).late_clicks()


# --- the feedback job -----------------------------------------------------------------------

def run_click_job(
    spark: SparkSession,
    data_dir: str,
    with_user_clicks: bool = True,
    preview_rows: int = 0,
    jdbc: JdbcStore | None = None,
    publish: bool = False,
    board: bool = False,
) -> ClickJob:
    """Run the click job over the folder's tables; returns it for reading its store."""
    run = new_run_folder(spark, "click-job")
    layout = StoreLayout(
        root=f"{run}/store",
        blacklist_path=table_path(data_dir, "blacklist_users"),
        user_clicks_path=table_path(data_dir, "store_user_clicks") if with_user_clicks else None,
        geo_totals_path=table_path(data_dir, "store_geo_totals"),
        top_ads_path=table_path(data_dir, "store_top_ads"),
        ad_trend_path=table_path(data_dir, "store_ad_trend"),
    )
    job = ClickJob(
        spark, layout, with_user_clicks=with_user_clicks, preview_rows=preview_rows, jdbc=jdbc,
        published=PublishedTables(spark, f"{run}/published") if publish else None,
        board=TrendingBoard(spark, f"{run}/board") if board else None,
    )
    if jdbc is not None:
        jdbc.load(job)
    _finish(job.start(click_record_stream(spark, data_dir), f"{run}/checkpoint"))
    return job


def admitted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).admitted()


def stream_blacklist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).blacklist()


def stream_user_clicks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).user_clicks()


def stream_geo_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).geo_totals()


def stream_top_ads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).top_ads()


def stream_ad_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_job(spark, data_dir).ad_trend()


def trending_ads_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the five most clicked ads of the last half hour; returns when each ad entered and left that board."""
    job = run_click_job(spark, data_dir, with_user_clicks=False, board=True)
    return job.board.stays(job)


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with its result tables published after every batch; returns a report read from them by SQL."""
    job = run_click_job(spark, data_dir, publish=True)
    database = f"clicks_{uuid.uuid4().hex[:12]}"
    job.published.create_views(database)
    return published_report(spark, database)


def restore_results_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Run the job, set its published tables back to ``as_of`` and let it run on; reports the tables after both steps."""
    job = run_click_job(spark, data_dir, publish=True)
    run = new_run_folder(spark, "restored-job")
    database = f"clicks_{uuid.uuid4().hex[:12]}"
    job.published.create_views(database)

    def report(phase: str) -> DataFrame:
        rows = published_report(spark, database).drop("last_batch")
        return rows.select(F.lit(phase).alias("phase"), "*")

    restored = restore_job(job, as_of, f"{run}/store")
    report("restored").write.parquet(f"{run}/report")
    _finish(restored.start(click_record_stream(spark, data_dir), f"{run}/checkpoint"))
    report("resumed").write.mode("append").parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def stream_store_jdbc_upsert(
    spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Keep the five result tables in a database by one transaction per batch; returns them as read back.

    Without a URL an embedded in-memory Derby database is used, which only this process can see.
    """
    url, properties = _database(url, properties)
    store = JdbcStore(url, properties, {name: f"adpulse_{name}" for name in RESULT_TABLES})
    run_click_job(spark, data_dir, jdbc=store)
    columns = [c.split(" ") for c in RESULT_COLUMNS.split(", ")]
    tables = None
    for name in RESULT_TABLES:
        rows = store.read(spark, name)
        own = set(rows.columns)
        rows = rows.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in own else F.lit(None)).cast(kind).alias(c) for c, kind in columns
        ])
        tables = rows if tables is None else tables.unionByName(rows)
    return tables


def click_job_split_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with every 5-second batch cut in two, and show which admitted clicks the repeat filter counts.

    All first halves arrive in earlier triggers than the second halves, so every batch is cut, and the
    store has to take back the clicks whose copies come later.
    """
    run = new_run_folder(spark, "split-batches")
    in_batch = F.pmod(F.unix_micros("broker_time"), F.lit(5_000_000))
    half = (in_batch >= 2_500_000).cast("int")
    records = spread_input(read_table(spark, data_dir, "click_lines"))
    layout = StoreLayout(
        root=f"{run}/store", blacklist_path=table_path(data_dir, "blacklist_users"),
        user_clicks_path=table_path(data_dir, "store_user_clicks"),
    )
    job = ClickJob(spark, layout)
    epochs = []
    for number in (0, 1):
        # A stop between the halves: the second run goes on from the checkpoint of the first.
        records.where(half == number).write.mode("append").parquet(f"{run}/records")
        _finish(job.start(read_click_stream(spark, "parquet", f"{run}/records"), f"{run}/checkpoint"))
        epochs.append(job.last_epoch())
    copies = F.count(F.lit(1)).over(Window.partitionBy("batch", *CLICK_FIELDS))
    return job.admitted(with_epoch=True).select(
        *RECORD_KEY, "batch", (F.col("epoch") > epochs[0]).cast("int").alias("half"), copies.alias("copies")
    ).withColumn("counted", F.col("copies") == 1)


def train_click_models(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Train and save the models that score clicks; returns the verdicts they learned from."""
    inputs = ClickInputs(spark, data_dir)
    verdicts = reviews.current_verdicts(inputs.table("abuse_reviews"))
    # Only days with a verdict are learned from, and no day's features depend on another's.
    per_batch = click_scores.batch_counts(inputs.batched).join(verdicts.select("user_id", "day"), ["user_id", "day"], "left_semi")
    click_scores.train_models(click_scores.labelled_days(click_scores.running_features(per_batch), verdicts), path)
    return verdicts


def score_clicks_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on analyst verdicts, then score every click as it streams in."""
    run = new_run_folder(spark, "click-scores")
    verdicts = train_click_models(spark, data_dir, f"{run}/models")
    scorer = ClickScorer(spark, f"{run}/scored", f"{run}/models", verdicts)
    _finish(scorer.start(click_record_stream(spark, data_dir), f"{run}/checkpoint"))
    return scorer.scores()


def _job_summary(job: ClickJob, with_user_clicks: bool) -> DataFrame:
    tables = {
        "blacklist": job.blacklist(),
        "geo_totals": job.geo_totals(),
        "top_ads": job.top_ads(),
        "ad_trend": job.ad_trend(),
    }
    if with_user_clicks:
        tables["user_clicks"] = job.user_clicks()
    return summarize_tables(tables)


def click_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first job end to end; returns (table, rows, click_total) of its store."""
    return _job_summary(run_click_job(spark, data_dir, with_user_clicks=True), True)


def click_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revised job without the per-user table, printing previews per batch."""
    return _job_summary(run_click_job(spark, data_dir, with_user_clicks=False, preview_rows=5), False)


def preview_results(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Print the first ``n`` rows of totals, ranking and trend after each batch; returns the last ones."""
    job = run_click_job(spark, data_dir, with_user_clicks=False, preview_rows=n)
    frames = {
        "geo_totals": job.geo_totals().orderBy(F.col("click_count").desc_nulls_last(), *GEO_TOTALS_KEY),
        "top_ads": job.top_ads().orderBy("day", "province", "rank"),
        "ad_trend": job.ad_trend().orderBy(F.col("click_count").desc_nulls_last(), "day", "hour", "minute"),
    }
    parts = [df.limit(n).select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in frames.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_results_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all store tables in one batch run; returns (table, rows, click_total)."""
    run = new_run_folder(spark, "backfill")
    return summarize(spark, write_backfill(spark, data_dir, f"{run}/store"))


# --- replay and JDBC ------------------------------------------------------------------------

def replay_click_topic(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Re-publish parsed clicks of [start, end) as wire lines; returns the records written."""
    destination = destination or f"{new_run_folder(spark, 'replay')}/records"
    write_replay(clicks_in_span(ClickInputs(spark, data_dir).clicks, start, end), destination)
    return spark.read.parquet(destination).select("broker_time", F.col("value").alias("line"))


def _database(url: str | None, properties: dict[str, str] | None) -> tuple[str, dict[str, str]]:
    """The caller's database, or an embedded one in memory."""
    url = url or f"jdbc:derby:memory:adpulse{uuid.uuid4().hex[:8]};create=true"
    properties = dict(properties or {})
    if url.startswith("jdbc:derby"):
        properties.setdefault("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    return url, properties


def write_jdbc_results(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "GEO_TOTALS",
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write location totals to a database and read them back.

    Without a URL an embedded in-memory Derby database is used; only this
    Spark process can see it, which is enough to check a round trip.
    """
    url, props = _database(url, properties)
    totals = counts.geo_ad_counts(ClickInputs(spark, data_dir).clicks)
    # The key parts the table among the tasks that read it back. It needs an index, so it has a fixed length.
    props |= {"createTableColumnTypes": "row_key CHAR(64)"}
    write_jdbc(totals.select(row_key(GEO_TOTALS_KEY), "*"), url, table, props, batch_size)
    return read_jdbc(spark, url, table, props, split_on=quoted("row_key", database_of(url))).select(
        F.col("day").cast("date").alias("day"), "ad_id", "province", "city",
        F.col("click_count").cast("long").alias("click_count"),
    )
