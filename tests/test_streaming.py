"""Streams equal the batch answer however the input is cut, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.functions.timeparts import batch_of
from adpulse.plans import queries as Q
from adpulse.plans import streams as S
from adpulse.plans.backfill import store_tables
from adpulse.plans.inputs import ClickInputs
from adpulse.schema import GEO_TOTALS_KEY, RECORD_KEY
from adpulse.sources.stream import read_click_stream
from adpulse.sources.tables import table_path
from adpulse.streaming import aggregates
from adpulse.streaming.aggregates import WatermarkedTrend, read_running_counts, start_running_counts
from adpulse.streaming.ingest import start_ingest
from adpulse.streaming.pipeline import ClickJob, StoreLayout
from tests.conftest import data_root, normalize

PARTS = 4


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def replay_parts(spark, data_dir):
    """The click table cut into PARTS files at 5-second batch boundaries, in arrival order."""
    out = tempfile.mkdtemp(prefix="adpulse-parts-")
    raw = spark.read.parquet(table_path(data_dir, "click_lines"))
    b = batch_of("broker_time")
    lo, hi = raw.agg(F.min(b), F.max(b)).first()
    step = (hi - lo) // PARTS + 1
    paths = []
    for i in range(PARTS):
        p = f"{out}/part{i}"
        raw.where((b >= lo + i * step) & (b < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, folder, upto, start_index=0):
    """Copy replay files into the watched folder with increasing modification times."""
    for i, p in enumerate(paths[start_index:upto], start=start_index):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dst = f"{folder}/part{i:03d}.parquet"
                with open(f"{p}/{name}", "rb") as src, open(dst, "wb") as out:
                    out.write(src.read())
                os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder):
    return read_click_stream(spark, "parquet", folder, options={"maxFilesPerTrigger": "1"})


def _same(a, b):
    assert a.columns == b.columns
    assert normalize(a.collect()) == normalize(b.collect())


def test_click_job_equals_batch_across_restart_and_replay(spark, data_dir, replay_parts):
    run = tempfile.mkdtemp(prefix="adpulse-job-")
    source = f"{run}/source"
    os.makedirs(source)
    layout = StoreLayout(
        root=f"{run}/store",
        blacklist_path=table_path(data_dir, "blacklist_users"),
        user_clicks_path=table_path(data_dir, "store_user_clicks"),
        geo_totals_path=table_path(data_dir, "store_geo_totals"),
        top_ads_path=table_path(data_dir, "store_top_ads"),
        ad_trend_path=table_path(data_dir, "store_ad_trend"),
    )
    _feed(replay_parts, source, 2)
    q = ClickJob(spark, layout, compact_every=2).start(_stream(spark, source), f"{run}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None
    # Stop, more data arrives, restart from the same checkpoint.
    _feed(replay_parts, source, PARTS, start_index=2)
    job = ClickJob(spark, layout, compact_every=3)
    q = job.start(_stream(spark, source), f"{run}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None
    epochs = job.admitted().select("batch").distinct().count()
    assert epochs > PARTS

    inputs = ClickInputs(spark, data_dir)
    want = store_tables(inputs, inputs.admitted, inputs.blacklist_table)
    got = {
        "blacklist": job.blacklist(), "user_clicks": job.user_clicks(), "geo_totals": job.geo_totals(),
        "top_ads": job.top_ads(), "ad_trend": job.ad_trend(),
    }
    for name in want:
        _same(got[name], want[name])
    _same(job.admitted(), Q.admitted_clicks(spark, data_dir))

    # Replaying an epoch rewrites its own partitions only: nothing changes.
    before = normalize(job.geo_totals().collect())
    last = inputs.clicks.where(batch_of("broker_time") >= 0)
    replay_epoch = spark.read.parquet(f"{layout.root}/admitted").agg(F.max("epoch")).first()[0]
    epoch_clicks = last.join(
        spark.read.parquet(f"{layout.root}/admitted").where(F.col("epoch") == replay_epoch).select(*RECORD_KEY),
        RECORD_KEY, "left_semi",
    )
    job.process(epoch_clicks, replay_epoch)
    assert normalize(job.geo_totals().collect()) == before


def _job(spark, data_dir, root, **options) -> ClickJob:
    names = ("blacklist_users", "store_user_clicks", "store_geo_totals", "store_top_ads", "store_ad_trend")
    return ClickJob(spark, StoreLayout(f"{root}/store", *[table_path(data_dir, n) for n in names]), **options)


@pytest.mark.parametrize("order", ["later half first", "partition by partition"])
def test_click_job_equals_batch_in_any_order_of_arrival(spark, data_dir, tmp_path, order):
    raw, batch = spark.read.parquet(table_path(data_dir, "click_lines")), batch_of("broker_time")
    middle = sum(raw.agg(F.min(batch), F.max(batch)).first()) // 2
    third = F.col("kafka_partition") % 3
    parts = [batch >= middle, batch < middle] if order == "later half first" else [third == 2, third == 0, third == 1]
    os.makedirs(tmp_path / "source")
    for k, part in enumerate(parts):
        raw.where(part).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
    _feed([str(tmp_path / f"part{k}") for k in range(len(parts))], str(tmp_path / "source"), len(parts))
    job = _job(spark, data_dir, tmp_path, compact_every=2)
    job.start(_stream(spark, str(tmp_path / "source")), str(tmp_path / "checkpoint")).awaitTermination()
    inputs = ClickInputs(spark, data_dir)
    want = store_tables(inputs, inputs.admitted, inputs.blacklist_table)
    _same(job.admitted(), Q.admitted_clicks(spark, data_dir))
    for name in want:
        _same(getattr(job, name)(), want[name])


def test_only_recent_days_are_searched(spark, data_dir, tmp_path):
    """Made-up layout check: reads of earlier state name the folders of the days they need."""
    from adpulse.streaming.epochs import write_epoch
    from adpulse.streaming.pipeline import ADMITTED_SCHEMA, BATCHES_PER_DAY

    job = _job(spark, data_dir, tmp_path)
    columns = ", ".join(f"cast(null as {c.split(' ')[1]}) as {c.split(' ')[0]}" for c in ADMITTED_SCHEMA.split(", ")[:-2])
    for day in range(4):
        rows = spark.sql(f"select {columns}, {day * BATCHES_PER_DAY}L as batch, {day}L as arrival_day")
        write_epoch(rows, job.layout.out("admitted"), day, ("arrival_day",))
    recent = job._arrived(9).where("arrival_day = 3")
    recent.collect()
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "arrival_day" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert recent.count() == 1


def test_running_counts_resume(spark, data_dir, replay_parts, monkeypatch):
    monkeypatch.setattr(aggregates, "EPOCHS_OF_CHANGES", 2)
    run = tempfile.mkdtemp(prefix="adpulse-run-")
    source = f"{run}/source"
    os.makedirs(source)
    _feed(replay_parts, source, 2)
    start_running_counts(_stream(spark, source), GEO_TOTALS_KEY, f"{run}/out", f"{run}/ck").awaitTermination()
    _feed(replay_parts, source, PARTS, start_index=2)
    start_running_counts(_stream(spark, source), GEO_TOTALS_KEY, f"{run}/out", f"{run}/ck").awaitTermination()
    got = read_running_counts(spark, f"{run}/ck", GEO_TOTALS_KEY)
    _same(got, Q.geo_ad_daily_counts(spark, data_dir))
    # Changes are kept for the last epochs only, and the newest agree with the table.
    changes = spark.read.parquet(f"{run}/out")
    assert {r[0] for r in changes.select("changed_in").distinct().collect()} == {PARTS - 2, PARTS - 1}
    newest = changes.where(F.col("changed_in") == PARTS - 1).select(*got.columns)
    assert newest.count() > 0 and newest.exceptAll(got).count() == 0


def test_running_counts_of_an_empty_table(spark, tmp_path):
    spark.read.parquet(table_path(os.path.join(data_root(), "odd"), "click_lines")).limit(0).write.parquet(f"{tmp_path}/click_lines.parquet")
    assert S.running_totals(spark, str(tmp_path)).count() == 0


def test_watermarked_trend_independent_of_triggers(spark, data_dir, replay_parts):
    run = tempfile.mkdtemp(prefix="adpulse-wm-")
    source = f"{run}/source"
    os.makedirs(source)
    _feed(replay_parts, source, PARTS)
    job = WatermarkedTrend(spark, f"{run}/out")
    job.start(_stream(spark, source), f"{run}/ck").awaitTermination()
    _same(job.trend(), Q.watermarked_trend_batch(spark, data_dir))
    _same(job.late_clicks(), Q.late_clicks_batch(spark, data_dir))
    final = job.trend(final_only=True)
    assert 0 < final.count() <= job.trend().count()


def test_ingest_lands_every_record_once(spark, data_dir, replay_parts):
    run = tempfile.mkdtemp(prefix="adpulse-ingest-")
    source = f"{run}/source"
    os.makedirs(source)
    _feed(replay_parts, source, 2)
    start_ingest(_stream(spark, source), f"{run}/landed", f"{run}/quarantine", f"{run}/ck").awaitTermination()
    _feed(replay_parts, source, PARTS, start_index=2)
    start_ingest(_stream(spark, source), f"{run}/landed", f"{run}/quarantine", f"{run}/ck").awaitTermination()
    landed = spark.read.parquet(f"{run}/landed").drop("epoch")
    quarantine = spark.read.parquet(f"{run}/quarantine").drop("epoch")
    _same(landed.drop("day"), Q.parse_click_lines(spark, data_dir))
    _same(quarantine, Q.click_rejects_quarantine(spark, data_dir))
    records = spark.read.parquet(table_path(data_dir, "click_lines")).select(*RECORD_KEY).distinct().count()
    assert landed.count() + quarantine.count() == records


def test_sliding_counts_stream_equals_batch(spark, data_dir, replay_parts):
    from adpulse.streaming.aggregates import read_sliding_counts, start_pane_counts

    run = tempfile.mkdtemp(prefix="adpulse-slide-")
    source = f"{run}/source"
    os.makedirs(source)
    _feed(replay_parts, source, 2)
    start_pane_counts(_stream(spark, source), ["ad_id"], f"{run}/out", f"{run}/ck").awaitTermination()
    _feed(replay_parts, source, PARTS, start_index=2)
    start_pane_counts(_stream(spark, source), ["ad_id"], f"{run}/out", f"{run}/ck").awaitTermination()
    got = read_sliding_counts(spark, f"{run}/out", ["ad_id"], "ad_id STRING")
    want = Q.sliding_ad_counts(spark, data_dir)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_lagging_partition_lands_in_full(spark, tmp_path):
    """Made-up records: one partition is two hours behind and one record is delivered twice."""
    from adpulse.schema import RECORD_SCHEMA

    noon = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)
    line = "1772539200000\t192.0.2.1\t7\t3\tArvell\tTolmar"
    record = lambda part, offset, hours: ("clk-events.live", part, offset, noon - dt.timedelta(hours=hours), None, line)
    folder = str(tmp_path / "in")
    for rows in ([record(0, 1, 0), record(0, 2, 0)], [record(1, 1, 2), record(1, 2, 2), record(0, 1, 0)]):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    records = read_click_stream(spark, "parquet", folder, options={"maxFilesPerTrigger": "1"})
    start_ingest(records, str(tmp_path / "landed"), str(tmp_path / "bad"), str(tmp_path / "checkpoint")).awaitTermination()
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert landed.count() == 4 == landed.select("kafka_partition", "kafka_offset").distinct().count()


def test_table_stored_as_folder_streams_alike(spark, tmp_path):
    from adpulse.plans.streams import running_totals

    folder = tmp_path / "tables"
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "click_lines.parquet"))
    source.repartition(3).write.parquet(str(folder / "click_lines.parquet"))
    got = running_totals(spark, str(folder)).agg({"click_count": "sum"}).first()
    assert got == running_totals(spark, os.path.join(data_root(), "sf0.001")).agg({"click_count": "sum"}).first()
    assert got[0] > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        running_totals(spark, str(tmp_path / "nothing"))


def test_lost_state_fails_the_read(spark, tmp_path):
    from adpulse.streaming.epochs import read_epochs, write_epoch

    write_epoch(spark.range(1), str(tmp_path / "admitted"), 0)
    assert read_epochs(spark, str(tmp_path / "flags"), "id BIGINT").count() == 0
    with pytest.raises(FileNotFoundError):
        read_epochs(spark, str(tmp_path / "flags"), "id BIGINT", written_after=str(tmp_path / "admitted"))


def _cut_batch(spark, folder):
    """Made-up clicks: a trigger cuts the second 5-second batch in two."""
    from adpulse.schema import RECORD_SCHEMA

    start = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)

    def record(offset, second, minute, user):
        event_ms = int((start + dt.timedelta(minutes=minute)).timestamp() * 1000)
        line = f"{event_ms}\t192.0.2.1\t{user}\t3\tArvell\tTolmar"
        return "clk-events.live", 0, offset, start + dt.timedelta(seconds=second), None, line

    halves = [
        [record(1, 0, 0, "7"), record(2, 5, 30, "8"), record(3, 6, 0, "9")],
        [record(4, 8, 30, "8"), record(5, 9, 1, "7"), record(6, 12, 2, "7")],
    ]
    os.makedirs(folder)
    for k, rows in enumerate(halves):
        part = f"{folder}-{k}"
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(part)
        _feed([part], folder, 1) if k == 0 else _feed([None, part], folder, 2, start_index=1)
    return read_click_stream(spark, "parquet", folder, options={"maxFilesPerTrigger": "1"})


def test_trigger_inside_a_batch_changes_no_user_count(spark, tmp_path):
    records = _cut_batch(spark, str(tmp_path / "in"))
    spark.createDataFrame([], "user_id STRING").write.parquet(str(tmp_path / "blacklist"))
    job = ClickJob(spark, StoreLayout(str(tmp_path / "store"), str(tmp_path / "blacklist")), compact_every=1)
    job.start(records, str(tmp_path / "checkpoint")).awaitTermination()
    # User 8 sent equal clicks in both halves of the batch, so neither counts.
    assert {(r.user_id, r.click_count) for r in job.user_clicks().collect()} == {("7", 3), ("9", 1)}


def test_trigger_inside_a_batch_raises_no_watermark(spark, tmp_path):
    job = WatermarkedTrend(spark, str(tmp_path / "out"))
    job.start(_cut_batch(spark, str(tmp_path / "in")), str(tmp_path / "checkpoint")).awaitTermination()
    # The click half an hour ahead is in the second batch, so only the third batch drops clicks.
    assert [r.kafka_offset for r in job.late_clicks().collect()] == [6]
    assert sorted((r.minute, r.click_count) for r in job.trend().collect()) == [(0, 2), (1, 1), (30, 2)]
    assert sorted((r.minute, r.click_count) for r in job.trend(final_only=True).collect()) == [(0, 2), (1, 1)]


def test_every_line_is_split_once(spark):
    from adpulse.schema import RECORD_SCHEMA
    from adpulse.sources.records import tag_records
    from adpulse.streaming.ingest import accepted

    # Made-up times: leading zeros are fine, signs, blanks and other digits are not.
    times = ["1772539200000", "0001772539200000", "000", "0", "253402300799999", "253402300800000", "+5", "-0", " 5", "5\n", "٥", "9" * 30, ""]
    rows = [("clk-events.live", 0, k, dt.datetime(2026, 3, 3, 12), None, f"{t}\t192.0.2.1\t7\t3\tArvell\tTolmar") for k, t in enumerate(times)]
    clicks = accepted(tag_records(spark.createDataFrame(rows, RECORD_SCHEMA)))
    assert sorted(r.kafka_offset for r in clicks.collect()) == [0, 1, 2, 3, 4]
    assert clicks._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1
