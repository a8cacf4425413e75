"""Published result tables and their relational copies. All clicks here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from adpulse.schema import RECORD_SCHEMA
from adpulse.sources.stream import read_click_stream
from adpulse.streaming.epochs import write_epoch
from adpulse.streaming.pipeline import ClickJob, StoreLayout

START = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)
NAMES = ["user_clicks", "geo_totals", "blacklist", "top_ads", "ad_trend"]


def record(offset: int, second: int, user: str, city: str = "Tolmar", province: str = "Arvell", ad: str = "3") -> tuple:
    event_ms = int((START + dt.timedelta(seconds=second)).timestamp() * 1000) + offset
    line = "\t".join([str(event_ms), "192.0.2.1", user, ad, province, city])
    return "clk-events.live", 0, offset, START + dt.timedelta(seconds=second), None, line


@pytest.fixture
def tables(spark, tmp_path) -> StoreLayout:
    """Stored tables with a null count and null keys."""
    day = dt.date(2026, 3, 3)
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name)) or str(tmp_path / name)
    return StoreLayout(
        root=str(tmp_path / "store"),
        blacklist_path=write("blacklist", [("99",)], "user_id string"),
        user_clicks_path=write("users", [(day, "192.0.2.1", "7", "3", "Arvell", "Tolmar", None), (None, None, "1", None, None, None, 4)],
                               "day date, ip string, user_id string, ad_id string, province string, city string, click_count long"),
        geo_totals_path=write("geo", [(day, "3", "Arvell", "Tolmar", 10), (day, "3", "Arvell", None, 2), (day, "3", "Arvell", None, 3)],
                              "day date, ad_id string, province string, city string, click_count long"),
        top_ads_path=write("top", [(day, "Arvell", "8", 5, 1), (day, "Brin", "8", 5, 1), (day, "Brin", "8", 5, 1)],
                           "day date, province string, ad_id string, click_count long, rank int"),
        ad_trend_path=write("trend", [(day, 12, 0, "3", 77), (day, 1, 1, "3", 0)],
                            "day date, hour int, minute int, ad_id string, click_count long"),
    )


def run(spark, tmp_path, job: ClickJob, *batches: list[tuple]) -> None:
    """Each list arrives as one more trigger."""
    for rows in batches:
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        query = job.start(read_click_stream(spark, "parquet", str(tmp_path / "in")), str(tmp_path / "checkpoint"))
        query.awaitTermination()


def rows_of(df) -> list[str]:
    return sorted(map(str, (tuple(r) for r in df.collect())))


FIRST = [record(1, 0, "7"), record(2, 1, "8"), record(3, 6, "99")]
#: The same place in other letters and with a space, a decomposed letter, and a text of over a thousand characters.
SECOND = [record(4, 12, "7", "tolmar"), record(5, 13, "7", "Tolmar "), record(6, 14, "7", "Tólmar"),
          record(7, 15, "7", "Tólmar"), record(8, 16, "7", "x" * 5_000)]


def test_result_tables_are_summed_in_one_shuffle(spark, tables):
    """Made-up changes of three epochs: one count is taken back, one meets a stored null."""
    day = dt.date(2026, 3, 3)
    job = ClickJob(spark, tables)
    schema = "day date, ip string, user_id string, ad_id string, province string, city string, click_count long"
    for epoch, rows in enumerate([[("7", 2), ("8", 1)], [("8", -1), ("9", 4)], [("7", 1)]]):
        changes = [(day, "192.0.2.1", user, "3", "Arvell", "Tolmar", n) for user, n in rows]
        write_epoch(spark.createDataFrame(changes, schema), job.layout.out("delta_user_clicks"), epoch)
    table = job.user_clicks()
    assert {(r.user_id, r.click_count) for r in table.collect()} == {("7", 3), ("9", 4), ("1", 4)}
    plan = job.user_clicks()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
