"""The result tables of the feedback job, published and in a database, equal their reference SQL."""

from __future__ import annotations

import os

import pytest

from adpulse.operators import fraud
from adpulse.plans import reference_sql as R
from adpulse.plans import streams as S
from adpulse.plans.backfill import store_tables, write_backfill
from adpulse.plans.inputs import ClickInputs
from tests.conftest import assert_same_rows, data_root, duck, normalize

PAIRS = {
    "topic_offset_ranges": (S.topic_offset_ranges, R.TOPIC_OFFSET_RANGES),
    "trending_ads_board": (S.trending_ads_board, R.TRENDING_ADS_BOARD),
    "restore_results_as_of": (S.restore_results_as_of, R.RESTORED_REPORT),
    "publish_result_tables": (S.publish_result_tables, R.PUBLISHED_REPORT),
    "stream_store_jdbc_upsert": (S.stream_store_jdbc_upsert, R.RELATIONAL_RESULTS),
    "click_job_split_batches": (S.click_job_split_batches, R.SPLIT_BATCH_CLICKS),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_equals_reference_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    query, sql = PAIRS[name]
    assert assert_same_rows(query(spark, folder), duck(folder), sql) > 0


def test_backfill_parses_every_record_once(spark, tmp_path, monkeypatch):
    folder, read, admit = os.path.join(data_root(), "sf0.001"), [], fraud.admit_clicks
    monkeypatch.setattr(fraud, "admit_clicks", lambda clicks, *rest: read.extend(clicks.inputFiles()) or admit(clicks, *rest))
    paths = write_backfill(spark, folder, str(tmp_path / "store"))
    assert read and not any("click_lines" in path for path in read)
    inputs = ClickInputs(spark, folder)
    for name, want in store_tables(inputs, inputs.admitted, inputs.blacklist_table).items():
        assert normalize(spark.read.parquet(paths[name]).select(*want.columns).collect()) == normalize(want.collect())
