"""Plan checks: built-in expressions only, pruned scans, and the intended physical operators."""

from __future__ import annotations

import inspect
import os

import pytest

from adpulse.plans import queries as Q
from tests.conftest import data_root

# Queries that train a model, write a run folder or keep checkpoints are checked elsewhere.
SKIP = {"fraud_user_day_classifier", "place_dimension", "suspicion_by_shared_address"}

BATCH = sorted(
    name for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and name not in SKIP and not name.startswith("_")
)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_rdd(spark, data_dir, name):
    plan = physical(getattr(Q, name)(spark, data_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "ExistingRDD", "Scan ExistingRDD"):
        assert marker not in plan, f"{name} runs {marker}"


def test_click_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(Q.top_ads_per_province(spark, data_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "click_lines" in line]
    assert scan and all("record_key" not in line for line in scan)


def test_top_k_limits_groups_before_the_shuffle(spark, data_dir):
    df = Q.top_ads_per_province(spark, data_dir)
    df.collect()
    plan = physical(df)
    assert "WindowGroupLimit" in plan
    glob = physical(Q.top_ads_global(spark, data_dir))
    assert "TakeOrderedAndProject" in glob


def test_blacklist_side_is_broadcast_by_measured_size(spark, data_dir):
    df = Q.drop_blacklisted_clicks(spark, data_dir)
    df.collect()
    assert "BroadcastHashJoin" in physical(df)


def test_places_are_spelled_alike_after_counting(spark, data_dir):
    """Python sees each distinct spelling once, however many clicks have it."""
    plan = physical(Q.place_dimension(spark, data_dir))
    python, count = plan.index("EvalPython"), plan.index("HashAggregate", plan.index("EvalPython"))
    assert python < count and plan.count("EvalPython") == 1  # the plan is printed from its end
