"""Ranges of read offsets: the same in any order, and each record is handed on once. All records are made up."""

from __future__ import annotations

import random

import pytest

from adpulse.streaming.offsets import BLOCK_BITS, SeenOffsets

KEY = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
EDGE = 1 << BLOCK_BITS


def _records():
    """Three partitions with gaps, ranges over the edges of blocks, and copies."""
    offsets = {
        ("a", 0): [*range(0, 40), *range(45, 60), *range(61, 70)],
        ("a", 1): [*range(EDGE - 20, EDGE + 20), *range(3 * EDGE - 1, 3 * EDGE + 1)],
        ("A", 0): [7],
    }
    once = [(*part, offset) for part, values in offsets.items() for offset in values]
    return once, once + once[::3] + once[::9]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_the_same_ranges(spark, tmp_path, seed):
    once, delivered = _records()
    random.Random(seed).shuffle(delivered)
    seen, handed_on = SeenOffsets(spark, str(tmp_path / "offsets")), {}

    def take(rows, epoch):
        handed_on[epoch] = sorted(tuple(r) for r in rows.collect())

    for epoch in range(6):
        batch = spark.createDataFrame(delivered[epoch::6], KEY)
        seen.process(batch, epoch, take)
        if epoch in (0, 3, 5):
            first = handed_on[epoch]
            seen.process(batch, epoch, take)  # a replay hands on the same records
            assert handed_on[epoch] == first
    assert sorted(r for rows in handed_on.values() for r in rows) == sorted(once)
    ranges = [tuple(r) for r in seen.ranges().collect()]
    assert sorted(r[:4] for r in ranges) == sorted([
        ("A", 0, 7, 7), ("a", 0, 0, 39), ("a", 0, 45, 59), ("a", 0, 61, 69),
        ("a", 1, EDGE - 20, EDGE + 19), ("a", 1, 3 * EDGE - 1, 3 * EDGE),
    ])
    assert sum(r[4] for r in ranges) == len(delivered) - len(once)
    # State holds a few versions of the ranges, not one per epoch.
    assert len(list((tmp_path / "offsets").glob("version=*"))) == 4


def test_nothing_read(spark, tmp_path):
    seen = SeenOffsets(spark, str(tmp_path / "offsets"))
    seen.process(spark.createDataFrame([], KEY), 0)
    assert seen.ranges().count() == 0
