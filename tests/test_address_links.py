"""Suspicion over shared addresses against a plain version on small made-up graphs and on the click table."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from adpulse.operators.address_links import shared_address_suspicion
from adpulse.plans import queries as Q
from tests.conftest import data_root


def plain(pairs, guilty, rounds=10):
    ips, users = defaultdict(set), defaultdict(set)
    for user, ip in pairs:
        ips[user].add(ip)
        users[ip].add(user)
    sources = set(ips) & set(guilty)
    start = {u: (1 / len(sources) if u in sources else 0.0) for u in ips}
    now = dict(start)
    for _ in range(rounds):
        held = {ip: sum(now[u] / len(ips[u]) for u in users[ip]) for ip in users}
        now = {u: 0.85 * sum(held[ip] / len(users[ip]) for ip in ips[u]) + 0.15 * start[u] for u in ips}
    return now


def test_equals_plain_version(spark):
    pairs = [("u1", "a"), ("u1", "a"), ("u2", "a"), ("u2", "b"), ("u3", "b"), ("U1", "c"), ("u4", "c"), ("u5", "d")]
    pairs += [(f"x{i}", "b") for i in range(30)]
    clicks = spark.createDataFrame(pairs, "user_id STRING, ip STRING")
    guilty = spark.createDataFrame([("u1",), ("u1",), ("u5",), ("nobody",)], "user_id STRING")
    got = {r.user_id: r.suspicion for r in shared_address_suspicion(clicks, guilty).collect()}
    assert got == pytest.approx(plain(pairs, ["u1", "u5", "nobody"]), abs=1e-12)
    assert got["U1"] == 0 == got["u4"]
    assert shared_address_suspicion(clicks, guilty.where("user_id = 'nobody'")).count() == 0


def test_click_table(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r.user_id: r.suspicion for r in Q.suspicion_by_shared_address(spark, folder).collect()}
    pairs = [(r.user_id, r.ip) for r in Q.parse_click_lines(spark, folder).select("user_id", "ip").collect()]
    guilty = [r.user_id for r in Q.current_review_verdicts(spark, folder).where("verdict = 'fraud'").collect()]
    assert got == pytest.approx(plain(pairs, guilty), abs=1e-12)
    assert sum(got.values()) == pytest.approx(1)
