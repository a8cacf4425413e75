"""Conversation repair against a search over all edits. The chats are made up for the test."""

from __future__ import annotations

import heapq
import itertools
import random

import pytest

from adpulse.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, word string"


def by_search(word: str) -> tuple[int, str]:
    """Cheapest edits of a word of symbols, ties by the least edit string: a plain best-first search."""
    heap, done = [(0, "", 0, C.START)], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(word) and state in C.ENDS:
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in "ua":
            if role in C.MOVES[state]:
                heapq.heappush(heap, (cost + 2, edits + "I", at, C.MOVES[state][role]))
        if at == len(word):
            continue
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
        if word[at] != C.MUST_GO:
            extra = word[at].isupper()
            for role, next_state in C.MOVES[state].items():
                if role == word[at].lower():
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, next_state))
                if role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, next_state))


def test_edits_equal_search():
    words = ["".join(w) for n in range(6) for w in itertools.product("suaUA-x", repeat=n)]
    rng = random.Random(2)
    words += ["".join(rng.choices("suaSUA-x", k=rng.randint(6, 40))) for _ in range(300)]
    words.sort(key=lambda word: word[::-1])
    assert list(C.cheapest_edits(iter(words))) == [by_search(word) for word in words]


def test_common_endings_are_computed_once(monkeypatch):
    made = []

    class Counted(C.Node):
        def __init__(self, symbol, rest):
            made.append(symbol)
            super().__init__(symbol, rest)

    monkeypatch.setattr(C, "Node", Counted)
    words = sorted(["suaua", "uaua", "aua", "xaua", "uauau"], key=lambda word: word[::-1])
    list(C.cheapest_edits(iter(words)))
    assert len(made) == 1 + len({word[k:] for word in words for k in range(len(word))})


@pytest.fixture(scope="module")
def repaired(spark):
    long = [(7, k, "user" if k % 2 == 0 else "assistant", f"Line {k}.", "x") for k in range(3_000)]
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day!", None),
        (2, 0, "user", "How are", None), (2, 3, "user", "How are you?", None), (2, 4, "assistant", " \n", None),
        (3, None, None, None, None), (3, None, "tool", "42.", None),
        (4, 0, "user", "Twice.", None), (4, 0, "user", "Twice.", None), (4, 1, "assistant", "Once.", None),
        (None, 5, "system", "Rules.", None), (None, 6, "user", "Is it?", None), (None, 7, "assistant", "é" * 200_000 + ".", None),
    ]
    frame = spark.createDataFrame(rows + long, SCHEMA).repartition(5)
    return {r["conv_id"]: r for r in C.repair_conversations(frame).collect()}


def digest(text: str) -> str:
    import hashlib

    return hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repairs(repaired):
    found = {k: tuple(r)[1:8] for k, r in repaired.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (2, 1, 0, 1, 1, 6, "DKDI") or found[2][:5] == (2, 1, 0, 1, 1)
    assert found[3][:5] == (0, 1, 0, 0, 1)
    assert found[4] == (0, 0, 1, 0, 1, 3, "KDK")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[7] == (0, 0, 0, 0, 0, 0, "K" * 3_000)
    assert repaired[1]["repaired_sha256"] == digest("user:Hello there.\nassistant:Good day!")
    assert repaired[4]["repaired_sha256"] == digest("user:Twice.\nassistant:Once.")
    assert repaired[None]["repaired_sha256"] == digest("system:Rules.\nuser:Is it?\nassistant:" + "é" * 200_000 + ".")


def test_repaired_rows_follow_the_edits():
    rows = [("user", "a"), ("user", "b."), ("tool", "c.")]
    assert list(C.repaired_rows(iter(rows), "KRDI")) == [("user", "a"), ("assistant", "b."), ("user", "")]


def test_empty_table(spark):
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
