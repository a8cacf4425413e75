"""Repair of conversation structure: the cheapest edits that make the roles alternate.

A sound conversation is empty, or an optional system message followed by pairs of user and
assistant. Rows are kept, given another role, deleted or inserted at a price; blank and repeated
rows must go, and a truncated row costs extra unless it is deleted.

The price depends only on each row's role and fault, so a conversation is a short word over these
symbols, and very many conversations share one. The distinct words form an automaton that is
minimal from the end: words with a common ending share its nodes. Sorted by their endings, words
pass by in an order in which every node is visited once; there, the cost to go and the best edits
are computed for each state of the grammar.

Defined cases: a null role, text or turn counts as one space. Rows of one turn are ordered by role and text, so
the result does not depend on the order of storage; repeated rows are faults. A null conv_id names a conversation of its own. An
empty table gives an empty result, and columns other than the four named ones are ignored. Conversations are
read as a sorted stream, so a very long one or a very long text needs no room beyond one row and
a few bytes per turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: The grammar ``(s?(ua)+)?``: state -> {role initial: next state}. It may end at the start or after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MOVES = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
ENDS = {START, AFTER_ASSISTANT}
#: Roles that edits can give: exactly one fits each state.
GIVEN = {state: "a" if state == AFTER_USER else "u" for state in MOVES}
ROLES = {"u": "user", "a": "assistant"}

#: Symbols of a row: a deletable fault is one symbol whatever the role; a truncated row has a capital letter.
MUST_GO = "-"
NO_ROLE = "x"

BLANKS = " \t\n\v\f\r"

#: Rows of a conversation are in this order (nulls first); equal texts have equal keys.
ORDER = ["turn", "role", "text_key"]

FAULTS_SCHEMA = "conv_id long, word string, gaps long, blank long, duplicate long, truncated long, illegal long"
FAULTS = pa.schema([
    ("conv_id", pa.int64()), ("word", pa.string()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal"))
])


def row_symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    initial = role[:1] if role[:1] in ("s", "u", "a") else NO_ROLE
    return initial.upper() if fault == "truncated" else initial


class Node:
    """One node of the automaton: for each grammar state the cheapest way from here to the end.

    ``best[state]`` is (cost, edits up to and including the next row, state after them). ``order`` ranks the
    states by their whole edit strings, so ties are settled without building the strings.
    """

    __slots__ = ("best", "order")

    def __init__(self, symbol: str | None, rest: "Node | None"):
        self.best: list[tuple[float, str, int]] = []
        here = []
        for state in MOVES:
            if rest is None:
                here.append((0 if state in ENDS else float("inf"), "", -1, state))
            else:
                here.append(min((cost, edit, rest.order[to], to) for cost, edit, to in _edits(symbol, state, rest)))
        # An insertion changes the state before the next row; two in a row come back to where they began.
        for state in MOVES:
            cost, edits, rank, to = here[state]
            found, at = [(cost, edits, rank, to)], state
            for count in (1, 2):
                at = MOVES[at][GIVEN[at]]
                cost, edits, rank, to = here[at]
                found.append((cost + count * COSTS[INSERT], INSERT * count + edits, rank, to))
            cost, edits, rank, to = min(found)
            self.best.append((cost, edits, to))
        keys = [(edits, rest.order[to] if rest else 0) for _, edits, to in self.best]
        places = {key: place for place, key in enumerate(sorted(set(keys)))}
        self.order = [places[key] for key in keys]


def _edits(symbol: str, state: int, rest: Node) -> Iterator[tuple[float, str, int]]:
    """(cost to the end, edit, next state) for every edit of the next row."""
    yield COSTS[DELETE] + rest.best[state][0], DELETE, state
    if symbol == MUST_GO:
        return
    extra = TRUNCATED_COST if symbol.isupper() else 0
    kept = MOVES[state].get(symbol.lower())
    if kept is not None:
        yield COSTS[KEEP] + extra + rest.best[kept][0], KEEP, kept
    given = MOVES[state][GIVEN[state]]
    yield COSTS[REROLE] + extra + rest.best[given][0], REROLE, given


def cheapest_edits(words: Iterator[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each word. Words sorted by their reversed text share the nodes of common endings."""
    path, last = [Node(None, None)], ""
    for word in words:
        backwards = word[::-1]
        shared = 0
        while shared < min(len(last), len(backwards)) and last[shared] == backwards[shared]:
            shared += 1
        del path[shared + 1 :]
        for symbol in backwards[shared:]:
            path.append(Node(symbol, path[-1]))
        last, state, edits = backwards, START, []
        for node in reversed(path):
            _, edit, to = node.best[state]
            edits.append(edit)
            state = to
        yield int(path[-1].best[START][0]), "".join(edits)


def text_key() -> Column:
    return F.md5(F.col("text").cast("binary")).alias("text_key")


def read_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, word, gaps, blank, duplicate, truncated, illegal) of every conversation in ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        now: dict | None = None
        symbols, seen, turns, before = [], set(), [], None

        def finish() -> None:
            now["word"] = "".join(symbols)
            now["gaps"] = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            done.append(now)

        for batch in batches:
            for conv, turn, role, text_key, end in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now["conv_id"] != conv:
                    if now is not None:
                        finish()
                    now = {"conv_id": conv, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                    symbols, seen, turns, before = [], set(), [], None
                if turn is not None:
                    # First and last turn, and how many differ: turns come in order.
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
                repeated = (role, text_key) in seen
                fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
                seen.add((role, text_key))
                if fault:
                    now[fault] += 1
                if before is not None and before + role[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                before = role[:1]
                symbols.append(row_symbol(role, fault))
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist(done, FAULTS)
                done = []
        if now is not None:
            finish()
        yield pa.RecordBatch.from_pylist(done, FAULTS)

    # Only a key and the last visible character of each text are moved.
    marks = rows.select("conv_id", "turn", "role", text_key(), F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("end"))
    return marks.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(run, FAULTS_SCHEMA)


def plan_edits(words: DataFrame) -> DataFrame:
    """(word, cost, audit) for every distinct word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words_in_order() -> Iterator[str]:
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    waiting.append(word)
                    yield word

        waiting: list[str] = []
        found: list[tuple[int, str]] = []
        for result in cheapest_edits(words_in_order()):
            found.append(result)
            if len(found) == 1_000:
                yield _edit_rows(waiting, found)
                del waiting[:1_000], found[:]
        yield _edit_rows(waiting, found)

    distinct = words.select("word").distinct().repartitionByRange(F.reverse("word")).sortWithinPartitions(F.reverse("word"))
    return distinct.mapInArrow(run, "word string, cost long, audit string")


def _edit_rows(words: list[str], found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(words[: len(found)], pa.string()), pa.array([c for c, _ in found], pa.int64()),
         pa.array([a for _, a in found], pa.string())], ["word", "cost", "audit"],
    )


def repaired_rows(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The (role, text) rows that the edits leave."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[GIVEN[state]]
        yield role, text
        state = MOVES[state][role[0]]


def hash_repaired(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a hash of every conversation as the edits of ``plans`` leave it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done: list[tuple[int, str]] = []
        # Each conversation begins with its plan; the plan takes exactly the rows that follow it.
        for conv, _, audit in stream:
            hashed, between = sha256(), ""
            for role, text in repaired_rows(((role, text) for _, role, text in stream), audit):
                hashed.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            done.append((conv, hashed.hexdigest()))
            if len(done) == 10_000:
                yield _hash_rows(done)
                done = []
        yield _hash_rows(done)

    none = F.lit(None)
    first = plans.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                         F.col("audit").alias("text"), none.cast("string").alias("text_key"))
    stream = first.union(rows.select("conv_id", "turn", "role", "text", text_key()))
    # A plan has no role, and so comes before the rows.
    in_order = stream.repartition("conv_id").sortWithinPartitions("conv_id", F.col("role").isNotNull(), *ORDER)
    return in_order.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")


def _hash_rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([c for c, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())], ["conv_id", "repaired_sha256"]
    )


def readable(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text), a null role or text as one space."""
    return rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired rows for every conversation in ``rows``."""
    rows = readable(rows)
    faults = stored(read_faults(rows))
    planned = faults.join(plan_edits(faults), "word").drop("word")
    hashes = hash_repaired(rows, planned).withColumnRenamed("conv_id", "id")
    return planned.join(hashes, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
