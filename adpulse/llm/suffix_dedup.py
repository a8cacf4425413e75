"""Remove byte strings that repeat across documents, with a distributed sparse suffix array.

Every string of 50 bytes picks one of its suffixes by content alone: the one that starts
with the smallest hash of 24 bytes. Only the picked suffixes are kept, so equal strings in
different documents meet at the same suffix. Suffixes whose first 24 bytes occur in one
document only are dropped early. The others are dealt out by their leading bytes, between
splitters taken from a sample of texts, and each range sorts its strings by 8-byte pieces and
compares neighbours. Ranges never cut through equal leading bytes, and a suffix group that goes on in
the next batch of a range is carried over, so no comparison is lost at a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import hashed_sample, read_corpus

LENGTH = 50
GRAM = 24
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Strings compared at once in a task.
STRINGS_AT_ONCE = 400_000
#: Texts whose suffixes give the splitters; they shape the ranges, never the result.
SAMPLED_TEXTS = 2_000


def _pieces(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as big-endian numbers."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,)).astype(np.uint64)


def suffixes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Picked suffixes of a text: hash of the first bytes, position, first and last string start."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    piece = _pieces(data)
    hashes = piece[:-16] * _MIX ^ (piece[8:-8] + _MIX) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + piece[16:]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(31)
    # Smallest hash of the grams inside each string, the leftmost of equal ones.
    best, width, grams = np.arange(len(hashes)), 1, LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        width += step
    first = np.flatnonzero(np.diff(best, prepend=-1))
    last = np.append(first[1:], len(best)) - 1
    # 48 bits tell suffixes apart well enough; texts that share one are compared in full.
    return (hashes[best[first]] >> np.uint64(16)).view(np.int64), best[first], first, last


def _leads(data: bytes, place: np.ndarray) -> np.ndarray:
    """The first eight bytes of suffixes as signed numbers in the order of the bytes."""
    return _pieces(data)[place].view(np.int64) ^ np.int64(-(2**63)) if len(place) else np.zeros(0, np.int64)


def _splitters(texts: DataFrame, ranges: int) -> np.ndarray:
    """Leading bytes that cut the suffixes of sampled ``texts`` into about equal ranges."""

    def leads_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                data = text.as_py().encode("utf-8", "replace")
                yield pa.RecordBatch.from_pydict({"lead": _leads(data, suffixes(data)[1])})

    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    leads = hashed_sample(texts, SAMPLED_TEXTS).select("text").mapInArrow(leads_of, "lead long")
    return np.array(leads.agg(F.percentile_approx("lead", shares, 10_000)).first()[0] or [], np.int64)


def repeated_strings(
    lead: np.ndarray, doc: np.ndarray, texts: list[bytes], known: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Which strings also start in a smaller document.

    texts[i] holds the strings of one suffix. Gives, for each repeated string, its text's number
    and its start in it. ``known`` holds strings seen before with their smallest documents; those
    of the last leading bytes are given back to be known to the next call.
    """
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) - LENGTH + 1
    joined = b"".join(texts)
    begin = np.append(0, np.cumsum(counts + LENGTH - 1)[:-1])
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.append(0, np.cumsum(counts)[:-1]), counts)
    at = begin[owner] + start
    piece = _pieces(joined)
    # Six pieces of eight bytes and one that ends with the string.
    strings = np.stack([piece[at + k] for k in (0, 8, 16, 24, 32, 40, LENGTH - 8)], axis=1)
    docs = doc[owner]
    if known is not None:
        strings, docs = np.concatenate([known[0], strings]), np.concatenate([known[1], docs])
    order = np.lexsort((docs, *strings.T[::-1]))
    ordered = strings[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    smallest = np.empty(len(docs), docs.dtype)
    smallest[order] = docs[order][new][np.cumsum(new) - 1]
    offset = 0 if known is None else len(known[1])
    hit = (docs > smallest)[offset:]
    open_group = order[new]
    in_last = np.append(np.ones(offset, bool), lead[owner] == lead[-1])
    if lead[0] != lead[-1]:
        in_last[:offset] = False
    open_group = open_group[in_last[open_group]]
    return owner[hit], start[hit], (strings[open_group], docs[open_group])


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram, those whose gram occurs in several documents."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64())])
    held = (np.empty(0, np.int64), np.empty(0, np.int64))
    last_shared = None

    def shared(gram: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.diff(gram)) + 1
        starts = np.append(0, edge)
        several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
        if last_shared == gram[0]:
            several[0] = True
        keep = np.repeat(several, np.diff(np.append(starts, len(gram))))
        return pa.RecordBatch.from_arrays([pa.array(gram[keep]), pa.array(doc[keep])], schema=schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        gram = np.concatenate([held[0], batch.column(0).to_numpy()])
        doc = np.concatenate([held[1], batch.column(1).to_numpy()])
        cut = int(np.searchsorted(gram, gram[-1]))
        if doc[cut:].min() < doc[cut:].max() or last_shared == gram[-1]:
            # The open group is shared already: pass it on instead of holding it.
            yield shared(gram, doc)
            last_shared, held = gram[-1], (gram[:0], doc[:0])
        else:
            if cut:
                yield shared(gram[:cut], doc[:cut])
            held = gram[cut:], doc[cut:]
    if len(held[0]):
        yield shared(*held)


def _covered_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, stop) of repeated bytes, from suffixes sorted by leading bytes and document."""
    known, previous = None, None
    for batch in batches:
        lead_all = batch.column("lead").to_numpy()
        columns = [batch.column(c).to_numpy() for c in ("doc_id", "start")]
        texts_all = batch.column("strings").to_pylist()
        sizes = np.cumsum([len(t) - LENGTH + 1 for t in texts_all])
        begin = 0
        while begin < len(texts_all):
            done = sizes[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(sizes, done + STRINGS_AT_ONCE)))
            lead, texts = lead_all[begin:stop], texts_all[begin:stop]
            doc, start = (c[begin:stop] for c in columns)
            if previous != lead[0]:
                known = None
            owner, at, known = repeated_strings(lead, doc, texts, known)
            previous, begin = lead[-1], stop
            if len(owner):
                new = np.append(True, (np.diff(owner) != 0) | (np.diff(at) > LENGTH))
                ends = np.append(np.flatnonzero(new)[1:], len(at)) - 1
                own, first = owner[new], at[new]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc[own],
                    "start": (start[own] + first).astype(np.int32),
                    "stop": (start[own] + at[ends] + LENGTH).astype(np.int32),
                })


def _merge(runs: list | np.ndarray | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for run in sorted((r["start"], r["stop"]) for r in (runs if runs is not None else ())):
        if merged and run[0] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], run[1])
        else:
            merged.append(run)
    return merged


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Every byte covered by a string of 50 bytes that also starts in a document with a smaller
    doc_id is removed; ``kept`` holds the other bytes. Texts under 50 bytes lose nothing, null
    texts are empty. Rows with a null doc_id stay whole and remove nothing elsewhere. A doc_id
    stands for one text; repeated rows get the same result each. Other columns are ignored.
    """

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.unique(suffixes(text.as_py().encode("utf-8", "replace"))[0])
                grams.append(found)
                owners.append(np.full(len(found), doc_id, np.int64))
            if grams:
                yield pa.RecordBatch.from_pydict({"gram": np.concatenate(grams), "doc_id": np.concatenate(owners)})

    def strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text, grams = (batch.column(k)[row].as_py() for k in range(3))
                data = text.encode("utf-8", "replace")
                gram, place, first, last = suffixes(data)
                use = np.flatnonzero(np.isin(gram, np.array(grams, np.int64)))
                if len(use):
                    lead = _leads(data, place[use])
                    yield pa.RecordBatch.from_pydict({
                        "range": np.searchsorted(splitters, lead, "right").astype(np.int32),
                        "lead": lead,
                        "doc_id": np.full(len(use), doc_id, np.int64),
                        "start": first[use].astype(np.int32),
                        "strings": pa.array([data[a : b + LENGTH] for a, b in zip(first[use], last[use])], pa.binary()),
                    })

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The three joins of these rows on doc_id need the same shuffle, which Spark runs once.
    dealt = texts.where("doc_id is not null")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(dealt, ranges)

    # A copy of an earlier text loses everything and can't be the first to have a string.
    same = [F.octet_length("text").alias("size"), F.xxhash64("text").alias("key"), F.hash("text").alias("more")]
    prints = texts.where("doc_id is not null").select("doc_id", *same)
    firsts = prints.groupBy("size", "key", "more").agg(F.min("doc_id").alias("first_id"))
    copies = prints.join(firsts, ["size", "key", "more"]).where("doc_id > first_id").select("doc_id", "size").distinct()

    shared = (
        dealt.join(copies, "doc_id", "left_anti")
        .mapInArrow(grams_of, "gram long, doc_id long")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_shared_grams, "gram long, doc_id long")
        .groupBy("doc_id")
        .agg(F.collect_set("gram").alias("grams"))
    )
    runs = (
        dealt.join(shared, "doc_id")
        .select("doc_id", "text", "grams")
        .mapInArrow(strings_of, "range int, lead long, doc_id long, start int, strings binary")
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("lead", "doc_id")
        .mapInArrow(_covered_runs, "doc_id long, start int, stop int")
        .union(copies.where(F.col("size") >= LENGTH).select("doc_id", F.lit(0), "size"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    )

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(column: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(column, found):
            data, merged = text.encode("utf-8", "replace"), _merge(own)
            edges = [0, *(x for run in merged for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data) - len(kept), len(merged), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    without_id = texts.where("doc_id is null").withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType))
    joined = dealt.join(runs, "doc_id", "left").select("doc_id", "text", "runs").union(without_id)
    return joined.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("c")
    ).select("doc_id", "n_bytes", "c.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that an earlier document has."""
    rows = remove_repeated_strings(read_corpus(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
