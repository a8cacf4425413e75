"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark text is cut into windows of ten consecutive words, and a window is the set of
its three-word shingles. A document holds a window only if it holds all its shingles, so
one of them is enough to find it: the rarest by the counts of the whole corpus, the window's prefix.
Places of prefixes in documents are joined with the windows on the shingle's hash. The shingle's
place in the window gives the only possible start; if the window fits between the ends of
the text, its words are compared with those around the shingle.

Windows, counts and places are tables. All that every executor holds is a bit map of fixed size, which
keeps shingles that no window has out of the shuffles; if two shingles share a bit, the join tells
them apart.

Defined cases: null texts have no words and hit nothing, nor do benchmark texts without words; an empty table
on either side gives no hits. Repeated benchmark rows count once per item_id, a null id as 'None'. Equal
documents are looked up together, and each of them gets the result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import read_corpus, stored

#: Words of a window; a shorter benchmark text is one window.
WINDOW = 10
SHINGLE = 3
#: Bits of the map of shingles, as a power of two: 8 MB.
MAP_BITS = 26
#: Distinct words whose hashes a task remembers.
REMEMBERED = 500_000
#: Contaminated texts are named to every executor up to so many, and joined by a shuffle beyond.
HELD_TEXTS = 1_000_000

#: A-Z in lower case; 0-9, a-z and the bytes of non-ASCII characters stay; the rest are blanks.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters and digits in lower case; none for null."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class WordHashes(dict):
    """Hashes of words, each computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, words: list[bytes], size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words."""
        if len(words) < size:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        found = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            found = (found ^ hashes[k : len(hashes) - size + 1 + k]) * _MIX
            found ^= found >> np.uint64(29)
        return found


def benchmark_windows(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(window, item_id) for the windows of every item, and (window, length, place, size, shingle) for their shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = plain_words(text)
                for k in range(max(1, len(words) - WINDOW + 1)) if words else ():
                    rows.append({"window": b" ".join(words[k : k + WINDOW]).decode(), "item_id": item_id})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("window", pa.string()), ("item_id", pa.string())]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        names = ["window", "length", "place", "size", "shingle"]
        for batch in batches:
            rows = []
            for window in batch.column(0).to_pylist():
                words = window.encode().split()
                size = min(SHINGLE, len(words))
                rows += [(window, len(words), k, size, s) for k, s in enumerate(hashes.shingles(words, size).view(np.int64).tolist())]
            yield pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, zip(*rows))} if rows else {n: [] for n in names})

    item = F.coalesce(F.col("item_id").cast("string"), F.lit("None")).alias("item_id")
    items = stored(benchmark.select(item, "text").mapInArrow(cut, "window string, item_id string").distinct())
    shingles = items.select("window").distinct().mapInArrow(split, "window string, length long, place long, size long, shingle long")
    return items, stored(shingles)


def shingle_map(shingles: DataFrame) -> np.ndarray:
    """One bit per hash value of the ``shingle`` column, in a map of fixed size."""
    bit = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
    found = shingles.select(F.floor(bit / 8).alias("at"), F.pow(F.lit(2), bit % 8).cast("int").alias("bit"))
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    table = found.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bits


def _marked(bits: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Positions of shingles whose bit is set."""
    at = shingles >> np.uint64(65 - (8 * len(bits)).bit_length())
    return np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)


def count_shingles(texts: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """(shingle, n): how often the benchmark's shingles occur in the ``text`` column, if at all."""
    bits = texts.sparkSession.sparkContext.broadcast(shingle_map(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column(0):
                words = plain_words(text.as_py())
                for size in sizes:
                    here = hashes.shingles(words, size)
                    found.append(here[_marked(bits.value, here)])
            values, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": values.view(np.int64), "n": n})

    return texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_places(texts: DataFrame, prefixes: DataFrame, sizes: list[int]) -> DataFrame:
    """Where shingles of ``prefixes`` stand in ``texts`` (key1, key2, text), with the words around them."""
    bits = texts.sparkSession.sparkContext.broadcast(shingle_map(prefixes))
    names = ["key1", "key2", "shingle", "at", "n_words", "first", "near"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows: list[tuple] = []
            for key1, key2, text in zip(*batch.columns):
                words = plain_words(text.as_py())
                for size in sizes:
                    here = hashes.shingles(words, size)
                    for at in _marked(bits.value, here).tolist():
                        first = max(0, at - WINDOW + size)
                        near = b" ".join(words[first : at + WINDOW]).decode()
                        rows.append((key1.as_py(), key2.as_py(), int(here[at].view(np.int64)), at, len(words), first, near))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, zip(*rows))})
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, zip(*rows))})

    return texts.select("key1", "key2", "text").mapInArrow(
        find, "key1 long, key2 long, shingle long, at long, n_words long, first long, near string"
    )


def text_keys() -> list[Column]:
    """Two independent hashes that together name a text."""
    return [F.xxhash64("text").alias("key1"), F.xxhash64(F.lit("second"), "text").alias("key2")]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key1, key2, n_hit, items) of the texts in ``docs`` that hold a window of ``benchmark`` (item_id, text).

    n_hit counts the words inside any occurrence of a window; items names the benchmark texts with
    such windows, sorted. Texts without hits have no row; ``text_keys`` gives the keys.
    """
    items, shingles = benchmark_windows(benchmark)
    sizes = sorted(size for size, in shingles.select("size").distinct().collect())
    texts = docs.select(*text_keys(), "text").where("text is not null")
    # A window with a shingle that the corpus lacks is in no document.
    counted = shingles.join(count_shingles(texts, shingles, sizes), "shingle", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("prefix")
    prefixes = stored(counted.groupBy("window", "length").agg(rarest).where("prefix.n > 0").select("window", "length", "prefix.*"))

    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    there = F.array_join(F.slice(F.split("near", " "), (start - F.col("first") + 1).cast("int"), F.col("length").cast("int")), " ")
    found = find_places(texts, prefixes, sizes).join(prefixes, "shingle").where(inside)
    found = stored(found.where(there == F.col("window")).select(
        "key1", "key2", "window", start.alias("start"), (start + F.col("length")).alias("end")
    ).distinct())
    spans = found.groupBy("key1", "key2").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    n_hit = F.aggregate("spans", none, lambda done, span: F.struct(
        (done["words"] + F.greatest(span["end"] - F.greatest(span["start"], done["upto"]), F.lit(0))).alias("words"),
        F.greatest(done["upto"], span["end"]).alias("upto"),
    ))["words"]
    held = found.select("key1", "key2", "window").distinct().join(items, "window").groupBy("key1", "key2").agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    )
    return spans.select("key1", "key2", n_hit.alias("n_hit")).join(held, ["key1", "key2"])


def count_words(text: Column) -> Column:
    """How many plain words a text has; none for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(plain_words(text)) for text in texts], dtype="int64")

    return count(text)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark"))
    found = docs.select("doc_id", *text_keys(), count_words(F.col("text")).alias("n_words")).join(hits, ["key1", "key2"], "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def keep_clean_of_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any window of the benchmark."""
    hits = stored(benchmark_hits(docs, benchmark).select(F.struct("key1", "key2").alias("hit")))
    if hits.count() <= HELD_TEXTS:
        hits = F.broadcast(hits)
    return docs.join(hits.alias("benchmark_hits"), F.struct(*text_keys()) == F.col("benchmark_hits.hit"), "left_anti")
