"""Near-duplicate texts by 64-bit SimHash fingerprints, found through Golay-code keys.

A fingerprint is cut into three segments of at most 23 bits. Of the bits in which two
fingerprints differ, at most half fall outside the worst segment, so some two segments
hold at most half of them. A segment is decoded to every codeword of the perfect binary
Golay code within four bits of it (one or six codewords). Two segments that differ in at
most two bits always share such a codeword, because the word halfway between them decodes
to one that is near both. Fingerprints are therefore joined on pairs of codeword numbers
and every candidate is verified on all 64 bits; no link within four bits is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.text import lower_words, read_corpus, stored

#: Generator polynomial of the cyclic (23, 12) Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_POLYNOMIAL = 0xC75
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASH_SEED = 42
#: Buckets up to this size are compared pair by pair, larger ones by growing groups.
SMALL_BUCKET = 48


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = lower_words(text)
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    # Sums of up to 255 rows fit into bytes, which numpy adds without conversion.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes by byte, and for each syndrome its error patterns of up to four bits."""
    power, of_bit = 1, []
    for _ in range(23):
        of_bit.append(power)
        power <<= 1
        if power & 0x800:
            power ^= GOLAY_POLYNOMIAL
    by_byte = np.zeros((3, 256), np.int64)
    for place in range(3):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1 and 8 * place + bit < 23:
                    by_byte[place, value] ^= of_bit[8 * place + bit]
    patterns = np.zeros((2048, 6), np.int64)
    sizes = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= of_bit[bit]
            patterns[syndrome, sizes[syndrome]] = sum(1 << bit for bit in bits)
            sizes[syndrome] += 1
    return by_byte, patterns, sizes


def codeword_numbers(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (0-4095) of the codewords within four bits: shape (n, 6), and which count."""
    by_byte, patterns, sizes = _golay_tables()
    syndrome = by_byte[0, segment & 255] ^ by_byte[1, segment >> 8 & 255] ^ by_byte[2, segment >> 16]
    return (segment[:, None] ^ patterns[syndrome]) >> 11, np.arange(6) < sizes[syndrome][:, None]


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints and, for each key, its fingerprint."""
    unsigned = prints.view(np.uint64)
    decoded = [
        codeword_numbers((unsigned >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64))
        for start, width in SEGMENTS
    ]
    keys, owners = [], []
    for tag, (left, right) in enumerate(combinations(decoded, 2)):
        key = (tag << 24) + (left[0][:, :, None] << 12) + right[0][:, None, :]
        row, i, j = np.nonzero(left[1][:, :, None] & right[1][:, None, :])
        keys.append(key[row, i, j].astype(np.int32))
        owners.append(prints[row])
    return np.concatenate(keys), np.concatenate(owners)


def links_in_buckets(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (n, 2) that connect what is within ``max_bits``, given rows sorted by key.

    Small buckets give every such pair. Of larger buckets each group of fingerprints that
    are linked directly or over others gives just enough links to hold it together.
    """
    found = []
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    sizes = np.diff(edges)
    at = np.flatnonzero(np.repeat(sizes, sizes) <= SMALL_BUCKET)
    for step in range(1, SMALL_BUCKET):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        left = prints[edges[k] : edges[k + 1]]
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                now = reached.pop()
                near = np.bitwise_count(left ^ now) <= max_bits
                if near.any():
                    found.append(np.stack([np.full(near.sum(), now), left[near]], axis=1))
                    reached.extend(left[near])
                    left = left[~near]
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), prints.dtype)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("Golay keys find fingerprints that differ in up to 4 bits")
    key_schema = pa.schema([("key", pa.int32()), ("print", pa.int64())])
    link_schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for start in range(0, len(own), 2000):
                key, owner = segment_keys(own[start : start + 2000].copy())
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(owner)], schema=key_schema)

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.empty(0, np.int32), np.empty(0, np.int64)

        def links(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
            found = links_in_buckets(k, p, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=link_schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy()])
            cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if cut:
                yield links(keys[:cut], own[:cut])
                keys, own = keys[cut:], own[cut:]
        if len(keys):
            yield links(keys, own)

    return (
        prints.select("print")
        .mapInArrow(keys_of, "key int, print long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(links_of, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that can be reached over links. Equal
    fingerprints are joined once, so a group of copies costs as much as one text. Texts
    without words, null included, share fingerprint 0 and are linked like any other.
    Rows with a null doc_id keep their row; repeated rows are repeated in the result.
    Other columns are ignored.
    """

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    prints = stored(docs.select("doc_id", print_of("text").alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest doc_id."""
    groups = near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
