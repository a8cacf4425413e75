"""Small helpers shared by the corpus operators: words, table access, stored steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII blanks (space and \x09-\x0D).
#: ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, on any file system Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_list(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return text.encode("utf-8", "replace").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Like ``word_list`` with A-Z in lower case; other letters keep their case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts


def hashed_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows chosen by a hash of doc_id, the same in every run; all rows if there are fewer."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.xxhash64(F.lit("sample"), "doc_id") / F.lit(2.0**64) + 0.5 <= share)


def stored(df: DataFrame) -> DataFrame:
    """Compute once and keep in the session's shared checkpoint folder.

    Later steps read the stored rows, so losing an executor does not repeat the
    work. Spark deletes the files when ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set and the result is no longer used.
    """
    return df.checkpoint()


def rows_to_batches(
    columns: Iterable[tuple], schema: pa.Schema, rows_per_batch: int = 200_000
) -> Iterator[pa.RecordBatch]:
    """Cut tuples of equally long numpy arrays into Arrow batches of bounded size."""
    for arrays in columns:
        for start in range(0, len(arrays[0]), rows_per_batch):
            part = [pa.array(a[start : start + rows_per_batch], type=f.type) for a, f in zip(arrays, schema)]
            yield pa.RecordBatch.from_arrays(part, schema=schema)
