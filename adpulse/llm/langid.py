"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte 1- to 3-grams over its letters, weighted by TF-IDF
and normalised. Spherical k-means finds a few centroids per language; a text gets the
language of the centroid with the highest cosine. A text is rejected if it is much further from
every centroid than nearly all known texts of about its length are from centroids fitted without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import fold, read_corpus

#: Hashed n-grams per vector.
FEATURES = 4096
#: Lengths are compared in steps of a factor of two, up to 2^31 letters.
LENGTH_STEPS = 32
#: A text is rejected below MARGIN times the cosine that all but this share of known texts reach.
FAR_SHARE = 0.01
MARGIN = 0.8
UNDETERMINED = "und"

#: ASCII letters and all bytes of other characters stay; the rest becomes a blank.
_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str | None) -> tuple[np.ndarray, int]:
    """Counts of the hashed 1-, 2- and 3-grams of a text, and its length in letters."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    codes = np.frombuffer(joined, np.uint8).astype(np.uint32)
    counts = np.bincount(codes, minlength=FEATURES).astype(np.float32)
    for extra in range(1, min(3, len(codes))):
        codes = codes[:-1] * np.uint32(257) + np.frombuffer(joined, np.uint8)[extra:]
        spread = codes * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(spread, minlength=FEATURES).astype(np.float32)
    return counts, len(joined) - 1 - len(words)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray  # by feature
    centroids: np.ndarray  # unit vectors, one row per centroid
    owner: np.ndarray  # index of each centroid's language
    floor: np.ndarray  # lowest accepted cosine by length step

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to the nearest centroid, and whether the text is rejected."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0, True
        counts, letters = gram_counts(text)
        cosines = self.centroids @ _unit(np.sqrt(counts) * self.idf)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[self.owner[best]], score, score < float(self.floor[_length_step(letters)])


def _length_step(letters: int) -> int:
    return min(max(letters, 1).bit_length(), LENGTH_STEPS) - 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))
    return vectors / np.maximum(norms, 1e-9)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centres


def _lowest_cosines(cosines: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Lowest accepted cosine by length step, from known texts of that step and its neighbours.

    Texts shorter than all known ones are never rejected; longer ones are held to the bar of the longest.
    """
    seen = np.unique(steps)
    if not len(seen):
        return np.zeros(LENGTH_STEPS)
    bars = [MARGIN * np.quantile(cosines[abs(steps - step) <= 1], FAR_SHARE) for step in seen]
    return np.interp(np.arange(LENGTH_STEPS), seen, bars, left=0)


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang are ignored.

    Document frequencies come from all rows. The centroids are fitted on the driver, on about
    ``rows_per_language`` rows of each language, chosen by a hash of their doc_id. A row
    reaches the driver as a vector of fixed size, however long its text is.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += gram_counts(text.as_py())[0] > 0
                total += 1
        yield pa.RecordBatch.from_pydict(
            {"feature": np.arange(FEATURES + 1), "n": np.append(seen, total)}
        )

    counted = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    in_docs = np.zeros(FEATURES + 1)
    for feature, n in counted.collect():
        in_docs[feature] = n
    idf = np.log((in_docs[-1] + 1) / (in_docs[:-1] + 1)).astype(np.float32) + np.float32(0.1)

    @F.pandas_udf("binary")
    def vector_of(texts: pd.Series) -> pd.Series:
        def pack(text: str) -> bytes:
            counts, letters = gram_counts(text)
            return np.append(_unit(np.sqrt(counts) * idf), letters).astype(np.float32).tobytes()

        return texts.map(pack)

    spread = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    wanted = F.lit(False)
    for lang, n in rows.groupBy("lang").count().collect():
        wanted = wanted | ((F.col("lang") == lang) & (spread <= rows_per_language / n))
    picked = rows.where(wanted).select("lang", vector_of("text").alias("vector")).toPandas()

    languages, owner, centres = tuple(sorted(picked["lang"].unique())), [], []
    cosines, steps = [np.zeros(0)], [np.zeros(0, np.int64)]
    for k, lang in enumerate(languages):
        packed = np.stack([np.frombuffer(v, np.float32) for v in picked.loc[picked["lang"] == lang, "vector"].sort_values()])
        vectors, lengths = packed[:, :-1], np.array([_length_step(int(n)) for n in packed[:, -1]])
        own = _centroids(vectors, centroids_per_language)
        centres.append(own)
        owner += [k] * len(own)
        if len(vectors) > 1:
            # Each half is judged by centroids of the other.
            for known, other in ((slice(0, None, 2), slice(1, None, 2)), (slice(1, None, 2), slice(0, None, 2))):
                cosines.append((vectors[known] @ _centroids(vectors[other], centroids_per_language).T).max(axis=1))
                steps.append(lengths[known])
    floor = _lowest_cosines(np.concatenate(cosines), np.concatenate(steps))
    matrix = np.vstack(centres) if centres else np.zeros((0, FEATURES), np.float32)
    return LanguageModel(languages, idf, matrix, np.array(owner, np.int64), floor)


def identify(model: LanguageModel, text: Column) -> Column:
    """Column of struct (lang, score, rejected) for a text column.

    Texts that are null or have no letter are ``und`` with score 0 and rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learned from."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` names."""
    model = train_language_model(docs)
    return docs.where(~identify(model, F.col("text"))["rejected"])
