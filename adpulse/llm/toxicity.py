"""Toxicity of texts from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its hashed character n-grams, a window of
words is the mean of its words, and a linear softmax tells toxic windows from others.
Vectors and softmax are trained jointly. Misspellings that were never seen share most
n-grams with the word they stand for. A document is as toxic as its worst window, so one
insult counts the same in a short text and in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import fold, hashed_sample, read_corpus

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
WINDOW = 24
DIMENSIONS = 4
#: A round passes over its windows once, or as often as it takes to make so many steps.
MIN_STEPS = 400
#: Texts scored together; bounds the memory of a task.
TEXTS_AT_ONCE = 200


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hashed n-gram) of every character n-gram of ``<word>``, in word order."""
    joined = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, grams = [], []
    for size in GRAMS:
        if len(joined) < size:
            continue
        stop = len(joined) - size + 1
        code = np.full(stop, size, np.uint32)
        for k in range(size):
            code = (code ^ joined[k : k + stop]) * np.uint32(16777619)
        inside = owner[:stop] == owner[size - 1 :]
        owners.append(owner[:stop][inside])
        grams.append((code[inside] ^ code[inside] >> np.uint32(15)) & np.uint32(BUCKETS - 1))
    owners, grams = np.concatenate(owners), np.concatenate(grams)
    order = np.argsort(owners, kind="stable")
    return owners[order], grams[order]


def _numbered(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct words of the texts, and each text as numbers of its words."""
    numbers: dict[bytes, int] = {}
    rows = []
    for text in texts:
        words = (text or "").lower().encode("utf-8", "replace").split()
        rows.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    return list(numbers), rows


def _starts(length: int) -> np.ndarray:
    """Starts of half-overlapping windows over a text; its last words are covered too."""
    last = max(length - WINDOW, 0)
    return np.unique(np.append(np.arange(0, last + 1, WINDOW // 2), last))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # what each n-gram adds to the log odds of its word
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; texts without words score like neutral ones."""
        words, rows = _numbered(texts)
        by_word = np.zeros(len(words) + 1)
        if words:
            owner, gram = subwords(words)
            n = np.bincount(owner, minlength=len(words))
            by_word[:-1] = np.bincount(owner, self.weights[gram], minlength=len(words)) / np.maximum(n, 1)
        worst = np.zeros(len(rows))
        for k, row in enumerate(rows):
            if len(row):
                sums = np.append(0.0, np.cumsum(by_word[row]))
                starts = _starts(len(row))
                worst[k] = ((sums[np.minimum(starts + WINDOW, len(row))] - sums[starts]) / min(WINDOW, len(row))).max()
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _train_windows(
    words: list[bytes], windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator,
    vectors: np.ndarray, softmax: np.ndarray, squares: np.ndarray,
) -> None:
    """One round of Adagrad on vectors and softmax together. windows: (n, WINDOW) word numbers, -1 for none."""
    owner, gram = subwords(words)
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
    head_squares = np.full_like(softmax, 1e-6)
    batches = max(1, len(windows) // 256)
    for _ in range(-(-MIN_STEPS // batches)):
        for part in np.array_split(rng.permutation(len(windows)), batches):
            own = windows[part]
            row, _ = np.nonzero(own >= 0)
            used, word = np.unique(own[own >= 0], return_inverse=True)
            sizes = first[used + 1] - first[used]
            at = np.repeat(first[used] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            buckets, bucket = np.unique(gram[at], return_inverse=True)
            of_word = np.repeat(np.arange(len(used)), sizes)
            inner, outer = 1 / np.maximum(sizes, 1), 1 / np.maximum(np.bincount(row, minlength=len(part)), 1)
            total = lambda keys, values, n: np.stack([np.bincount(keys, v, n) for v in values.T], axis=1)
            word_vectors = total(of_word, vectors[buckets][bucket], len(used)) * inner[:, None]
            mean = total(row, word_vectors[word], len(part)) * outer[:, None]
            logits = mean @ softmax[:-1] + softmax[-1]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error *= weight[part][:, None] / len(part)
            to_mean = (error @ softmax[:-1].T) * outer[:, None]
            to_words = total(word, to_mean[row], len(used)) * inner[:, None]
            to_grams = total(bucket, to_words[of_word], len(buckets))
            to_head = np.vstack([mean.T @ error, error.sum(axis=0)])
            squares[buckets] += (to_grams**2).mean(axis=1)
            vectors[buckets] -= 0.5 * to_grams / np.sqrt(squares[buckets])[:, None]
            head_squares += to_head**2
            softmax -= 0.1 * to_head / np.sqrt(head_squares)


def _log_odds_line(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the worst window into a document's log odds."""
    centre, spread = worst.mean(), worst.std() + 1e-9
    x = np.stack([(worst - centre) / spread, np.ones(len(worst))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * line)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


def train_toxicity_model(
    labelled: DataFrame, rows_per_label: int = 2000, max_chars: int = 20_000, seed: int = 11
) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0/1); rows with nulls are ignored.

    The fit runs on the driver over about ``rows_per_label`` rows of each label with at
    most ``max_chars`` characters, chosen by a hash of their doc_id. With rows of one label
    only, or without words in those of one label, every text scores 0.5.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1) & (F.length("text") <= max_chars)).select("doc_id", "text", "toxic")
    picked = [
        (text, label)
        for label in (0, 1)
        for _, text in sorted(hashed_sample(rows.where(F.col("toxic") == label).select("doc_id", "text"), rows_per_label).collect())
    ]
    labels = np.array([label for _, label in picked], np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 0.0)
    words, texts = _numbered([text for text, _ in picked])
    pieces, owner = [], []
    for k, row in enumerate(texts):
        padded = np.append(row, np.full(WINDOW, -1))
        for start in _starts(len(row)) if len(row) else ():
            pieces.append(padded[start : start + WINDOW])
            owner.append(k)
    if len({labels[k] for k in owner}) < 2:  # no text of one label has a word
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 0.0)
    windows, owner = np.stack(pieces), np.array(owner)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = np.vstack([rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros((1, 2))])
    squares = np.full(BUCKETS, 1e-8)
    fitted = rng.random(len(texts)) < 0.8
    own = fitted[owner]

    def model(slope: float = 1.0, offset: float = 0.0) -> ToxicityModel:
        return ToxicityModel(vectors @ (softmax[:-1, 1] - softmax[:-1, 0]), slope, offset)

    # At first every window has its document's label. Then only those windows of a toxic
    # document stay toxic that look it: its worst one, and others as bad as most worst ones.
    _train_windows(words, windows[own], labels[owner][own], rng, vectors, softmax, squares)
    for _ in range(3):
        score = _window_scores(model(), words, windows)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, score)
        bar = np.median(worst[(labels == 1) & np.isfinite(worst)])
        toxic = (labels[owner] == 1) & ((score >= worst[owner]) | (score >= bar))
        use = own & (toxic | (labels[owner] == 0))
        _train_windows(words, windows[use], toxic[use].astype(np.int64), rng, vectors, softmax, squares)
    score = _window_scores(model(), words, windows)
    worst = np.zeros(len(texts))
    np.maximum.at(worst, owner, score - score.min())
    kept = ~fitted if len(set(labels[~fitted])) == 2 else fitted
    slope, offset = _log_odds_line(worst[kept] + score.min(), labels[kept])
    # The sample holds as many toxic texts as others; all labelled rows tell how rare they are.
    total = dict(rows.groupBy("toxic").count().collect())
    offset += np.log(total[1] / total[0]) - np.log((labels == 1).sum() / (labels == 0).sum())
    return model(slope, float(offset))


def _window_scores(model: ToxicityModel, words: list[bytes], windows: np.ndarray) -> np.ndarray:
    owner, gram = subwords(words)
    by_word = np.bincount(owner, model.weights[gram], minlength=len(words)) / np.maximum(np.bincount(owner, minlength=len(words)), 1)
    return np.append(by_word, 0)[windows].sum(axis=1) / np.maximum((windows >= 0).sum(axis=1), 1)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Column with the probability that each text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = range(0, len(texts), TEXTS_AT_ONCE)
            yield pd.Series(np.concatenate([model.scores(list(texts[k : k + TEXTS_AT_ONCE])) for k in parts] or [np.zeros(0)]))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is never learned from."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic")
    learned = docs.where(fold(F.col("doc_id"), 5) != 0).join(labels, "doc_id")
    model = train_toxicity_model(learned)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
