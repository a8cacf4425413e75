"""Language model scores from a hidden Markov model over the whole training corpus.

The model emits word classes: frequent words are classes of their own, the others share a
class by their last letters. Within a class, words follow their counts in the corpus.
Baum-Welch starts on a small set of passages; then every round collects expected counts from
all training documents, partition by partition. The scaled forward recursion gives the exact
likelihood of a text, summed over all state sequences. Every text is cut into words and looked up
once; training and scoring read the stored classes.

Defined cases: a null text is empty and consists of its end; repeated rows are scored and learned from
one by one; without training texts, all scores come from the priors; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import fold, hashed_sample, lower_words, read_corpus, stored
from adpulse.session import new_run_folder

STATES = 6
#: Words that are classes of their own, and classes that share the other words.
OWN_CLASSES = 8_192
SHARED_CLASSES = 256
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Frequent words whose counts every executor holds; those of other words are joined.
HELD_WORDS = 50_000
#: Ends every text and counts as a token; no word can hold a line feed.
END = b"\n"
#: Training reads texts in pieces of so many tokens, which bounds its memory.
PIECE = 256
#: Words whose classes a task remembers, and steps times texts that a batch of the recursion may take.
REMEMBERED = 500_000
CELLS = 4_000_000
#: Pseudo-counts that draw each state's emissions towards the corpus as a whole.
PRIOR = 200.0


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def shared_class(word: bytes) -> int:
    return OWN_CLASSES + (31 * word[-1] + word[-2:][0]) % SHARED_CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """Corpus counts: of frequent words one by one, of all words by class."""

    held: dict[int, tuple[int, int]]  # word key -> (class, count)
    class_mass: np.ndarray  # sum of count + 0.5 over a class's words, and 0.5 for unseen ones
    tokens: int
    words: int


class Dictionary(dict):
    """Numbers of the words seen by a task; a word is looked up in the vocabulary when it is first met."""

    def __init__(self, vocabulary: Vocabulary):
        self.held = vocabulary.held
        self.keys_, self.classes, self.counts = (np.zeros(1024, np.int64) for _ in range(3))

    def __missing__(self, word: bytes) -> int:
        number = len(self)
        if number == len(self.keys_):
            self.keys_, self.classes, self.counts = (np.append(a, np.zeros_like(a)) for a in (self.keys_, self.classes, self.counts))
        key = word_key(word)
        # The count is -1 if it is not held here.
        self.keys_[number] = key
        self.classes[number], self.counts[number] = self.held.get(key) or (shared_class(word), -1)
        self[word] = number
        return number


@dataclass(frozen=True)
class Hmm:
    start: np.ndarray  # (STATES,)
    move: np.ndarray  # (STATES, STATES)
    emit: np.ndarray  # (CLASSES, STATES)


def count_words(texts: DataFrame) -> DataFrame:
    """(key, class, n) for every word of the ``text`` column, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "key": pa.array(map(word_key, seen), pa.int64()),
                "class": pa.array(map(shared_class, seen), pa.int64()),
                "n": pa.array(seen.values(), pa.int64()),
            })

        for batch in batches:
            for text in batch.column(0):
                seen.update(lower_words(text.as_py()))
                seen[END] += 1
                if len(seen) > 500_000:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = texts.select("text").mapInArrow(count, "key long, class long, n long")
    return counted.groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    # Words are held from a count on that keeps them within HELD_WORDS, found by a histogram.
    step = F.floor(F.log2("n") * 64)
    least, held_words = 0, 0
    for number, n in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held_words += n
        if held_words > HELD_WORDS:
            least = number + 1
            break
    top = sorted(counts.where(step >= least).collect(), key=lambda row: (-row["n"], row["key"]))
    own = {row["key"]: (k, row["n"]) for k, row in enumerate(top[:OWN_CLASSES])}
    held = own | {row["key"]: (row["class"], row["n"]) for row in top[OWN_CLASSES:]}
    mass = np.full(CLASSES, 0.5)
    words = tokens = 0
    for number, total, n in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        mass[number] += total + 0.5 * n
        words, tokens = words + n, tokens + total
    for row in top[:OWN_CLASSES]:
        mass[row["class"]] -= row["n"] + 0.5
    mass[:OWN_CLASSES] = 0
    mass[: len(own)] = [n + 0.5 for _, n in own.values()]
    return Vocabulary(held, mass, tokens, words)


ENCODED = (
    "doc_id long, held_out boolean, classes binary, n_tokens long, held_known long, held_log double, "
    "other_keys array<long>, other_counts array<int>"
)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, held_out) as word classes, written to the session's shared folder.

    ``held_known`` and ``held_log`` sum over words whose counts are held; the others are listed with how often
    they occur, to be joined with theirs. ``row`` numbers the rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Dictionary(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, held_out in zip(*batch.columns):
                if len(words) > REMEMBERED:
                    words = Dictionary(vocabulary)
                tokens = [*lower_words(text.as_py()), END]
                numbers = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
                counts = words.counts[numbers]
                other, n = np.unique(numbers[counts < 0], return_counts=True)
                rows.append((
                    doc_id.as_py(), held_out.as_py(), words.classes[numbers].astype(np.uint16).tobytes(), len(tokens),
                    int((counts > 0).sum()), float(np.log10(counts[counts >= 0] + 0.5).sum()), words.keys_[other], n.astype(np.int32),
                ))
            names = [c.split(" ")[0] for c in ENCODED.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows)))) if rows else pa.RecordBatch.from_pydict({n: [] for n in names})

    folder = new_run_folder(docs.sparkSession, "word-classes")
    encoded = docs.select("doc_id", "text", "held_out").mapInArrow(encode, ENCODED)
    encoded.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def classes_of(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16)


def _padded(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as columns, longest first, and how many of them reach each row."""
    pieces = sorted(pieces, key=len, reverse=True)
    lengths = np.array([len(p) for p in pieces])
    table = np.zeros((lengths[0], len(pieces)), np.int64)
    for k, piece in enumerate(pieces):
        table[: len(piece), k] = piece
    return table, np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")


def expected_counts(pieces: list[np.ndarray], model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions: the E step of Baum-Welch."""
    table, active = _padded(pieces)
    steps, width = table.shape
    forward, scale = np.zeros((steps, width, STATES)), np.ones((steps, width))
    for t in range(steps):
        n = active[t]
        now = model.emit[table[t, :n]] * (model.start if t == 0 else forward[t - 1, :n] @ model.move)
        scale[t, :n] = now.sum(axis=1)
        forward[t, :n] = now / scale[t, :n, None]
    backward, moves = np.ones((width, STATES)), np.zeros((STATES, STATES))
    emissions = np.zeros((CLASSES, STATES))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        state = forward[t, :n] * backward[:n]
        for k in range(STATES):
            emissions[:, k] += np.bincount(table[t, :n], state[:, k], CLASSES)
        if t:
            ahead = model.emit[table[t, :n]] * backward[:n] / scale[t, :n, None]
            moves += model.move * (forward[t - 1, :n].T @ ahead)
            backward[:n] = ahead @ model.move.T
    return (forward[0] * backward).sum(axis=0), moves, emissions


def _normalised(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, corpus: np.ndarray) -> Hmm:
    """The M step; priors keep every probability above zero."""
    starts, moves, emissions = starts + 1, moves + 0.1, emissions + PRIOR * corpus[:, None]
    return Hmm(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def train_hmm(encoded: DataFrame, vocabulary: Vocabulary, first_pieces: int = 2_000, first_rounds: int = 25, rounds: int = 2) -> Hmm:
    """Fit to encoded texts: ``first_rounds`` over one piece each of about ``first_pieces`` of them, from a hashed
    place in the text, to tell the states apart; then ``rounds`` over all texts."""
    corpus = vocabulary.class_mass / vocabulary.class_mass.sum()
    picked = hashed_sample(encoded.select("doc_id", "n_tokens", "classes"), first_pieces)
    first = F.pmod(F.xxhash64(F.lit("piece"), "doc_id"), F.greatest(F.col("n_tokens") - PIECE + 1, F.lit(1))).cast("int")
    piece = F.substring("classes", 2 * first + 1, F.lit(2 * PIECE))
    start = [classes_of(p).astype(np.int64) for _, p in sorted(picked.select("doc_id", piece).collect(), key=lambda r: (r[0] or 0, r[1]))]
    rng = np.random.default_rng(5)
    model = _normalised(
        np.zeros(STATES), np.eye(STATES) * 9 + 0.2, 1e3 * corpus[:, None] * rng.gamma(1.0, 1.0, (CLASSES, STATES)), corpus / PRIOR
    )
    for _ in range(first_rounds if start else 0):
        model = _normalised(*expected_counts(start, model), corpus)

    for _ in range(rounds):
        current = model

        def collect(batches: Iterator[pa.RecordBatch], model: Hmm = current) -> Iterator[pa.RecordBatch]:
            total, waiting = np.zeros(STATES + STATES * STATES + CLASSES * STATES), []

            def add() -> None:
                if waiting:
                    total[:] += np.concatenate([x.ravel() for x in expected_counts(waiting, model)])
                    waiting.clear()

            for batch in batches:
                for packed in batch.column(0):
                    classes = classes_of(packed.as_py())
                    waiting += [classes[k : k + PIECE] for k in range(0, len(classes), PIECE)]
                    if len(waiting) >= 2_000:
                        add()
            add()
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

        counted = encoded.select("classes").mapInArrow(collect, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(STATES + STATES * STATES + CLASSES * STATES)
        total[counted["at"]] = counted["n"]
        starts, moves, emissions = np.split(total, [STATES, STATES + STATES * STATES])
        model = _normalised(starts, moves.reshape(STATES, STATES), emissions.reshape(CLASSES, STATES), corpus)
    return model


def log_likelihoods(texts: list[np.ndarray], model: Hmm) -> np.ndarray:
    """log10 probability of each sequence of classes, by the scaled forward recursion.

    Texts of like length run together; a batch is limited by its size with the padding.
    """
    out = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]), reverse=True)
    while order:
        size = max(1, CELLS // len(texts[order[0]]))
        now, order = order[:size], order[size:]
        table, active = _padded([texts[k] for k in now])
        result, state = np.zeros(len(now)), np.zeros((0, STATES))
        for t in range(len(table)):
            n = active[t]
            state = model.emit[table[t, :n]] * (model.start if t == 0 else state[:n] @ model.move)
            scale = state.sum(axis=1)
            result[:n] += np.log10(scale)
            state /= scale[:, None]
        out[now] = result
    return out


def score_texts(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Hmm) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of encoded texts.

    Words that training never saw share one unseen word per class. Scores are log10 probabilities.
    """
    mass = np.log10(vocabulary.class_mass, out=np.zeros(CLASSES), where=vocabulary.class_mass > 0)
    total = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1)))

    @F.pandas_udf("double")
    def likelihood(column: pd.Series) -> pd.Series:
        parts = []
        for begin in range(0, len(column), 1_000):
            sequences = [classes_of(packed) for packed in column[begin : begin + 1_000]]
            parts.append(log_likelihoods(sequences, model) - [mass[classes].sum() for classes in sequences])
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    other = encoded.select("row", F.explode(F.arrays_zip("other_keys", "other_counts")).alias("word"))
    other = other.select("row", F.col("word.other_keys").alias("key"), F.col("word.other_counts").alias("times"))
    looked_up = other.join(counts.select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("other_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("other_log"),
    )
    scored = encoded.select(
        "row", "doc_id", "held_out", "n_tokens", "held_known", "held_log", likelihood("classes").alias("likelihood")
    ).join(looked_up, "row", "left")
    log = F.col("held_log") + F.coalesce("other_log", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("held_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log - F.col("n_tokens") * F.lit(total)).alias("base_score"), (log + F.col("likelihood")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is never learned from."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 1)
    counts = stored(count_words(docs.where("not held_out")))
    vocabulary = build_vocabulary(counts)
    encoded = encode_texts(docs, vocabulary)
    return score_texts(encoded, counts, vocabulary, train_hmm(encoded.where("not held_out"), vocabulary))
