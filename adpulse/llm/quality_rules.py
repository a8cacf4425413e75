"""Quality filtering by a decision list learned from labelled documents.

Sequential covering: a rule is grown as a conjunction of threshold tests on text statistics,
pruned on rows it was not grown on, and kept if nearly all rows it catches there are bad;
then the rows it covers are set aside and the next rule is grown. The list is applied as one
Spark conditional expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import hashed_sample, read_corpus, stored, word_list

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")
#: What rules may test, as SQL over the statistics; all are shares but the first.
FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside any window of ``size`` words that occurs more than once."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            for start in (before, at):
                inside[start : start + size] = 1
    return int(inside.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Values of ``STATISTICS``; all 0 for null."""
    if not text:
        return (0,) * len(STATISTICS)
    words = word_list(text)
    blanks = len(text.encode("utf-8", "replace")) - sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (
        len(words),
        len(text) - blanks,
        len(_SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(_UPPER.findall(text)),
        text.count("!") + text.count("?"),
        len(lines),
    )


@dataclass(frozen=True)
class Rule:
    """Drops a text if every test (feature, is_above, threshold) holds."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        inside = np.ones(len(rows), bool)
        for feature, above, bar in self.tests:
            inside &= (rows[feature] > bar) if above else (rows[feature] <= bar)
        return inside

    def expression(self) -> Column:
        sides = (f"{FEATURES[f]} {'>' if above else '<='} {bar!r}D" for f, above, bar in self.tests)
        return F.expr(" and ".join(sides))


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_tests: int) -> Rule:
    """Add the test with the largest information gain until only bad rows are left."""
    tests: tuple = ()
    inside = np.ones(len(rows), bool)
    while len(tests) < max_tests and (inside & ~bad).any():
        share, best = np.log2(bad[inside].mean()), (0.0, None)
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for bar in np.unique(np.quantile(values[inside], np.linspace(0.005, 0.995, 60))):
                for above in (True, False):
                    now = inside & (values > bar if above else values <= bar)
                    hits = (now & bad).sum()
                    if hits:
                        gain = hits * (np.log2(hits / now.sum()) - share)
                        best = max(best, (gain, (feature, above, float(bar))), key=lambda x: x[0])
        if best[1] is None:
            break
        tests += (best[1],)
        inside = Rule(tests).covers(rows)
    return Rule(tests)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.97, max_rules: int = 12, max_tests: int = 3) -> list[Rule]:
    """An ordered list of rules; two thirds of ``rows`` grow them, one third prunes and judges them."""
    grown_on = np.arange(len(rows)) % 3 != 0
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[grown_on].sum() >= 5:
        rule = _grow(rows[grown_on], bad[grown_on], max_tests)
        rest, rest_bad = rows[~grown_on], bad[~grown_on]

        def worth(r: Rule) -> float:
            inside = r.covers(rest)
            return ((inside & rest_bad).sum() - (inside & ~rest_bad).sum()) / max(inside.sum(), 1)

        options = [Rule(rule.tests[:k]) for k in range(1, len(rule.tests) + 1)]
        if not options:
            break
        rule = max(options, key=worth)
        inside = rule.covers(rest)
        if inside.sum() < 3 or rest_bad[inside].mean() < precision:
            break
        rules.append(rule)
        left = ~rule.covers(rows)
        rows, bad, grown_on = rows[left], bad[left], grown_on[left]
    return rules


def decision(rules: list[Rule]) -> Column:
    """Spark expression over the statistics: false if a rule drops the row, else true."""
    kept = None
    for rule in rules:
        kept = F.when(rule.expression(), False) if kept is None else kept.when(rule.expression(), False)
    return F.lit(True) if kept is None else kept.otherwise(True)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every row of ``docs`` (doc_id, text); null texts count 0."""

    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")

    return docs.select("doc_id", measure("text").alias("s")).select("doc_id", "s.*")


def train_rules(labelled: DataFrame, max_rows: int = 30_000) -> list[Rule]:
    """Learn from statistics and ``quality`` (1 good, 0 bad) of about ``max_rows`` rows, chosen by a hash."""
    picked = hashed_sample(labelled.where("quality in (0, 1)"), max_rows)
    rows = picked.selectExpr("doc_id", "quality", *(f"double({sql}) as {name}" for name, sql in FEATURES.items())).toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True)
    return learn_rules(rows, (rows["quality"] == 0).to_numpy())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep."""
    statistics = stored(document_statistics(read_corpus(spark, data_dir, "documents")))
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    rules = train_rules(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.select(
        "doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & decision(rules)).alias("kept")
    )
