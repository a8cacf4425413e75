"""Corpus operators against brute force, round trips and hand-made odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from adpulse.llm import (
    decontamination,
    hmm,
    langid,
    line_templates,
    mixing,
    pseudonyms,
    quality_rules,
    simhash,
    suffix_dedup,
    toxicity,
)
from adpulse.llm.text import read_corpus
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key int"
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " extra"] + [prose(rng, 9) + " " + texts[2][:90] + " " + prose(rng, 9)]
    texts += [None, "", " \n\t ", "x", "é" * 60, prose(rng, 4000), "### *** 123"]
    return [(k, t, "en" if k % 2 else None, ["b", "a", None, "ä"][k % 4], 0, "x", k) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_equal_brute_force(docs, rows, empty):
    prints = {r[0]: simhash.fingerprint(r[1]) & (1 << 64) - 1 for r in rows}
    root = {k: k for k in prints}
    for a in sorted(prints):  # merge until nothing changes: every id gets the smallest it can reach
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == root
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_golay_keys_meet_within_four_bits():
    rng = np.random.default_rng(1)
    own = rng.integers(-(2**63), 2**63 - 1, 300)
    for bits in range(5):
        other = own.copy()
        for k in range(len(own)):
            for bit in rng.choice(64, bits, replace=False):
                other[k] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
        for a, b in zip(own, other):
            left, right = (set(simhash.segment_keys(np.array([x]))[0].tolist()) for x in (a, b))
            assert left & right


def test_large_buckets_stay_connected():
    near = np.array([0] + [1 << k for k in range(60)], np.int64)  # all within two bits of each other
    links = simhash.links_in_buckets(np.zeros(len(near), np.int32), near, 4)
    assert len(links) == len(near) - 1


def test_repeated_strings_equal_brute_force(docs, rows, empty):
    seen: dict[bytes, int] = {}
    want = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone.update(range(at, at + 50))
        want[doc_id] = bytes(b for k, b in enumerate(data) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert got == want
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_benchmark_hits_equal_brute_force(spark, docs, rows, empty, monkeypatch):
    items = [(0, rows[3][1]), (1, None), (2, rows[70][1]), (3, rows[4][1][5:80]), (4, "amber birch"), (4, "amber birch")]
    windows = []
    for item, text in items:
        words = decontamination.plain_words(text)
        windows += [(str(item), words[k : k + 10]) for k in range(max(1, len(words) - 9)) if words]
    want = {}
    for doc_id, text, *_ in rows:
        words, hit, found = decontamination.plain_words(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        want[doc_id] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    dirty = {k for k, (_, hit, _) in want.items() if hit}
    for bits in (26, 4):  # with few bits, nearly all shingles reach the join
        monkeypatch.setattr(decontamination, "MAP_BITS", bits)
        keyed = docs.select("doc_id", *decontamination.text_keys(), decontamination.count_words(F.col("text")).alias("n_words"))
        found = keyed.join(decontamination.benchmark_hits(docs, benchmark), ["key1", "key2"], "left").collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"] or 0, r["items"] or []) for r in found} == want and len(found) == len(rows)
    kept = decontamination.keep_clean_of_benchmark(docs.withColumn("hit", F.lit(1)), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == want.keys() - dirty and dirty
    assert decontamination.keep_clean_of_benchmark(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.keep_clean_of_benchmark(empty, benchmark).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    mixed = mixing.mix_sources(docs, mixing.n_words(F.col("text"))).select("doc.source", "doc.doc_id", "size", "source_size", "target", "taken").collect()
    assert len(mixed) == len(rows)
    sizes = {r[0]: len((r[1] or "").split()) for r in rows}
    taken, targets = Counter(), {}
    for r in mixed:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    written = mixing.write_out_mix(docs).select(F.sum(mixing.n_words(F.col("text")))).first()[0]
    assert written == sum(taken.values())
    assert mixing.write_out_mix(empty).count() == 0


def test_templates_with_variable_fields_stay_once(spark, empty):
    # Invented log-like lines: a number and a name vary.
    rows = [(k, f"own text {WORDS[k]} is here\nlogin accepted for {WORDS[k]} from host {k} today\nclosing words of {k * 7}", "kept") for k in range(15)]
    rows += [(99, None, "n"), (100, "", "e"), (None, rows[0][1], "no id"), (3, rows[3][1], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    got = line_templates.drop_recurring_lines(docs).select("doc.*", "n_dropped").collect()
    assert len(got) == len(rows)
    logged = [r["doc_id"] for r in got if "login accepted" in (r["text"] or "")]
    assert sorted(x for x in logged if x is not None) == [0] and None in logged
    assert next(r["text"] for r in got if r["doc_id"] == 99) is None
    assert line_templates.keep_own_lines(empty).count() == 0


def lines_left(spark, texts: list[str]) -> list[list[str]]:
    """The lines of each text after recurring ones are dropped."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_templates.drop_recurring_lines(docs).select("doc.doc_id", "doc.text").collect()
    return [text.split("\n") for _, text in sorted(got)]


def test_recurring_lines_go_however_busy_their_leaf_is(spark):
    # Invented lines that all begin alike; a name varies in the letters and is too rare for equal lines.
    notices = ["this is the notice below every single page", "this is the imprint under all our articles"]
    letters = [f"this is the letter signed by {WORDS[k % 15]} yesterday" for k in range(90)]
    own = [f"this is the {a}{b} {b}{a} {a}{b}s {b}{a}s {a}{b}ed" for a in WORDS for b in WORDS if a < b]
    left = lines_left(spark, ["\n".join(notices)] * 12 + letters + own)
    assert left == [notices] + [[""]] * 11 + [letters[:1]] + [[""]] * 89 + [[line] for line in own]
    # One document with many such lines is not many documents.
    assert lines_left(spark, ["\n".join(letters[:15])]) == [letters[:15]]


def test_different_lines_with_the_same_beginning_stay(spark):
    # Invented lines of five and six tokens.
    texts = [f"One of the {word} {word}s{end}" for word in WORDS for end in ("", f" {word}ed")]
    assert lines_left(spark, texts) == [[text] for text in texts]


def test_short_recurring_lines_go(spark):
    # Invented notices; the last has no blanks between its words.
    notices = ["All rights reserved.", "Imprint", "版权所有，未经许可不得转载。"]
    layout = ["", "}", "12"]
    left = lines_left(spark, ["\n".join([word, *notices, *layout]) for word in WORDS])
    assert left == [[WORDS[0], *notices, *layout]] + [[word, *layout] for word in WORDS[1:]]


def test_pseudonyms_keep_format_and_links():
    key = b"test"
    # Invented values; the card number passes its checksum.
    text = "card 4111 1111 1111 1111 or 4111111111111111, born 1984-02-29, call +1 (412) 555-2426, at 192.0.2.7, order 12345"
    new, replaced = pseudonyms.pseudonymise(text, key)
    assert replaced == 5 and new.endswith("order 12345") and len(new.split()) == len(text.split())
    spaced, plain = new[5:24], new[28:44]
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert pseudonyms._luhn_digit(plain[:-1]) == plain[-1]
    assert pseudonyms.pseudonymise("1984-02-30 4111111111111112 999.1.1.1", key)[1] == 0
    assert pseudonyms.pseudonymise(None, key) == (None, 0)
    for size in (2, 10, 97, 1000):
        assert sorted(pseudonyms.feistel(v, size, key, "x") for v in range(size)) == list(range(size))


def test_numbers_beside_others_get_the_same_pseudonym():
    # Invented or published example values.
    values = [
        "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "AT61 1904 3002 3457 3201", "GB29NWBK60161331926819",
        "+1 412 555 2426", "+44 20 7946 0958", "412-555-2426", "(412) 555-2426", "123-45-6789", "1984-02-29", "192.0.2.7",
    ]
    for value in values:
        alone, replaced = pseudonyms.pseudonymise(value, b"test")
        assert replaced == 1 and alone != value
        for before in ("", "980 ", "2024 ", "7 12 ", "AB12 "):
            for after in ("", " 123", " 2031", " 12 7", " EUR", " EURO"):
                assert pseudonyms.pseudonymise(before + value + after, b"test") == (before + alone + after, 1)
    assert pseudonyms.pseudonymise("4111111111111111-123", b"test")[1] == 1
    assert pseudonyms.pseudonymise("12 45 78 23 11 45 90 31 18 22 64", b"test")[1] == 0


def test_repeated_words_equal_brute_force():
    rng = random.Random(2)
    for _ in range(50):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_decision_list_learns_a_threshold():
    import pandas as pd

    rng = np.random.default_rng(4)
    table = pd.DataFrame({f: rng.random(3000) for f in quality_rules.FEATURES})
    bad = ((table["capitals"] > 0.7) | (table["symbols_per_word"] > 0.8)).to_numpy()
    caught = np.zeros(3000, bool)
    for rule in quality_rules.learn_rules(table, bad):
        caught |= rule.covers(table)
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).sum() < 30


def test_forward_recursion_equals_sum_over_paths():
    from itertools import product

    rng = np.random.default_rng(6)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hmm.Hmm(norm(rng.random(hmm.STATES), 0), norm(rng.random((hmm.STATES,) * 2), 1), norm(rng.random((hmm.CLASSES, hmm.STATES)), 0))
    texts = [np.array([5, 9, 2]), np.array([7])]
    for text, got in zip(texts, hmm.log_likelihoods(texts, model)):
        total = 0.0
        for path in product(range(hmm.STATES), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for k in range(1, len(text)):
                p *= model.move[path[k - 1], path[k]] * model.emit[text[k], path[k]]
            total += p
        assert got == pytest.approx(np.log10(total))


def test_models_on_odd_rows(docs, rows, empty):
    model = langid.train_language_model(docs)
    found = {r[0]: r[1] for r in docs.select("doc_id", langid.identify(model, F.col("text"))).collect()}
    assert all(found[r[0]]["lang"] == ("und" if not any(c.isalpha() for c in r[1] or "") else "en") for r in rows)
    assert langid.train_language_model(empty).predict("words")[0] == "und"
    rng = random.Random(8)
    made = [(k, prose(rng, 30) + (" wretched " if k % 3 == 0 else " ") + prose(rng, 30), int(k % 3 == 0)) for k in range(600)]
    scorer = toxicity.train_toxicity_model(docs.sparkSession.createDataFrame(made, "doc_id long, text string, toxic int"))
    calm, insult, odd, none, blank = scorer.scores([f"{prose(rng, 40)} {w} {prose(rng, 40)}" for w in ("amber", "wretched", "wretchedd")] + [None, ""])
    assert insult > 0.5 > calm and odd > calm and none == blank
    assert list(toxicity.train_toxicity_model(empty.withColumn("toxic", F.lit(1))).scores(["x"])) == [0.5]


def test_likelihoods_of_every_row(docs, rows, empty):
    split = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    counts = hmm.count_words(split.where("not held_out"))
    vocabulary = hmm.build_vocabulary(counts)
    encoded = hmm.encode_texts(split, vocabulary)
    model = hmm.train_hmm(encoded.where("not held_out"), vocabulary, rounds=1)
    got = {r["doc_id"]: r for r in hmm.score_texts(encoded, counts, vocabulary, model).collect()}
    words = {r[0]: [*(w.lower() for w in (r[1] or "").split()), "\n"] for r in rows}
    seen = Counter(w for k, text in words.items() if k % 5 != 1 for w in text)
    bottom = np.log10(seen.total() + 0.5 * (len(seen) + 1))
    assert got.keys() == words.keys()
    for k, text in words.items():
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(text), sum(w in seen for w in text), seen.total())
        assert got[k]["base_score"] == pytest.approx(sum(np.log10(seen[w] + 0.5) - bottom for w in text))
        assert np.isfinite(got[k]["score"]) and got[k]["score"] < 0
    nothing = hmm.encode_texts(empty.withColumn("held_out", F.lit(False)), vocabulary)
    assert hmm.score_texts(nothing, counts, vocabulary, hmm.train_hmm(nothing, vocabulary, rounds=1)).count() == 0


def test_words_that_are_not_held_are_joined(docs, rows, monkeypatch):
    monkeypatch.setattr(hmm, "HELD_WORDS", 3)
    test_likelihoods_of_every_row(docs, rows, docs.limit(0))


def test_a_very_long_text_does_not_widen_its_batch(monkeypatch):
    rng = np.random.default_rng(3)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hmm.Hmm(norm(rng.random(hmm.STATES), 0), norm(rng.random((hmm.STATES,) * 2), 1), norm(rng.random((hmm.CLASSES, hmm.STATES)), 0))
    texts = [rng.integers(0, hmm.CLASSES, size=n) for n in (3, 5_000, 1, 40, 40, 2)]
    whole, widths = hmm.log_likelihoods(texts, model), []
    monkeypatch.setattr(hmm, "CELLS", 6_000)
    padded = hmm._padded
    monkeypatch.setattr(hmm, "_padded", lambda pieces: widths.append(len(pieces) * max(map(len, pieces))) or padded(pieces))
    assert np.allclose(whole, hmm.log_likelihoods(texts, model)) and max(widths) <= 6_000


def test_long_addresses_keep_nothing_and_dates_stay_linked():
    import datetime as dt

    key = b"test"
    # Invented addresses and dates.
    local = "christopher.montgomery.featherstonehaugh.department"
    for length in range(1, 6):
        address = f"{local}@{'.'.join(['international-cooperation'] * length)}.example.org"
        other = pseudonyms.pseudonymise(address, key)[0]
        same = sum(a == b for a, b in zip(address, other) if a.isalpha())
        assert len(other) == len(address) and same < 0.2 * len(address) and other[:6] != address[:6]
    for number in range(730_000, 733_000, 7):
        day = dt.date.fromordinal(number)
        iso, dotted, slashed = (
            pseudonyms.pseudonymise(text, key)[0] for text in (day.isoformat(), f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}" if day.day > 12 else f"{day:%d/%m/%Y}")
        )
        new = dt.date.fromisoformat(iso)
        assert dotted == f"{new:%d.%m.%Y}" and slashed == (f"{new:%m/%d/%Y}" if day.day > 12 else f"{new:%d/%m/%Y}")


def test_odd_texts_of_the_other_operators(spark):
    # Numbers that only look like letters, labelled texts without words, blank lines, and a column named like an output.
    made = [(k, prose(random.Random(k), 20), "en") for k in range(20)]
    model = langid.train_language_model(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("½ ² ①", "ª", "12_")] == ["und", "en", "und"]
    blank = spark.createDataFrame([(1, " ", 1), (2, "calm words", 0)], "doc_id long, text string, toxic int")
    assert list(toxicity.train_toxicity_model(blank).scores(["x"])) == [0.5]
    notices = spark.createDataFrame([(k, "This notice is below every page\n\n", 7) for k in range(15)], "doc_id long, text string, epoch int")
    kept = line_templates.keep_own_lines(notices)
    assert kept.count() == 1
    assert mixing.write_out_mix(notices.withColumn("source", F.lit("a"))).select("epoch").distinct().collect()[0][0] == 1


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_texts_of_unknown_languages_are_rejected(spark, sf001, unknown):
    docs = read_corpus(spark, sf001, "documents").where("text is not null and lang is not null")
    docs = docs.select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 3 == 0
    model = langid.train_language_model(docs.where(~held_out & (F.col("lang") != unknown)))
    judged = docs.where(held_out | (F.col("lang") == unknown)).select("lang", langid.identify(model, F.col("text"))["rejected"].alias("no"))
    judged = judged.groupBy((F.col("lang") == unknown).alias("unknown")).agg(F.avg(F.col("no").cast("int"))).collect()
    shares = dict(tuple(r) for r in judged)
    assert shares[True] >= 0.95 and shares[False] <= 0.01
