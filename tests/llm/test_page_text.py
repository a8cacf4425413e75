"""Main text of pages. The pages are made up for the test."""

from __future__ import annotations

import random
from functools import lru_cache

from adpulse.llm import page_text as P

SCHEMA = "page_id long, url string, html string, lines string"


def texts(spark, rows: list[tuple], parts: int = 4) -> dict[int, str]:
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(parts)
    found = P.extract_text(frame).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    return {r["page_id"]: r["text"] for r in found}


def test_marked_articles():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li>Home<li>More</ul></nav><script>var a = "</p><article>no";</script><p>Outside
    <article id=top><header><h1>Big  &amp;\n news</h1></header><p>One <b>bo</b>ld<br>word &lt;p&gt;&nbsp;<p class='x > y'>Two<!-- <p>no -->
    <div class="shareButtons">Share</div><table><tr><td>a</td><td>b</td></tr></table><aside>no</aside><p hidden>no</p></article>
    <section id="comments"><article>First!</article></section><footer>&copy; me</footer>"""
    assert P.page_lines(page) == (["Big & news", "One bold word <p>", "Two", "a b"], True)
    assert P.page_lines(None) == P.page_lines("") == ([], False)
    assert P.page_lines("a < b > c &amp") == (["a < b > c &"], False)
    assert P.page_lines("<p>open <script> never closed") == (["open"], False)
    assert P.page_lines('<p title="open> text <b>x</b>')[1] is False


def test_neighbours_reveal_furniture(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    own = {k: [words(12), words(3), words(20)] for k in range(60)}
    page = lambda lines: "".join(f"<div>{line}</div>" for line in ["Home", "All our products", *lines, "Rights are reserved by us"])
    rows = [(k, f"https://news.example/{'ab'[k % 2]}/{k}", page(lines)) for k, lines in own.items()]
    # Copies and a near copy under other addresses keep their text, and so do pages of other hosts.
    rows += [(100 + k, f"https://news.example/a/0?copy={k}", page(own[0])) for k in range(30)]
    rows += [(200, "https://news.example/a/10x", page([*own[10][:2], own[10][2] + " more"]))]
    rows += [(300, "https://alone.example/", "<div>Home</div><p>Text"), (301, None, "<p>No address"), (302, "https://[", None)]
    found = texts(spark, rows)
    assert found == texts(spark, rows, parts=1)
    for k, lines in own.items():
        assert found[k] == "\n\n".join(lines)
    assert {found[100 + k] for k in range(30)} == {"\n\n".join(own[0])}
    assert found[200] == "\n\n".join(own[10]) + " more"
    assert (found[300], found[301], found[302]) == ("Home\n\nText", "No address", "")


def test_marked_articles_keep_common_passages(spark):
    page = lambda k: f"<article><p>Text {k} of its own</p><p>All rights reserved.</p></article>"
    found = texts(spark, [(k, f"http://h.example/{k}", page(k)) for k in range(8)])
    assert found == {k: f"Text {k} of its own\n\nAll rights reserved." for k in range(8)}


def test_empty_table(spark):
    assert P.extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.sample(range(12), rng.randint(0, 10)) for _ in range(2))

        @lru_cache(None)
        def longest(i: int, j: int) -> int:
            if i == len(a) or j == len(b):
                return 0
            return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        shared = P.shared_lines(a, b)
        assert len(shared) == longest(0, 0) and shared == sorted(shared)
        places = [b.index(a[k]) for k in shared]
        assert places == sorted(places)
