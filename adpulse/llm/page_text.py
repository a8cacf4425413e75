"""Main text of web pages: markup tells most of a page's furniture, a neighbouring page tells the rest.

Every page is cut into lines, one per block of text. Elements that name their purpose (menus, footers,
adverts, forms, comments and the like) are left out, and a page that marks its article is reduced to
it. On other pages, what remains may still hold furniture in plain elements. It shows when two pages
of a host are laid side by side: pages are ordered by URL path, each is aligned with its nearest
neighbour by a longest common subsequence of lines, and shared lines are deleted. Lines in a marked
article stay even if another page has them, since articles quote the same passages.

Defined cases: a null page is empty, and a null URL has an empty host and path. Pages of one host with the
same lines are compared once, so copies do not erase each other. Nor do near copies: two pages that share over a
quarter of their prose (lines of some length) say nothing about furniture, and
the neighbour on the other side is asked instead; if it is a copy too, all lines stay. An empty table gives an empty result, and
columns other than those named are ignored. Repeated rows give repeated rows. Lines that occur several times in a page
match in order of occurrence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import read_corpus, stored

#: Elements whose content is never text of the page.
SILENT = "script style template noscript svg iframe object select textarea title button math audio video canvas".split()
#: Elements that end a line before and after them. Others, br included, are part of a line.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements without content, and those that space their neighbours apart within a line.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
SPACED = {"br", "td", "th"}

FURNITURE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "search", "head"}
#: Words in class, id or role that name furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold a whole page and so never count as furniture by their class.
WHOLE = {"html", "body", "main"}

#: Lines of so many characters are prose; menus and labels are shorter.
PROSE = 40

#: A comment, a silent element with its content, or a tag; what is left open runs to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{'|'.join(SILENT)})\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_PURPOSE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)", re.I)


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is not part of the article."""
    if name in FURNITURE_ELEMENTS or (name == "header" and not in_article):
        return True
    if not attributes or name in WHOLE:
        return False
    if _HIDDEN.search(re.sub(r""""[^"]*"|'[^']*'""", "", attributes)):
        return True
    words = " ".join(value for _, value in _PURPOSE.findall(attributes))
    return any(word in FURNITURE_WORDS for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower()))


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """Lines of a page without marked furniture, and whether they are those of a marked article."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    # Open elements as (name, furniture, article); only blocks can be furniture or articles.
    path: list[tuple[str, bool, bool]] = [("", False, False)]

    def end_line() -> None:
        if parts:
            # References are decoded after the tags are gone, so that &lt;p&gt; stays text.
            line = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if line and not path[-1][1]:
                lines.append((line, path[-1][2]))

    at, html = 0, html or ""
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in SPACED:
            parts.append(" ")
        if name not in BLOCKS and name not in ("span", "section"):
            continue
        if name in BLOCKS:
            end_line()
        if token["close"]:
            depth = next((k for k in range(len(path) - 1, 0, -1) if path[k][0] == name), 0)
            if depth:
                del path[depth:]
        elif name not in EMPTY:
            if name in ("p", "li") and path[-1][0] == name:
                path.pop()  # these close themselves
            _, furniture, article = path[-1]
            furniture = furniture or is_furniture(name, token["rest"], article)
            path.append((name, furniture, article or name in ("article", "main")))
    parts.append(html[at:])
    end_line()
    marked = any(article for _, article in lines)
    return [line for line, article in lines if article or not marked], marked


def host_and_path(url: str | None) -> tuple[str, str]:
    found = _ADDRESS.match(url or "")
    return (found[1].lower(), found[2]) if found else ("", url or "")


def shared_lines(page: list[int], other: list[int]) -> list[int]:
    """Positions in ``page`` of a longest common subsequence with ``other``.

    The n-th occurrence of a line matches the n-th one on the other page, which leaves
    at most one match per line, so the subsequence is a longest increasing one.
    """
    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        return [(line, seen.update((line,)) or seen[line]) for line in lines]

    places = {line: place for place, line in enumerate(numbered(other))}
    matches = [(k, places[line]) for k, line in enumerate(numbered(page)) if line in places]
    ends: list[int] = []  # the least last place of an increasing run of each length, and where it is
    heads: list[int] = []
    before = [-1] * len(matches)
    for k, (_, place) in enumerate(matches):
        length = bisect_left(ends, place)
        before[k] = heads[length - 1] if length else -1
        ends[length : length + 1], heads[length : length + 1] = [place], [k]
    run, k = [], heads[-1] if heads else -1
    while k >= 0:
        run.append(matches[k][0])
        k = before[k]
    return run[::-1]


def common_start(a: str, b: str) -> int:
    """Length of the common beginning of two URL paths."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


PAGE = "host string, page_key long, lines array<string>"
SHAPE = "host string, path string, page_key long, marked boolean, line_keys array<long>, sizes array<int>"
SHAPE_FIELDS = pa.schema([
    ("host", pa.string()), ("path", pa.string()), ("page_key", pa.int64()), ("marked", pa.bool_()),
    ("line_keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
])
SHARED = "host string, page_key long, shared array<int>"
SHARED_FIELDS = pa.schema([("host", pa.string()), ("page_key", pa.int64()), ("shared", pa.list_(pa.int32()))])

#: Shared lines are sent to every executor up to so many pages, and joined by a shuffle beyond.
HELD_PAGES = 100_000


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _page_key(lines: list[str], marked: bool) -> int:
    return _key("\n".join(["article" if marked else "page", *lines]))


def read_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pages (url, html) are compared by: hashes and lengths of their lines."""
    for batch in batches:
        rows = []
        for url, html in zip(*batch.columns):
            lines, marked = page_lines(html.as_py())
            host, path = host_and_path(url.as_py())
            rows.append({
                "host": host, "path": path, "page_key": _page_key(lines, marked), "marked": marked,
                "line_keys": [_key(line) for line in lines], "sizes": [len(line) for line in lines],
            })
        yield pa.RecordBatch.from_pylist(rows, SHAPE_FIELDS)


def furniture_by_neighbour(page: dict, neighbours: list[dict | None]) -> list[int]:
    """Lines that ``page`` shares with its nearest neighbour; none if they are copies of one text."""
    near = [other for other in neighbours if other is not None and other["host"] == page["host"]]
    near.sort(key=lambda other: -common_start(page["path"], other["path"]))
    for other in near:
        shared = shared_lines(page["line_keys"], other["line_keys"])
        prose = [size if size >= PROSE else 0 for size in page["sizes"]]
        if 4 * sum(prose[k] for k in shared) <= sum(prose):
            return shared
    return []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """(host, page_key, shared): positions of furniture lines in pages (url, html) that mark no article."""
    shapes = pages.select("url", "html").mapInArrow(read_shapes, SHAPE)
    # Copies meet here, before pages are put in order.
    rest = [c for c in shapes.columns if c not in ("host", "page_key")]
    least = shapes.groupBy("host", "page_key").agg(F.min(F.struct(*rest)).alias("page"))
    order = ["host", "path", "page_key"]
    in_order = least.select("host", "page_key", "page.*").select(*SHAPE_FIELDS.names)
    in_order = stored(in_order.repartitionByRange(*order).sortWithinPartitions(*order))

    def first_and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in _rows(batches):
            first = first or last
        if first:
            yield pa.RecordBatch.from_pylist(
                [{**first, "part": TaskContext.get().partitionId()}, {**last, "part": TaskContext.get().partitionId()}],
                SHAPE_FIELDS.append(pa.field("part", pa.int32())),
            )

    # Two pages of each partition are all that its neighbours need to see.
    edges = [row.asDict() for row in in_order.mapInArrow(first_and_last, SHAPE + ", part int").collect()]
    edges.sort(key=lambda edge: [edge[c] for c in order])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = [edge for edge in edges if edge["part"] < part][-1:]
        after = [edge for edge in edges if edge["part"] > part][:1]
        found, earlier, page = [], None, before[0] if before else None
        for following in chain(_rows(batches), after or [None]):
            if page is not None and not page["marked"] and page.get("part") is None:
                shared = furniture_by_neighbour(page, [earlier, following])
                if shared:
                    found.append({"host": page["host"], "page_key": page["page_key"], "shared": shared})
            earlier, page = page, following
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, SHARED_FIELDS)
                found = []
        yield pa.RecordBatch.from_pylist(found, SHARED_FIELDS)

    return in_order.mapInArrow(compare, SHARED)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page in ``pages`` (page_id, url, html); lines are two line feeds apart."""

    @F.pandas_udf(PAGE)
    def read_page(url: pd.Series, html: pd.Series) -> pd.DataFrame:
        found = [(host_and_path(address)[0], *page_lines(page)) for address, page in zip(url, html)]
        rows = [(host, _page_key(lines, marked), lines) for host, lines, marked in found]
        return pd.DataFrame(rows, columns=["host", "page_key", "lines"])

    shared = stored(find_shared_lines(pages))
    if shared.count() <= HELD_PAGES:
        shared = F.broadcast(shared)
    read = pages.select("page_id", "url", read_page("url", "html").alias("page")).select("page_id", "url", "page.*")
    own = F.filter("lines", lambda line, k: ~F.array_contains(F.coalesce("shared", F.array().cast("array<int>")), k))
    text = F.array_join(own, "\n\n")
    return read.join(shared, ["host", "page_key"], "left").select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_text(read_corpus(spark, data_dir, "pages"))
