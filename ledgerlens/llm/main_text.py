"""The main text of web pages, without the parts that a site repeats.

Two kinds of element go: those that say what they are (menus, footers, adverts,
forms, comments), and those that recur. For the second, every element's subtree is
hashed, the hashes are counted for each host, and subtrees found on many different
pages of a host are taken for its template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import batches
from ledgerlens.llm.url_rules import host_of
from ledgerlens.session import work_path

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I)
        for t in ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot "
    "thead tr ul caption option".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tfoot tr figure figcaption".split())
_BODY = frozenset(("html", "body", "article", "main"))
_BODY_MARKS = frozenset(("article", "main", "h1"))
# Elements that are never main text, and words in class, id or role that say the same of any element.
_ASIDE = frozenset("script style template noscript svg math canvas object iframe nav footer aside form button select "
                   "textarea input dialog menu head title audio video noembed noframes search".split())
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay sidebar sidebars aside menu menus nav navbar navigation breadcrumb "
    "breadcrumbs footer comment comments disqus respond reply replies related recommended share sharing social newsletter "
    "subscribe subscription signup login search toolbar pagination pager widget widgets complementary contentinfo skip".split())
_TOP_WORDS = frozenset("header masthead topbar".split())
# Beside an aside word in a class name, these say that the element lies next to the aside, or how it is laid out.
_WRAPPER_WORDS = frozenset("has no not with without layout wrapper page content main".split())


@lru_cache(maxsize=10_000)
def _name_words(names: str) -> tuple[frozenset[str], frozenset[str]]:
    """The words in class names and the like, but for names of wrappers; and those of names of one word."""
    parts = [frozenset(re.findall(r"[a-z]+", name)) for name in names.split()]
    return frozenset().union(*(p for p in parts if not p & _WRAPPER_WORDS)), frozenset().union(*(p for p in parts if len(p) == 1))


class Page:
    """A page's elements, in order, with what is needed to tell main text from the rest.

    ``hashes`` are of whole subtrees: tag, class names and text, from the leaves up.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.aside, self.hashes, self.chars = ["#page"], [0], [False], [0], [0]
        self.holds_body = [False]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text), None for the edge of a block
        self._parts: list[list[bytes]] = [[b""]]
        self._stack = [0]
        self._read(source)
        while self._stack:
            self._close()
        self._free_body()

    def _read(self, source: str) -> None:
        at, n = 0, len(source)
        while at < n:
            tag = _TAG.search(source, at)
            self._text(source[at:tag.start() if tag else n])
            if not tag:
                return
            at = max(tag.end(), at + 1)
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name in _BLOCK:
                self.pieces.append((self._stack[-1], None))
            elif name == "br" or name in ("td", "th"):
                self.pieces.append((self._stack[-1], " "))
            if tag[1]:
                self._end(name)
                continue
            self._start(name, tag[3] or "")
            if name in _RAW:
                end = _RAW[name].search(source, at)
                at = end.start() if end else n

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK:
            self._end_implied("p")
        if name in ("li", "tr", "dt", "dd", "option"):
            self._end_implied(name)
        words = " ".join(m[1] for m in _NAMES.finditer(attributes)).lower()
        self.tags.append(name)
        self.parents.append(self._stack[-1])
        self.aside.append(self._is_aside(name, *_name_words(words)))
        self.hashes.append(0)
        self.chars.append(0)
        self.holds_body.append(name in _BODY_MARKS)
        self._parts.append([name.encode(), words.encode("utf-8", "replace")])
        self._stack.append(len(self.tags) - 1)
        if name in _VOID:
            self._close()

    def _is_aside(self, name: str, words: frozenset[str], single: frozenset[str]) -> bool:
        if name in ("html", "body", "main"):
            return False
        if name in _ASIDE or "hidden" in single:
            return True
        if name == "article":
            return bool(words & {"comment", "comments", "reply"})
        if name == "header" or words & _TOP_WORDS:  # inside an article, it holds the article's title
            return not any(self.tags[i] in ("article", "main") for i in self._stack)
        if (name in _PROSE or name == "section") and any(self.tags[i] in ("article", "main") for i in self._stack):
            words = single  # a "share-price" in an article is no button for sharing
        return bool(words & _ASIDE_WORDS)

    def _free_body(self) -> None:
        """Makes the wrappers of the article plain containers, where they would take all of it away."""
        lost = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            lost[i] = lost[self.parents[i]] or self.aside[i]
        for marks in (("article", "main"), ("h1",)):
            bodies = [i for i in range(1, len(self.tags)) if self.tags[i] in marks and not self.aside[i]]
            if bodies:
                if all(lost[i] for i in bodies):
                    i = max(bodies, key=lambda i: self.chars[i])
                    if all(self.tags[j] == "form" or self.tags[j] not in _ASIDE for j in self._above(i)):
                        for j in self._above(i):
                            self.aside[j] = False
                return

    def _above(self, i: int) -> list[int]:
        found = []
        while i:
            i = self.parents[i]
            found.append(i)
        return found

    def _end_implied(self, name: str) -> None:
        """A new block ends an open paragraph or item that no other container holds."""
        for i in reversed(self._stack):
            if self.tags[i] == name:
                return self._end(name)
            if self.tags[i] in _BLOCK:
                return

    def _end(self, name: str) -> None:
        if any(self.tags[i] == name for i in self._stack[1:]):
            while self.tags[self._stack[-1]] != name:
                self._close()
            self._close()

    def _close(self) -> None:
        i = self._stack.pop()
        self.hashes[i] = xxhash.xxh64_intdigest(b"\0".join(self._parts[i])) - (1 << 63)
        self._parts[i] = []
        if i:
            up = self.parents[i]
            self._parts[up].append(self.hashes[i].to_bytes(8, "little", signed=True))
            self.chars[up] += 0 if self.aside[i] else self.chars[i]
            self.holds_body[up] |= self.holds_body[i]

    def _text(self, text: str) -> None:
        if text:
            i = self._stack[-1]
            self.pieces.append((i, text))
            text = " ".join(text.split())
            self._parts[i].append(text.encode("utf-8", "replace"))
            self.chars[i] += len(text)

    def repeatable(self) -> dict[int, tuple[int, int]]:
        """Elements that may belong to a site's template: their hashes, and what they are found beside.

        Not among them: the article and what holds it, and the paragraphs in it. Most
        are found beside the page as a whole. One with half of the page's text may be
        the body itself, on pages that are nearly copies; it is found beside the
        articles and main headings around it, and without any it is left out.
        """
        inside, lost, found, large, bodies = [False] * len(self.tags), [False] * len(self.tags), {}, [], []
        for i in range(1, len(self.tags)):
            up, tag = self.parents[i], self.tags[i]
            lost[i] = lost[up] or self.aside[i]
            inside[i] = inside[up] or tag in ("article", "main")
            if lost[i] or not self.chars[i]:
                continue
            if tag in _BODY_MARKS:
                bodies.append(i)
            if tag in _BLOCK and tag not in _BODY and not self.holds_body[i] and not (inside[i] and tag in _PROSE):
                found[i] = self.hashes[i], self.hashes[0]
                if 2 * self.chars[i] >= self.chars[0]:
                    large.append(i)
        for i in large:
            around, up = set(), i
            while up:
                up = self.parents[up]
                around.add(up)
            beside = [self.hashes[j].to_bytes(8, "little", signed=True) for j in bodies if j not in around]
            if beside:
                found[i] = self.hashes[i], xxhash.xxh64_intdigest(b"".join(beside)) - (1 << 63)
            else:
                del found[i]
        return found

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The text of all elements but asides and those in the template, a line for each block."""
        gone = list(self.aside)
        if template:
            for i, (code, _) in self.repeatable().items():
                gone[i] = gone[i] or code in template
        for i in range(1, len(gone)):
            gone[i] = gone[i] or gone[self.parents[i]]
        blocks, block = [], []
        for i, piece in [*self.pieces, (0, None)]:
            if piece is None:
                blocks.append(" ".join(html.unescape("".join(block)).split()))
                block = []
            elif not gone[i]:
                block.append(piece)
        return "\n".join(b for b in blocks if b)


def find_templates(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """host, source and template: which subtrees of a page recur over its host's pages.

    ``source`` is the hash of the page's html. A subtree counts when it is on at least
    ``min_pages`` different pages of the host, however many the host has, since the
    sections of a large site have their own menus and notices; copies of a page count
    once. Each list has hashes of its own page only; pages without any have no row.
    """
    spark = pages.sparkSession
    schema = pa.schema([("host", pa.string()), ("source", pa.int64()), ("beside", pa.int64()), ("subtree", pa.int64())])

    def subtrees(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in parts:
                for host, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    page = Page(text.as_py() or "")
                    for code, beside in set(page.repeatable().values()):
                        yield host, source, beside, code

        yield from batches(rows(), schema)

    path = work_path(spark, "subtrees", fresh=True)
    (pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("source"), "html")
     .mapInArrow(subtrees, "host string, source long, beside long, subtree long").write.parquet(path))
    found = spark.read.parquet(path)
    path = work_path(spark, "common-subtrees", fresh=True)
    (found.select("host", "beside", "subtree").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
     .filter(F.col("n") >= min_pages).select("host", "subtree").write.parquet(path))
    return (found.join(spark.read.parquet(path), ["host", "subtree"])
            .groupBy("host", "source").agg(F.collect_set("subtree").alias("template")))


def extract_main_text(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """page_id, url and text, for each row of page_id, url and html.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by line feeds. A null html gives an empty text; pages
    without a host count as one host; repeated rows are extracted alike; other
    columns are ignored.
    """
    spark = pages.sparkSession
    path = work_path(spark, "templates", fresh=True)
    find_templates(pages, min_pages).write.parquet(path)
    templates = spark.read.parquet(path)  # its size is known now, so the pages move only if it is large
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in parts:
                for page_id, url, source, template in zip(*(part.column(i) for i in range(4))):
                    text = Page(source.as_py() or "").text(frozenset(template.as_py() or ()))
                    yield page_id.as_py(), url.as_py(), text

        yield from batches(rows(), schema, lambda row: 64 + 2 * len(row[2]))

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"),
                        F.xxhash64("html").alias("source"))
    return (rows.join(templates, ["host", "source"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))
