"""The main text of web pages, without the site's template.

Every block element outside of a page's articles gets a hash of its whole subtree.
Spark counts with how many different articles of a host each hash occurs; subtrees
that recur with a few of them are the host's template and go, together with
everything that its tag or its class names as menu, advert, notice, form, comment
and the like. Nothing inside an article or main element is ever template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from functools import cached_property, lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerline.llm.common import append_columns, stored

#: With so many different articles of a host, a part of its pages is template.
MIN_ARTICLES = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Small parts such as a heading "Summary" or a cell "Yes" recur in main texts too. Without a link, they only go with what holds them.
SMALL = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup li option summary tbody td tfoot th thead tr".split())
NOT_TEXT = frozenset(
    "head script style noscript template svg annotation annotation-xml iframe object canvas audio video nav footer aside form button select textarea dialog menu search".split()
)
#: Class names, ids and roles, or their last parts, that mark a part of a page as something else than its main text.
NOT_MAIN = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login sidebar menu menubar nav navbar navigation breadcrumb breadcrumbs pagination "
    "pager toolbar footer masthead comment comments commentlist discussion disqus respond replies reply social share sharing related recommended "
    "recommendations widget complementary contentinfo dialog search form hidden".split()
)
#: Elements that hold text itself. Inside an article, their names tell what it is about, unless they are those of adverts, notices and comments.
WORDING = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote figure figcaption table caption tbody thead tfoot tr td th li dt dd span em strong b i a code q mark small".split())
ADDED = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices "
    "comment comments commentlist disqus respond replies reply hidden".split()
)
NO_NAMES: frozenset[str] = frozenset()
#: Those of them under which a page shows articles of others.
OTHERS = frozenset("comment comments commentlist discussion disqus respond replies reply related recommended recommendations".split())
#: Names that begin so tell what a part has beside it or lacks, not what it is.
STATES = frozenset("has with without no".split())
#: An element that opens closes open ones of these tags, unless a container stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body table ul ol dl select td th div section article aside nav header footer main form blockquote".split())


@lru_cache(1 << 16)
def _parts(names: str) -> tuple[str, ...]:
    """The words that names consist of, in lower case."""
    return tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


@lru_cache(1 << 16)
def _marks(names: str) -> frozenset[str]:
    """Class names, ids and roles, each as one word and by its last part."""
    found = (_parts(name) for name in names.split())
    return frozenset(mark for parts in found if parts and parts[0] not in STATES for mark in ("".join(parts), parts[-1]))


class _Page(HTMLParser):
    """Reads a page into flat lists: elements (parents first) and pieces of text with their element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.hashes = ["#page"], [frozenset()], [-1], [b""]
        self.kinds, self.marks, self.in_article = ["#page"], [frozenset()], [False]
        self.spans = [(0, 0)]  # of each element, in texts
        self.texts: list[tuple[int, int, str]] = []
        self._open, self._inside, self._block = [0], {0: []}, 0
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end()
        self.holds = [False] * len(self.tags)  # an article or main element
        self.links = [False] * len(self.tags)
        for i in range(len(self.tags) - 1, 0, -1):
            if self.links[i] or self.tags[i] == "a":
                self.links[self.parents[i]] = True
            if self.holds[i] or self.kinds[i] in ("article", "main"):
                self.holds[self.parents[i]] = True

    def _end(self) -> None:
        element = self._open.pop()
        self.spans[element] = (self.spans[element][0], len(self.texts))
        parts = self._inside.pop(element)
        digest = blake2b(repr((self.tags[element], sorted(self.names[element]), parts)).encode("utf-8", "replace"), digest_size=8).digest()
        self.hashes[element] = digest
        self._inside[self._open[-1]].append(digest)
        self._block += self.tags[element] in BLOCKS

    def _close_back_to(self, tags: frozenset | set) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                while len(self._open) > depth:
                    self._end()
                return
            if tag in CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_back_to({"p"})
            self._block += 1
        if tag in CLOSES:
            self._close_back_to(CLOSES[tag])
        if tag in VOID:
            self.handle_data(" ")
            return
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        names = frozenset(_parts(words)) if words else NO_NAMES
        parent = self._open[-1]
        in_article = self.in_article[parent] or self.tags[parent] == "article"
        # Inside an article, ids name its sections and headings.
        telling = ("class", "role") if in_article else ("class", "id", "role")
        marks = _marks(" ".join(v or "" for k, v in attrs if k in telling)) if names else NO_NAMES
        if any(k == "hidden" for k, _ in attrs):
            names, marks = names | {"hidden"}, marks | {"hidden"}
        self._inside[len(self.tags)] = []
        self.parents.append(parent)
        self.kinds.append("main" if ("role", "main") in attrs else tag)
        self.marks.append(marks)
        self.in_article.append(in_article)
        self.spans.append((len(self.texts), 0))
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(names)
        self.hashes.append(b"")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of foreign markup, "/>" closes nothing

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                while len(self._open) > depth:
                    self._end()
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], self._block, data))
        if words := " ".join(data.split()):
            self._inside[self._open[-1]].append(words)

    @cached_property
    def scopes(self) -> tuple[list[bool], list[bool], list[bool]]:
        """What ``_scopes`` finds while no template is known."""
        return _scopes(self)


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def _boilerplate(page: _Page) -> list[bool]:
    """Which elements their tag or a name marks as something else than main text.

    Names and forms do not count for an article and what holds an article or main
    element, unless the name is one for articles of others and the page has one of
    its own. A form with most of the page's text is the page itself.
    """
    count = len(page.tags)
    size = [0] * count
    if "form" in page.tags:
        for element, _, data in page.texts:
            size[element] += len(data.strip())
        for i in range(count - 1, 0, -1):
            if page.tags[i] == "form" or page.tags[i] not in NOT_TEXT:
                size[page.parents[i]] += size[i]
    others = [False]
    for i in range(1, count):
        others.append(bool(others[page.parents[i]] or page.marks[i] & OTHERS or (page.tags[i] in NOT_TEXT and page.tags[i] != "form")))
    has_own = any(tag == "article" and not other for tag, other in zip(page.tags, others))
    found = [False]
    for i in range(1, count):
        tag, marks = page.tags[i], page.marks[i]
        if tag in NOT_TEXT and tag != "form":
            found.append(True)
        elif page.kinds[i] in ("html", "body", "main"):
            found.append(False)
        elif not page.in_article[i] and (tag == "article" or page.holds[i]):
            found.append(has_own and bool(marks & OTHERS))
        else:
            telling = ADDED if page.in_article[i] and tag in WORDING else NOT_MAIN
            found.append(bool(marks & telling) or (tag == "form" and 2 * size[i] <= size[0]))
    return found


def _removable(page: _Page) -> list[bool]:
    """Which elements can be template: blocks outside of every article and main element that hold none."""
    inside, found = [False], [False]
    for i in range(1, len(page.tags)):
        inside.append(inside[page.parents[i]] or page.kinds[i] in ("article", "main"))
        part = page.tags[i] in BLOCKS and page.tags[i] not in ("html", "body") and (page.links[i] or page.tags[i] not in SMALL)
        found.append(part and not inside[i] and not page.holds[i])
    return found


def _scopes(page: _Page, template: frozenset[int] = frozenset()) -> tuple[list[bool], list[bool], list[bool]]:
    """Which elements are gone, and which of the others are in an article and in a main part."""
    boiler = _boilerplate(page)
    removable = _removable(page) if template else boiler
    gone, article, main = [False], [False], [False]
    for i in range(1, len(page.tags)):
        tag, parent = page.tags[i], page.parents[i]
        gone.append(gone[parent] or boiler[i] or (tag == "header" and not article[parent]) or (removable[i] and _number(page.hashes[i]) in template))
        article.append(not gone[i] and (article[parent] or tag == "article"))
        main.append(not gone[i] and (main[parent] or page.kinds[i] == "main" or "main" in page.names[i]))
    return gone, article, main


def _blocks(texts: Iterable[tuple[int, int, str]]) -> dict[int, str]:
    """Text of every block that has any."""
    found: dict[int, list[str]] = {}
    for _, block, data in texts:
        found.setdefault(block, []).append(data)
    return {block: text for block, parts in found.items() if (text := " ".join("".join(parts).split()))}


def _main_part(page: _Page, template: frozenset[int] = frozenset()) -> tuple[list[tuple[int, int, str]], bool]:
    """The pieces of text that make up the main part, and whether they are all that is left of the body.

    Articles are the main part, or a main element with more text beside its
    articles than all articles have; a page without either has its whole body.
    """
    gone, article, main = _scopes(page, template) if template else page.scopes
    shown = [t for t in page.texts if not gone[t[0]]]
    in_articles = sum(len(data.strip()) for element, _, data in shown if article[element])
    beside = sum(len(data.strip()) for element, _, data in shown if main[element] and not article[element])
    if not in_articles and not beside:
        return shown, True
    scope = main if beside > in_articles else article
    return [t for t in shown if scope[t[0]]], False


def outer_parts(page: _Page) -> set[tuple[int, int]]:
    """Hashes of a page's parts that can be template, each with a hash of the article it stands with.

    On a page without an article element, that is the longest block outside of the
    part, so copies of a page count as one article even if a date on them changes.
    """
    gone, article, _ = page.scopes
    parts = [i for i, can_go in enumerate(_removable(page)) if can_go and not gone[i]]
    if not parts:
        return set()
    own = "\n".join(_blocks(t for t in page.texts if article[t[0]]).values())
    first: dict[int, int] = {}
    for at, (_, block, _) in enumerate(page.texts):
        first.setdefault(block, at)
    blocks = _blocks(t for t in page.texts if not gone[t[0]])
    starts, texts = [first[block] for block in blocks], list(blocks.values())

    def longest(texts: Iterable[str]) -> list[str]:
        return list(accumulate(texts, lambda a, b: max(a, b, key=lambda t: (len(t), t)), initial=""))

    before, after = longest(texts), longest(reversed(texts))[::-1]
    found = set()
    for i in parts:
        low, high = (bisect_left(starts, at) for at in page.spans[i])
        if low < high and (other := own or max(before[low], after[high], key=lambda t: (len(t), t))):
            found.add((_number(page.hashes[i]), _number(blake2b(other.encode("utf-8", "replace"), digest_size=8).digest())))
    return found


def main_text(html: str | None, template: Iterable[int] | None = None) -> str:
    """Main text of a page: its blocks in page order, joined by an empty line.

    White space inside a block becomes one space.
    """
    return "\n\n".join(_blocks(_main_part(_Page(html or ""), frozenset(template or ()))[0]).values())


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _read(pages: DataFrame) -> DataFrame:
    """Read every page once: its ``parts`` that can be template, and its ``text`` unless that depends on them."""
    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        texts, found = [], []
        for html in rows.column("html"):
            page = _Page(html.as_py() or "")
            parts = outer_parts(page)
            pieces, is_body = _main_part(page)
            texts.append(None if is_body and parts else "\n\n".join(_blocks(pieces).values()))
            found.append([{"hash": h, "article": a} for h, a in parts])
        return [pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.struct([("hash", pa.int64()), ("article", pa.int64())])))]

    part = StructType([StructField("hash", LongType()), StructField("article", LongType())])
    read = append_columns(pages, [StructField("text", StringType()), StructField("parts", ArrayType(part))], make)
    return stored(read.withColumn("html", F.expr("if(text is null, html, null)")), "pages-read")


def page_templates(read: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """The template parts of every page whose text depends on them: ``host``, ``page`` (a hash of its html) and ``template``, an array of hashes.

    A part is template if it stands with ``min_articles`` different articles of its
    host. A list is never longer than its page, however many templates the host has.
    """
    parts = read.filter("host <> ''").select("host", F.expr("if(text is null, xxhash64(html), null)").alias("page"), F.explode("parts").alias("part")).select("host", "page", "part.*")
    template = parts.groupBy("host", "hash").agg(F.countDistinct("article").alias("articles")).filter(F.col("articles") >= min_articles)
    shown = parts.filter("page is not null").select("host", "page", "hash").distinct()
    return shown.join(template.select("host", "hash"), ["host", "hash"]).groupBy("host", "page").agg(F.collect_list("hash").alias("template"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; all other columns stay.

    The text is empty for a page that is null or has none; rows that repeat are
    returned as often as they come. Pages without a host in ``url`` have no template.
    A page is parsed once, and again only if it has neither an article nor a main
    element but parts that can be template.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    read = _read(pages.select(F.struct(*others).alias("row"), "html", _host().alias("host")))

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(h, t) for h, t in zip(rows.column("html").to_pylist(), rows.column("template").to_pylist())], pa.string())]

    open_pages = read.filter("text is null").select("row", "html", "host", F.xxhash64("html").alias("page"))
    again = append_columns(open_pages.join(page_templates(read), ["host", "page"], "left"), [StructField("text", StringType())], make)
    return read.filter("text is not null").select("row", "text").union(again.select("row", "text")).select("row.*", "text")


def extract_text(pages: DataFrame) -> DataFrame:
    """Page id, url and main text of every page, as ``with_main_text`` finds it."""
    return with_main_text(pages.select("page_id", "url", "html"))


def page_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
