"""Main text of web pages by deducing the template of their host.

Pages are read as tokens: each text block with the path of tags above it, and
each of these paths. Tokens that occur equally often on the same pages of a host
form an equivalence class; classes that span most of its pages are valid. Valid
text blocks are the template's fixed text, also inside articles, and the paths
nest what is left into the template's slots. Each slot is judged by what it holds
on all pages of the host:

* Named containers ("sidebar", "comments") are left out, unless they hold the
  article or nearly all text: names also tell how a page is laid out
  ("no-sidebar", "comments-open").
* A slot that is filled several times over, each time with several blocks, and
  ends the element around it is a list of records, such as readers' comments under
  any name. It is left out unless it holds most of the text.

Fixed text that makes up most of an article is no template: the whole article is
a copy, as when a page is published twice, and stays. So do headings in articles.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

# A class is valid from so many pages and this share of its host's pages on.
MIN_PAGES = 5
MIN_SHARE = 0.5
# A named container holds the main text if it has over half of the text of its host's pages with such a
# container, and what stands in no named container is less than this share.
MAX_PLAIN_SHARE = 0.2

# An open bracket ends an unfinished tag, so that each is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>", re.I | re.S)
_UNFINISHED = re.compile(r"<[a-z/!][^>]*$", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr",
}
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "head"}
_PAGE_TAGS = {"html", "body", "main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Deeper tags stand beside each other, as in browsers.
_MAX_DEPTH = 512
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


@dataclass(eq=False)
class _Element:
    tag: str
    path: str
    named: bool
    aside: bool
    container: str = ""
    chars: int = 0


@dataclass
class Block:
    """A text block and the elements around it, outermost first."""

    around: list[_Element]
    text: str

    @property
    def mark(self) -> int:
        return _mark(self.around[-1].path if self.around else "", self.text)

    @property
    def aside(self) -> bool:
        return any(x.aside for x in self.around)

    @property
    def containers(self) -> list[str]:
        return [x.container for x in self.around if x.container]

    @property
    def in_article(self) -> bool:
        return any(x.tag == "article" for x in self.around)

    @property
    def heading(self) -> bool:
        return any(x.tag in _HEADINGS for x in self.around)


def text_blocks(page: str) -> list[Block]:
    """Text blocks in page order.

    Tags that are never closed end with the tag around them; an open paragraph
    ends where the next block begins. References are decoded after markup is
    taken away, so they never count as markup. Elements around the longest
    article or a main element are no named containers.
    """
    stack: list[_Element] = []
    parts: list[str] = []
    blocks: list[Block] = []
    articles: list[tuple[_Element, list[_Element]]] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(stack.copy(), text))
            for x in stack:
                x.chars += len(text)

    for found in _TOKEN.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if found[2]:
            places = [i for i, x in enumerate(stack) if x.tag == tag]
            if places:
                del stack[places[-1] :]
        elif tag not in _VOID:
            if stack and (stack[-1].tag == "p" or len(stack) == _MAX_DEPTH):
                stack.pop()
            # Numbers in names tell pages or posts apart, not kinds of containers.
            names = re.sub(r"\d+", "0", " ".join(x.strip("\"'") for x in _NAMES.findall(found[4] or "")).lower())
            in_article = any(x.tag == "article" for x in stack)
            label = f"{tag}.{names}" if names else tag
            element = _Element(
                tag, f"{stack[-1].path}/{label}" if stack else label, bool(names) and tag not in _PAGE_TAGS,
                tag in _ASIDE_TAGS and not (tag == "header" and in_article))
            if element.named and _ASIDE_NAMES.search(names):
                element.container = " ".join([tag, *sorted({x for x in names.split() if _ASIDE_NAMES.search(x)})])
            if tag in ("article", "main"):
                articles.append((element, stack.copy()))
            stack.append(element)
    rest = page[at:]
    last = rest.rfind("<")
    parts.append(rest[:last] if last >= 0 and _UNFINISHED.match(rest, last) else rest)
    end_block()
    longest = max((x for x, _ in articles if x.tag == "article"), key=lambda x: x.chars, default=None)
    for element, around in articles:
        if element is longest or element.tag == "main":
            for x in around:
                x.container, x.named = "", False
    return blocks


def _mark(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}".encode("utf-8", "replace")) - (1 << 63)


def _container_rows(blocks: list[Block]) -> Iterator[tuple]:
    """Each named container's mark and characters, those in no named container, and those of the page."""
    chars: Counter[str] = Counter()
    for block in blocks:
        if not block.aside:
            chars[block.containers[-1] if block.containers else ""] += len(block.text)
    return (("container", _mark(x, ""), 1, n, chars[""], chars.total()) for x, n in list(chars.items()) if x)


def _record_rows(blocks: list[Block]) -> Iterator[tuple]:
    """Slots that may be lists of records: their mark, number of records, characters, and those of the page.

    Each record has several blocks and no heading. All records of a page follow each other and end the element
    around them; records between other text belong to that text.
    """
    inside = [b for b in blocks if not b.aside]
    total = sum(len(b.text) for b in inside)
    records: dict[str, set[int]] = {}
    sizes: Counter[str] = Counter()
    chars: Counter[str] = Counter()
    excluded = set()
    parents: dict[str, int] = {}
    latest: dict[int, str] = {}
    for block in inside:
        parent = 0
        for x in [*block.around, None]:
            path = x.path if x else ""
            before = latest.setdefault(parent, path)
            if before != path:
                excluded.add(before)
                latest[parent] = path
            if x and x.named:
                records.setdefault(path, set()).add(id(x))
                sizes[path] += 1
                chars[path] += len(block.text)
                if block.heading or parents.setdefault(path, parent) != parent:
                    excluded.add(path)
            parent = id(x)
    return (
        ("records", _mark(path, ""), len(found), chars[path], 0, total) for path, found in records.items()
        if path not in excluded and sizes[path] >= 2 * len(found))


def page_tokens(pages: DataFrame) -> DataFrame:
    """Tokens of each ``page`` of a ``host``, and its slots.

    Rows of ``kind`` "token" are paths and text blocks with their count ``n``. Rows of
    kind "container" and "records" are slots with ``n`` elements of ``chars``
    characters; the page has ``total``, of them ``plain`` in no named container.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, page, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks = text_blocks(source)
                counts = Counter(
                    t for b in blocks for t in (_mark(b.around[-1].path if b.around else "", ""), b.mark))
                rows += [(host, page, "token", token, n, None, None, None) for token, n in counts.items()]
                rows += [(host, page, *found) for found in _container_rows(blocks)]
                rows += [(host, page, *found) for found in _record_rows(blocks)]
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), *[pa.int32()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["host", "page", "kind", "token", "n", "chars", "plain", "total"])

    rows = pages.where("html is not null").select(_host(), F.xxhash64("page_id", "html"), "html")
    return rows.mapInArrow(
        run, "host string, page long, kind string, token long, n int, chars int, plain int, total int")


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Fixed ``template`` tokens of each ``host``, its ``main`` containers and its ``records`` slots.

    The occurrence vector of a token, its count on each page, is hashed as an
    exclusive or over pages, so it is combined before it is shuffled. Classes
    of at least two tokens with the same vector on enough pages are valid.
    """
    found = stored(page_tokens(pages), "page-tokens")
    tokens = found.where("kind = 'token'")
    sizes = tokens.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"))
    classes = vectors.groupBy("host", "vector", "pages").agg(F.collect_set("token").alias("tokens")).where(
        (F.size("tokens") >= 2) & (F.col("pages") >= min_pages))
    valid = classes.join(sizes, "host").where(F.col("pages") >= min_share * F.col("host_pages"))
    templates = valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))
    slots = found.where("kind != 'token'").groupBy("host", "kind", "token").agg(
        F.count("*").alias("pages"), *(F.sum(x).alias(x) for x in ("n", "chars", "plain", "total")))
    most = F.col("chars") > F.col("total") / 2
    main = (F.col("kind") == "container") & most & (F.col("plain") < MAX_PLAIN_SHARE * F.col("total"))
    records = (F.col("kind") == "records") & ~most & (F.col("pages") >= min_pages) & (F.col("n") > F.col("pages"))
    judged = slots.where(main | records).groupBy("host").agg(
        F.collect_list(F.when(main, F.col("token"))).alias("main"),
        F.collect_list(F.when(records, F.col("token"))).alias("records"))
    return templates.join(judged, "host", "full")


def slot_text(blocks: list[Block], template: set[int], main: set[int], records: set[int]) -> str:
    """Text that fills the slots of the main text, one line for each block."""
    kept = [
        b for b in blocks
        if not b.aside and all(_mark(x, "") in main for x in b.containers)
        and not (records and any(x.named and _mark(x.path, "") in records for x in b.around))]
    fixed = [b.mark in template for b in kept]
    article = [(len(b.text), again) for b, again in zip(kept, fixed, strict=True) if b.in_article]
    copied = 2 * sum(n for n, again in article if again) > sum(n for n, _ in article)
    return "\n".join(
        b.text for b, again in zip(kept, fixed, strict=True) if not again or b.in_article and (copied or b.heading))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row.

    Blocks are joined by line ends. NULL and empty pages have an empty text; a
    missing or odd url puts the page under the empty host.
    """
    templates = stored(host_templates(pages), "templates")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host())
    id_type = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            known: dict[str, list[set[int]]] = {}
            hosts, sources = batch.column("host").to_pylist(), batch.column("html").to_pylist()
            for i, (host, source) in enumerate(zip(hosts, sources, strict=True)):
                if host not in known:
                    known[host] = [set(batch.column(x)[i].as_py() or ()) for x in ("template", "main", "records")]
                texts.append(slot_text(text_blocks(source), *known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    return rows.join(templates, "host", "left").mapInArrow(run, f"page_id {id_type}, url string, text string")


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text(spark.read.parquet(f"{location}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
