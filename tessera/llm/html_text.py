"""Extract the main text of web pages by the layout that a host's pages agree on.

Each page scores its containers by the running text below them and votes for the best one's path of
tags and classes, with digits taken out. Spark counts the votes per host, and every page is then read
again through its host's winning path. Pages without that path use their own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.url_filter import url_parts
from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section table tbody td".split())
# Elements that never hold the article's own text.
DROPPED_TAGS = frozenset("aside button dialog footer form head header menu nav select title".split())
# Words in a class, id or role that mark an element as something beside the article.
DROPPED_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
                          "cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo "
                          "related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar".split())
# Words that may stand beside those in a name, as in ``related-posts``; any other word makes it a name of something else.
NAME_PARTS = frozenset("area articles bar block body bottom box button buttons container content form group icons inner item left links list "
                       "main message panel policy post posts primary right section secondary site slot stories thread top unit widget wrapper".split())
# A class that begins with one of these words says something about the layout around it.
LAYOUT_PREFIXES = frozenset("has hide is no show with without".split())
# The start of one of these ends an open element of the listed kinds.
CLOSES = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
          "option": ("option",)}
# A quote opens a value only right after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|=|[^<>=]+)*+)>", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ARTICLES = frozenset(("article", "main"))
TABLE_PARTS = frozenset("table tbody td".split())
# Characters outside links from which a container beside the chosen one counts as running text.
RUNNING_TEXT = 100


class Block(NamedTuple):
    """A piece of running text, the path of containers around it, and its characters in links."""

    path: str
    text: str
    linked: int


class _Mark:
    """An element whose names mark it as beside the article, unless it turns out to hold the article."""

    __slots__ = ("article", "size")

    def __init__(self) -> None:
        self.article, self.size = False, 0


def _beside(names: str) -> bool:
    """Whether one of the names, such as classes, marks an element as something beside the article."""
    words = [re.findall("[a-z]+", name) for name in names.split()]
    return any(w and w[0] not in LAYOUT_PREFIXES and DROPPED_NAMES.intersection(w) and DROPPED_NAMES.union(NAME_PARTS).issuperset(w) for w in words)


class _Element:
    """An open element: its container path, the marks around it and whether its text is dropped or a link."""

    __slots__ = ("tag", "path", "marks", "dropped", "link")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = {k.lower(): v.strip("\"'").lower() for k, v in NAMES.findall(attributes)} if attributes else {}
        classes = re.sub(r"\d+", "", names.get("class", "")).split()
        self.tag = tag
        own = f"{tag}.{classes[0]}" if classes else tag
        inherited = parent.path if parent else ""
        self.path = f"{inherited}>{own}" if tag in CONTAINERS else inherited
        marked = any(map(_beside, names.values()))
        self.marks = parent.marks if parent else ()
        if tag in ARTICLES and not marked:
            for mark in self.marks:
                mark.article = True
        marked = marked and tag not in ("html", "body", "article", "main")
        if marked and tag not in INLINE:
            self.marks = (*self.marks, _Mark())
        # An article's own header holds its headline.
        headline = tag == "header" and any(_tag(p) in ARTICLES for p in inherited.split(">"))
        self.dropped = bool(parent and parent.dropped) or (tag in DROPPED_TAGS and not headline) or (marked and tag in INLINE)
        self.link = bool(parent and parent.link) or tag == "a"


def _pop(stack: list[_Element], tags: tuple[str, ...]) -> None:
    """Close the innermost open element of ``tags`` and all inside it, not reaching out of a container."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in CONTAINERS and not CONTAINERS.intersection(tags):
            return


def _without_marked(blocks: list[Block], marks: list[tuple[_Mark, ...]]) -> list[Block]:
    """The blocks outside marked elements; those with the article or most of the running text count as unmarked."""
    total, found = 0, False
    for block, around in zip(blocks, marks, strict=True):
        size = max(0, len(block.text) - 2 * block.linked)
        total += size
        found = found or (not around and any(_tag(p) in ARTICLES for p in block.path.split(">")))
        for mark in around:
            mark.size += size
    return [b for b, around in zip(blocks, marks, strict=True) if all(m.article or (not found and 2 * m.size > total) for m in around)]


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page that lie in no dropped element, in page order."""
    stack, blocks, marks, parts, links, at = [_Element("html", "", None)], [], [], [], [], 0

    def add(text: str) -> None:
        if text and not stack[-1].dropped:
            parts.append(text)
            if stack[-1].link:
                links.append(text)

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1].path, text, sum(map(len, links))))
                marks.append(stack[-1].marks)
            parts.clear()
            links.clear()

    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            flush()
            if not m[2]:
                _pop(stack, ("p", *CLOSES.get(tag, ())))
        if m[2]:
            _pop(stack, (tag,))
        elif tag not in VOID and tag != "html":
            stack.append(_Element(tag, m[4], stack[-1]))
    add(html[at:])
    flush()
    return _without_marked(blocks, marks)


def _tag(path: str) -> str:
    return path.rpartition(">")[2].partition(".")[0]


def _ancestors(path: str) -> list[str]:
    """The paths around ``path``, from the innermost to '', the whole page."""
    found = []
    while path:
        path = path.rpartition(">")[0]
        found.append(path)
    return found


def best_path(blocks: list[Block]) -> str:
    """The path of the outermost container that adds article text; '' for the whole page.

    An article or main element with half of the running text is taken as it is; several about as long as the
    longest are taken together, by the container around them. Otherwise the way leads
    inwards as long as nothing but links and short asides is left outside, and never into a table.
    """
    scores: dict[str, int] = {}
    own: dict[str, int] = {}
    for path, text, linked in blocks:
        size = max(0, len(text) - 2 * linked)
        own[path] = own.get(path, 0) + size
        while path:
            scores[path] = scores.get(path, 0) + size
            path = path.rpartition(">")[0]
    total = sum(own.values())
    outer = [p for p in scores if _tag(p) in ARTICLES and not any(_tag(q) in ARTICLES for q in _ancestors(p))]
    longest = max((scores[p] for p in outer), default=0)
    several = [p for p in outer if 2 * scores[p] >= longest]
    if len(several) > 1 and 2 * sum(scores[p] for p in several) >= total:
        return commonprefix([[*reversed(_ancestors(p))] for p in several])[-1]
    articles = [p for p, s in scores.items() if _tag(p) in ARTICLES and 2 * s >= total]
    if articles:
        return min(articles, key=lambda p: (p.count(">"), -scores[p], p))
    path = ""
    while not own.get(path):
        inner = sorted((p for p in scores if p.rpartition(">")[0] == path), key=lambda p: (scores[p], p))
        if not inner or _tag(inner[-1]) in TABLE_PARTS or any(scores[p] >= RUNNING_TEXT for p in inner[:-1]):
            break
        path = inner[-1]
    return path


def _widened(blocks: list[Block], path: str) -> str:
    """``path``, or the outermost container around it that has text of its own beside it on this page."""
    own = {b.path for b in blocks if len(b.text) > 2 * b.linked}
    outer = path
    while outer and _tag(outer) not in ARTICLES:
        outer = outer.rpartition(">")[0]
        if outer in own:
            path = outer
    return path


def main_text(blocks: list[Block], path: str) -> str:
    """All blocks below ``path`` in page order; the page's own best path is used where it has none."""
    for chosen in (path and _widened(blocks, path), best_path(blocks)):
        inside = [b.text for b in blocks if chosen and f"{b.path}>".startswith(f"{chosen}>")]
        if inside:
            return "\n\n".join(inside)
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` of every page.

    Null or empty HTML gives an empty text. A page without a host votes with all others of that
    kind. Every row gives one row, repeated and null ids included; other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    plain = pages.select(F.col(id_col), F.col(url_col), F.col(html_col), url_parts(F.col(url_col))[0].alias("_host"))
    vote_schema = StructType([StructField("host", StringType()), StructField("path", StringType())])
    fields = [StructField(id_col, pages.schema[id_col].dataType), StructField(url_col, StringType()),
              StructField("text", StringType()), StructField("n_chars", LongType())]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(read_blocks(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], vote_schema.names)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_blocks(h.as_py() or ""), p.as_py() or "") for h, p in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [f.name for f in fields])

    votes = plain.select("_host", html_col).mapInArrow(vote, vote_schema).where("path != ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    read = plain.join(broadcast_if_small(winners, 200_000, 32 << 20), F.col("_host") == F.col("host"), "left")
    return read.select(id_col, url_col, html_col, "path").mapInArrow(extract, StructType(fields))
