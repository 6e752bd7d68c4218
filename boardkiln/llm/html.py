"""Main text of web pages, by the container that the pages of a host agree on.

Pages of one host share a template, so their articles lie in containers with the same path
of tags and classes.  Each page scores its containers by the text they hold outside links and
votes for the best; Spark counts the votes of each host, and the text is then taken from
the winning path.  A page that has nothing there keeps to its own best container.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boardkiln.llm.tables import read, stage

#: Comments, elements whose content is no text, and tags with their attributes.  An attribute
#: may hold ``>`` in quotes; a tag with an odd number of quotes ends at its first ``>``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<dead>script|style|noscript|template|title|svg|math|iframe|object|select|textarea|button)\b[^>]*+>.*?(?:</(?P=dead)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.I | re.S)
#: An attribute with its value; a quoted value is taken whole, so what looks like an attribute in it is none.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")

#: Tags that can hold an article or set something apart from it.
CONTAINERS = set("body main article section div aside nav header footer form ul ol dl table figure details dialog menu".split())
#: Tags that don't end a paragraph.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: What isn't part of an article, by tag and by a word of its class, id or role.
APART = set("nav aside footer form dialog menu".split())
APART_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo "
                  "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = set("comment comments disqus replies reply respond".split())
SPACE = re.compile(r"\s+")


class Container:
    """``apart`` is first known by tag.  ``words`` are those of its names that may set it apart."""

    def __init__(self, tag: str, path: str, parent: Container | None, apart: bool, words: set[str]):
        self.tag, self.path, self.parent, self.apart, self.words = tag, path, parent, apart, words
        self.size, self.article = 0, False  # characters outside links; whether it is or holds the article


def set_apart(containers: list[Container], outside: int) -> None:
    """Decide by names as well, but keep what holds the article or most of the page's text.

    Comments have articles of their own, and often more text than the article, so articles
    count only up to the first container with such a name after it, and comments are kept
    only if they hold nearly all text.  ``outside`` is the size of the text in no container.
    """
    seen = False
    late: set[int] = set()  # in another article, or in a container with a name that began after the first one
    for c in containers:
        above = c.parent
        if above and (id(above) in late or above.tag == "article" or seen and above.words and not above.article):
            late.add(id(c))
        if not c.apart and (c.tag == "main" or c.tag == "article" and id(c) not in late):
            seen = True
            while c and not c.article:
                c.article, c = True, c.parent
    for c in reversed(containers):
        if c.parent and not c.apart:
            c.parent.size += c.size
    total = outside + sum(c.size for c in containers if not c.parent and not c.apart)
    for c in containers:
        most = c.size > total * (0.9 if c.words & COMMENTS else 0.5)
        c.apart = c.apart or bool(c.words) and not c.article and not most or c.parent is not None and c.parent.apart


class Block(NamedTuple):
    path: str
    text: str
    linked: int


def blocks(html: str) -> Iterator[Block]:
    """Paragraphs of a page in order, without what is set apart.  A path is made of tags with their classes, less digits."""
    stack: list[Container] = []
    containers: list[Container] = []
    found: list[tuple[Container | None, Block]] = []
    parts: list[str] = []
    linked = at = 0
    link = False

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            found.append((stack[-1] if stack else None, Block(stack[-1].path if stack else "", text, linked)))
            if stack:
                stack[-1].size += max(len(text) - linked, 0)
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += (m.start() - at) * link
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            link = not m["end"] if tag == "a" else link
            if tag == "br":
                parts.append(" ")
            continue
        close()
        link = False
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            if any(c.tag == tag for c in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m["more"]) if k.lower() in ("class", "id", "role")}
        words = set(re.split(r"[^a-z]+", " ".join(names.values()).lower()))
        parent = stack[-1] if stack else None
        inside = any(c.tag in ("article", "main") for c in stack)
        apart = tag in APART or tag == "header" and not inside
        general = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).lower().split())])
        stack.append(Container(tag, f"{parent.path if parent else ''}/{general}", parent, apart, words & APART_NAMES if tag != "body" else set()))
        containers.append(stack[-1])
    parts.append(html[at:])
    close()
    set_apart(containers, sum(max(len(b.text) - b.linked, 0) for container, b in found if not container))
    yield from (block for container, block in found if not (container and container.apart))


def best_path(page: list[Block]) -> str | None:
    """The container with the most text outside links, and what belongs to it around it.

    A container also gets nine tenths of what those in it hold.  So a long section can win
    over the article that it is a part of; the choice then moves up to an enclosing article
    element, and on to each container that has paragraphs of its own around the choice.
    """
    scores: dict[str, float] = {}
    sizes: dict[str, int] = {}
    own: set[str] = set()
    for block in page:
        size, path = max(len(block.text) - block.linked, 0), block.path
        value = float(size)
        if size:
            own.add(path)
        while path:
            scores[path], sizes[path] = scores.get(path, 0) + value, sizes.get(path, 0) + size
            value, path = value * 0.9, path.rpartition("/")[0]
    best = max(scores, key=lambda p: (scores[p], p), default=None)
    if not best:
        return None
    tags = best.split("/")
    articles = [k for k, t in enumerate(tags) if t.partition(".")[0] == "article"]
    if articles:
        best = "/".join(tags[:articles[0] + 1])
    path = best
    while path := path.rpartition("/")[0]:
        if path in own:
            best = path
        elif sizes[path] > sizes[best]:
            break
    return best


def text_under(page: list[Block], path: str | None) -> str:
    return "\n".join(b.text for b in page if path is not None and (b.path == path or b.path.startswith(f"{path}/")))


@F.arrow_udf(StringType())
def _vote(pages: pa.Array) -> pa.Array:
    return pa.array([best_path(list(blocks(p.as_py() or ""))) for p in pages], pa.string())


@F.arrow_udf(StringType())
def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    out = []
    for html, path in zip(pages, paths):
        page = list(blocks(html.as_py() or ""))
        out.append(text_under(page, path.as_py()) or text_under(page, best_path(page)) or "\n".join(b.text for b in page))
    return pa.array(out, pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the paragraphs of the article, joined by line feeds.

    ``pages`` has ``url, html``.  White space in a paragraph becomes one space.  A null or
    empty page has an empty text.  Pages without a host in their ``url`` vote for nobody
    but themselves.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    votes = pages.select(host.alias("_host"), _vote("html").alias("path")).where("_host is not null and path is not null")
    counts = votes.groupBy("_host", "path").agg(F.count(F.lit(1)).alias("n"))
    winners = stage(counts.groupBy("_host").agg(F.max_by("path", F.struct("n", "path")).alias("_path")), "host-paths")
    return pages.withColumn("_host", host).join(winners, "_host", "left").withColumn(
        "text", _extract("html", "_path")).drop("_host", "_path")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page its main text and the number of its characters."""
    found = extract(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
