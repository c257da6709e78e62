"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a few templates. Each page scores its containers by the running text they
hold, and votes for the generalised path (tags and classes, digits masked) of the best one. Paths with
a fair share of a host's votes are then used for all its pages, on each page the one that holds most
running text. A page where they hold far less than its own best container keeps that one.
"""

from __future__ import annotations

import collections
import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.session import materialize
from cardinal.sources.tables import read_table

#: Elements whose content is never part of the main text.
DROPPED = frozenset("head script style noscript template nav header footer aside form iframe svg select button "
                    "object canvas dialog".split())
#: Words in a class, id or role that mark such content. An article, or any element of several blocks, that holds most of
#: the page's text is kept all the same: blogs write an article's categories into its class, and layouts say there which
#: columns a page has.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary "
                  "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
                  "newsletter notice notices popup promo related search share sharing sidebar social "
                  "sponsor sponsored subscribe toolbar widget".split())
#: Words that mark what readers wrote, however much it is, unless a class says that the element is a post.
REPLIES = frozenset("comment comments disqus replies respond".split())
POSTS = frozenset("hentry h-entry post type-post entry article".split())
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption hr th thead "
                                "address details summary caption".split())
UNCLOSED = frozenset("li dt dd tr td th".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"<]*"|'[^'<]*'|["'])*+)>""",
                  re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Adverts within a line of text.
_ADVERT = re.compile(r"""\b(?:class|id)\s*=\s*(?:"[^"]*|'[^']*|[^\s"'>]*)(?<![a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo)(?![a-z])""", re.I)
_GOOD = re.compile(r"article|content|entry|main|post|story|text", re.I)
_WORD = re.compile(r"[a-z]+")
LEAST_VOTES = 20  # a path needs one in so many votes of its host
FEW_BLOCKS = 3
FAR_MORE = 2.0  # how many times the text of the host's paths a page's own best container must hold


class Container:
    """An open element: its path, the running text in it, and whether it is left out.

    ``path`` is a digest of the parent's path and the element's own step, so its size does not grow with depth.
    """

    __slots__ = ("tag", "path", "parent", "dropped", "marked", "named", "own", "total", "blocks", "score", "chosen")

    def __init__(self, tag: str, attributes: str, parent: "Container | None"):
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
        words = _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names.values())).lower()) if names else ()
        classes = sorted(re.sub(r"\d+", "0", names.get("class", "")).split())
        self.tag, self.parent, self.own, self.total, self.blocks, self.score, self.chosen = tag, parent, 0, 0, 0, 0.0, False
        self.path = hashlib.md5(((parent.path if parent else "") + "/" + ".".join([tag, *classes])).encode("utf-8", "replace")).hexdigest()
        outer = tag in ("html", "body")
        replies = not outer and not REPLIES.isdisjoint(words) and POSTS.isdisjoint(map(str.lower, classes))
        self.dropped = bool(parent and parent.dropped) or tag in DROPPED or replies
        self.marked = not outer and not MARKS.isdisjoint(words)
        self.named = tag in ("article", "main") or (not outer and bool(_GOOD.search(" ".join(names.values()))))

    def weight(self) -> float:
        return self.score * (1.5 if self.named else 0.5 if self.tag in ("html", "body") else 1.0)


def _judge(containers: list[Container]) -> None:
    """Leave out marked containers, except those that hold the page's text, and score the others.

    Parents come before their children in ``containers``.
    """
    for c in reversed(containers):
        c.total += c.own
        if c.parent:
            c.parent.total += c.total
            c.parent.blocks += c.blocks
    for c in containers:
        whole = (c.named or c.blocks >= FEW_BLOCKS) and 2 * c.total > containers[0].total
        c.dropped = bool(c.parent and c.parent.dropped) or (c.marked and not whole)
    for c in reversed(containers):
        if not c.dropped:
            c.score += c.own
            if c.parent:
                c.parent.score += 0.98 * c.score


def blocks(page: str) -> tuple[list[tuple[Container, str]], list[Container]]:
    """The page's text blocks, each with the container around it, and the containers that are not left out."""
    found, opened = [], collections.Counter()
    top = Container("html", "", None)
    containers = [top]
    parts, linked, in_link, at = [], 0, False, 0
    advert, depth = "", 0  # an inline advert's tag, and how many of that name are open in it

    def flush() -> None:
        nonlocal linked, advert
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            found.append((top, text))
            top.own += max(len(text) - 2 * linked, 0)
            top.blocks += 1
        linked, advert = 0, ""

    def leave() -> None:
        nonlocal top
        opened[top.tag] -= 1
        top = top.parent

    while tag := _TAG.search(page, at):
        if not top.dropped and not advert and tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in BLOCKS and name not in DROPPED:
            if name == advert:
                depth += -1 if closing else 1
                advert = advert if depth else ""
            elif not advert and not closing and name not in VOID and "=" in attributes and _ADVERT.search(attributes):
                advert, depth = name, 1
            continue
        flush()
        if not closing and top.parent and (top.tag == "p" or top.tag == name and name in UNCLOSED):
            leave()  # the end tag may be left out
        if name in VOID or (name not in CONTAINERS and name not in DROPPED and (closing or "=" not in attributes)):
            if closing and name in BLOCKS and top.tag == name and top.parent:
                leave()
            continue
        if closing:
            if opened[name]:
                while top.tag != name:
                    leave()
                leave()
        elif name != "html":
            top = Container(name, attributes, top)
            opened[name] += 1
            if not top.dropped:
                containers.append(top)
    if not top.dropped and not advert:
        parts.append(page[at:])
    flush()
    _judge(containers)
    return found, [c for c in containers if not c.dropped]


def best_path(page: str) -> str | None:
    """The path of the container that holds the page's running text, if it has any."""
    best = max(blocks(page)[1], key=lambda c: (c.weight(), c.path))
    return best.path if best.score > 0 else None


def extract(page: str, paths: list[str]) -> str:
    """The blocks inside the containers at one of ``paths``, or inside the page's own best container."""
    found, containers = blocks(page)
    best = max(containers, key=lambda c: (c.weight(), c.path))
    held = dict.fromkeys(paths, 0.0)
    for c in containers:
        if c.path in held:
            held[c.path] += c.weight()
    path = max(held, key=lambda p: (held[p], p), default=None)
    agreed = path is not None and 0 < best.weight() <= FAR_MORE * held[path]
    for c in containers:
        own = c.path == path if agreed else c is best and best.score > 0
        c.chosen = own or bool(c.parent and c.parent.chosen)
    return "\n".join(text for holder, text in found if holder.chosen)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts = [extract(page.as_py() or "", paths.as_py() or []) for page, paths in zip(part.column("html"), part.column("paths"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments. Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. A null or empty page, or one without
    running text, gives an empty text. Pages without a host in their URL vote together. Repeated rows
    each get a row, other columns are ignored, and an empty table gives no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = materialize(rows.select("host", "html").mapInArrow(_paths, "host string, path string").where("path is not null")
                        .groupBy("host", "path").count(), "main_text")
    chosen = materialize(votes.join(votes.groupBy("host").agg(F.sum("count").alias("votes")), "host")
                         .where(F.col("count") * LEAST_VOTES >= F.col("votes"))
                         .groupBy("host").agg(F.collect_list("path").alias("paths")), "main_text")
    return rows.join(chosen, "host", "left").select("page_id", "url", "html", "paths") \
        .mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, root, "pages"))
