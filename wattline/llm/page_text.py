"""Main text of web pages, with what a site repeats around it removed.

The pages of one host are merged into a style tree: elements with the same path
of tags, classes and ids are one node.  A node's importance is the entropy of
its presentation (the elements inside it) and of its content over the pages
that have it.  A menu or notice that looks and reads the same everywhere has
none and is cut from every page, whatever its name.  Elements whose tag or name
already says that they are no article text count as unimportant on any page, so
a host with a single page is cleaned too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import write_once

LEAST_IMPORTANCE = 0.2
SALTS = 32  # the cut list of a host is dealt to so many shares of its pages

# Elements that never hold article text.
NO_TEXT = set("nav footer aside form script style noscript template iframe object svg canvas button select menu dialog head".split())
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup"
             " time tt u var wbr".split())
# Elements that end when another of the same row starts, as their end tags may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
KEPT_IN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead blockquote pre figcaption".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
# Words in classes and ids that name parts around an article.
AROUND = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
             " popup modal overlay newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb breadcrumbs pagination"
             " pager sidebar widget widgets share sharing social related recommended recommendations teaser teasers comment comments disqus"
             " respond replies footer copyright masthead search toolbar".split())
COMMENTS = {"comment", "comments", "disqus", "respond", "replies", "teaser", "teasers", "related"}
OWN_PARTS = {"article", "entry", "post", "story", "content", "with", "has", "without", "no"}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>=][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+|=)*+)>|<[!?/][^>]*+>""", re.S)
NAMES = re.compile(r"""(?:^|[\s/"'])(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")


class Element:
    """An element of a page; `blocks` is the range of text blocks inside it."""

    __slots__ = ("parent", "tag", "label", "path", "inside", "around", "holds", "first", "last", "children")

    def __init__(self, parent: Element | None, tag: str, attributes: str, first: int):
        found = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(attributes)} if attributes else {}
        names = f"{found.get('class', '')} {found.get('id', '')}".strip()
        self.parent, self.tag, self.first, self.last = parent, tag, first, first
        self.label = f"{tag} {' '.join(sorted(re.sub('[0-9]+', '#', names).split()))}" if names else tag
        self.path = xxhash.xxh64_intdigest(self.label, parent.path if parent else 0)
        words = {w.lower() for w in PARTS.findall(names)} if names else set()
        inside = parent is not None and parent.inside
        self.inside = inside or tag in ("article", "main")
        if tag in ("html", "body"):
            self.around = False
        elif tag in ("article", "main"):
            self.around = bool(words & COMMENTS)
        else:
            self.around = (tag in NO_TEXT or found.get("role", "").lower() in ROLES or "hidden" in found or found.get("aria-hidden") == "true"
                           or bool(words & AROUND) and not words & {"with", "has", "without", "no"}
                           or (tag == "header" or "header" in words) and not inside and not words & OWN_PARTS)
        self.holds, self.children = False, []


class Page:
    """The elements of a page and its text blocks, each with the element it stands in."""

    def __init__(self, html: str | None):
        self.elements, self.blocks, self.owners = [], [], []
        self._pieces: list[str] = []
        self._tags: Counter[str] = Counter()  # of the open elements
        self._open = [self._add(None, "html", "")]
        self._read(html or "")
        for element in reversed(self.elements):
            if element.tag in ("article", "main") and not element.around or element.holds:
                if element.parent:
                    element.parent.holds = True
            if element.parent:
                element.parent.last = max(element.parent.last, element.last)

    def _add(self, parent: Element | None, tag: str, attributes: str) -> Element:
        element = Element(parent, tag, attributes, len(self.blocks))
        if parent:
            parent.children.append(element.label)
        self.elements.append(element)
        return element

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._pieces)).split()) if self._pieces else ""
        self._pieces.clear()
        if text:
            self.blocks.append(text)
            self.owners.append(self._open[-1])

    def _close(self, count: int) -> None:
        """Leaves only the first `count` open elements open."""
        for element in self._open[count:]:
            element.last = len(self.blocks)
            self._tags[element.tag] -= 1
        del self._open[count:]

    def _read(self, html: str) -> None:
        at = 0
        while found := TOKEN.search(html, at):
            if found.start() > at:
                self._pieces.append(html[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in INLINE and not (tag in ("span", "a") and NAMES.search(found[3])):
                if tag in ("br", "img"):
                    self._pieces.append(" ")
                continue
            block = tag not in INLINE
            if block:
                self._end_block()
            if found[1]:
                self._end(tag, block)
                continue
            if tag in RAW:
                ending = re.compile(f"</{tag}", re.I).search(html, at)
                at = ending.start() if ending else len(html)
                continue
            if tag in ("html", "body") and not found[3].strip() and any(e.tag == tag for e in self._open):
                continue
            if block:
                self._implied_ends(tag)
            if tag not in VOID:
                self._start(tag, found[3], block)
        self._pieces.append(html[at:])
        self._end_block()
        self._close(1)
        self._open[0].last = len(self.blocks)

    def _start(self, tag: str, attributes: str, block: bool) -> None:
        element = self._add(self._open[-1], tag, attributes)
        if not block and element.around:  # a named inline part: set apart from the text it stands in
            self._end_block()
        if block or element.around:
            self._open.append(element)
            self._tags[tag] += 1

    def _end(self, tag: str, block: bool) -> None:
        for k in range(len(self._open) - 1, 0, -1) if self._tags[tag] else ():
            if self._open[k].tag == tag:
                if not block:
                    self._end_block()
                self._close(k)
                return
            if not block:
                return

    def _implied_ends(self, tag: str) -> None:
        ended, limit = ENDED_BY.get(tag, set()), KEPT_IN.get(tag, {"table"})
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == "p" or self._open[k].tag in ended:
                self._close(k)
                if tag not in ENDED_BY:
                    return
            elif self._open[k].tag in limit or tag not in ENDED_BY:
                return

    def nodes(self) -> Iterator[tuple[int, int, int]]:
        """(path, presentation, content) of every node of the style tree that could be cut."""
        read = list(accumulate(map(xxhash.xxh64_intdigest, self.blocks), initial=0))
        found: dict[int, tuple[list[str], list[str]]] = {}
        for element in self.elements[1:]:
            plain = element.tag in TEXT_TAGS and element.label == element.tag
            if not (plain or element.around or element.holds or element.tag in ("body", "article", "main")):
                looks, reads = found.setdefault(element.path, ([], []))
                looks += [*element.children, "/"]
                reads.append(str(read[element.last] - read[element.first]))
        for path, (looks, reads) in found.items():
            yield path, xxhash.xxh64_intdigest("\n".join(looks)), xxhash.xxh64_intdigest("\n".join(reads))

    def text(self, cut: set[int] = frozenset()) -> str:
        """The blocks outside of unimportant branches; of these only the article's, if it holds most of them."""
        ranks: dict[int, int] = {}
        for element in self.elements:
            above = ranks[id(element.parent)] if element.parent else 0
            gone = element.around and not element.holds or element.path in cut or above < 0
            ranks[id(element)] = -1 if gone else max(above, {"main": 1, "article": 2}.get(element.tag, 0))
        kept = [(ranks[id(owner)], block) for owner, block in zip(self.owners, self.blocks) if ranks[id(owner)] >= 0]
        if not kept and cut:
            return self.text()
        total = sum(len(block) for _, block in kept)
        for least in (2, 1, 0):
            blocks = [block for rank, block in kept if rank >= least]
            if 2 * sum(map(len, blocks)) >= total:
                return "\n\n".join(blocks)
        return ""


def page_host(url: F.Column) -> F.Column:
    """The host of an address in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, pages, importance) of the nodes that pages (url, html) of one host have in common.

    The importance is the mean of two entropies over the node's pages, one of
    its presentation and one of its content: 0 if all are the same, 1 if all
    differ or there is only one page.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *(x - (1 << 63) for x in node)) for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
                    for node in Page(html).nodes()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(schema.types)], schema=schema)

    schema = pa.schema({"host": pa.string()} | dict.fromkeys(("path", "looks", "reads"), pa.int64()))
    nodes = pages.select(page_host(F.col("url")).alias("host"), "html").mapInArrow(read, "host string, path long, looks long, reads long")
    seen = nodes.select("host", "path", F.posexplode(F.array("looks", "reads")).alias("kind", "value"))
    counts = seen.groupBy("host", "path", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total))
    each = counts.groupBy("host", "path", "kind").agg(total.alias("pages"), F.when(total > 1, entropy).otherwise(1.0).alias("entropy"))
    return each.groupBy("host", "path").agg(F.first("pages").alias("pages"), F.avg("entropy").alias("importance"))


def main_texts(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """(page_id, url, text) of every page (page_id, url, html): its blocks joined by an empty line.

    A null or empty html, or one without article text, gives an empty text.
    Pages without a url count as one host.  Repeated rows stay repeated.
    """
    # The unimportant nodes of a host are few, as its pages share them.
    cut = style_tree(pages).where(F.col("importance") < least).groupBy("host").agg(F.collect_list("path").alias("cut"))
    shares = F.sequence(F.lit(0), F.lit(SALTS - 1))
    rules = write_once(cut, "page-branches").select("host", "cut", F.explode(shares).alias("share"))
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    rows = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host"), share.alias("share"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html).text({x + (1 << 63) for x in cut or ()}) for html, cut in zip(batch["html"].to_pylist(), batch["cut"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    found = rows.join(rules, ["host", "share"], "left").select("page_id", "url", "html", "cut")
    return found.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    found = main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
