"""Main text of web pages by their markup and the style tree of their site."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package, staged

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("head script style noscript template nav footer aside form button select textarea svg iframe dialog menu object".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption article main".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ITEMS = set("li dt dd".split())
#: What a block of an article is to it: a heading stays if kept text follows it, an item always.
PLAIN, HEADING, ITEM = 0, 1, 2
#: Whole names in class, id or role that mark an element as no part of the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer header login masthead menu modal nav navbar navigation navigationbar newsletter notice popup promo related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "contentinfo complementary search alert comments-area comment-list comment-respond related-posts share-buttons social-share "
    "cookie-banner cookie-notice site-header site-footer main-navigation".split())
#: Of these, names that parts of an article have too.
OPEN_INSIDE = set("alert banner header login menu notice search".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
LOW_IMPORTANCE = 0.3
FEWEST_PAGES = 4


class Page(HTMLParser):
    """Blocks of text of one page, each with its node and how it is marked up.

    Nodes are numbers made of the tags and classes on the way to an element, without what differs from page to page: ids, classes with digits,
    and the classes of the body and the article, which tell of their number, topic or author.
    Marked elements are left out, except around ``main`` or an article with the page's title. An id
    that repeats a heading below it is an anchor and marks nothing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool, bool, tuple[int, ...], tuple[int, ...]]] = []  # tag, node, skipped, in an article, marks, those around the article
        self.anchors: list[str] = []  # for each mark, the id that alone makes it
        self.void: set[int] = set()  # marks that don't count
        self.found: list[tuple[tuple[int, bool, bool, int, str], tuple[int, ...]]] = []
        self.items = 0  # list items that are open
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._flush()
        #: node, in an article, prose, kind, text
        self.blocks = [block for block, marks in self.found if self.void.issuperset(marks)]

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            tag, node, _, inside, marks, _ = next((x for x in reversed(self.stack) if x[0] not in INLINE), ("", 0, False, False, (), ()))
            kind = ITEM if self.items else HEADING if tag in HEADINGS else PLAIN
            self.found.append(((node, inside, tag in PROSE, kind, text), marks))
            if marks and tag in HEADINGS:
                title = re.findall(r"[^\W_]+", text.lower())
                self.void.update(m for m in marks if re.findall(r"[^\W_]+", self.anchors[m]) == title)

    def _pop(self, index: int) -> None:
        if any(x[0] not in INLINE for x in self.stack[index:]):
            self._flush()
        self.items -= sum(x[0] in ITEMS for x in self.stack[index:])
        del self.stack[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self.text.append(" ")
            return
        if tag not in INLINE:
            self._flush()
            closes = CLOSES.get(tag, {"p"})
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in closes:
                    self._pop(i)
                    break
                if self.stack[i][0] in SCOPES.get(tag, ()) or tag not in SCOPES and self.stack[i][0] not in INLINE:
                    break
        _, above, skipped, inside, marks, around = self.stack[-1] if self.stack else ("", 0, False, False, (), ())
        values = {k: v or "" for k, v in reversed(attrs)}
        named = " ".join(values[k] for k in ("class", "id", "role") if k in values)
        if tag == "main":
            self.void.update(marks)
        elif tag == "h1" and inside:
            self.void.update(around)
        skipped = skipped or tag in SKIPPED or tag == "header" and not inside or "hidden" in values
        if not skipped and named and tag not in ("html", "body", "main"):
            telling = MARKS - OPEN_INSIDE if inside else MARKS
            by_name = not telling.isdisjoint(f"{values.get('class', '')} {values.get('role', '')}".lower().split())
            anchor = values.get("id", "").strip().lower()
            if tag in INLINE:
                skipped = by_name
            elif by_name or anchor in telling and tag not in HEADINGS:
                marks = (*marks, len(self.anchors))
                self.anchors.append("" if by_name else anchor)
        article = tag in ("article", "main")
        alike = [] if article or tag in ("html", "body") else [c for c in values.get("class", "").split() if not re.search("[0-9]", c)]
        if article and not inside:
            around = self.stack[-1][4] if self.stack else ()
        self.items += tag in ITEMS
        self.stack.append((tag, 0 if skipped else _number(f"{above}/{'.'.join([tag, *alike])}"), skipped, inside or article, marks, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop(i)
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.text.append(data)


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def candidate_blocks(html: str) -> list[tuple[int, int, int, bool, bool, bool, int, str]]:
    """Blocks that the markup doesn't rule out: node, presentation, content at that node, whether it is
    prose of an article, whether the node and the content are new on the page, kind, and text.

    If a page marks its article, only that counts.
    """
    blocks = Page(html).blocks
    if any(x[1] for x in blocks):
        blocks = [x for x in blocks if x[1]]
    shape = [0, 0] + [x[0] for x in blocks] + [0]
    out, seen = [], set()
    for i, (node, inside, prose, kind, text) in enumerate(blocks):
        content = _number(f"{node}|{text}")
        out.append((node, _number(f"{shape[i + 1]}|{shape[i + 3]}"), content, inside and prose, node not in seen, content not in seen, kind, text))
        seen |= {node, content}
    return out


def _entropy(blocks: DataFrame, feature: str) -> DataFrame:
    """Entropy of a node's feature over the pages of its host, 1 if all pages differ and 0 if none do."""
    counts = blocks.groupBy("host", "node", feature).agg(F.sum("n").alias("n"))
    total = F.sum("n")
    return counts.groupBy("host", "node").agg(
        total.alias("seen"), F.try_divide(F.log(total) - F.sum(F.col("n") * F.log("n")) / total, F.log(total)).alias(feature))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every row of ``pages``; other columns are ignored.

    The pages of a host are merged into one tree of elements; pages with the same text count once. A
    text at a node is as important as the share of the node's pages that lack it, and is removed
    where that is low. Articles lose such texts at their start and end only, never list items, and
    headings only where no kept text follows. A node is as important as its text or its surroundings
    vary between the pages. Where that is low, all blocks are removed but the prose of articles. A
    block's white space becomes single spaces, and blocks are joined by line feeds. Null and empty
    pages have the empty text. Repeated rows are repeated in the result and count as one page.
    """
    ship_package(pages.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [[dict(zip(("node", "style", "content", "prose", "new_node", "new_content", "kind", "text"), b, strict=True)) for b in candidate_blocks(x or "")] for x in part["html"]]
                yield part.drop(columns="html").assign(page=[_number(" ".join(str(b["content"]) for b in x)) for x in found], blocks=found)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1))
    parsed = staged(pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(
        parse, "page_id long, url string, host string, page long, blocks array<struct<node:long,style:long,content:long,prose:boolean,new_node:boolean,new_content:boolean,kind:int,text:string>>"), "page-blocks")

    parts = ("node", "style", "content", "prose", "new_node", "new_content")
    shapes = F.transform("blocks", lambda b: F.struct(*[b[x].alias(x) for x in parts]))
    pages_once = parsed.where(F.size("blocks") > 0).select("host", "page", shapes.alias("blocks")).dropDuplicates(["host", "page"])
    tree = staged(pages_once.select("host", F.explode("blocks").alias("b")).groupBy("host", *[F.col(f"b.{x}").alias(x) for x in parts[:4]]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("b.new_node").cast("long")).alias("node_pages"), F.sum(F.col("b.new_content").cast("long")).alias("pages")), "site-trees")

    texts = tree.groupBy("host", "node", "content").agg(F.sum("pages").alias("pages"))
    usual = texts.where(F.col("pages") >= FEWEST_PAGES).join(tree.groupBy("host", "node").agg(F.sum("node_pages").alias("node_pages")), ["host", "node"]).where(
        1 - F.col("pages") / F.col("node_pages") < LOW_IMPORTANCE)
    unsure = tree.where(~F.col("prose"))
    importance = _entropy(unsure, "content").join(_entropy(unsure, "style").drop("seen"), ["host", "node"])
    low = importance.where((F.col("seen") >= FEWEST_PAGES) & (F.greatest("content", "style") < LOW_IMPORTANCE))
    removed = staged(low.select("host", F.col("node").alias("id")).union(usual.select("host", "content")).groupBy("host").agg(
        F.collect_list("id").alias("removed")), "low-nodes")

    low_ids = F.coalesce("removed", F.array().cast("array<long>"))

    def low(b: Column) -> Column:
        return F.array_contains(low_ids, b["content"]) | ~b["prose"] & F.array_contains(low_ids, b["node"])

    stays = F.transform("blocks", lambda b: ~low(b) | b["prose"] & (b["kind"] == ITEM))
    opens = F.transform("blocks", lambda b: ~low(b) | b["prose"] & (b["kind"] != PLAIN))
    # an article's repeated texts go before its first heading, item or text of its own, and behind its last item or text
    bounds = F.struct((F.array_position(opens, True) - 1).alias("first"), (F.size("blocks") - F.array_position(F.reverse(stays), True)).alias("last"), F.array_contains(stays, True).alias("any"))
    kept = F.transform(F.array(bounds), lambda at: F.filter("blocks", lambda b, i: ~low(b) | b["prose"] & at["any"] & (i >= at["first"]) & (i <= at["last"])))[0]
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return parsed.join(removed, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
