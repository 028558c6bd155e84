"""Main text of web pages, by deducing the template that the pages of a host share.

The tokens of a page are its elements and its blocks of text, each told apart by
the path of tags around it.  Tokens that occur equally often on every page of a
host form an equivalence class; a class found on nearly all pages is part of the
template.  The smallest element that holds all other text of a page is the slot
to extract, whatever its tag.  A repeated text between the varying ones stays, as
it may belong to the articles.  Adverts, menus and the like may vary from page to
page as well, so elements that by their tag or name hold them are left out first;
this includes an article's own ``header`` and ``footer``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.urls import host_of
from keyledger.session import stored

#: Elements that never hold an article's text.
SIDE_TAGS = frozenset("head script style noscript template nav header footer aside button select textarea menu dialog "
                      "iframe object svg canvas audio video".split())
#: Names given as class, id or role to elements beside the article.
SIDE_NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comment-list comments "
                       "comments-area complementary contentinfo cookie cookie-banner cookie-notice cookies disqus footer form "
                       "header menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
                       "related-posts search share share-buttons sharing sidebar signup site-footer site-header social sponsor "
                       "sponsored subscribe toolbar widget widget-area widgets".split())
#: What may follow such a name after a hyphen, as in ``ad-slot``, ``comment-section`` or ``cookie-bar``.
SIDE_PARTS = frozenset("area bar block box button buttons container content form group inner item items link links list "
                       "menu message panel row section slot thread top bottom unit widget wrap wrapper".split())
#: All that can stand in a page's head; anything else ends a head that was left open.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: Elements inside a line; all others begin a new block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = ("article", "main")
#: Elements that no name puts beside the article.
ENCLOSING = ("html", "body", *ARTICLES)
#: The template is deduced from so many pages of a host at least, and its tokens are on this share of them.
LEAST_PAGES = 3
LEAST_SHARE = 0.9


def is_side_name(name: str) -> bool:
    """Whether a class, id or role names something beside the article."""
    first, *parts = name.replace("_", "-").split("-")
    return name in SIDE_NAMES or bool(parts) and first in SIDE_NAMES and SIDE_PARTS.issuperset(parts)


class Element:
    """An open or closed element; ``side`` is the outermost element beside the article that it lies in."""

    __slots__ = ("tag", "path", "outer", "hidden", "named", "side")

    def __init__(self, tag: str, path: str, outer: Element | None, named: bool) -> None:
        self.tag, self.path, self.outer, self.named = tag, path, outer, named
        self.hidden = tag in SIDE_TAGS or outer is not None and outer.hidden
        self.side: Element | None = None


class Page(HTMLParser):
    """One pass over a page: its elements and its blocks of text, each a list of (element, text).

    Forms and elements with a side name lie beside the article unless they
    enclose it.  The article is the first main element, else the first article
    element; on a page with neither, an element encloses it that holds nine
    tenths of the text outside other side elements.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", "", None, False)]
        self.all = self.open[:]
        self.article: Element | None = None
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self.feed(html)
        self.close()
        self.free_article()

    def free_article(self) -> None:
        """Take the side marks from the elements that enclose the article."""
        outer = self.article
        while outer:
            outer.named, outer = False, outer.outer
        while True:
            for e in self.all:  # outer elements come first
                e.side = e.outer and e.outer.side or (e if e.named else None)
            sizes: dict[Element | None, int] = defaultdict(int)
            for block in self.blocks:
                for e, text in block:
                    if not e.hidden:
                        sizes[e.side] += len(text.strip())
            free = sizes.pop(None, 0)
            largest = max(sizes, key=sizes.__getitem__, default=None)
            if self.article or not largest or sizes[largest] <= 9 * free:
                return
            largest.named = False

    def end_head(self) -> None:
        """Close a head that has no end tag, at the first thing that cannot be in it."""
        for i, e in enumerate(self.open):
            if e.tag == "head" and self.open[-1].tag not in HEAD_TAGS:
                del self.open[i:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS and tag != "head":
            self.end_head()
        outer = self.open[-1]
        if tag not in INLINE:
            self.blocks.append([])
        if tag in EMPTY:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        named = tag == "form" or tag not in ENCLOSING and any(map(is_side_name, names.lower().split()))
        # a paragraph or line element that is never closed does not make what follows a part of it
        path = outer.path if tag in INLINE or tag == "p" else f"{outer.path}/{tag}"
        inner = Element(tag, path, outer, named)
        if tag in ARTICLES and not inner.hidden and (not self.article or (self.article.tag, tag) == ("article", "main")):
            self.article = inner
        self.open.append(inner)
        self.all.append(inner)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if tag not in INLINE:
            self.blocks.append([])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.blocks[-1].append((self.open[-1], data))


def shown(page: Page) -> Iterator[tuple[int, Element, str]]:
    """The token, element and text of each block, without side elements."""
    for block in page.blocks:
        parts = [(e, text) for e, text in block if not e.hidden and not e.side]
        text = " ".join("".join(text for _, text in parts).split())
        if text:
            yield token(parts[0][0].path, text), parts[0][0], text


def around(e: Element | None) -> list[Element]:
    """The elements that hold a text, innermost first, without paragraphs and line elements."""
    found = []
    while e:
        if e.tag not in INLINE and e.tag != "p":
            found.append(e)
        e = e.outer
    return found


def token(path: str, text: str = "") -> int:
    """A signed 64-bit number for an element's path or a text at that path."""
    return xxhash.xxh64_intdigest(f"{path}\0{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(html: str | None, template: Collection[int] = ()) -> str:
    """The text, without side elements, of the smallest element that holds all texts outside the ``template``.

    White space and block borders become one space.
    """
    blocks = list(shown(Page(html or "")))
    own = [e for key, e, _ in blocks if key not in template]
    if len(own) < len(blocks):
        shared = set.intersection(*[set(around(e)) for e in own]) if own else set()
        slot = next((e for e in around(own[0]) if e in shared), None) if own else None
        blocks = [b for b in blocks if slot in around(b[1])]
    return " ".join(text for _, _, text in blocks)


def page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (host, page, token, n, is_text, longest): how often a page has a token, and the page's longest text."""
    for batch in batches:
        rows = []
        for host, number, html in zip(batch["host"], batch["page"], batch["html"]):
            page = Page(html or "")
            texts: dict[int, int] = defaultdict(int)
            longest = (0, 0)
            for key, _, text in shown(page):
                texts[key] += 1
                longest = max(longest, (len(text), key))
            elements = Counter(e.path for e in page.all if e.tag not in INLINE and e.tag != "p")
            rows += [(host, number, token(path), n, False, longest[1]) for path, n in elements.items()]
            rows += [(host, number, key, n, True, longest[1]) for key, n in texts.items()]
        yield pd.DataFrame(rows, columns=["host", "page", "token", "n", "is_text", "longest"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, template): the texts, as tokens, that belong to the template of each host.

    Two tokens have the same occurrence vector if the sums of their counts, each
    times a random number of its page, are equal; no task ever sees all pages of
    a host.  A text that always comes with the same longest text is no template
    but part of an article that the host shows on several pages.
    """
    number = F.pmod(F.xxhash64("page"), F.lit(1 << 40)).cast("decimal(20,0)")
    pages = pages.select(F.xxhash64("host").alias("host"), F.xxhash64("page", "html").alias("page"), "html")
    tokens = (pages.mapInPandas(page_tokens, "host long, page long, token long, n long, is_text boolean, longest long")
              .groupBy("host", "token", "is_text")
              .agg(F.sum(F.col("n") * number).alias("vector"), F.count("page").alias("pages"),
                   (F.min("longest") != F.max("longest")).alias("varied"))
              .where(F.col("pages") >= LEAST_PAGES))
    tokens = stored(tokens, "page-tokens")
    root = tokens.where(~F.col("is_text") & (F.col("token") == token(""))).select("host", F.col("pages").alias("all"))
    common = tokens.join(F.broadcast(root), "host").where(F.col("pages") >= LEAST_SHARE * F.col("all"))
    classes = common.groupBy("host", "vector").agg(
        F.count("token").alias("members"), F.collect_list(F.when(F.col("is_text") & F.col("varied"), F.col("token"))).alias("texts"))
    return (classes.where((F.col("members") > 1) & (F.size("texts") > 0))
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """Rows (id, url, text) with the main text of ``pages`` (id, url, html); empty if a page has none.

    Pages without a url count as one host.
    """
    pages = pages.select("id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = stored(host_templates(pages.select("host", F.col("id").alias("page"), "html")), "page-templates")

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, () if t is None else set(t)) for h, t in zip(html, template)], dtype=object)

    pages = pages.withColumn("host", F.xxhash64("host"))
    return pages.join(templates, "host", "left").select("id", "url", text("html", "template").alias("text"))
