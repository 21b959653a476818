"""Main text of web pages by composite text density.

A page becomes a tree of its block elements. Each block's density is its
characters per tag, adjusted for how much of it is link text; the subtree whose
children's densities sum highest holds the article. What lies beside it on its
way up to the body, such as the title and further sections, belongs to the
article too, unless it is mostly links. A subtree inside an ``article`` or
``main`` element stands for that whole element. Menus, headers, footers, asides,
forms, scripts and blocks named as adverts, notices or reader comments are left
out before densities are computed. Only whole class names and ids count as such
a name, and never on headings, on articles, or on a block that holds most of the
page's text. Formulas stay in their sentences.

Each page is parsed on its own, so memory is bounded by the longest page. A null
or empty page, or one without text, gives the empty string. Broken markup is
read as browsers do: unknown end tags are ignored and open elements end with
the page. Repeated pages give equal texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from telemetra.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MATH = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
                 "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics "
                 "annotation annotation-xml".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                          "ruby s samp small span strike strong sub sup time tt u var wbr nobr td th".split())
DROPPED = frozenset("nav footer aside form script style noscript template head title iframe object svg canvas button "
                    "select option textarea audio video dialog menu annotation annotation-xml".split())
#: Classes, ids and roles that name page furniture.
FURNITURE = frozenset("ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
                      "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead toolbar pagination pager "
                      "comment comments disqus respond replies cookie cookies consent gdpr notice notices alert popup modal "
                      "overlay newsletter subscribe signup login related recommended share sharing social widget "
                      "ad-banner ad-container ad-slot ad-unit cookie-banner cookie-consent cookie-notice main-menu main-nav "
                      "nav-menu top-menu site-footer site-nav page-footer related-posts related-articles share-buttons "
                      "social-links social-share newsletter-signup comment-list comments-area comment-body".split())
COMMENTS = frozenset("comment comments disqus respond replies comment-list comments-area comment-body".split())
#: Stands among an element's names if the page hides it.
HIDDEN = "display: none"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An opening tag of the first kind ends an open element of the second, up to a boundary.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class _Page(HTMLParser):
    """Elements in page order as parallel lists; text pieces with their element and block number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [0], [frozenset()]
        self.open = [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0

    def _close_to(self, depth: int) -> None:
        if any(self.tags[i] not in INLINE for i in self.open[depth:]):
            self.block += 1
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and any(self.tags[i] == tag for i in self.open):
            return
        if tag in ("br", "td", "th"):
            self.pieces.append((self.open[-1], self.block, " "))
        if tag not in INLINE:
            for depth in range(len(self.open) - 1, 0, -1):  # a block ends an open paragraph
                if self.tags[self.open[depth]] == "p":
                    self._close_to(depth)
                    break
                if self.tags[self.open[depth]] not in INLINE:
                    break
            self.block += 1
        if tag in ENDS:
            ended, bounds = ENDS[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] in bounds:
                    break
                if self.tags[self.open[depth]] in ended:
                    self._close_to(depth)
                    break
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        names = frozenset(" ".join(given.get(k, "") for k in ("class", "id", "role")).lower().replace("_", "-").split())
        if "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
            names |= {HIDDEN}
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(names)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def parse_marked_section(self, i, report=1):
        """Skip text such as <![if x]> or <![CDATA[x]]> as a comment, like browsers do."""
        end = self.parse_bogus_comment(i, 0)
        return end if end >= 0 else len(self.rawdata)  # pages are fed whole

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data):
        self.pieces.append((self.open[-1], self.block, data))


def _left_out(page: _Page) -> list[bool]:
    """Which elements are page furniture or lie inside it."""
    tags, parents, names = page.tags, page.parents, page.names
    n = len(tags)
    silent, prose = [False] * n, [0] * n  # prose: characters outside links and elements that are always left out
    for i in range(1, n):
        silent[i] = silent[parents[i]] or tags[i] in DROPPED or tags[i] == "a"
    for i, _, text in page.pieces:
        prose[i] += 0 if silent[i] else len(text) - text.count(" ")
    article = [tags[i] in ("article", "main") and not names[i] & COMMENTS for i in range(n)]
    holds_article, holds_heading = [False] * n, [False] * n
    for i in range(n - 1, 0, -1):
        prose[parents[i]] += prose[i]
        holds_article[parents[i]] |= holds_article[i] or article[i]
        holds_heading[parents[i]] |= holds_heading[i] or tags[i] in HEADINGS
    out, inside = [False] * n, [False] * n
    for i in range(1, n):
        up, tag = parents[i], tags[i]
        inside[i] = inside[up] or tag in ("article", "main")
        most = 2 * prose[i] > prose[0] and not names[i] & COMMENTS and (inside[up] or not holds_article[0])
        comment = tag == "article" and names[i] & COMMENTS and (inside[up] or holds_article[0])
        named = names[i] & FURNITURE and not most and tag not in HEADINGS and tag not in ("article", "main") or comment
        hidden = HIDDEN in names[i]
        header = tag == "header" and not (inside[up] and holds_heading[i])
        out[i] = (out[up] or tag in DROPPED or header
                  or bool(named or hidden) and not holds_article[i] and tag not in ("html", "body", "main"))
    return out


def _density(chars: int, tags: int, link_chars: int, link_tags: int, ratio: float) -> float:
    """Characters per tag, lowered where links prevail; ratio: link share of the whole body."""
    if not chars:
        return 0.0
    tags, link_tags, links = max(tags, 1), max(link_tags, 1), max(link_chars, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + ratio * chars + math.e)
    return chars / tags * max(math.log(max(chars / links * tags / link_tags, 1.0)) / math.log(max(base, 1.0001)), 0.0)


def main_text(html: str | None) -> str:
    """The article's blocks, one a line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    tags, parents, out = page.tags, page.parents, _left_out(page)
    n = len(tags)
    chars, links, count, link_count = [0] * n, [0] * n, [0] * n, [0] * n
    linked = [False] * n
    for i in range(1, n):
        linked[i] = linked[parents[i]] or tags[i] == "a"
    for i, _, text in page.pieces:
        if not out[i]:
            size = len(text) - text.count(" ")
            chars[i] += size
            links[i] += size if linked[i] else 0
    for i in range(n - 1, 0, -1):
        if not out[i]:
            up = parents[i]
            chars[up] += chars[i]
            links[up] += links[i]
            count[up] += count[i] + (tags[i] not in MATH)
            link_count[up] += link_count[i] + (tags[i] == "a")
    if not chars[0]:
        return ""
    density = [0.0 if out[i] else _density(chars[i], count[i], links[i], link_count[i], links[0] / chars[0])
               for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        if tags[i] not in INLINE:
            sums[parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    articles = [i for i in path if tags[i] in ("article", "main")]
    kept, loose = [False] * n, [False] * n  # loose: on the way to the body, not in a block of its own
    if articles:
        kept[articles[-1]] = True
    else:
        beside = set(path if tags[best] in ("html", "body") else path[1:])
        # Blocks outside the densest subtree must be as dense as the thinnest element around it.
        least = 0.0 if best in beside else min(density[i] for i in path[1:])
        titled = [tag in HEADINGS or tag == "p" for tag in tags]
        for i in range(n - 1, 0, -1):
            titled[parents[i]] |= tags[i] in HEADINGS and not out[i]
        for i in range(n):
            kept[i] = i == best and i not in beside
            loose[i] = i in beside or loose[parents[i]] and tags[i] in INLINE
            if loose[parents[i]] and not loose[i] and i != best:
                # A single link may be a linked title.
                kept[i] = tags[i] in HEADINGS or (link_count[i] < 2 or 2 * links[i] <= chars[i]) and (
                    titled[i] or density[i] >= least)
    blocks: dict[int, list[tuple[int, str]]] = {}
    for i in range(1, n):
        kept[i] = not out[i] and (kept[i] or kept[parents[i]])
    for i, block, text in page.pieces:
        if (kept[i] or loose[i]) and not out[i]:
            blocks.setdefault(block, []).append((i, text))
    for block, parts in list(blocks.items()):
        sizes = [(len(text.strip()), linked[i]) for i, text in parts if loose[i]]
        if len({i for i, _ in parts if linked[i]}) > 1 and 2 * sum(k for k, link in sizes if link) > sum(k for k, _ in sizes):
            del blocks[block]
    lines = (" ".join("".join(text for _, text in parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of pages."""
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(read(spark, data_dir, "pages"))
