"""Main text of web pages, by site style trees.

The pages of a host are merged into one tree of element paths. A node whose
text and layout differ from page to page carries content; one that repeats is
part of the site. Both are measured by entropy, and nodes of low importance are
cut from every page of the host. Elements that say themselves that they are no
article (menus, forms, adverts and so on) are cut first, which also serves
hosts with too few pages to compare.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import join_groups, numbered, place

# Elements without an end tag, inline elements, and elements that hold no article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
OUTSIDE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words of a class, id or role that mark what is no article. An article may lie in
#: an element so named, or in a form, but not within readers' comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "form gdpr header masthead menu modal navbar navigation nav newsletter notice notices popup promo promoted related replies reply search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())
_NAME_WORDS = re.compile(r"[a-z]+")
# End tags that HTML lets authors leave out: for each start tag, the open elements it ends.
_CELLS = ("td", "th", "caption", "colgroup")
_SECTIONS = ("tbody", "thead", "tfoot")
ENDS = {tag: ("p",) for tag in (
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main "
    "menu nav ol p pre search section summary table ul").split()}
ENDS |= {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": _CELLS, "th": _CELLS, "tr": ("tr", *_CELLS)}
ENDS |= {tag: (*_SECTIONS, "tr", *_CELLS) for tag in _SECTIONS}
ENDED = frozenset(tag for tags in ENDS.values() for tag in tags)
# Start tags never end what lies outside of these elements; within most others, they do not end list items outside.
SEALED = frozenset("body button canvas html iframe math noscript object select svg table template textarea".split())
ITEMS = frozenset(["li", "dt", "dd"])
HEAD = frozenset("base link meta noscript script style template title".split())
#: The importance below which a node is cut on hosts of at least ``MANY_PAGES`` pages
#: that have it. On fewer pages the bar is lower in proportion, and nodes within an
#: article stay: a few articles may share a heading or an author by chance.
MIN_IMPORTANCE = 0.4
MANY_PAGES = 10
#: Begins the path of an element within an article.
IN_ARTICLE = "article:"
# What becomes of an element's text.
STAYS, UNTIL_ARTICLE, CUT = range(3)


@dataclass(slots=True)
class _Element:
    tag: str
    path: str  # a hash of the kinds of element from the root to this one
    text: int = STAYS
    in_article: bool = False
    named: tuple[int, int] = (0, 0)  # the outermost element cut for its name alone, and how many such are around
    ends: dict[str, int] = field(default_factory=dict)  # where the open elements are that a start tag may end, by tag


class _Page(HTMLParser):
    """Collects ``(path, text)`` for each block outside of cut elements, and the
    layout of each element: the kinds of its children, in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "")]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[tuple[str, str]] = []
        self.named: dict[int, list[tuple[str, str]]] = defaultdict(list)  # blocks cut for a name alone
        self.parent: dict[str, str] = {}
        self.layout: dict[str, list[str]] = defaultdict(list)
        self.text: list[str] = []
        self.at = self.open[0]

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and self.at.text == STAYS:
            self.blocks.append((self.at.path, text))
        elif text:
            self.named[self.at.named[0]].append((self.at.path, text))
        self.text = []

    def main_blocks(self) -> list[tuple[str, str]]:
        """The blocks that no tag or name marks as outside of the article. If that
        leaves nothing, a name was misleading (``search-results`` or ``form-factor``
        around the whole text): then those of the largest element cut for its name."""
        if self.blocks or not self.named:
            return self.blocks
        return max(self.named.values(), key=lambda blocks: sum(len(text) for _, text in blocks))

    def _close(self, at: int) -> None:
        """Close the open element at a place, and all within it."""
        for element in self.open[at:]:
            self.count[element.tag] -= 1
        del self.open[at:]

    def _close_last(self, tag: str) -> None:
        if self.count[tag]:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)

    def _end_optional(self, tag: str) -> None:
        """Close the elements that a start tag ends."""
        ends = self.open[-1].ends
        if ends and tag in ENDS:
            at = [ends[t] for t in ENDS[tag] if t in ends]
            if at:
                self._close(min(at))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            return
        if tag == "hr":
            self._end_optional(tag)
        if tag in VOID:
            self.text.append(" ")
            return
        self._end_block()
        if tag == "body" or (self.open[-1].tag == "head" and tag not in HEAD):
            self._close_last("head")
        if (tag in ("html", "body") and self.count[tag]) or (tag == "head" and self.open[-1].tag not in ("", "html")):
            return  # a document has one of each
        self._end_optional(tag)
        names = {w for key, value in attrs if value and key in ("class", "id", "role") for w in _NAME_WORDS.findall(value.lower())}
        around = self.open[-1]
        cut, named, ends = around.text, around.named, around.ends
        if (tag in OUTSIDE and tag != "form") or (tag not in ("html", "body") and names & COMMENT_NAMES):
            cut = CUT
        elif tag in ("article", "main"):
            cut = CUT if cut == CUT else STAYS
        elif tag == "form" or (tag == "header" and not around.in_article):
            cut, named = max(cut, UNTIL_ARTICLE), (0, 0)
        elif tag not in ("html", "body", "header") and names & OUTSIDE_NAMES:
            if cut == STAYS:
                named = len(self.open) + len(self.parent), 1
            elif named[0]:
                named = named[0], named[1] + 1
            cut = max(cut, UNTIL_ARTICLE)
        kind = ".".join([tag, *sorted(names)][:4])
        in_article = around.in_article or tag == "article"
        path = IN_ARTICLE * in_article + xxhash.xxh64_hexdigest(f"{around.path}/{kind}")
        self.layout[around.path].append(kind)
        self.parent[path] = around.path
        if tag in SEALED:
            ends = {}
        elif tag not in ("address", "div", "p") and not ITEMS.isdisjoint(ends):
            ends = {t: at for t, at in ends.items() if t not in ITEMS}
        if tag in ENDED:
            ends = {**ends, tag: len(self.open)}
        self.count[tag] += 1
        self.open.append(_Element(tag, path, cut, in_article, named, ends))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        self._close_last(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._close_last("head")
        at = self.open[-1]
        if at.text == STAYS or (at.text == UNTIL_ARTICLE and at.named[1] == 1):
            self.at = at
            self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` starts no section in HTML: up to the next ``>`` it is a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 or -1


def page_blocks(html: str) -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """``path, text`` of the blocks of a page, in order, and for each path the
    layout around it: the kinds of its parent's children. Behind the last ``>``
    no tag is complete, so all is text there."""
    page = _Page()
    end = html.rfind(">") + 1
    page.feed(html[:end])
    page.close()
    if end < len(html):
        page.handle_data(unescape(html[end:]))
    page._end_block()
    blocks = page.main_blocks()
    return blocks, {path: page.layout[page.parent.get(path, "")] for path, _ in blocks}


def _host(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def _main_part(texts: dict[str, list[str]]) -> str:
    """What copies of a page share, though their menus and adverts differ: the
    long blocks of the node that says most. One block alone might be a notice
    that the whole site repeats."""
    said = max(texts.values(), key=lambda said: sum(map(len, said)))
    longest = max(map(len, said))
    return "\n".join(text for text in said if 2 * len(text) >= longest)


def _nodes(pages: DataFrame) -> DataFrame:
    """``host, path, part, value, page``: for each path of a page the hash of what
    it says (part 0) and of its parent's layout (part 1), and that of the page's
    main part."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, part = [], batch.slice(at, 256)
                for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    blocks, layout = page_blocks(html)
                    texts = defaultdict(list)
                    for path, text in blocks:
                        texts[path].append(text)
                    page = xxhash.xxh64_intdigest(_main_part(texts)) >> 1 if texts else 0
                    for path, said in texts.items():
                        values = "\n".join(said), " ".join(layout[path])
                        rows += [(host, path, n, xxhash.xxh64_intdigest(value) >> 1, page) for n, value in enumerate(values)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "path", "part", "value", "page"])

    return pages.select("host", "html").mapInArrow(run, "host string, path string, part long, value long, page long")


def style_trees(pages: DataFrame) -> DataFrame:
    """``host, path, importance, pages`` of the nodes found on two or more pages: three parts the entropy of a node's text and one part that of its
    parent's layout, each 0 if all pages agree and 1 if all differ. Copies of a
    page count as one page, or an article would pass for a part of its site;
    where they differ, one of them stands for all."""
    once = _nodes(pages).groupBy("host", "path", "part", "page").agg(F.min("value").alias("value"))
    counts = once.groupBy("host", "path", "part", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(F.greatest(total, F.lit(2)))
    parts = counts.groupBy("host", "path", "part").agg(total.alias("pages"), entropy.alias("entropy"))
    weight = F.when(F.col("part") == 0, 0.75).otherwise(0.25)
    nodes = parts.groupBy("host", "path").agg(F.sum(weight * F.col("entropy")).alias("importance"), F.max("pages").alias("pages"))
    return nodes.where(F.col("pages") > 1)


def _repeats() -> Column:
    """Whether a node of :func:`style_trees` is a part of its site."""
    share = F.least(F.lit(1), (F.col("pages") - 1) / (MANY_PAGES - 1))
    return (F.col("importance") < MIN_IMPORTANCE * share) & ((F.col("pages") >= MANY_PAGES) | ~F.startswith("path", F.lit(IN_ARTICLE)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: the blocks of its main
    text, joined by line feeds, white space within a block made one space.

    Null or empty html gives an empty text; pages without a url are one host;
    repeated rows are each extracted, and other columns are dropped.
    """
    rows = numbered(pages).select(F.col(place(pages, id_col)).alias("page_id"), F.col(place(pages, url_col)).alias("url"),
                                  F.coalesce(place(pages, html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("host", _host(F.col("url")))
    cut = style_trees(rows).where(_repeats()).groupBy("host").agg(F.collect_set("path").alias("cut"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, texts = batch.slice(at, 256), []
                for html, gone in zip(part.column("html").to_pylist(), part.column("cut").to_pylist()):
                    gone = set(gone or ())
                    texts.append("\n".join(text for path, text in page_blocks(html)[0] if path not in gone))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(rows.dtypes)
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("group_size")).join(cut, "host", "left")
    return join_groups(rows, hosts, "host", "page_id", pages.count()).select("page_id", "url", "html", "cut").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
