"""Main text of web pages, by the layout that a host's pages have in common.

Each page proposes the container of its article, as a path of tags and classes without
digits: the article or main element around most of its text, or else the outermost
container that also holds the page's headings and paragraphs. The path with most votes
of a host's pages wins and is used to read all of them, so that one odd page doesn't
decide for itself. A page that has less than half of its own article there is laid out
differently and read by its own container.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.joins import sized

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Of these, the ones that can hold an article.
CONTAINERS = frozenset("article body div main section table tbody td tr".split())
#: Elements whose text never belongs to the article.
SKIPPED = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in a class or id that mark such elements, unless they are wrapped around the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related replies responses share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, the ones of reader comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies responses".split())
#: Words that go with these in names. Inside an article, a section with any other word in its name, such as related-work, stays.
PLAIN_NAMES = frozenset(
    "ads area articles bar block bottom box btn button buttons center col column container content element form group header icons inner "
    "item items js left link links list main media module outer page panel post posts right row section signup site slot small stories "
    "tags text title top unit us wrap wrapper".split()
)
#: Names that tell what else a page has, such as has-sidebar.
OTHER_PARTS = re.compile(r"\b(?:has|no|with|without)(?:[-_]|(?=[A-Z]))\S*")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing; the next one of the group ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
#: Blocks that belong to the article wherever they are.
PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote".split())
#: The article is looked for around the deepest container with this share of the page's text.
SHARE = 0.6


@lru_cache(maxsize=4096)
def marks(names: str, in_article: bool = False) -> frozenset[str]:
    """The words in an element's names that mark it as no part of the article."""
    found: set[str] = set()
    for name in OTHER_PARTS.sub("", names).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if not in_article or words <= SKIPPED_NAMES | PLAIN_NAMES or words & {"comment", "comments", "disqus"}:
            found |= words & SKIPPED_NAMES
    return frozenset(found)


class Element:
    """A container or marked element, with what it holds: characters outside links, articles, main elements and titles."""

    __slots__ = ("parent", "path", "marked", "comments", "in_marked", "above", "left_out", "prose", "articles", "mains", "titles")

    def __init__(self, parent: Element | None, step: str | None = None, marked: bool = False, comments: bool = False) -> None:
        self.parent, self.marked, self.comments, self.left_out = parent, marked, comments, False
        self.path: tuple[str, ...] = (parent.path if parent else ()) + ((step,) if step else ())
        self.in_marked = marked or bool(parent and parent.in_marked)
        self.above = parent.above + (parent.articles > 0) if parent else 0  # articles around it
        self.prose = self.articles = self.mains = self.titles = 0

    def in_article(self) -> bool:
        """Whether what comes next belongs to an article: in such an element, or after a page's title in the same container."""
        at: Element | None = self
        while at and at.parent:
            if at.articles or (at.titles and "".join(at.path[-1:]).split(".")[0] != "body"):
                return True
            at = at.parent
        return False


class PageText(HTMLParser):
    """Splits a page into blocks: (path of containers, text, whether a heading or paragraph), without skipped elements."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(None)]
        self.open: list[tuple[str, Element | None]] = []  # tag, None if skipped
        self.found: list[tuple[Element, list[tuple[Element, str]], bool]] = []
        self.text: list[tuple[Element, str]] = []
        self.tag, self.in_link = "", False
        self.feed(html)
        self.close()
        self._end_block()
        self._leave_out()
        self.blocks: list[tuple[tuple[str, ...], str, bool]] = []
        for element, parts, prose in self.found:
            if text := " ".join("".join(part for own, part in parts if not own.left_out).split()):
                self.blocks.append((element.path, text, prose))

    def _here(self) -> Element | None:
        return self.open[-1][1] if self.open else self.elements[0]

    def _end_block(self) -> None:
        if self.text:
            self.found.append((self._here() or self.text[-1][0], self.text, self.tag in PROSE_TAGS))
            self.text = []

    def _skips(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or any(name == "hidden" for name, _ in attrs):
            return True
        if tag == "header":  # an article's own header holds its title
            return not any(t in ("article", "main") for t, _ in self.open)
        return tag == "label" and any(t == "form" for t, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.tag, self.in_link = tag, False
        here = self._here()
        if tag == "br" and here:
            self.text.append((here, " "))
        if tag in VOID:
            return
        if tag in ENDED_BY and self.open and self.open[-1][0] in ENDED_BY[tag]:
            self.open.pop()
            here = self._here()
        if here is None or self._skips(tag, attrs):
            self.open.append((tag, None))
            return
        if tag == "a":
            self.in_link = True
        elif tag == "h1":
            here.titles += 1
        found: frozenset[str] = frozenset()
        if attrs and tag not in ("html", "body", "article", "main"):
            found = marks(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")), here.in_article())
        marked = bool(found) or tag == "form"
        if tag in CONTAINERS or marked:
            step = None
            if tag in CONTAINERS:
                classes = re.sub(r"\d+", "", dict(attrs).get("class") or "").split()
                step = ".".join([tag, *sorted(classes)])
            here = Element(here, step, marked, bool(found & COMMENT_NAMES))
            here.articles, here.mains = int(tag in ("article", "main")), int(tag == "main")
            here.titles = int(tag == "h1")
            self.elements.append(here)
        if tag in CONTAINERS or marked or tag in ENDED_BY or tag in ("header", "form"):
            self.open.append((tag, here))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.tag = ""
        if tag == "a":
            self.in_link = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if here := self._here():
            self.text.append((here, data))
            if not self.in_link:
                here.prose += len(data.strip())

    def _leave_out(self) -> None:
        """Leave out marked elements with all they hold, but not those around the article."""
        if not any(x.marked for x in self.elements):
            return
        unmarked = sum(x.prose for x in self.elements if not x.in_marked)
        for x in reversed(self.elements[1:]):
            x.parent.prose += x.prose
            x.parent.articles += x.articles
            x.parent.mains += x.mains
            x.parent.titles += x.titles
        for x in self.elements[1:]:
            x.left_out = x.parent.left_out or (x.marked and not self._wraps_article(x, unmarked))

    def _wraps_article(self, x: Element, unmarked: int) -> bool:
        page = self.elements[0]
        most = 2 * x.prose > page.prose
        if x.mains or (most and x.titles):
            return True
        if page.articles > x.articles + x.above:  # the article is elsewhere, these are comments or teasers
            return False
        if x.articles and not x.above:
            return x.prose >= unmarked
        return most and not x.comments and (not page.titles or x.prose > 10 * unmarked)

    def proposal(self) -> str | None:
        """The path of the container that holds the page's article; empty for the whole page."""
        sizes: dict[tuple[str, ...], int] = {}
        for path, text, _ in self.blocks:
            for depth in range(1, len(path) + 1):
                sizes[path[:depth]] = sizes.get(path[:depth], 0) + len(text)
        total = sum(len(text) for _, text, _ in self.blocks)
        if not total:
            return None
        inner = max((path for path, size in sizes.items() if size >= SHARE * total), key=len, default=())
        for depth, step in enumerate(inner, start=1):
            if step.split(".")[0] in ("article", "main"):
                return ">".join(inner[:depth])
        outer = inner[: 2 if inner and inner[0].split(".")[0] == "body" else 1]
        if any(prose and path[: len(outer)] != outer for path, _, prose in self.blocks):
            outer = outer[:-1]
        return ">".join(outer)

    def _inside(self, path: str | None) -> str:
        steps = tuple(path.split(">")) if path else ()
        return "\n".join(text for own, text, _ in self.blocks if own[: len(steps)] == steps)

    def read(self, path: str | None) -> str:
        """The blocks inside a container path, or inside the page's own proposal if the path has less than half as much text."""
        own = self.proposal()
        if own is None:
            return ""
        found = self._inside(own)
        shared = self._inside(path) if path is not None else ""
        return shared if 2 * len(shared) >= len(found) else found


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add the article's text to web pages, as text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, but not an element around the article that is only named after
    one of these, or a form around the whole page. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line feeds in page order. Nothing else is
    dropped. Null, empty and textless pages give an empty text. Pages without a host in
    their address vote together. Rows that repeat are read like any other, and all columns
    but an earlier ``text`` are kept.
    """

    @F.pandas_udf("string")
    def propose(html: pd.Series) -> pd.Series:
        return html.map(lambda x: PageText(x).proposal() if x else None)

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([PageText(x).read(p) if x else "" for x, p in zip(html, path, strict=True)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), propose(html_col).alias("path")).groupBy("host", "path").count()
    # a filter on the path would move below the count and parse every page once more
    vote = F.when(F.col("path").isNotNull(), F.struct("count", "path"))
    winners = votes.groupBy("host").agg(F.max_by("path", vote).alias("path"))
    own = pages.select(F.struct("*").alias("page"), host.alias("host")).join(sized(stored(winners)), "host", "left")
    columns = [F.col("page")[name].alias(name) for name in pages.columns if name != "text"]
    return own.select(*columns, read(F.col("page")[html_col], "path").alias("text"))
