"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template. Each page scores its containers and votes
for the path of tags and classes that leads to its best one, with digits in
class names made alike. Spark counts the votes by host, and every page is then
extracted again with its host's winning path, widened on each page to the
article around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.storage import stored
from regimekit.llm.urls import host_of

# As in browsers, a quote holds text together only where a value begins with it.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is no text of the page.
RAW = {
    "script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "annotation", "annotation-xml", "object",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand on lines of their own; the first group also holds other blocks.
CONTAINERS = {
    "main", "article", "section", "div", "td", "th", "table", "tbody", "tr", "center", "blockquote",
    "details", "figure",
}
BLOCKS = CONTAINERS | {
    "html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "hr", "address", "figcaption",
    "caption", "thead", "tfoot", "summary", "nav", "header", "footer", "aside", "form", "fieldset", "menu", "dialog",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold running text; as additions to an article they need no further proof.
PROSE = HEADINGS | {"p", "li", "dt", "dd", "pre", "blockquote", "figcaption"}
# Elements and names of classes, ids or roles that mark what is not part of an article.
OUTSIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "footer", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "respond", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Of these, what can be longer than the article and is still no part of it.
LONG_OUTSIDE = {"comment", "comments", "consent", "cookie", "cookies", "replies", "respond"}
# Links in an article count so little that they decide only where a page has no other text.
LINKED = 1e-6
# Before such a name they tell how a page looks, as in "no-sidebar".
STATES = {"no", "has", "with", "without", "hide", "show", "not"}


@dataclass
class Container:
    """An element that holds blocks: its path, and the score of the text in it."""

    path: str
    parent: int
    tag: str = ""
    score: float = 0.0


@dataclass
class Mark:
    """An element that looks as if it were no part of the article, and what it holds."""

    parent: int
    wraps: bool  # whether it may turn out to be a wrapper of the article by its text alone
    within: bool  # whether it stands in an article or main element
    article: bool = False
    main: bool = False
    size: float = 0.0  # of its text, where links count against it
    length: int = 0
    anchor: str = ""  # the letters of an id that alone makes it look so, and may be derived from a heading
    section: bool = False  # whether it is a section that such an id need not make a comment area
    heading: str = ""  # the letters of the first heading in it

    def own_part(self) -> bool:
        """Whether it is a part of the article after all, with an id such as "related-work"."""
        named = self.section or self.heading.startswith(self.anchor)
        return self.anchor != "" and named and 2 * self.size > self.length


@dataclass
class Page:
    """Containers of a page, and its blocks of article-like text in page order."""

    containers: list[Container] = field(default_factory=lambda: [Container("", -1)])
    blocks: list[tuple[int, str, bool]] = field(default_factory=list)  # container, text, whether prose

    def in_article(self, at: int) -> bool:
        """Whether the container is an article or main element, or stands in one."""
        while at >= 0 and self.containers[at].tag not in ("article", "main"):
            at = self.containers[at].parent
        return at >= 0

    def best(self) -> str | None:
        """The path of the container with the most text of its own, part of which its parents share."""
        found = max(self.containers, key=lambda c: c.score)
        return found.path if found.score > 0 else None

    def text(self, path: str) -> str:
        """The blocks of the article around all containers with this path, one on each line.

        The article is the whole ``article`` element, or a ``main`` without one,
        and then the outermost container that adds nothing but prose.
        """
        all_of = self.containers
        inner = range(len(all_of) - 1, 0, -1)  # every container before its parent
        articles = [c.tag == "article" for c in all_of]
        for i in inner:
            articles[all_of[i].parent] |= articles[i]
        chosen, whole = [False] * len(all_of), [-1] * len(all_of)
        for i, c in enumerate(all_of):
            if c.parent >= 0:
                whole[i] = whole[c.parent]
            if whole[i] < 0 and (c.tag == "article" or (c.tag == "main" and not articles[i])):
                whole[i] = i
            if c.path == path:
                chosen[whole[i] if whole[i] >= 0 else i] = True
        # What a container would add that is no prose, or is an article of its own.
        holds, other = list(chosen), [False] * len(all_of)
        filled = [False] * len(all_of)
        for at, _, prose in self.blocks:
            filled[at] = True
            other[at] |= not prose
        for i in inner:
            up = all_of[i].parent
            holds[up] |= holds[i]
            filled[up] |= filled[i]
            other[up] |= not chosen[i] and (other[i] or (filled[i] and all_of[i].tag == "article"))
        inside: list[bool] = []
        for i, c in enumerate(all_of):
            inside.append(chosen[i] or (holds[i] and not other[i]) or (c.parent >= 0 and inside[c.parent]))
        return "\n".join(text for at, text, _ in self.blocks if inside[at])


def _letters(text: str) -> str:
    return "".join(re.findall("[a-z]+", text.lower()))


def _outside_names(attributes: str) -> tuple[set[str], set[str], str]:
    """The names of ``OUTSIDE_NAMES`` that a class, id or role is, starts or ends with.

    First those that stand for themselves, then those of an id that has other words
    too, as ids made from headings do, and the letters of that id.
    """
    found, doubtful, anchor = set(), set(), ""
    for kind, value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = [part for part in re.split(r"[^a-z]+", name) if part]
            own = set(parts[:1])
            if len(parts) > 1 and parts[-2] not in STATES:
                own.add(parts[-1])
            own &= OUTSIDE_NAMES
            if own and kind.lower() == "id" and set(parts) - OUTSIDE_NAMES:
                doubtful, anchor = own, "".join(parts)
            else:
                found |= own
    return found, doubtful, anchor


def _outside(marks: list[Mark], blocks: list[tuple[int, str, bool, float, int]], free: bool) -> list[bool]:
    """For each mark whether it is outside the article, itself or by a mark around it.

    A wrapper of the page's main element, of its only articles or of most of
    its text is not. ``free`` tells whether an article stands outside all marks.
    """
    for _, words, _, weight, mark in blocks:
        if mark >= 0:
            marks[mark].size += weight
            marks[mark].length += len(words)
    for mark in reversed(marks):
        if mark.parent >= 0:
            up = marks[mark.parent]
            up.size += mark.size
            up.length += mark.length
            up.heading = mark.heading if mark.heading and not up.heading else up.heading
            up.article |= mark.article
            up.main |= mark.main
    most = sum(weight for *_, weight, _ in blocks) / 2
    found: list[bool] = []
    for mark in marks:
        wrapper = (
            mark.main or (mark.article and not free) or mark.own_part()
            or (mark.wraps and mark.size > most and (mark.within or not free))
        )
        found.append(not wrapper or (mark.parent >= 0 and found[mark.parent]))
    return found


def parse_page(html: str) -> Page:
    """Containers and article-like blocks of a page, however broken its markup is."""
    page = Page()
    stack: list[tuple[str, int, int]] = []  # tag, container, innermost mark
    marks: list[Mark] = []
    blocks: list[tuple[int, str, bool, float, int]] = []  # container, text, whether prose, weight, mark
    free = False
    text: list[str] = []
    linked = 0

    def place() -> tuple[int, int]:
        return (stack[-1][1], stack[-1][2]) if stack else (0, -1)

    def end_block() -> None:
        nonlocal linked
        at, mark = place()
        words = " ".join(unescape("".join(text)).split())
        if words:
            element = next((t for t, _, _ in reversed(stack) if t in BLOCKS), "")
            prose = element in PROSE and 2 * linked < len(words)
            blocks.append((at, words, prose, max(0.0, len(words) - 2.0 * linked), mark))
            if mark >= 0 and element in HEADINGS and not marks[mark].heading:
                marks[mark].heading = _letters(words)
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        """Close the innermost elements down to ``depth`` open ones."""
        if any(t in BLOCKS for t, _, _ in stack[depth:]) or (stack[depth:] and place()[1] != (stack[depth - 1][2] if depth else -1)):
            end_block()
        del stack[depth:]

    def take(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if any(t == "a" for t, _, _ in stack):
            linked += len(piece.strip())

    at = 0
    while found := _TAG.search(html, at):
        if found.start() > at:
            take(html[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                close(opened)
            elif tag in BLOCKS:
                end_block()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            take(" ")
            continue
        if tag in BLOCKS:
            # A new block ends an open paragraph, an item the item before it.
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] in HEADINGS or (stack[i][0] == tag and tag in ("li", "dt", "dd", "tr", "td")):
                    close(i)
                    break
                if stack[i][0] in BLOCKS:
                    break
            end_block()
        if tag in VOID:
            continue
        inner, mark = place()
        names, doubtful, anchor = _outside_names(found[3]) if tag not in ("html", "body", "main") else (set(), set(), "")
        within = any(t in ("article", "main") for t, _, _ in stack)
        if names or not within or tag == "article":
            names, anchor = names | doubtful, ""
        elif tag not in HEADINGS:  # the id of a heading in an article is made from its text
            names = doubtful
        if tag in ("article", "main"):
            # An article that is itself a comment or a promotion tells nothing about its wrappers.
            if mark < 0:
                free = free or not names
            elif tag == "main":
                marks[mark].main = True
            elif not names:
                marks[mark].article = True
        elif tag in OUTSIDE or names or (tag == "header" and not within):
            if tag not in BLOCKS:
                end_block()
            wraps = tag in ("form", "head") or (tag not in OUTSIDE and tag != "header" and not names & LONG_OUTSIDE)
            section = tag == "section" and not names & LONG_OUTSIDE
            marks.append(Mark(mark, wraps, within, anchor="" if tag in OUTSIDE else anchor, section=section))
            mark = len(marks) - 1
        if tag in CONTAINERS:
            named = _CLASS.search(found[3])
            classes = sorted({re.sub(r"\d+", "#", c) for c in named[1].strip("\"'").split()}) if named else []
            page.containers.append(Container("/".join([page.containers[inner].path, ".".join([tag, *classes])]), inner, tag))
            inner = len(page.containers) - 1
        stack.append((tag, inner, mark))
    take(html[at:])
    end_block()
    outside = _outside(marks, blocks, free)
    for at, words, prose, weight, mark in blocks:
        if mark >= 0 and outside[mark]:
            continue
        page.blocks.append((at, words, prose))
        if not weight and page.in_article(at):
            page.containers[at].score += len(words) * LINKED
        while at >= 0 and weight >= 1:
            page.containers[at].score += weight
            at, weight = page.containers[at].parent, weight * 0.4
    return page


def extract_text(html: str | None, path: str | None) -> str:
    """The text under ``path``, or under the page's own best path if it has none there."""
    page = parse_page(html or "")
    text = page.text(path) if path is not None else ""
    own = None if text else page.best()
    return page.text(own) if own is not None else text


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, path`` for every row of ``pages``.

    ``text`` is the article without menus, page headers, footers, sidebars,
    notices, adverts, forms, scripts and comments: blocks in page order, one on
    each line, white space inside them made one space. A null page is empty and
    has the text ''. Pages without a host vote as one. ``path`` is the host's
    winning path. Rows with the same id are pages of their own. Other columns
    play no part.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = [parse_page(html or "").best() for html in frame["html"]]
            yield pd.DataFrame({"host": frame["host"], "path": best}).dropna()

    votes = pages.select("host", "html").mapInPandas(vote, "host string, path string").groupBy("host", "path").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    winners = stored(
        votes.withColumn("place", F.row_number().over(first)).filter("place = 1").select("host", "path"), "winners"
    )

    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([extract_text(h, p) for h, p in zip(html, path)], dtype=object)

    return pages.join(winners, "host", "left").select("page_id", "url", extract("html", "path").alias("text"), "path")
