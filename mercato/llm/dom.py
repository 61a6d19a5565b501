"""A page's element tree with the features by which main text is told apart."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"script", "style", "title", "noscript", "noframes", "template", "iframe", "svg", "object", "select", "textarea", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
# Hidden elements that hold neither each other nor paragraphs, list items or table cells.
CONTROLS = {"button", "select"}
# Every run of text and links between two block boundaries is an element of its own, so text beside
# the article is judged apart from the wrapper that holds both.
RUN = "run"
TAGS = (RUN, "article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "ul", "li", "table", "h1", "h2",
        "blockquote", "a", "body", "figure", "dialog")
# Tag names and words in class, id and role attributes, by what they say about an element.
HINTS = {
    "main": "main article content post entry story main body text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs tabs toc pagination pager",
    "head": "header masthead logo topbar branding hero toolbar",
    "foot": "footer copyright legal colophon bottom imprint",
    "side": "sidebar aside related widget recommended more trending popular rail complementary",
    "notice": "cookie cookies notice consent alert banner popup modal overlay gdpr dialog message warning toast",
    "advert": "ad ads adv advert advertisement promo promotion sponsor sponsored commercial adsense",
    "form": "form search login newsletter subscribe signup contact input",
    "comments": "comment comments reply replies discussion disqus respond reviews feedback reader",
    "share": "share social sharing follow tags meta byline",
}
HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
N_FEATURES = len(TAGS) + 2 * len(HINTS) + 10


class Element:
    __slots__ = ("tag", "parent", "place", "depth", "hints", "main", "children", "chars", "link_chars", "tags", "stops")

    def __init__(self, tag: str, parent: int, place: int, depth: int, hints: set[int], main: bool):
        self.tag, self.parent, self.place, self.depth, self.hints, self.main = tag, parent, place, depth, hints, main
        self.children, self.chars, self.link_chars, self.tags, self.stops = [], 0, 0, 1, 0


class Page(HTMLParser):
    """Elements in page order, and texts as (element, text or None for a block's end).

    Scripts, styles and other parts that show no text are left out. Tags that
    are missing, crossed or cut off at the page's end are repaired as browsers
    do in effect: blocks end open paragraphs, stray end tags are ignored. The
    head needs no end, since what may stand in it is hidden on its own. A hidden
    element without an end tag ends with its parent, or where the body begins.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements, self.texts = [Element("html", -1, 0, 0, set(), False)], []
        self.open, self.hidden = [0], []  # hidden: tags of the open hidden element and of those in it
        if html.rfind("<") > html.rfind(">") and re.match(r"<[/!?a-zA-Z]", html[html.rfind("<"):]):
            html = html[:html.rfind("<")]
        self.feed(html)
        self.close()

    def end_hidden(self, tag: str) -> None:
        """End hidden elements that cannot go on after the opening ``tag``."""
        parent = next(self.elements[i].tag for i in reversed(self.open) if self.elements[i].tag != RUN)
        if tag == "body" and parent == "html":
            self.hidden.clear()
        elif tag in CONTROLS and tag in self.hidden:
            del self.hidden[self.hidden.index(tag):]
        elif self.hidden[0] in CONTROLS and parent in ENDS.get(tag, {"p"} & {tag}) and not {"ul", "ol", "dl", "table"} & {*self.hidden}:
            self.hidden.clear()

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self.end_hidden(tag)
        if self.hidden or tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag == "head" or tag in ("html", "body") and any(self.elements[i].tag == "body" for i in self.open):
            return
        if tag in INLINE:
            if tag == "br":
                self.texts.append((self.open[-1], " "))
            if tag != "a":
                return
            self.begin_run()
        else:
            self.texts.append((self.open[-1], None))
            ends = ENDS.get(tag, set()) | {"p", "a", RUN}
            while self.elements[self.open[-1]].tag in ends:
                self.open.pop()
        if tag in VOID:
            return
        found = dict(attrs)
        names = " ".join(found.get(k) or "" for k in ("class", "id", "role"))
        hints = {HINT_OF[w] for w in [tag * (tag != "body"), *map(str.lower, NAME.findall(names))] if w in HINT_OF}
        self.begin(tag, hints, "data-main" in found)

    def begin(self, tag: str, hints: set[int], main: bool) -> None:
        parent = self.open[-1]
        place = len(self.elements[parent].children)
        self.elements[parent].children.append(len(self.elements))
        self.open.append(len(self.elements))
        self.elements.append(Element(tag, parent, place, self.elements[parent].depth + 1, hints, main))

    def begin_run(self) -> None:
        """Open a run of text unless one is open. Whether it is main text depends on the element around it alone."""
        if not any(self.elements[i].tag == RUN for i in self.open[-2:]):
            self.begin(RUN, set(), self.elements[self.open[-1]].main)

    def handle_endtag(self, tag):
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden and (tag == "head" and len(self.open) == 1
                            or any(self.elements[i].tag == tag for i in self.open[1:])):
            self.hidden.clear()
        if not self.hidden and tag not in HIDDEN and (tag == "a" or tag not in INLINE):
            if tag != "a":
                self.texts.append((self.open[-1], None))
            at = next((k for k in range(len(self.open) - 1, 0, -1) if self.elements[self.open[k]].tag == tag), 0)
            if at:
                del self.open[at:]
            elif tag != "a" and self.elements[self.open[-1]].tag == RUN:
                self.open.pop()

    def handle_data(self, data):
        if not self.hidden:
            if not data.isspace():
                self.begin_run()
            self.texts.append((self.open[-1], data))

    def features(self) -> np.ndarray:
        """One row per element: tag, own and inherited hints, text and link
        density of its subtree, depth, and its place and weight among siblings."""
        elements = self.elements
        for at, text in self.texts:
            if text and not text.isspace():
                elements[at].chars += len(text)
                elements[at].stops += sum(map(text.count, ".,;:?!"))
                elements[at].link_chars += len(text) if elements[at].tag == "a" else 0
        for e in reversed(elements[1:]):
            p = elements[e.parent]
            p.chars, p.link_chars, p.tags, p.stops = p.chars + e.chars, p.link_chars + e.link_chars, p.tags + e.tags, p.stops + e.stops
        out = np.zeros((len(elements), N_FEATURES))
        n, h = len(TAGS), len(HINTS)
        for i, e in enumerate(elements):
            if e.tag in TAGS:
                out[i, TAGS.index(e.tag)] = 1
            for k in e.hints:
                out[i, n + k] = 1
            siblings, p = [i], elements[max(e.parent, 0)]
            if i:
                out[i, n + h:n + 2 * h] = np.maximum(out[e.parent, n:n + h], out[e.parent, n + h:n + 2 * h])
                siblings = p.children
            out[i, n + 2 * h:] = (
                np.log1p(e.chars), e.link_chars / max(e.chars, 1), e.chars / e.tags, e.stops / max(e.chars, 1), e.depth,
                len(e.children), len(siblings), e.place / len(siblings),
                e.chars / max(p.chars, 1), i / len(elements))
        return out

    def blocks(self, kept: np.ndarray) -> list[str]:
        """The text blocks of the kept elements with single blanks."""
        found, parts = [], []
        for at, text in [*self.texts, (0, None)]:
            if text is None:
                found.append(" ".join("".join(parts).split()))
                parts = []
            elif kept[at]:
                parts.append(text)
        return [b for b in found if b]


def consistent(page: Page, odds: np.ndarray) -> np.ndarray:
    """The most probable choice of elements in which nothing below a dropped
    element is kept. ``odds`` are log odds of belonging to the main text.

    An element is worth its own odds and what its children add, if they add
    anything. Worth is summed from the leaves up and elements are chosen from
    the root down.
    """
    worth = odds.astype(float).copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[page.elements[i].parent] += max(worth[i], 0)
    kept = np.zeros(len(worth), bool)
    kept[0] = True
    for i in range(1, len(worth)):
        kept[i] = kept[page.elements[i].parent] and worth[i] > 0
    return kept
