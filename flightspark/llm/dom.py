"""Block elements of an HTML page, with the features that tell article from frame."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select button textarea".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub "
    "sup time tt u var".split())
# An opening tag ends the open element of the same group, as authors leave out the closing tag.
SELF_CLOSING = {tag: tags.split() for tags in ("p", "li", "dt dd", "tr", "td th") for tag in tags.split()}
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())

TAGS = (
    "article", "main", "section", "div", "p", "h1", "h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th",
    "blockquote", "pre", "figure figcaption", "nav menu", "header", "footer", "aside", "form fieldset", "dialog details",
)
# Parts of class, id and role values, by what they tend to mark.
MARKS = (
    "article post entry story content text body main",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip",
    "header masthead topbar branding logo",
    "footer copyright legal colophon contentinfo",
    "sidebar aside rail widget complementary related recommended recommendations more teaser trending popular",
    "cookie cookies consent gdpr notice alert banner popup modal overlay disclaimer warning message paywall",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted dfp adsense",
    "comment comments reply replies respond discussion disqus feedback reviews responses thread",
    "form login signin signup search subscribe newsletter subscription contact poll survey",
    "share sharing social follow tags meta byline author",
)
_TAG = {tag: i for i, tags in enumerate(TAGS) for tag in tags.split()}
_MARK = {word: i for i, words in enumerate(MARKS) for word in words.split()}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FEATURES = 2 * len(TAGS) + 2 * len(MARKS) + 12


class Page(HTMLParser):
    """The block elements of a page in order, and the text between their bounds.

    ``parents``, ``tags`` and ``marks`` describe elements; element 0 is the page.
    ``blocks`` holds ``(element, text)`` runs, one for each stretch of text that no
    block element interrupts.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.marks, self.outside = [-1], [""], [frozenset()], [False]
        self.blocks: list[tuple[int, str]] = []
        self.links = [0]  # characters inside links, by element
        self._open: list[tuple[str, int]] = []
        self._run: list[str] = []
        self._hidden = self._linked = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _element(self) -> int:
        return next((e for _, e in reversed(self._open) if e >= 0), 0)

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self.blocks.append((self._element(), text))
        self._run = []

    def _pop_to(self, at: int) -> None:
        while len(self._open) > at:
            tag, element = self._open[-1]
            if element >= 0:
                self._end_run()
            self._hidden -= tag in HIDDEN
            self._linked -= tag == "a"
            self._open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self._hidden:
            self._pop_to(next((i for i, (t, _) in enumerate(self._open) if t == "head"), len(self._open)))
        if tag in VOID:
            if tag == "hr":
                self._end_run()
            self._run.append(" ")
            return
        group = SELF_CLOSING.get(tag, ())
        for at in range(len(self._open) - 1, -1, -1):
            name = self._open[at][0]
            if name in group or (name == "p" and tag in CLOSES_P):
                self._pop_to(at)
                break
            if name not in INLINE and name != "p":
                break
        element = -1
        if tag not in INLINE and tag not in HIDDEN:
            self._end_run()
            values = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label"))
            element = len(self.parents)
            self.parents.append(self._element())
            self.tags.append(tag)
            self.marks.append(frozenset(_MARK[t] for t in map(str.lower, _TOKEN.findall(values)) if t in _MARK))
            self.outside.append(any(k == "data-outside" for k, _ in attrs))
            self.links.append(0)
        self._open.append((tag, element))
        self._hidden += tag in HIDDEN
        self._linked += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._pop_to(at)
                break

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        self._run.append(data)
        if self._linked:
            self.links[self._element()] += len(data)

    def features(self) -> list[list[float]]:
        """One row per element: its tag and attribute marks, those of its
        ancestors, depth, and statistics of its subtree and its siblings."""
        n = len(self.parents)
        chars, links, size, paragraphs, stops = [0] * n, list(self.links), [1] * n, [0] * n, [0] * n
        children, depth, order = [0] * n, [0] * n, [0] * n
        for element, text in self.blocks:
            chars[element] += len(text)
            stops[element] += text.count(". ") + text.count(", ") + text.endswith(".")
            paragraphs[element] += len(text) > 80
        for e in range(1, n):
            parent = self.parents[e]
            depth[e], order[e] = depth[parent] + 1, children[parent]
            children[parent] += 1
        for e in range(n - 1, 0, -1):
            parent = self.parents[e]
            for count in (chars, links, size, paragraphs, stops):
                count[parent] += count[e]
        rows, above_tags, above_marks = [], [frozenset()] * n, [frozenset()] * n
        for e in range(n):
            parent = max(self.parents[e], 0)
            if e:
                above_tags[e] = above_tags[parent] | {_TAG.get(self.tags[parent], -1)}
                above_marks[e] = above_marks[parent] | self.marks[parent]
            row = [0.0] * FEATURES
            for first, found in ((0, {_TAG.get(self.tags[e], -1)}), (len(TAGS), above_tags[e]),
                                 (2 * len(TAGS), self.marks[e]), (2 * len(TAGS) + len(MARKS), above_marks[e])):
                for i in found:
                    if i >= 0:
                        row[first + i] = 1.0
            row[-12:] = (
                depth[e], math.log1p(chars[e]), links[e] / max(chars[e], 1), math.log1p(chars[e] / size[e]),
                math.log1p(paragraphs[e]), stops[e] / max(chars[e], 1) * 100, math.log1p(size[e]), math.log1p(order[e]),
                math.log1p(children[parent]), chars[e] / max(chars[parent], 1), chars[e] / max(chars[0], 1),
                links[parent] / max(chars[parent], 1))
            rows.append(row)
        return rows
