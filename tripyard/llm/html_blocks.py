"""Text blocks of a web page and the containers that hold them.

The page is read once from left to right, in time proportional to its length even if its
markup is broken.
"""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template iframe svg textarea title".split())
#: Elements that hold menus, page ends, side notes and controls.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Roles of such elements.
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Words in classes and ids that mark menus, adverts, notices, side columns and comments.
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo promoted recommended related respond share sharing sidebar signup social sponsor sponsored
    subscribe widget widgets""".split())
#: Elements that start and end a block of text; others stand within one.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div td".split())
ARTICLES = frozenset(("main", "article"))
LISTS = frozenset(("ul", "ol", "dl"))
#: Elements that a new one of the same kind ends, as far as the nearest of the stated parents.
REPEATED = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table")}
#: Levels of nesting that are told apart; deeper elements count as part of the last one.
DEPTH = 256

#: Lines of fewer characters say nothing about where the article is.
SHORT = 30

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")
_LABEL = re.compile(r"[^A-Za-z_-]+")
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in RAW}


class Page:
    """Blocks of text of a page in order, each with the element that holds it.

    Elements are numbered in page order; ``parent``, ``tag`` and ``path`` describe them.  Two
    elements share a path if the tags and classes down to them agree but for digits.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.path, self.aside = [-1], ["html"], [0], [False]
        self.steps: dict[tuple[int, str], int] = {(-1, "html"): 0}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._stack, self._open = [(0, "html")], {"html": 1}
        self._text: list[str] = []
        self._in_link, self._linked = False, 0
        #: An element within a block whose text is left out: name, how many are open, and the stack around it.
        self._left_out: tuple[str, int, int] | None = None
        self._read(html)
        self._end_block()
        self._drop_link_lists()

    def _read(self, html: str) -> None:
        at, end, tag = 0, len(html), _TAG
        while at < end:
            start = html.find("<", at)
            if start != at:
                self._add(html[at:start] if start > 0 else html[at:])
            if start < 0:
                return
            sign = html[start + 1:start + 3]
            if html.startswith("<!--", start):
                at = _after("-->", html, start + 4)
            elif sign[:1] in ("!", "?") or sign[:1] == "/" and not sign[1:].isalpha():
                at = _after(">", html, start)
            elif sign[:1] != "/" and not sign[:1].isalpha():
                self._add("<")
                at = start + 1
            else:
                found = tag.match(html, start)
                if not found:
                    # A quote stays open to the end of the page: from here on quotes mean nothing.
                    tag = _PLAIN_TAG
                    found = tag.match(html, start)
                    if not found:
                        return
                at, name = found.end(), found[2].lower()
                if found[1]:
                    self._close(name)
                elif name in RAW:
                    stop = _RAW_END[name].search(html, at)
                    at = stop.start() if stop else end
                else:
                    self._start(name, found[3])

    def _add(self, text: str) -> None:
        if not self._left_out:
            self._text.append(text)
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                self.blocks.append((self._stack[-1][0], text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._start_block(name, attributes)
        elif name == "br":
            self._add(" ")
        elif name == "hr":
            self._end_block()
        elif name not in VOID:
            if self._left_out:
                left_out, count, around = self._left_out
                self._left_out = left_out, count + (name == left_out), around
            elif self._is_aside(name, attributes):
                self._left_out = name, 1, len(self._stack)
            self._in_link |= name == "a"

    def _start_block(self, name: str, attributes: str) -> None:
        self._end_block()
        self._in_link = False
        if self._open.get("p"):
            self._close("p")
        if name in REPEATED and self._open.get(name):
            self._end_last(name)
        if name in ("html", "body") and self._open.get(name):
            return
        element = self._stack[-1][0]
        if len(self._stack) < DEPTH:
            labels = [name, *(_LABEL.sub("", c) for c in _attributes(attributes).get("class", "").split())]
            step = (self.path[element], ".".join(labels))
            self.path.append(self.steps.setdefault(step, len(self.steps)))
            self.aside.append(self.aside[element] or self._is_aside(name, attributes))
            self.parent.append(element)
            self.tag.append(name)
            element = len(self.tag) - 1
        self._stack.append((element, name))
        self._open[name] = self._open.get(name, 0) + 1

    def _pop(self) -> str:
        name = self._stack.pop()[1]
        self._open[name] -= 1
        if self._left_out and len(self._stack) < self._left_out[2]:
            self._left_out = None
        return name

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._end_block()
            if self._open.get(name) and name not in ("html", "body"):
                while self._pop() != name:
                    pass
        elif self._left_out and name == self._left_out[0]:
            _, count, around = self._left_out
            self._left_out = (name, count - 1, around) if count > 1 else None
        self._in_link &= name != "a"

    def _end_last(self, name: str) -> None:
        """End an open element that a new one of its kind ends."""
        for depth in range(len(self._stack) - 1, max(0, len(self._stack) - DEPTH), -1):
            if self._stack[depth][1] == name:
                while len(self._stack) > depth:
                    self._pop()
                return
            if self._stack[depth][1] in REPEATED[name]:
                return

    def _is_aside(self, name: str, attributes: str) -> bool:
        """Whether an element is no part of an article, by its name, role, classes and id."""
        if name in ASIDE or name == "header" and not any(map(self._open.get, ARTICLES)):
            return True
        if not attributes:
            return False
        found = _attributes(attributes)
        if "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")):
            return True
        if found.get("role", "").lower() in ASIDE_ROLES:
            return True
        if name in ("html", "body", "main"):
            return False  # their classes describe the page
        for label in f"{found.get('class', '')} {found.get('id', '')}".split():
            words = {w.lower() for w in _WORD.findall(label)}
            # "with-sidebar" and the like describe what stands beside the element.
            if words & ASIDE_WORDS and not words & {"has", "with", "no", "without"}:
                return True
        return False

    def _drop_link_lists(self) -> None:
        """Leave out what is no part of an article, and lists of nothing but links: these are menus."""
        nearest: list[int] = []  # list around each element
        for element, parent in enumerate(self.parent):
            nearest.append(element if self.tag[element] in LISTS else nearest[parent] if parent >= 0 else -1)
        entries: dict[int, list[bool]] = {}
        for element, text, linked in self.blocks:
            entries.setdefault(nearest[element], []).append(linked >= len(text))
        menus = {e for e, links in entries.items() if e >= 0 and len(links) > 1 and all(links)}
        self.blocks = [b for b in self.blocks if not self.aside[b[0]] and nearest[b[0]] not in menus]

    def best(self) -> int:
        """The innermost container with the highest score, or with most text if all score zero.

        A container scores the characters of prose in it less three times those in links.  Short
        lines but for the main heading count nothing, and articles count half as much again.
        """
        score, size = [0] * len(self.tag), [0] * len(self.tag)
        for element, text, linked in self.blocks:
            plain = len(text) - linked
            score[element] += plain * (plain > SHORT or self.tag[element] == "h1") - 3 * linked
            size[element] += len(text)
        for element in range(len(self.tag) - 1, 0, -1):
            score[self.parent[element]] += score[element]
            size[self.parent[element]] += size[element]
        rank = [(max(0, s) * (3 if t in ARTICLES else 2) + (t in ARTICLES and n > 0), n * (s <= 0), e)
                for e, (s, n, t) in enumerate(zip(score, size, self.tag)) if t in CONTAINERS]
        return max(rank)[2]

    def path_text(self, element: int) -> str:
        """The path of an element as text, such as ``html>body>div.post``."""
        steps = {path: step for step, path in self.steps.items()}
        parts, path = [], self.path[element]
        while path >= 0:
            path, name = steps[path]
            parts.append(name)
        return ">".join(reversed(parts))

    def text(self, path: int) -> str:
        """Blocks within the elements of a path, a line each."""
        inside: list[bool] = []
        for parent, own in zip(self.parent, self.path):
            inside.append(own == path or parent >= 0 and inside[parent])
        return "\n".join(text for element, text, _ in self.blocks if inside[element])

    def text_by(self, paths: list[str]) -> str:
        """The text by the first of ``paths`` under which the page has any, else that of the best container."""
        for path in paths:
            at = -1
            for name in path.split(">"):
                at = self.steps.get((at, name), len(self.steps))
            text = self.text(at)
            if text:
                return text
        return self.text(self.path[self.best()])


def _after(mark: str, html: str, start: int) -> int:
    found = html.find(mark, start)
    return found + len(mark) if found >= 0 else len(html)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)} if text else {}
