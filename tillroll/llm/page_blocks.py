"""The elements and text blocks of one HTML page."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var "
    "audio button canvas iframe noscript object script select style svg template textarea video".split()
)
IN_HEAD = frozenset("head title meta link script style base noscript template".split())
#: Elements that are never part of a page's main text.
FURNITURE = frozenset(
    "head title nav aside footer form script style noscript template iframe object svg canvas button select textarea dialog menu audio video".split()
)
#: Words in an element's class, id or role that say the same.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A start tag of the left column ends an open element of the middle one, unless one of the right lies between.
ENDED_BY = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), ({"tr"}, {"table"})),
}
AROUND_PARAGRAPHS = {"td", "th", "caption", "table", "button", "object", "template"}
ROOT = 0


#: A comment, a tag with its attributes, or a declaration.
TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.DOTALL
)
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW_TEXT = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in "script style title textarea iframe noscript".split()}
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=\s|/|$))""", re.IGNORECASE)


class Element(NamedTuple):
    """An open element. Elements of one path on a site have the same key."""

    tag: str
    key: int
    depth: int
    main: bool
    article: bool


class Block(NamedTuple):
    """A text between two block tags, and the block element that holds it."""

    text: str
    element: Element


def key_of(*parts: object) -> int:
    """A 64-bit key that is the same in every process."""
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class PageBlocks:
    """Reads a page into `blocks` of text and `elements`, leaving out what is plainly no main text.

    `elements` maps the key of each path to how often it occurs, its depth, its tag, and the characters within that
    lie outside of links. Character references are decoded and white space within a block becomes one space.
    Unclosed and misnested tags are repaired as far as blocks depend on them.
    """

    def __init__(self, html: str, main: int | None = None):
        self.main = main
        self.stack = [Element("", ROOT, 0, main == ROOT, False)]
        self.elements: dict[int, list] = {ROOT: [1, 0, "", 0]}
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self._chars = [0]
        self._pieces: list[str] = []
        self._linked = 0
        self._read(html)
        self._close_from(1)
        self._end_block()
        self.elements[ROOT][3] = self._chars[0]

    def _read(self, html: str) -> None:
        at = 0
        while token := TOKEN.search(html, at):
            self._text(html[at : token.start()])
            at = token.end()
            end, tag, attributes = token.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if end:
                self._end(tag)
            elif tag == "br":
                self._pieces.append(" ")
            elif tag in VOID:
                if tag not in INLINE:
                    self._end_block()
            elif self._start(tag, attributes):
                at = self._after_hidden(html, tag, at)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._pieces.append(text)
            if self.open["a"]:
                self._linked += len(text)

    def _after_hidden(self, html: str, hidden: str, at: int) -> int:
        """The place after an element that is left out whole, with all that lies inside of it."""
        inside: Counter[str] = Counter()
        if hidden in RAW_TEXT:
            inside[hidden], at = 0, _after_raw_text(html, hidden, at)
        while token := TOKEN.search(html, at):
            end, tag, _ = token.groups()
            tag = tag.lower() if tag else "br"
            if not end:
                if not inside.total() and _is_ended(hidden, tag):
                    return token.start()
                if tag not in VOID:
                    at = _after_raw_text(html, tag, token.end()) if tag in RAW_TEXT else token.end()
                    inside[tag] += 1
                    continue
            elif inside[tag]:
                inside[tag] -= 1
            elif tag == hidden:
                return token.end()
            elif self.open[tag] and tag not in INLINE:
                return token.start()
            at = token.end()
        return len(html)

    def _start(self, tag: str, attributes: str) -> bool:
        """Open an element, or say that it is to be left out."""
        if tag not in INLINE:
            self._end_block()
            self._end_implied(tag)
        parent = self.stack[-1]
        named = [(name.lower(), value.strip("\"'")) for name, value in NAMES.findall(attributes)] if attributes else []
        names = " ".join(value for name, value in named if name != "hidden")
        key = key_of(parent.key, tag, re.sub(r"\d+", "#", names))
        element = Element(tag, key, parent.depth + 1, parent.main or key == self.main, parent.article or tag == "article")
        if key in self.elements:
            self.elements[key][0] += 1
        else:
            self.elements[key] = [1, element.depth, tag, 0]
        if _is_furniture(tag, names, parent) or any(name == "hidden" for name, _ in named):
            return True
        self.open[tag] += 1
        self.stack.append(element)
        self._chars.append(0)
        return False

    def _end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for place in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[place].tag
            if open_tag == tag:
                self._close_from(place)
                return
            if tag in INLINE and open_tag not in INLINE:
                return

    def _end_implied(self, tag: str) -> None:
        """Close a paragraph, or a former item or cell, that this start tag ends without an end tag."""
        for ended, around in (({"p"}, AROUND_PARAGRAPHS), ENDED_BY.get(tag, (frozenset(), frozenset()))):
            if not any(self.open[name] for name in ended):
                continue
            for place in range(len(self.stack) - 1, 0, -1):
                if self.stack[place].tag in ended:
                    self._close_from(place)
                    break
                if self.stack[place].tag in around:
                    break

    def _close_from(self, place: int) -> None:
        if any(element.tag not in INLINE for element in self.stack[place:]):
            self._end_block()
        while len(self.stack) > place:
            element, inside = self.stack.pop(), self._chars.pop()
            self.open[element.tag] -= 1
            self._chars[-1] += inside
            self.elements[element.key][3] += inside

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(Block(text, next(e for e in reversed(self.stack) if e.tag not in INLINE)))
                self._chars[-1] += max(len(text) - self._linked, 0)
            self._pieces, self._linked = [], 0


def _after_raw_text(html: str, tag: str, at: int) -> int:
    """The place of the end tag of an element that holds nothing but text."""
    end = RAW_TEXT[tag].search(html, at)
    return end.start() if end else len(html)


def _is_ended(open_tag: str, tag: str) -> bool:
    """Whether a start tag ends an open element that has no other one inside of it."""
    if open_tag == "head":
        return tag not in IN_HEAD
    return open_tag in ENDED_BY.get(tag, ((), ()))[0] or (open_tag == "p" and tag not in INLINE and tag not in VOID)


def _is_furniture(tag: str, names: str, parent: Element) -> bool:
    """Whether an element's tag or names say that it is a menu, an advert or the like."""
    if tag in FURNITURE or (tag == "header" and not parent.article):
        return True
    if not names or tag in ("html", "body", "main"):
        return False
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    # 'with-sidebar' names a page's layout, not a sidebar.
    return not FURNITURE_NAMES.isdisjoint(words) and {"has", "with", "no", "without"}.isdisjoint(words)
