"""Leaf blocks of web pages: runs of text between block-level tags, with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import TypeVar

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags inside a run of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup and is never read.
RAW = frozenset("script style noscript template textarea iframe svg object".split())
#: An opening tag ends an open element of the same kind: HTML lets their end tags out.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


Value = TypeVar("Value")


@dataclass(eq=False, slots=True)
class Element:
    """An open element: its tag name, the class, id and role names after it, and what holds it."""

    parent: Element | None
    tag: str
    names: str

    @property
    def path(self) -> tuple[str, ...]:
        """Tag and names of all elements down to this one."""
        return (*(self.parent.path if self.parent else ()), f"{self.tag} {self.names}".strip())


def down_to(element: Element | None, known: dict[Element | None, Value], step: Callable[[Value, Element], Value]) -> Value:
    """What ``step`` makes of an element and its parent's value, from the outermost element down.

    ``known`` holds the value of None, outside all elements, and keeps those found.
    """
    open_ = []
    while element not in known:
        open_.append(element)
        element = element.parent
    value = known[element]
    for element in reversed(open_):
        value = known[element] = step(value, element)
    return value


def blocks(html: str) -> list[tuple[Element | None, str]]:
    """Innermost element and text of every block with text, in page order.

    Character references are decoded, and white space inside a block is one space.  However
    deep a page is, each tag is read once.
    """
    found: list[tuple[Element | None, str]] = []
    inner: Element | None = None
    open_: Counter[str] = Counter()
    parts: list[str] = []

    def end_block() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append((inner, text))
        parts.clear()

    at = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag[2] or (name := tag[2].lower()) in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        end_block()
        if tag[1]:
            while open_[name]:
                open_[inner.tag] -= 1
                ended, inner = inner.tag, inner.parent
                if ended == name:
                    break
        elif name == "svg" and tag[3].endswith("/"):
            continue
        elif name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name not in VOID:
            if name in SELF_ENDING and inner and inner.tag == name:
                open_[name] -= 1
                inner = inner.parent
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(tag[3])).lower() if tag[3] else ""
            inner = Element(inner, name, names)
            open_[name] += 1
    parts.append(html[at:])
    end_block()
    return found
