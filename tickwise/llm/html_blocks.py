"""Cut web pages into their leaf blocks of text, each with the path of elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "template", "svg", "math", "object"}
#: Elements that begin and end a block of text; all others run on inside one.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody tfoot thead tr ul".split()
)
#: Elements that leave a gap between words.
GAPS = {"br", "td", "th", "img", "input"}
#: Elements that the next one of the same group ends, as their end tags are optional.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}}
EMPTY = {"hr"}
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # element names, and the words of their classes, ids and roles with a dot before them
    text: str  # decoded, with single spaces
    linked: int  # characters inside links


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """``div``, ``.side``, ``.bar`` for ``<div class="side-bar">``; ``html`` and ``body`` are told by their names alone."""
    if not attributes or tag in ("html", "body"):
        return (tag,)
    values = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return tag, *dict.fromkeys(f".{word.lower()}" for word in PART.findall(values))


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of visible text in page order. Null and empty pages have none, broken markup is read as browsers do."""
    html = html or ""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def text(end: int) -> None:
        nonlocal linked
        if end > at:
            piece = html[at:end]
            parts.append(unescape(piece) if "&" in piece else piece)
            if in_link:
                linked += len(parts[-1])

    def close() -> None:
        nonlocal linked
        if parts:
            joined = " ".join("".join(parts).split())
            if joined:
                blocks.append(Block(tuple(name for _, names in open_ for name in names), joined, min(linked, len(joined))))
            parts.clear()
        linked = 0

    found = TAG.search(html)
    while found:
        text(found.start())
        at = found.end()
        ends, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        tag = (tag or "").lower()
        if tag in RAW and not ends:
            if not attributes.endswith("/") or tag not in ("svg", "math"):
                behind = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = behind.end() if behind else len(html)
        elif tag == "a":
            in_link = not ends
        elif tag in GAPS:
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            if ends:
                for depth in range(len(open_) - 1, -1, -1):
                    if open_[depth][0] == tag:
                        del open_[depth:]
                        break
            else:
                if open_ and (open_[-1][0] == "p" or open_[-1][0] in ENDED_BY.get(tag, ())):
                    open_.pop()
                if open_ and open_[-1][0] in ENDED_BY.get(tag, ()):
                    open_.pop()
                if tag not in EMPTY:
                    open_.append((tag, element_names(tag, attributes)))
        found = TAG.search(html, at)
    text(len(html))
    close()
    return blocks
