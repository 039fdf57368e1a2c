"""Cut web pages into text blocks, each with the path of tags that it lies in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|noscript|template|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+", re.I)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_SPACE = re.compile(r"\s+")

#: Tags inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr input".split())
#: Tags that enclose no text. The head is one, as its parts with text are skipped and its end may be left out.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Tags that a following block of the same or another kind ends by itself.
_ENDED_BY_NEXT = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ENDED_BY_SAME = frozenset("li dt dd tr td th option".split())


class Block(NamedTuple):
    text: str
    #: Tag names and the parts of class, id and role names, from the page's outermost tag inwards.
    path: tuple[tuple[str, ...], ...]
    #: Share of the characters that are link text.
    linked: float


def _level(tag: str, attributes: str) -> tuple[str, ...]:
    names = [tag]
    for m in _NAMES.finditer(attributes) if "=" in attributes else ():
        names += [p.lower() for p in _PART.findall(_HUMP.sub(" ", m[1] or m[2] or m[3] or ""))]
    return tuple(names)


def text_blocks(page: str | None) -> list[Block]:
    """The page's blocks of visible text in order; a null or empty page has none.

    Comments, scripts, styles and the title aren't text. Text or a text's tag ends the head, closed or not. Character references are decoded
    and white space becomes single spaces. Tags may be left open, and the page may end anywhere.
    """
    blocks, path, text, links, depth, at = [], [], [], 0, 0, 0
    page = page or ""

    def end_block() -> None:
        nonlocal text, links
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append(Block(joined, tuple(path), min(1.0, links / len(joined))))
        text, links = [], 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            part = page[at:m.start()]
            text.append(part)
            links += len(part.strip()) if depth else 0
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if tag in INLINE:
            if tag == "a":
                depth = 0 if closing else 1
            elif tag == "br":
                text.append(" ")
            continue
        end_block()
        depth = 0
        if closing:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
        elif tag not in _VOID:
            while path and (path[-1][0] in _ENDED_BY_NEXT or path[-1][0] == tag and tag in _ENDED_BY_SAME):
                path.pop()
            path.append(_level(tag, attributes))
    text.append(page[at:])
    end_block()
    return blocks
