"""Pages as sequences of text blocks with the path of tags that leads to each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Comments, elements whose content is no text, tags, and declarations; the rest of a page is text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>title|script|style|noscript|template|textarea|svg|iframe|object|select)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)

NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")

#: Elements without content, and those that don't end the block they stand in.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())

#: Elements that end when another of them starts beside them.
SIBLINGS = {
    "p": frozenset(["p"]),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}


@dataclass
class Block:
    """Text between two block-level tags, the names on its path, and its characters inside links."""

    text: str
    path: tuple[str, ...]
    link_chars: int


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded.

    Runs of white space count as one space. Tags left open, unknown ones and cut-off
    pages are read as far as they go; a null page has no blocks.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    links = 0

    def close() -> None:
        nonlocal parts, links
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, path, links))
        parts, links = [], 0

    def read(text: str) -> None:
        nonlocal path, links
        if not text:
            return
        text = html.unescape(text)
        if not text.isspace():
            if not any(map(str.strip, parts)):
                path = tuple(name for _, names in stack for name in names)
            if any(tag == "a" for tag, _ in stack):
                links += len(text)
        parts.append(text)

    page, at = page or "", 0
    for m in MARKUP.finditer(page):
        read(page[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if m["end"]:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in EMPTY:
            continue
        ends = SIBLINGS.get(tag) or (() if tag in INLINE else SIBLINGS["p"])
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] not in INLINE:
                break
        names = NAMES.findall(m["attributes"]) if m["attributes"] else ()
        stack.append((tag, (tag, *(f".{w}" for found in names for w in NAME_WORD.findall("".join(found).lower())))))
    read(page[at:])
    close()
    return blocks
