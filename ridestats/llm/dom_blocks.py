"""Leaf blocks of a web page: runs of text that no block-level element interrupts.

A forgiving reader in the manner of browsers: unclosed paragraphs, list items
and table cells end where the next one begins, stray end tags are ignored, and
a truncated page ends where it ends.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from ridestats.tasks import ship_by_value

# A quote opens a value right after "=" only; elsewhere it is a character like others, and ">" ends the tag.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BLOCKS = frozenset(
    "html body main article section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody"
    " tfoot tr td th caption blockquote pre form fieldset legend label button select option figure figcaption address"
    " details summary dialog center noscript hr iframe".split()
)
_VOID = frozenset("hr input img br wbr meta link source col area base embed param track".split())
# The content of these is never text of the page. Annotations repeat a formula in another notation.
_HIDDEN = frozenset("script style template title textarea svg annotation annotation-xml object audio video canvas".split())
# Of these, the ones that "/>" closes at once; on others HTML ignores the slash.
_SELF_CLOSING = frozenset("svg annotation annotation-xml".split())
_CLOSED_BY_SAME = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}


@dataclass
class Block:
    """Text with single spaces, the elements around it (tag, names) from the outside in, and its share of link text."""

    text: str
    path: tuple[tuple[str, str], ...]
    linked: float


def _names(attributes: str) -> str:
    """Lower-case words of class, id and role."""
    if "=" not in attributes:
        return ""
    found = (part for value in _NAMES.findall(attributes) for part in _NAME_PART.findall(value))
    return " ".join(dict.fromkeys(p.lower() for p in found))


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without empty ones."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    links, in_link = 0, False

    def flush() -> None:
        nonlocal links
        if not pieces:
            return
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(stack), min(1.0, links / len(text))))
        pieces.clear()
        links = 0

    def add(piece: str) -> None:
        nonlocal links
        if marks := piece.count("&"):
            # Escaped ampersands alone, the usual case, need no search for names.
            plain = piece.count("&amp;") == marks
            piece = piece.replace("&amp;", "&") if plain else html.unescape(piece)
        pieces.append(piece)
        if in_link:
            links += len(piece)

    at = 0
    text_from = 0
    while (at := page.find("<", at)) >= 0:
        found = _MARKUP.match(page, at)
        if not found:  # a lone "<" is text
            at += 1
            continue
        if at > text_from:
            add(page[text_from:at])
        at = text_from = found.end()
        tag = (found[2] or "").lower()
        closing = found[1] == "/"
        if tag in _SELF_CLOSING and found[3].endswith("/"):
            continue
        if tag in _HIDDEN and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = text_from = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCKS:
            flush()
            open_tags = [t for t, _ in stack]
            if closing:
                if tag in open_tags:
                    del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
                continue
            if "p" in open_tags[-1:]:
                stack.pop()
            elif tag in _CLOSED_BY_SAME and open_tags and open_tags[-1] in _CLOSED_BY_SAME[tag].split():
                stack.pop()
            if tag not in _VOID:
                stack.append((tag, _names(found[3])))
    add(page[text_from:])
    flush()
    return blocks


ship_by_value(__name__)
