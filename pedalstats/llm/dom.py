"""HTML pages as leaf blocks: runs of text between block-level tags, with their ancestors.

A tolerant reader for one page at a time, used inside Spark tasks. Unclosed paragraphs, cells and
list items end where the next begins, stray end tags are ignored, and comments, scripts, styles and
other text that a browser does not show are left out.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre"
    " search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is plain characters up to their end tag; none of it is page text.
HIDDEN = frozenset("iframe noembed noframes script style template textarea title xmp".split())
#: An open element of the key ends where one of the listed elements begins.
ENDS_AT = {
    "p": BLOCK - {"body", "head", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option", "optgroup"},
    "head": {"body"},
}
#: An element of the key, opened inside another of its kind, keeps the outer one open.
SCOPE = frozenset("ul ol dl table select body".split())

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # ancestors from the root: the tag, then the words of class, id and role
    linked: int  # characters inside links


class Page(NamedTuple):
    title: str
    language: str
    links: list[str]
    blocks: list[Block]


def attributes(raw: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(raw)}


def one_space(text: str) -> str:
    """Character references decoded, each run of white space one space, none at the ends."""
    return " ".join(unescape(text).split())


def read_page(html: str | None) -> Page:
    """Blocks of a page in page order; an empty or missing page has none."""
    html = html or ""
    stack: list[tuple[str, str]] = []
    blocks: list[Block] = []
    links: list[str] = []
    parts: list[str] = []
    title = language = ""
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        if text := one_space("".join(parts)):
            blocks.append(Block(text, tuple(x[1] for x in stack), linked))
        parts.clear()
        linked = 0

    def shut(index: int) -> None:
        nonlocal in_link
        in_link -= sum(x[0] == "a" for x in stack[index:])
        del stack[index:]

    while m := TAG.search(html, at):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag in BLOCK:
                flush()
            for index in range(len(stack) - 1, -1, -1):
                if stack[index][0] == tag:
                    shut(index)
                    break
            continue
        if tag in BLOCK:
            flush()
            for index in range(len(stack) - 1, -1, -1):
                if tag in ENDS_AT.get(stack[index][0], ()):
                    shut(index)
                    break
                if stack[index][0] in SCOPE:
                    break
        found = attributes(m[3]) if m[3] else {}
        if tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            if tag == "title" and not title:
                title = one_space(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag not in VOID:
            if tag == "html":
                language = found.get("lang", "")
            if tag == "a":
                in_link += 1
                if found.get("href"):
                    links.append(found["href"])
            names = " ".join(found.get(x, "") for x in ("class", "id", "role"))
            stack.append((tag, f"{tag} {names}".strip()))
    parts.append(html[at:])
    flush()
    return Page(title, language, links, blocks)
