"""Text blocks of an HTML page, with the place of each in the page's tree.

A small tolerant reader: it closes elements that HTML lets authors leave open,
skips what readers don't read as text, and marks elements that by their tag, role,
class or id hold menus, adverts, notices, comments and the like.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import islice
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)
_PARTS = re.compile("[a-z]+")

MAX_DEPTH = 64  # levels of a block's path; text further down is kept under the last of them

# Elements that start and end a block of text; all others run within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in "script style textarea title xmp iframe noembed noframes".split()}
# Elements that an open one of the same group ends, up to the nearest element that may hold both.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_KEEPS_PARAGRAPH = frozenset("li dt dd tr td th tbody thead tfoot caption option legend summary figcaption html head body".split())
_PARAGRAPH_SCOPE = frozenset("td th caption table button".split())

# Elements whose text isn't part of an article.
_ASIDE = frozenset("head nav aside footer form dialog menu button select datalist noscript template svg canvas audio video object map".split())
# Words in a class, id or role that say the same.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs masthead footer comment comments reply replies discussion disqus cookie cookies consent "
    "gdpr notice notices popup modal overlay newsletter subscribe signup login search share sharing social related recommended "
    "trending widget pager pagination contentinfo complementary".split()
)


class Block(NamedTuple):
    """A block of text."""

    path: tuple[str, ...]  # elements from the root down, as tag and names
    text: str
    linked: bool  # nearly all of it is links


def _collapsed(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's tag with its names, and whether these tell that it isn't part of an article."""
    names, aside = [], False  # numbers in names differ from page to page and are left out
    for name, value in _NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            names.append(value)
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            aside = True
    words = [word for value in names for word in _PARTS.findall(value)]
    return " ".join([tag, *words]), aside or not _ASIDE_NAMES.isdisjoint(words)


def article_blocks(html: str) -> list[Block]:
    """Blocks of the page's articles; without any, those of its main part, or else of its body."""
    regions: dict[str, list[Block]] = {"article": [], "main": [], "body": []}
    stack: list[tuple[str, str, bool, str, bool]] = []  # tag, label, skipped, region, whether it is the reason to skip
    skipped, region, links, parts, linked = False, "body", 0, [], []

    def flush() -> None:
        nonlocal parts, linked
        if parts and (text := _collapsed(parts)):
            inside = len(_collapsed(linked)) if linked else 0
            path = tuple(islice((entry[1] for entry in stack if entry[0] in BLOCKS), MAX_DEPTH))
            regions[region].append(Block(path, text, 5 * inside >= 4 * len(text)))
        parts, linked = [], []

    def close(down_to: int) -> None:
        nonlocal skipped, region, links
        links -= sum(entry[0] == "a" for entry in stack[down_to:])
        del stack[down_to:]
        _, _, skipped, region, _ = stack[-1] if stack else ("", "", False, "body", False)

    def last(tags: frozenset[str] | set[str], scope: frozenset[str] | set[str]) -> int:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                return i
            if stack[i][0] in scope:
                break
        return -1

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        begin = found.start() if found else len(html)
        if begin > at and not skipped:
            text = html[at:begin]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked.append(text)
        if not found:
            break
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if (i := last({tag}, frozenset())) >= 0:
                if any(entry[0] in BLOCKS for entry in stack[i:]):
                    flush()
                close(i)
            continue
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in BLOCKS:
            flush()
            if tag not in _KEEPS_PARAGRAPH and (i := last({"p"}, _PARAGRAPH_SCOPE)) >= 0:
                close(i)
            if tag in _CLOSES and (i := last(*_CLOSES[tag])) >= 0:
                close(i)
        if tag in _VOID:
            continue
        label, aside = _label(tag, attributes) if attributes else (tag, False)
        if tag in ("html", "body", "main"):
            aside = False
        aside = aside or tag in _ASIDE or tag == "header" and region == "body"
        if tag not in BLOCKS and tag != "a" and not aside and not skipped:
            continue  # runs within the line and changes nothing
        if tag == "article" or tag == "main" and region == "body":
            region = tag
            if not aside and stack and all(entry[0] == "form" for entry in stack if entry[4]):
                skipped = False  # some sites put the whole page into a form
        links += tag == "a"
        skipped = skipped or aside
        stack.append((tag, label, skipped, region, aside))
    flush()
    return regions["article"] or regions["main"] or [b for b in regions["body"] if not b.linked]


def is_title(block: Block) -> bool:
    """Whether a block is a page's main heading."""
    return any(label.split(" ", 1)[0] == "h1" for label in block.path)
