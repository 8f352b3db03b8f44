"""HTML read as a flat list of text blocks, each with its size, its links and what the markup says about it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that end a block where they start and where they end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup; what is in it is never shown as text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
HIDDEN = frozenset("audio button canvas datalist map math noscript object select svg template video".split())
# A start tag ends an open element of these kinds right above it.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}, "a": {"a"},
          "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Where a block stands, from page furniture to the article itself.
ASIDE, OUTSIDE, UNMARKED, INSIDE, ARTICLE = range(-2, 3)
FURNITURE_TAGS = frozenset("aside footer menu nav".split())
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer discussion disqus dropdown footer gdpr links login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination popup promo promoted promotion recommended "
    "related replies reply respond search share sharing sidebar sidenav signup skip social sponsor sponsored subscribe "
    "subscription toolbar topbar widget widgets".split())
CONTENT = frozenset("article articlebody body content entry main maintext post prose story text".split())
NEGATED = frozenset("has no not with without".split())  # "no-sidebar" says nothing about a sidebar here

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""")
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
LETTERS_A_WORD = 12  # in scripts without spaces, so many characters or more count as a word


class Block(NamedTuple):
    """``words`` of the text, how many of them are ``linked``, and the ``place`` that the markup gives it."""

    text: str
    words: int
    linked: int
    place: int


class _Open(NamedTuple):
    tag: str
    place: int
    hidden: bool
    linked: bool


def _size(text: str) -> int:
    return max(text.count(" ") + 1, len(text) // LETTERS_A_WORD) if text else 0


def _place(tag: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands: by its tag and its names, or else where the element itself stands."""
    if outer == ASIDE or tag in FURNITURE_TAGS:
        return ASIDE
    names = {name for found in _NAMED.findall(attributes) for name in "".join(found).split()} if tag not in ("html", "body") else ()
    furniture = content = False
    for name in names:
        parts = {part.lower() for part in _PARTS.findall(name)}
        if not parts & NEGATED:
            furniture |= bool(parts & FURNITURE)
            content |= bool(parts & CONTENT)
    if furniture and not (content and tag in ("article", "main")):
        return ASIDE
    if tag in ("article", "main"):
        return ARTICLE
    if content:
        return max(outer, INSIDE)
    if tag == "header" and outer < INSIDE:  # an article's own header holds its title
        return ASIDE
    if tag == "form":  # some pages are one form around everything
        return ASIDE if outer >= INSIDE else OUTSIDE
    return outer


def blocks_of_page(html: str) -> list[Block]:
    """The text blocks of a page in order; white space is joined, character references are decoded.

    Works on any text: unknown, unclosed and crossing elements end with the
    one around them, and a comment or script that never ends hides the rest.
    """
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    path = [_Open("", UNMARKED, False, False)]
    counts: Counter[str] = Counter()
    place = UNMARKED

    def add(text: str) -> None:
        nonlocal place
        if text and not path[-1].hidden:
            if not pieces or not any(piece.strip() for piece, _ in pieces):
                place = path[-1].place
            pieces.append((text, path[-1].linked))

    def finish() -> None:
        text = " ".join(unescape("".join(piece for piece, _ in pieces)).split())
        if text:
            linked = sum(_size(" ".join(piece.split())) for piece, in_link in pieces if in_link)
            blocks.append(Block(text, _size(text), min(linked, _size(text)), place))
        pieces.clear()

    def close(depth: int) -> None:
        for element in path[depth:]:
            counts[element.tag] -= 1
        del path[depth:]

    at = 0
    while (start := html.find("<", at)) >= 0:
        add(html[at:start])
        tag = _TAG.match(html, start)
        if tag is None:
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else len(html)
            elif html[start + 1 : start + 2] in ("!", "?", "/"):
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
            elif html[start + 1 : start + 2].isalpha() and html.find(">", start) < 0:
                at = len(html)  # a page cut off inside a tag
            else:
                add("<")
                at = start + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name in BLOCKS:
            finish()
        elif name == "br":
            add(" ")
        if tag[1]:
            if counts[name]:
                close(max(i for i, element in enumerate(path) if element.tag == name) if path[-1].tag != name else len(path) - 1)
            continue
        if name in RAW:
            end = _END[name].search(html, at)
            at = end.start() if end else len(html)
        elif name in BLOCKS | HIDDEN | {"a"} and name not in VOID:
            if name in BLOCKS and path[-1].tag == "p":
                close(len(path) - 1)
            while path[-1].tag in CLOSES.get(name, ()):
                close(len(path) - 1)
            outer = path[-1]
            path.append(_Open(name, _place(name, tag[3], outer.place) if name in BLOCKS else outer.place,
                              outer.hidden or name in HIDDEN, outer.linked or name == "a"))
            counts[name] += 1
    add(html[at:])
    finish()
    if any(block.place == ARTICLE for block in blocks):  # then the rest of the page is not it
        blocks = [b._replace(place=OUTSIDE) if b.place in (UNMARKED, INSIDE) else b for b in blocks]
    return blocks
