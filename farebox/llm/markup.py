"""Blocks of text in a web page, each with the path of the elements around it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

#: Comments, declarations, elements without text for readers, and tags. A cut-off page ends inside one of them.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
SPACES = re.compile(r"[ \t\n\x0b\f\r]+")
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that don't interrupt a line of text. The second set leaves a space.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
SPACING = frozenset("br img".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open one of their own set; any block ends a paragraph.
SIBLINGS = [frozenset(s.split()) for s in ("li", "dt dd", "tr", "td th", "option")]

#: Elements, and words in class, id or role, that mark text around an article rather than the article.
AROUND = frozenset("head nav header footer aside form button select dialog menu".split())
AROUND_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer form header login menu nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar
    signup social sponsor sponsored subscribe""".split()
)
ARTICLE = frozenset("article main".split())
#: First character of the label of an element that holds an article, or something around it.
INSIDE, OUTSIDE = "*", "!"


@lru_cache(maxsize=10_000)
def label(name: str, rest: str, inside: bool) -> str:
    """An element's name and classes; numbers in them are left out, since they differ from page to page."""
    words = [re.sub(r"\d+", "", w) for found in CLASSES.findall(rest) for w in "".join(found).split()]
    plain = {part for w in words for part in re.split(r"[^a-z]+", w.lower())}
    around = name in AROUND and not (inside and name == "header") or name not in ("html", "body", *ARTICLE) and plain & AROUND_WORDS
    mark = OUTSIDE if around or name == "article" and plain & {"comment", "comments"} else INSIDE if name in ARTICLE else ""
    return ".".join([mark + name, *(re.sub(r"[/\s]", "", w) for w in words)])


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """Path, text and number of linked characters of every block that has text, in page order.

    White space inside a block becomes one space, and character references are decoded.
    """
    names, paths, pieces, linked, link, last = [], [""], [], 0, False, 0

    def block() -> Iterator[tuple[str, str, int]]:
        text = SPACES.sub(" ", unescape("".join(pieces))).strip(" ")
        if text:
            yield paths[-1], text, min(linked, len(text))

    for found in MARKUP.finditer(html):
        start = found.start()
        if start > last:
            pieces.append(html[last:start])
            if link:
                linked += start - last
        last = found.end()
        name = found["name"]
        if name is None:
            continue
        name, end = name.lower(), found["end"]
        if name in INLINE:
            if name == "a":
                link = not end
            continue
        if name in SPACING:
            pieces.append(" ")
            continue
        if pieces:
            yield from block()
            pieces, linked = [], 0
        if name in EMPTY:
            continue
        if end:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del names[keep:], paths[keep + 1 :]
            continue
        if names and names[-1] == "p":
            del names[-1], paths[-1]
        for kin in SIBLINGS:
            if name in kin and names and names[-1] in kin:
                del names[-1], paths[-1]
        names.append(name)
        above = paths[-1]
        paths.append(f"{above}/{label(name, found['rest'], INSIDE in above)}")
    if last < len(html):
        pieces.append(html[last:])
    if pieces:
        yield from block()
