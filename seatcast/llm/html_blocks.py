"""Split an HTML page into text blocks with the path of containers that each lies in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# A comment, a declaration or a tag; quoted attribute values may hold "<" and ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

RAW_TAGS = {"script", "style", "textarea", "noscript", "template", "iframe", "title", "xmp", "noembed"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Containers whose text is never part of the article.
BOILERPLATE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "search"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Tags that no class excludes, as a layout's names often stand on them.
PAGE_TAGS = {"html", "body", "main", "article"}
# Names of what others wrote, such as replies and advertising; it is not the article, however long it is.
_FOREIGN = re.compile(r"(?:comments?|disqus|ads?|adverts?|advertisement|advertising|cookies?|consent|promo|sponsor|sponsored)"
                      r"(?:[-_]?(?:area|banner|body|box|container|list|notice|section|slot|thread|wrapper|[0-9]+))*")
# Containers that paths are made of; a paragraph or list is part of what a container holds.
CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "table", "td", "tr"}
# The outermost step of every path, for text outside any container.
PAGE = "page"
# An open tag that the start of another one closes.
CLOSES = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
          "th": {"td", "th", "tr"}, "head": {"body"}}


# Tags nested deeper than this are siblings, as browsers do it at 512.
DEEPEST = 256


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


@dataclass
class _Doubt:
    """A container whose class, id or role sounds like boilerplate."""

    foreign: bool
    size: int = 0  # characters of unlinked text inside
    cleared: bool = False


def _step(tag: str, attributes: str, in_article: bool) -> tuple[str, _Doubt | None]:
    """A path step, the tag and its classes without digits, and a doubt if its names sound like boilerplate."""
    names, words, foreign = [], set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        value = html.unescape(value.strip("\"'")).lower()
        words.update(re.split(r"[^a-z]+", value))
        foreign = foreign or any(_FOREIGN.fullmatch(c) for c in value.split())
        if name.lower() == "class":
            names = sorted({re.sub(r"\d+", "#", c) for c in value.split()})
    # A page's own header is boilerplate; that of an article holds its title.
    if in_article:
        words.discard("header")
    doubtful = tag not in PAGE_TAGS and tag != "header" and words & BOILERPLATE_WORDS
    return ".".join([tag, *names]), _Doubt(foreign) if doubtful else None


def _without_boilerplate(found: list[tuple[Block, list[_Doubt]]], articles: list[list[_Doubt]]) -> list[Block]:
    """Blocks outside doubtful containers, after clearing those that hold the article or most of the text.

    ``articles`` has the doubtful containers around each article tag with text.  The
    articles with the fewest around them are the page's own; others are replies or teasers.
    """
    def distance(around: list[_Doubt]) -> tuple[int, int]:
        return sum(doubt.foreign for doubt in around), len(around)

    nearest = min(map(distance, articles), default=None)
    for around in articles:
        if distance(around) == nearest:
            for doubt in around:
                doubt.cleared = True
    total = 0
    for block, doubts in found:
        size = max(len(block.text) - block.linked, 0)
        total += size
        for doubt in doubts:
            doubt.size += size
    return [block for block, doubts in found
            if all(d.cleared or (2 * d.size > total and not d.foreign) for d in doubts)]


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without boilerplate, scripts, styles and comments.

    Character references are decoded, white space inside a block becomes one space, and
    blocks without text are left out.  Unclosed tags end with their container.  Names such
    as "sidebar" exclude a container only if it holds neither the article nor most of the text.
    """
    found: list[tuple[Block, list[_Doubt]]] = []
    articles: dict[int, list[_Doubt]] = {}
    open_tags: list[tuple[str, str, bool, _Doubt | None]] = []  # tag, path step, boilerplate, doubt
    text: list[str] = []
    linked, at = 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not any(skip for _, _, skip, _ in open_tags):
            text.append(piece)
            if any(tag == "a" for tag, *_ in open_tags):
                linked += len(piece.strip())

    def end_block() -> None:
        nonlocal linked
        # References are decoded once the whole text between tags is known.
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = (PAGE, *(step for tag, step, *_ in open_tags if tag in CONTAINER_TAGS))
            found.append((Block(path, joined, linked), [doubt for *_, doubt in open_tags if doubt]))
            outer = next((i for i, (tag, *_) in enumerate(open_tags) if tag == "article"), None)
            if outer is not None:
                around = [doubt for *_, doubt in open_tags[:outer] if doubt]
                articles[id(around[-1]) if around else 0] = around
        text.clear()
        linked = 0

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCK_TAGS:
            end_block()
        if match[1]:
            if any(name == tag for name, *_ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID_TAGS:
            continue
        if tag in BLOCK_TAGS:
            while open_tags and _closed_by(open_tags, tag):
                open_tags.pop()
        in_article = any(name in ("article", "main") for name, *_ in open_tags)
        step, doubt = _step(tag, match[3], in_article)
        if tag == "main":
            for *_, around in open_tags:
                if around:
                    around.cleared = True
        if len(open_tags) == DEEPEST:
            open_tags.pop()
        open_tags.append((tag, step, tag in BOILERPLATE_TAGS or (tag == "header" and not in_article), doubt))
    add(page[at:])
    end_block()
    return _without_boilerplate(found, list(articles.values()))


def _closed_by(open_tags: list[tuple[str, str, bool, _Doubt | None]], tag: str) -> bool:
    """Whether the start of ``tag`` ends the innermost open block (and inline tags inside it)."""
    for name, *_ in reversed(open_tags):
        if name in BLOCK_TAGS:
            return tag in CLOSES.get(name, ())
    return False
