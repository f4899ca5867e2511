"""Parse product cards from a stored HTML page, tolerating malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from urllib.parse import urljoin

# CSS class names used in the shop's HTML.
CARD_CLASS = "catalog-product"
NAME_CLASS = "catalog-product__name"
PRICE_CLASS = "product-buy__price"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TAG = re.compile(rf"<(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>", re.IGNORECASE | re.ASCII)
_MARKUP = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)"
    r"|script(?=[\s/>]).*?(?:</script\s*>|\Z)"
    r"|style(?=[\s/>]).*?(?:</style\s*>|\Z)"
    rf"|/?[a-z]{_ATTRIBUTES}>?"
    r"|[!?/][^>]*>?))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TEXT_ENTITY = re.compile(r"&#?\w{1,32};?", re.ASCII)
# In an attribute value, "&copy=1" is a URL query parameter, not an HTML entity.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w{1,32};?|\w{1,32};)", re.ASCII)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)
_PLAIN_PATH = re.compile(r"(?:/[\w-]+)+/?")
# Exclude the control characters U+001C-U+001F: Python treats them as whitespace; Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

# Bit flags for a tag's roles during parsing.
_BREAKS_LINE = 1
_OPENS_DIV = 2
_CLOSES_DIV = 4
_ENDS_ANCHOR = 8
_CARD, _NAME, _PRICE = 16, 32, 64
_TAG_ROLES = {
    "div": _OPENS_DIV | _BREAKS_LINE,
    "/div": _CLOSES_DIV | _BREAKS_LINE,
    **dict.fromkeys(["a", "/a"], _ENDS_ANCHOR),
    **dict.fromkeys(["br", "/br", "p", "/p"], _BREAKS_LINE),
}
_CLASS_ROLES = {
    ("div", CARD_CLASS): _CARD,
    ("div", PRICE_CLASS): _PRICE,
    ("a", NAME_CLASS): _NAME,
}


@dataclass(slots=True)
class _Element:
    """An element's start and end indices in the tag list. Only cards set ``name`` and ``price``."""

    start: int
    end: int
    name: _Element | None = None
    price: _Element | None = None


class CardParser:
    """Reusable card parser. Caches parsed tags and entities, since they repeat across pages."""

    def __init__(self) -> None:
        self._role = lru_cache(4096)(_role)
        self._entity = lru_cache(4096)(unescape)

    def __reduce__(self) -> tuple:
        """Pickle without state, so a parser sent to a task starts with empty caches."""
        return type(self), ()

    def read(
        self, url: str, html: str
    ) -> Iterator[tuple[int, str, str | None, str | None]]:
        """Yield the number, title, link and price text of every card that has a name."""
        tokens = _MARKUP.split(html)
        tags, texts_after = tokens[1::2], tokens[2::2]
        roles = list(map(self._role, tags))
        root_url = _resolve_url(url, "/", None)

        def get_text(element: _Element) -> str:
            span = slice(element.start, element.end)
            return self._text(roles[span], texts_after[span])

        for card_no, card in enumerate(_find_cards(roles), 1):
            if card.name:
                link = _resolve_url(
                    url, _get_attribute(tags[card.name.start][2:-1], "href"), root_url
                )
                yield card_no, get_text(card.name), link, card.price and get_text(
                    card.price
                )

    def _text(self, roles: list[int], texts: list[str]) -> str:
        """Render text as a browser would: collapse whitespace and break lines between blocks."""
        lines = [""]
        for role, text in zip(roles, texts):
            if role & _BREAKS_LINE and lines[-1]:
                lines.append("")
            if "&" in text:
                text = _TEXT_ENTITY.sub(lambda entity: self._entity(entity[0]), text)
            lines[-1] += text
        return "\n".join(
            filter(None, [_WHITE_SPACE.sub(" ", line).strip(" ") for line in lines])
        )


def _role(markup: str) -> int:
    """Return a tag's role flags. Comments, scripts, styles and truncated tags return 0."""
    tag = _TAG.fullmatch(markup)
    if not tag or (name := tag[1].lower()) not in _TAG_ROLES:
        return 0
    role = _TAG_ROLES[name]
    for token in _CLASS_TOKEN.findall(_get_attribute(tag[2], "class") or ""):
        role |= _CLASS_ROLES.get((name, token), 0)
    return role


def _find_cards(roles: list[int]) -> list[_Element]:
    """Locate the card elements. An unclosed element ends with its enclosing div or the page."""
    cards: list[_Element] = []
    open_cards: list[_Element] = []
    open_divs: list[_Element | None] = []
    anchor, anchor_depth = None, 0
    for index, role in enumerate(roles):
        if not role:
            continue
        if anchor and (
            role & _ENDS_ANCHOR
            or (role & _CLOSES_DIV and len(open_divs) == anchor_depth)
        ):
            anchor.end, anchor = index, None
        if role & _CLOSES_DIV:
            if open_divs and (div := open_divs.pop()):
                div.end = index
                if open_cards and open_cards[-1] is div:
                    open_cards.pop()
        elif role & _OPENS_DIV:
            div = _Element(index, len(roles)) if role & (_CARD | _PRICE) else None
            open_divs.append(div)
            if role & _PRICE:
                for card in open_cards:
                    card.price = card.price or div
            if role & _CARD:
                cards.append(div)
                open_cards.append(div)
        elif role & _NAME:
            anchor = _Element(index, len(roles))
            anchor_depth = len(open_divs)
            for card in open_cards:
                card.name = card.name or anchor
    return cards


def _get_attribute(attributes: str, wanted: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == wanted:
            value = double_quoted or single_quoted or unquoted
            return _ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), value)
    return None


def _resolve_url(url: str, href: str | None, root_url: str | None) -> str | None:
    """Return the absolute URL. Most hrefs are plain paths that only need a ``root_url`` prefix."""
    if href is None:
        return None
    if root_url and _PLAIN_PATH.fullmatch(href):
        return root_url + href[1:]
    try:
        return urljoin(url, href.strip(" \t\n\f\r"))
    except ValueError:
        return None
