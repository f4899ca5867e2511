"""Extract text from an HTML page, one line per block-level element."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

# HTML tags, grouped by how their text is handled.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article main section div td center".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select button".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption details "
        "summary fieldset hgroup hr".split()
    )
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:nav|navbar|navigation|menu|menubar|breadcrumbs?|pagination|topbar|masthead|"
    r"header|banner|footer|contentinfo|sidebar|aside|complementary|related|ads?|advert[a-z]*|"
    r"sponsor[a-z]*|promo|cookies?|consent|notice|popup|modal|dialog|newsletter|subscribe|"
    r"signup|share|sharing|social|comments?|replies|disqus)(?![a-z])"
)
# Classes that describe the page or its topic instead of the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          |[!?/][^>]*+>?)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_CAMEL_CASE = re.compile("(?<=[a-z])(?=[A-Z])")
_NUMERIC_CHAR_REF = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


@dataclass
class Line:
    """The text of one block element. ``frame`` identifies the layout container it belongs to."""

    text: str
    link_chars: int
    frame: int
    is_declared: bool
    heading: str

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"


@dataclass
class _Element:
    """An open element and its inherited state. ``hidden_by`` is the reason its text is excluded."""

    tag: str = ""
    frame: int = 0
    block_depth: int = 0
    first_line: int | None = None
    hidden_by: str = ""
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    heading: str = ""


def _get_exclusion_reason(tag: str, attributes: dict[str, str]) -> str:
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return "unseen"
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag not in _BLOCK_TAGS or tag in _HEADING_TAGS:
        return ""
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    match = _BOILERPLATE_NAME.search(
        _MODIFIER_CLASS.sub("", _CAMEL_CASE.sub("-", names).lower())
    )
    return match[0] if match else ""


class HtmlTextExtractor:
    """Parse one HTML page into ``lines``, skipping hidden, non-text and boilerplate elements."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.n_hidden_chars = 0
        self._open, self._n_open = [_Element()], Counter()
        self._frames: dict[tuple, int] = {}
        self._outer_frames: dict[int, int] = {}
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False
        pos = 0
        while match := _MARKUP.search(page, pos):
            self._text(page[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                pos = _RAW_TEXT_END[tag].search(page, pos).start()
            elif tag:
                self._start(tag, match[3])
        self._text(page[pos:])
        self._close_to(1)
        self._end_line()

    def are_kin(self, frame: int, other_frame: int) -> bool:
        """Return whether two frames are parent and child, or siblings, excluding the page root.

        An ``article`` is self-contained, so it is unrelated to every other frame.
        """
        lineages = (
            {frame_id, self._outer_frames.get(frame_id, 0)}
            for frame_id in (frame, other_frame)
        )
        return any(set.intersection(*lineages))

    def _text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.hidden_by:
            self.n_hidden_chars += len(raw_text.strip())
        elif raw_text:
            text = html.unescape(
                _NUMERIC_CHAR_REF.sub(r"\1", raw_text) if "&#" in raw_text else raw_text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if element.in_link else 0
            self._after_break &= text.isspace()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            in_main_content = element.in_article or element.in_main
            self.lines.append(
                Line(
                    text,
                    self._link_chars,
                    element.frame,
                    in_main_content,
                    element.heading,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, raw_attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1].block_depth].tag, ()
        ):
            self._close_to(self._open[-1].block_depth)
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not raw_attributes.endswith("/")
        ):
            attribute_pairs = _ATTRIBUTE.findall(raw_attributes)
            self._open.append(
                self._child(
                    tag, {k.lower(): v.strip("\"'") for k, v in attribute_pairs}
                )
            )
            self._n_open[tag] += 1

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        child = replace(parent, tag=tag, first_line=None)
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article_heading = tag in _HEADING_TAGS and parent.in_article
        if (
            (is_main and parent.hidden_by != "unseen")
            or (tag == "article" and parent.hidden_by == "form")
            or (is_article_heading and parent.hidden_by == "header")
        ):
            child.hidden_by = ""
        child.hidden_by = child.hidden_by or _get_exclusion_reason(tag, attributes)
        if tag in _BLOCK_TAGS:
            child.block_depth = len(self._open)
        if tag in _CONTAINER_TAGS and not parent.in_article:
            # Siblings with the same tag and class share a frame, as do sibling sections with no class.
            group_key = attributes.get("class") or (
                tag if tag == "section" else len(self._frames)
            )
            child.frame = self._frames.setdefault(
                (parent.frame, tag, group_key), len(self._frames) + 1
            )
            self._outer_frames[child.frame] = 0 if tag == "article" else parent.frame
            child.first_line = (
                None if attributes or tag == "article" else len(self.lines)
            )
        child.in_article |= tag == "article"
        child.in_main |= is_main
        child.in_link |= tag == "a" and "href" in attributes
        child.heading = tag if tag in _HEADING_TAGS else parent.heading
        return child

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            depths = reversed(range(len(self._open)))
            self._close_to(
                next(depth for depth in depths if self._open[depth].tag == tag)
            )
        elif tag == "p":
            self._end_line()

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.first_line == len(self.lines) - 1:
                # Treat a single-line container with no attributes as a paragraph of its parent.
                self.lines[-1].frame = self._open[-1].frame
