"""Parse HTML into text lines annotated with their block tag, page zone and link status."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


class Line(NamedTuple):
    text: str
    tag: str
    zone: Zone
    is_link: bool


_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTES_PATTERN}>.*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    | <[!?/][^>]*+>?
    | (<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Tags grouped by their semantics in the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe""".split()
)
# A class that starts with one of these describes a layout or a topic, as in "has-sidebar".
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone
    is_link: bool
    is_hidden: bool


def parse_lines(html: str) -> list[Line]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    Runs in linear time and tolerates unclosed, unmatched and truncated tags. If a form or a
    misleading class name wraps the whole page, including its ``h1``, those hints are ignored.
    """
    lines = _parse_html(html, trusts_wrappers=True)
    is_all_boilerplate = all(line.zone == Zone.FURNITURE for line in lines)
    if is_all_boilerplate and any(line.tag == "h1" for line in lines):
        return _parse_html(html, trusts_wrappers=False)
    return lines


def _parse_html(html: str, trusts_wrappers: bool) -> list[Line]:
    parser = _LineParser(trusts_wrappers)
    for text, _, slash, tag, attributes, bracket in _TOKEN_PATTERN.findall(html):
        if text or bracket:
            parser.add_text(text or bracket)
        elif slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self, trusts_wrappers: bool):
        self._trusts_wrappers = trusts_wrappers
        self.lines: list[Line] = []
        self._open = [_Element("", "", Zone.UNMARKED, False, False)]
        self._depths = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._parts.append(unescape(text))
            if self._only_links and not element.is_link:
                self._only_links = not any(map(str.isalnum, self._parts[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._leave("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._leave(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._open.append(
                _child(self._open[-1], tag, attributes, self._trusts_wrappers)
            )
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._leave(tag)

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._open[-1]
                self.lines.append(
                    Line(text, element.block, element.zone, self._only_links)
                )
            self._parts, self._only_links = [], True

    def _leave(self, tag: str) -> None:
        depth = self._depths.get(tag)
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop().tag] -= 1


def _child(
    parent: _Element, tag: str, attributes: str, trusts_wrappers: bool
) -> _Element:
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    zone = _classify_zone(parent.zone, tag, values, trusts_wrappers)
    is_link = parent.is_link or tag == "a" and "href" in values
    is_hidden = (
        parent.is_hidden
        or tag in _NON_TEXT_TAGS
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
    )
    if tag in _BLOCK_TAGS:
        return _Element(tag, tag, zone, is_link, is_hidden)
    is_inline_boilerplate = zone == Zone.FURNITURE != parent.zone
    return _Element(
        tag, parent.block, parent.zone, is_link, is_hidden or is_inline_boilerplate
    )


def _classify_zone(
    parent_zone: Zone, tag: str, attributes: dict[str, str], trusts_wrappers: bool
) -> Zone:
    if attributes.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return Zone.ARTICLE if parent_zone == Zone.ARTICLE else Zone.MAIN
    if parent_zone == Zone.FURNITURE or tag in _BOILERPLATE_TAGS:
        return Zone.FURNITURE
    if tag == "header" and parent_zone == Zone.UNMARKED:
        return Zone.FURNITURE
    has_boilerplate_hint = (
        attributes and tag not in ("html", "body") and _has_boilerplate_name(attributes)
    )
    if trusts_wrappers and (has_boilerplate_hint or tag == "form"):
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent_zone


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    return any(
        words[0] not in _MODIFIER_PREFIXES and not _BOILERPLATE_NAMES.isdisjoint(words)
        for words in (name.replace("_", "-").split("-") for name in names)
    )
