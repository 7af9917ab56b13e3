"""Parse an HTML page into text blocks, each linked to its ancestors and their subtree hashes."""

import html
import re
from collections import Counter

import xxhash

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements (no content), and elements whose attributes describe the whole page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PAGE_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and class, id or role tokens, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar sponsor sponsored subscribe".split()
)

_TOKEN_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?:\s[^>]*)?(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*>?"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip classes such as "has-sidebar" or "tag-cookies", which do not describe the element itself.
_NAME_PART_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")


class Element:
    """An HTML element, with a ``digest`` of the tags and text in its subtree.

    ``furniture`` is the number of boilerplate elements among this element and its ancestors.
    """

    __slots__ = (
        "tag",
        "parent",
        "in_main",
        "in_article",
        "furniture",
        "parts",
        "digest",
    )

    def __init__(self, tag: str, parent: "Element | None", name_tokens: set[str]):
        self.tag = tag
        self.parent = parent
        self.parts = []
        self.digest = 0
        self.in_article = tag == "article"
        self.in_main = tag == "main"
        self.furniture = 0
        if parent and tag != "main":
            self.in_article |= parent.in_article
            self.in_main = parent.in_main
            is_page_header = not self.in_article and (
                tag == "header" or "header" in name_tokens
            )
            self.furniture = parent.furniture + (
                is_page_header or _is_boilerplate(tag, name_tokens)
            )


def _extract_name_tokens(attributes: str) -> set[str]:
    """Return the class, id and role tokens, plus ``[hidden]`` if that attribute is present."""
    name_tokens = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            name_tokens.update(_NAME_PART_PATTERN.findall(value))
        elif name == "hidden":
            name_tokens.add("[hidden]")
    return name_tokens


def _is_boilerplate(tag: str, name_tokens: set[str]) -> bool:
    return (
        tag in BOILERPLATE_TAGS
        or "[hidden]" in name_tokens
        or not name_tokens.isdisjoint(BOILERPLATE_NAMES)
    )


class ParsedPage:
    """A page's text-containing ``elements`` in post-order and its ``blocks`` in document order.

    Each block is a tuple of its text, its element and whether it is mostly link text. Malformed
    markup never raises: unmatched end tags are ignored and open elements close at end of input.
    """

    def __init__(self, source: str):
        self.elements: list[Element] = []
        self.blocks: list[tuple[str, Element, bool]] = []
        self.root = self._current = Element("", None, set())
        self._open = Counter()
        self._text = []
        self._linked = 0
        in_link = False
        for _, closing_slash, tag, attributes, text in _TOKEN_PATTERN.findall(source):
            if text:
                self._text.append(html.unescape(text))
                self._linked += len(text) * in_link
            elif tag:
                tag = tag.lower()
                in_link = (
                    not closing_slash
                    if tag == "a"
                    else in_link and tag not in BLOCK_TAGS
                )
                if tag in ("br", "hr"):
                    self._text.append(" ")
                elif closing_slash:
                    self._end(tag)
                elif tag not in VOID_TAGS and tag not in PAGE_TAGS:
                    self._start(tag, _extract_name_tokens(attributes))
        self._end_block()
        while self._current is not self.root:
            self._close()

    def _start(self, tag: str, name_tokens: set[str]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or self._open[tag] or _is_boilerplate(tag, name_tokens):
            self._end_block()
            while is_block and self._current.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self._current = Element(tag, self._current, name_tokens)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open[tag] or tag in BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._close()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((text, self._current, 2 * self._linked > len(text)))
            self._current.parts.append(text)
        self._text, self._linked = [], 0

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.parts:
            element.digest = subtree_digest(element)
            self._current.parts.append(str(element.digest))
            self.elements.append(element)


def subtree_digest(element: Element) -> int:
    """Return a 63-bit hash of an element's tag and contents, with ``in_article`` as the low bit."""
    content_hash = xxhash.xxh3_64_intdigest(
        "\n".join([element.tag, *element.parts]).encode()
    )
    return content_hash >> 2 << 1 | element.in_article
