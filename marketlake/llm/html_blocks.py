"""Parse HTML into layout nodes and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements whose content is not rendered as part of the page.
RAW_TAGS = frozenset("script style title textarea noscript iframe template".split())
# Block-level text and layout elements. All others are treated as inline.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr th pre blockquote caption figcaption address summary".split()
)
LAYOUT_TAGS = frozenset(
    "article aside button center details dialog div dl fieldset figure footer form header main"
    " menu nav ol section select svg table td ul".split()
)
# Boilerplate indicators: tag names, ARIA roles, and keywords in the class or id attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sharing sidebar social sponsor"
    " sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?|&#0{100,}+[0-9]*;?")
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


@dataclass(eq=False)
class Node:
    """A layout element. Its ``key`` identifies the same DOM path across all pages of a site."""

    key: int
    parent: Node | None = None
    depth: int = 0
    is_boilerplate: bool = False
    is_article: bool = False
    is_main: bool = False
    children: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> list[Node]:
        """Return this node and its ancestors, ending with the root."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


@dataclass
class Block:
    """The text between two block boundaries, with its nearest enclosing layout element."""

    node: Node
    text: str
    link_chars: int
    is_title: bool


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a deterministic hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


class Page:
    """A parsed page, with layout ``nodes`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, site: str, html: str) -> None:
        self.nodes = [Node(stable_hash(site))]
        self.blocks: list[Block] = []
        self._open = [("", self.nodes[0])]
        self._open_counts = dict.fromkeys(TEXT_TAGS | LAYOUT_TAGS, 0)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(_OVERLONG_CHAR_REF_PATTERN.sub("�", html))

    def _read(self, html: str) -> None:
        position, in_link = 0, False
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._pieces.append(unescape(html[position : markup.start()]))
                if in_link:
                    self._link_chars += len(self._pieces[-1].strip())
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in self._open_counts:
                self._end_block()
                if closing_slash:
                    self._close(tag)
                elif tag != "svg" or not attributes.endswith("/"):
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif tag in RAW_TAGS and not closing_slash and not attributes.endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
        self._pieces.append(unescape(html[position:]))
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, node = self._open[-1]
            self.blocks.append(
                Block(node, text, min(self._link_chars, len(text)), tag == "h1")
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close(self._open[-1][0])
        node = self._open[-1][1]
        if attributes or tag in LAYOUT_TAGS:
            node = self._child(node, tag, attributes)
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            self._open_counts[self._open.pop()[0]] -= 1

    def _child(self, parent: Node, tag: str, attributes: str) -> Node:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        # Ignore heading and paragraph ids, which are usually just generated from their text.
        class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '') if tag in LAYOUT_TAGS else ''}"
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)]
        role = attrs.get("role", "").lower()
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if tag in TEXT_TAGS and not (words or role or is_hidden):
            return parent
        signature = " ".join([tag, *words])
        parent.children[signature] = ordinal = parent.children.get(signature, 0) + 1
        has_boilerplate_markup = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        node = Node(
            stable_hash(
                f"{signature} {ordinal}" if tag in LAYOUT_TAGS else signature,
                parent.key,
            ),
            parent,
            parent.depth + 1,
            is_boilerplate=is_hidden
            or has_boilerplate_markup
            or not BOILERPLATE_WORDS.isdisjoint(words),
            is_article=tag == "article" or role == "article",
            is_main=tag == "main" or role == "main",
        )
        self.nodes.append(node)
        return node
