"""Split an HTML page into leaf text blocks, each with an encoding of its ancestor path."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Block-level elements, which delimit text blocks. All other elements are treated as inline.
BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol
    option p pre section select summary table td th tr ul
""".split()

# Maps each page role to the tag names and attribute keywords that indicate it.
ROLE_WORDS = {
    "article": "article articlebody entry post story",
    "main": "main content",
    "header": "header masthead topbar",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "aside sidebar side complementary related recommended widget share social",
    "notice": "dialog alert banner consent cookie cookies gdpr hidden modal notice popup",
    "advert": "ad ads advert advertisement adsense promo sponsor sponsored",
    "form": "form button fieldset select login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply",
}

# A path is a bitmask: one bit per role, one per block tag, and a fixed number of hash buckets for
# all other attribute words.
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_WORDS)}
TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS, len(ROLE_BITS))}
_HASHED_BITS = 16
PATH_BITS = len(ROLE_BITS) + len(TAG_BITS) + _HASHED_BITS
# Container roles indicate main text; all other roles are boilerplate.
CONTAINER_BITS = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_BITS = sum(ROLE_BITS.values()) - CONTAINER_BITS

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Void elements have no content or end tag.
_VOID_TAGS = {
    "area",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_INVISIBLE_TAGS_PATTERN = "script|style|title|textarea|template|noscript|iframe|svg"
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_INVISIBLE_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python's int() rejects very long digit strings. Character references with eight or more
# significant digits are all out of range and decode identically, so they are safe to truncate.
_LONG_CHARREF_RE = re.compile(r"&#([0-9]{9,})")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words that make a class name describe a layout or topic, not a role: `has-sidebar`, `tag-ads`.
_QUALIFIERS = {"has", "with", "no", "tag", "category", "overflow"}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_HINT_RE = re.compile("hidden|none", re.IGNORECASE)


@dataclass(slots=True)
class RoleSpan:
    """An element with roles, spanning the block index range [`first`, `end`).

    `firm_roles` are those matched by the tag or by a whole name. The others match only part of a
    name and are ambiguous: `site-header` is a header, but `sticky-header` may wrap the whole page.
    """

    roles: int = 0
    firm_roles: int = 0
    depth: int = 0
    first: int = 0
    end: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    path: int
    # Id of the parent of the block's element, shared by sibling blocks.
    parent: int
    link_share: float
    depth: int
    # The nearest enclosing elements with a container role and a boilerplate role, respectively.
    container: RoleSpan
    clutter: RoleSpan


class _Element(NamedTuple):
    tag: str
    number: int
    path: int
    mark: RoleSpan | None
    container: RoleSpan
    clutter: RoleSpan


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, stripped of scripts, styles, comments and markup.

    Hidden inline elements are skipped. Malformed HTML is tolerated: unmatched end tags are ignored,
    and unclosed elements are closed with their parent.
    """
    leading_text, *parts = _MARKUP_RE.split(page)
    parser = _BlockParser()
    parser.add_text(leading_text)
    tokens = zip(
        map(_normalize_tag, parts[1::4]), parts[2::4], parts[3::4], strict=True
    )
    for element_id, (tag, attributes, text) in enumerate(tokens, 1):
        name = tag.removeprefix("/")
        if name not in TAG_BITS:
            parser.pass_inline(name, tag == name, attributes)
        elif tag == name:
            parser.open_block(name, attributes, element_id)
        else:
            parser.close_block(name)
        if text:
            parser.add_text(text)
    parser.close_block("")
    return parser.blocks


class _BlockParser:
    """Single-pass parser state for one page. The document root is an element with an empty tag."""

    def __init__(self):
        self.blocks = []
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._open = [_Element("", 0, 0, None, RoleSpan(), RoleSpan())] * 2
        self._n_open = Counter([""])
        # The hidden inline element being skipped: its tag, nesting count and enclosing block depth.
        self._hiding = ""
        self._n_hiding = 0
        self._hiding_depth = 0

    def add_text(self, text: str) -> None:
        if not self._n_hiding:
            self._pending.append(text)
            self._link_chars += self._in_link * len(text)

    def pass_inline(
        self, name: str, is_start_tag: bool, attributes: str | None
    ) -> None:
        if self._n_hiding:
            self._n_hiding += (name == self._hiding) * (1 if is_start_tag else -1)
        elif is_start_tag and attributes and _is_hidden(attributes):
            if name not in _VOID_TAGS and not attributes.endswith("/"):
                self._hiding, self._n_hiding, self._hiding_depth = (
                    name,
                    1,
                    len(self._open),
                )
        elif name == "a":
            self._in_link = is_start_tag
        elif name == "br":
            self._pending.append(" ")
        elif name == "hr":
            self._flush()

    def open_block(self, tag: str, attributes: str, element_id: int) -> None:
        self._flush()
        while (
            open_tag := self._open[-1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_innermost()
        parent, (bits, firm_roles) = self._open[-1], _element_bits(tag, attributes)
        roles = bits & (CONTAINER_BITS | BOILERPLATE_BITS)
        span = (
            RoleSpan(roles, firm_roles, len(self._open) + 1, len(self.blocks))
            if roles
            else None
        )
        container = span if roles & CONTAINER_BITS else parent.container
        boilerplate = span if roles & BOILERPLATE_BITS else parent.clutter
        self._open.append(
            _Element(tag, element_id, parent.path | bits, span, container, boilerplate)
        )
        self._n_open[tag] += 1

    def close_block(self, tag: str) -> None:
        self._flush()
        if self._n_open[tag]:
            self._in_link = False
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.mark:
            element.mark.end = len(self.blocks)
        if len(self._open) < self._hiding_depth:
            self._n_hiding = 0
        return element.tag

    def _flush(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(map(_decode_entities, self._pending)).split()):
            link_density = self._link_chars / sum(map(len, self._pending))
            (parent, current), depth = self._open[-2:], len(self._open)
            spans = current.container, current.clutter
            self.blocks.append(
                Block(text, current.path, parent.number, link_density, depth, *spans)
            )
        self._pending, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _LONG_CHARREF_RE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    return html.unescape(text)


def _normalize_tag(tag: str | None) -> str:
    return tag.lower() if tag else ""


def _element_bits(tag: str, attributes: str) -> tuple[int, int]:
    """Return an element's path bits and its `firm_roles` mask. `html` and `body` have no role."""
    firm_roles = ROLE_BITS.get(_ROLE_BY_WORD.get(tag), 0)
    bits = TAG_BITS[tag]
    for words in (
        _names(attributes) if attributes and tag not in ("html", "body") else ()
    ):
        for word in words:
            role_bit = ROLE_BITS.get(_ROLE_BY_WORD.get(word), 0)
            bits |= (
                role_bit
                or 1 << PATH_BITS - 1 - zlib.crc32(word.encode()) % _HASHED_BITS
            )
            firm_roles |= role_bit * (len(words) == 1)
    return bits | firm_roles, firm_roles


def _names(attributes: str) -> list[list[str]]:
    """Split each of an element's class, id, role and itemprop names into lowercase words."""
    names = [
        [word.lower() for word in _NAME_WORD_RE.findall(name)]
        for key, value in _ATTRIBUTE_RE.findall(attributes)
        if key.lower() in ("class", "id", "role", "itemprop")
        for name in value.split()
    ]
    return [*filter(_QUALIFIERS.isdisjoint, names), ["hidden"] * _is_hidden(attributes)]


def _is_hidden(attributes: str) -> bool:
    pairs = (
        _ATTRIBUTE_RE.findall(attributes.lower())
        if _HIDDEN_HINT_RE.search(attributes)
        else ()
    )
    return any(
        k == "hidden" or (k == "style" and _HIDDEN_STYLE_RE.search(v)) for k, v in pairs
    )
