"""Parse malformed HTML into a tree of block elements and their text in a single linear pass."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Elements that contain body text. Siblings with the same tag and class share one tree node.
TEXT_BLOCKS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
# Layout elements. Siblings are distinguished by position.
CONTAINERS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table tbody td tfoot th thead ul".split()
)
# Elements that never contain body text. They are skipped up to their end tag, or the end of the page.
_SKIPPED_TAGS = (
    "button|iframe|math|noscript|object|script|select|style|svg|template|textarea|title"
)
# Open elements that each start tag implicitly closes, in addition to <p>, when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """The elements of a page that share a DOM path. ``key`` is stable across all pages of a site."""

    key: int
    parent: int
    tag: str
    names: str
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Page:
    """A parsed page: ``nodes``, parents first, and text ``blocks`` as ``(node, text)`` in document order.

    Blocks are split at line breaks and at the start and end of block elements. Character references are decoded and
    whitespace is collapsed.
    """

    def __init__(self, site: str, markup: str) -> None:
        self.nodes = [Node(hash_text(site), -1, "body", "")]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[int, int] = {}
        self._open: list[tuple[int, dict[str, int]]] = [(0, {})]
        self._open_tags: Counter = Counter()
        self._text: list[str] = []
        self._in_link = False
        tokens = _MARKUP_PATTERN.split(markup)
        for text, end_slash, tag, attributes in zip(
            tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if text:
                self._add(text)
            if tag:
                self._tag(tag.lower(), bool(end_slash), attributes)
        self._add(tokens[-1])
        self._end_block()

    def _add(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHARREF_PATTERN.sub(r"&#\1", text))
        self._text.append(text)
        if self._in_link:
            self.nodes[self._open[-1][0]].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._open[-1][0], text))
                self.nodes[self._open[-1][0]].chars += len(text)
            self._text = []

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, _extract_identifiers(attributes) if attributes else "")
            elif self._open_tags[tag]:
                while self._pop() != tag:
                    pass
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()

    def _start(self, tag: str, identifiers: str) -> None:
        while (
            current_tag := self.nodes[self._open[-1][0]].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent, sibling_counts = self._open[-1]
        path_segment = f"{tag} {identifiers}"
        if tag in CONTAINERS:
            sibling_counts[path_segment] = sibling_counts.get(path_segment, 0) + 1
            path_segment = f"{path_segment} {sibling_counts[path_segment]}"
        key = hash_text(path_segment, self.nodes[parent].key)
        node_idx = self._numbers.setdefault(key, len(self.nodes))
        if node_idx == len(self.nodes):
            self.nodes.append(Node(key, parent, tag, identifiers))
        self.nodes[parent].children.append(key)
        self._open.append((node_idx, {}))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()[0]].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash that fits in a ``bigint`` and is stable across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _extract_identifiers(attributes: str) -> str:
    """Return an element's classes, id and role, stripping numbers because they vary between pages."""
    identifiers = []
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if attribute in ("class", "id", "role"):
            identifiers += [
                "-".join(re.findall("[a-z]+", name)) for name in value.split()
            ]
        elif attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "")
        ):
            identifiers.append("invisible")
    return " ".join(sorted(set(filter(None, identifiers))))
