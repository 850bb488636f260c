"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

PATH_BUCKETS = 1 << 13

# HTML elements grouped by how they are rendered.
_BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre search section select "
    "summary table tbody td textarea tfoot th thead tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STEM_LENGTH = 6


class Element(NamedTuple):
    """An open HTML element. ``path`` holds the hashed tags and name parts of the element and its ancestors."""

    tag: str
    number: int
    path: frozenset[int]
    unseen: bool


class Block(NamedTuple):
    """A leaf text block. ``closed`` and ``opened`` count nesting levels exited and entered since the previous block."""

    text: str
    path: list[int]
    link_chars: int
    depth: int
    closed: int
    opened: int
    parent: int
    grandparent: int


def leaf_blocks(html: str) -> list[Block]:
    """Return the leaf blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=1 << 14)
def _hash_to_bucket(kind: str, name: str) -> int:
    return zlib.crc32(f"{kind} {name}".encode()) % PATH_BUCKETS


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", 0, frozenset(), False)] * 3
        self._open_tags = Counter()
        self._elements = 0
        self._shallowest = len(self._open)
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS or "-" in tag:
            if not self._open[-1].unseen:
                self.end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, dict(attrs))
        elif tag in _HIDDEN_TAGS:
            self._push(tag, {})
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_LEVEL_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            grandparent, parent, current = self._open[-3:]
            path = [
                *sorted(current.path),
                _hash_to_bucket("own", current.tag),
                _hash_to_bucket("parent", parent.tag),
            ]
            depth = len(self._open)
            prev_depth = self.blocks[-1].depth if self.blocks else self._shallowest
            depth_changes = prev_depth - self._shallowest, depth - self._shallowest
            self.blocks.append(
                Block(
                    text,
                    path,
                    self._link_chars,
                    depth,
                    *depth_changes,
                    parent.number,
                    grandparent.number,
                )
            )
            self._shallowest = depth
        self._text, self._link_chars = [], 0

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        buckets = [_hash_to_bucket("tag", tag)]
        is_hidden = parent.unseen or tag in _HIDDEN_TAGS
        if attributes or "-" in tag:
            names = " ".join(
                [
                    tag * ("-" in tag),
                    *(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES),
                ]
            )
            buckets += [
                _hash_to_bucket("name", part.lower()[:_STEM_LENGTH])
                for part in _NAME_PART_PATTERN.findall(names)
            ]
            is_hidden |= "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
        self._elements += 1
        self._open.append(
            Element(tag, self._elements, parent.path.union(buckets), is_hidden)
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].unseen:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._shallowest = min(self._shallowest, len(self._open))
        return tag
