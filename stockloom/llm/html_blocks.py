"""Split an HTML page into leaf text blocks, each annotated with its tag path."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing behavior: raw text (content is not page text), void (no end tag),
# inline, and implicitly closed by one of the listed start tags.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\W+true", re.I
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class PathLevels(NamedTuple):
    """Feature bitmasks for a block's tag path, grouped by structural role.

    Features such as a form tag or a "sidebar" class mean different things on a local container
    (``boxes``) and on a page-level container, which contains an ``h1`` or spans the page.
    Page-level containers are ``wide`` if they hold most of the page's words, otherwise ``narrow``.
    ``box_share`` is the fraction of the page's words in the outermost local container.
    """

    own: int = 0
    parent: int = 0
    boxes: int = 0
    narrow: int = 0
    wide: int = 0
    box_share: float = 0.0


class Block(NamedTuple):
    """Text between two block-level tags.

    ``path`` is the union of all enclosing elements' bitmasks, and ``levels`` groups them by role.
    ``closed`` and ``opened`` count the nesting levels exited and entered since the previous block.
    """

    words: list[str]
    path: int
    levels: PathLevels
    linked_share: float
    closed: int
    opened: int


class _BlockTree:
    """The block-level elements of a page in document order. Index 0 is the document root."""

    def __init__(self) -> None:
        self.tags = [""]
        self.parents = [0]
        self.bits = [0]

    def add(self, tag: str, parent: int, bits: int) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.bits.append(bits)
        return len(self.tags) - 1

    def levels(self, block_word_counts: list[tuple[int, int]]) -> list[PathLevels]:
        """Compute every element's ``PathLevels`` from per-block (element, word count) pairs."""
        word_counts = [0] * len(self.tags)
        block_counts = [0] * len(self.tags)
        has_h1 = [tag == "h1" for tag in self.tags]
        for element, count in block_word_counts:
            word_counts[element] += count
            block_counts[element] += 1
        for element in range(len(word_counts) - 1, 0, -1):
            parent = self.parents[element]
            word_counts[parent] += word_counts[element]
            block_counts[parent] += block_counts[element]
            has_h1[parent] |= has_h1[element]

        path_levels = [PathLevels()]
        for element in range(1, len(word_counts)):
            parent, _, boxes, narrow, wide, box_share = path_levels[
                self.parents[element]
            ]
            own = self.bits[element]
            word_share = word_counts[element] / max(word_counts[0], 1)
            if not has_h1[element] and block_counts[element] < block_counts[0]:
                boxes = boxes | own
                box_share = box_share or word_share
            elif word_share > 0.5:
                wide |= own
            else:
                narrow |= own
            path_levels.append(PathLevels(own, parent, boxes, narrow, wide, box_share))
        return path_levels


def element_features(tag: str, attributes: str) -> list[str]:
    """Return the tag, a ``.word`` per class/id/role/itemprop token, and a ``[flag]`` per flag."""
    features = [tag, "[hidden]"] if _INVISIBLE.search(attributes) else [tag]
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role", "itemprop"):
            features += [f".{part.lower()}" for part in _NAME_PART.findall(value)]
        elif not value or name.lower() == "hidden":
            features.append(f"[{name.lower()}]")
    return features


def split_blocks(html: str, encode_element: Callable[[str, str], int]) -> list[Block]:
    """Split a page into text blocks in document order, decoding character references.

    ``encode_element`` maps an element's tag and attributes to the bitmask it adds to the path.
    Malformed markup never raises: unmatched end tags are ignored, and an end tag also closes any
    unclosed descendants.
    """
    blocks, text_buffer, linked_chars, in_link = [], [], 0, False
    tree, stack, open_tag_counts = _BlockTree(), [0], Counter()
    last_depth = min_depth = 1

    def pop_element() -> str:
        nonlocal min_depth
        tag = tree.tags[stack.pop()]
        open_tag_counts[tag] -= 1
        min_depth = min(min_depth, len(stack))
        return tag

    tokens = iter([*_MARKUP.split(html), None, "", "br", ""])
    for text, _, slash, tag, attributes in zip(*[tokens] * 5):
        if text:
            text_buffer.append(text := unescape(text))
            linked_chars += in_link * len(text)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            in_link = not slash if tag == "a" else in_link
            continue
        if text_buffer:
            text = "".join(text_buffer)
            if words := text.split():
                depth_changes = last_depth - min_depth, len(stack) - min_depth
                blocks.append(
                    (stack[-1], words, linked_chars / len(text), *depth_changes)
                )
                last_depth = min_depth = len(stack)
            text_buffer, linked_chars = [], 0
        if slash:
            in_link = False
            while open_tag_counts[tag] and pop_element() != tag:
                pass
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            while _implicitly_closes(tag, tree.tags[stack[-1]]):
                pop_element()
            # Page-wide classes, such as "has-sidebar", carry no signal about individual blocks.
            bits = 0 if tag in ("html", "body") else encode_element(tag, attributes)
            stack.append(tree.add(tag, stack[-1], bits))
            open_tag_counts[tag] += 1

    levels = tree.levels([(element, len(words)) for element, words, *_ in blocks])
    annotated = ((levels[element], words, rest) for element, words, *rest in blocks)
    return [
        Block(words, path.boxes | path.narrow | path.wide, path, *rest)
        for path, words, rest in annotated
    ]


def _implicitly_closes(start_tag: str, open_tag: str) -> bool:
    return open_tag in ("p", "head") or start_tag in _IMPLICITLY_CLOSED_BY.get(
        open_tag, ()
    )
