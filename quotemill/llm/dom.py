"""Parse web pages into an array-backed forest of block elements, with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from quotemill.llm.batches import lengths_to_offsets

# Node kinds: text block, page root, and the block-level HTML elements.
NODE_KINDS = (
    "#text #page address article aside blockquote caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul"
).split()
NODE_KIND_IDS = {name: kind_id for kind_id, name in enumerate(NODE_KINDS)}

# Landmark bit flags, derived from an element's tag, class, id or role.
ARTICLE, MAIN, HEADER, CLUTTER = 1, 2, 4, 8

# Keywords that sites commonly use to name page sections.
LANDMARK_WORDS = {
    ARTICLE: "article entry post story prose".split(),
    MAIN: "main content primary".split(),
    HEADER: "header masthead".split(),
    CLUTTER: (
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
        "aside sidebar complementary widget related recommended trending tags "
        "footer contentinfo copyright legal disclaimer "
        "ad ads advert advertisement advertising banner promo sponsor sponsored "
        "cookie cookies consent gdpr notice alert dialog modal popup overlay "
        "form search login signup subscribe newsletter share sharing social "
        "comment comments reply replies respond responses discussion disqus"
    ).split(),
}
_LANDMARK_BIT_BY_WORD = {
    word: bit for bit, words in LANDMARK_WORDS.items() for word in words
}

_LINE_BREAK_TAGS = {"br", "hr"}
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\b[^>]*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=\s*=|[^"']*$)|display\s*:\s*none""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)-\S+")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Forest:
    """The DOM nodes of several pages in document order. Node 0 is the parent of all pages."""

    def __init__(self, pages: Iterable[str]):
        builder = _TreeBuilder()
        page_roots = [builder.add_page(html) for html in pages]
        self.texts = builder.texts
        self.parent, depth, self.kind, self.landmarks, self.chars, self.link_chars = (
            np.array(builder.nodes).T
        )
        self.page_count = len(page_roots)
        self.page = (
            np.searchsorted(page_roots, np.arange(len(depth)), side="right") - 1
        ).clip(min=0)
        self.leaves = np.flatnonzero(self.kind == NODE_KIND_IDS["#text"])
        self.levels = group_nodes_by_depth(depth)
        self.depth = depth

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def inherited(self, bits: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags with those of its ancestors."""
        bits = bits.copy()
        for level in self.levels:
            bits[level] |= bits[self.parent[level]]
        return bits

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value on its page. Values must be non-negative."""
        max_by_page = np.zeros(self.page_count, values.dtype)
        np.maximum.at(max_by_page, self.page[1:], values[1:])
        return max_by_page[self.page]

    def blocks_by_page(self, node_mask: np.ndarray) -> list[list[str]]:
        """Return the selected text blocks by page. `node_mask` has an entry for every node."""
        pages = [[] for _ in range(self.page_count)]
        for leaf_index in np.flatnonzero(node_mask[self.leaves]).tolist():
            pages[self.page[self.leaves[leaf_index]]].append(self.texts[leaf_index])
        return pages


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting at depth 1."""
    return np.split(
        np.argsort(depth, kind="stable"), lengths_to_offsets(np.bincount(depth))[1:-1]
    )[1:]


class _TreeBuilder:
    """Lenient HTML parser that, like a browser, tolerates unclosed, unmatched or truncated tags."""

    def __init__(self):
        self.nodes = [(0, 0, NODE_KIND_IDS["#page"], 0, 0, 0)]
        self.texts: list[str] = []

    def add_page(self, html: str) -> int:
        page_root = len(self.nodes)
        self._open, self._open_counts = [("", 0)], Counter()
        self._line, self._link_chars, self._muted, in_link = [], 0, 0, False
        self._start("#page", "")
        parts = (
            _MARKUP_PATTERN.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
            + [None] * 4
        )
        for text, is_end_tag, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not self._muted:
                self._line.append(unescape(text))
                self._link_chars += in_link * len(text)
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in _LINE_BREAK_TAGS:
                self._end_line()
            elif tag in NODE_KIND_IDS or (
                tag in _NON_CONTENT_TAGS and not attributes.endswith("/")
            ):
                if tag in NODE_KIND_IDS and not self._muted:
                    self._end_line()
                if is_end_tag:
                    self._end(tag)
                    in_link = False
                else:
                    self._start(tag, attributes)
        self._end_line()
        return page_root

    def _start(self, tag: str, attributes: str) -> None:
        node = self._open[-1][1]
        if tag in _NON_CONTENT_TAGS:
            self._muted += 1
        else:
            while self._open[-1][0] == "p" or self._open[-1][0] in _CLOSED_BY.get(
                tag, ()
            ):
                self._end(self._open[-1][0])
            node = self._add(
                NODE_KIND_IDS[tag], _get_landmark_bits(tag, attributes), 0, 0
            )
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            if self._line and not self._muted:
                self._end_line()
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._muted -= closed_tag in _NON_CONTENT_TAGS

    def _end_line(self) -> None:
        if self._line:
            if text := " ".join("".join(self._line).split()):
                self._add(
                    NODE_KIND_IDS["#text"],
                    0,
                    len(text),
                    min(self._link_chars, len(text)),
                )
                self.texts.append(text)
            self._line, self._link_chars = [], 0

    def _add(self, kind: int, landmarks: int, chars: int, link_chars: int) -> int:
        parent = self._open[-1][1]
        self.nodes.append(
            (parent, self.nodes[parent][1] + 1, kind, landmarks, chars, link_chars)
        )
        return len(self.nodes) - 1


def _get_landmark_bits(tag: str, attributes: str) -> int:
    bits = _LANDMARK_BIT_BY_WORD.get(tag, 0)
    if attributes:
        identifiers = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
        )
        for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers):
            bits |= _LANDMARK_BIT_BY_WORD.get(word.lower(), 0)
        if _HIDDEN_PATTERN.search(attributes):
            bits |= CLUTTER
    # CLUTTER takes precedence: "main-menu" is a menu, and "related-posts" is not an article.
    return CLUTTER if bits & CLUTTER and tag not in ("article", "main") else bits
