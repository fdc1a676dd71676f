"""Parse HTML pages into trees of block elements and text blocks, and compute node features.

The nodes of many pages are stored in one table in document order, so every subtree is a contiguous range of rows and
features can be vectorized. Inline elements do not become nodes: they only mark text as link text, or exclude it from
its block if it is hidden, an ad or a share button.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import numpy as np

from contactlake.llm.arrays import lengths_to_offsets

# Block-level tags grouped by kind. An entry's index is the value stored in a node's `kind`.
_TAGS_BY_KIND = {
    "text": "",
    "main": "article main",
    "clutter": "nav aside footer form menu dialog search",
    "header": "header",
    "paragraph": "p pre blockquote figcaption address",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th caption",
    "box": "div section center figure details summary fieldset legend hgroup",
}
# Keywords in `class`, `id`, `role` and custom element names that suggest main text, a header or boilerplate.
_MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
_HEADER_WORDS = frozenset("header head top".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split()
)
# On inline elements, the other boilerplate keywords are mostly used for styling, e.g. `comment` in a code listing.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising share sharing social".split()
)
# Names such as `has-comments` or `tag-search` describe a property of an element rather than its role.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Never treated as hidden: void elements, and elements that scripts unhide after the page loads.
_NON_HIDING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button select svg template object video audio canvas datalist".split()
)
_TABLE_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _TABLE_CELL_TAGS,
    "th": _TABLE_CELL_TAGS,
}
_IMPLIED_END_TAGS["tr"] = _TABLE_CELL_TAGS | {"tr"}

_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
TEXT, MAIN, CLUTTER, HEADER, _PARAGRAPH, _TITLE = range(6)
_NO_HINT, _HIDDEN, _BOX = 0, -1, len(_TAGS_BY_KIND) - 1

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |((?i:script|style|title|textarea|noscript|iframe))(?=[\s/>]).*?(?:</(?i:\1)(?=[\s/>])[^>]*+>?|\Z)
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_CONTAINER_SUFFIX = re.compile(
    r"(?:area|block|box|container|links|list|section|wrap|wrapper)$"
)


class DomForest(NamedTuple):
    """The DOM nodes of several pages. A root is its own `parent`, and `end` is the exclusive end of a node's subtree.

    `hint` is the kind suggested by a node's attributes, and `links` is its number of link-text characters. `texts`
    has one entry per node, which is empty unless the node is a text block.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    links: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.depth == 0)

    def plays(self, kind: int) -> np.ndarray:
        """Return a mask of the nodes that match `kind` by tag or by attribute hint."""
        return (self.kind == kind) | (self.hint == kind)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by `mask`, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(self.parent)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse the block structure of HTML pages, tolerating missing or unmatched end tags and any nesting depth."""
    nodes: list[list[int]] = []
    texts: list[str] = []
    classify = cache(_classify_element)
    for page in pages:
        _parse_page(page, nodes, texts, classify)
    return DomForest(*np.array(nodes, np.int64).reshape(-1, 6).T.copy(), texts)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a (features, nodes) matrix of density, position, sibling, tag and attribute-hint features."""
    parent = forest.parent
    depth = forest.depth
    kind = forest.kind
    node = np.arange(len(forest.parent))
    root = np.maximum.accumulate(np.where(depth == 0, node, 0))
    subtree_sums = forest.subtree_sums

    own_chars = np.fromiter(map(len, forest.texts), np.int64, len(node))
    chars = subtree_sums(own_chars)
    n_blocks = subtree_sums(kind == TEXT)
    n_titles = subtree_sums(kind == _TITLE)
    link_density = subtree_sums(forest.links) / (chars + 1)
    text_density = chars / (forest.end - node)
    page_share = chars / (chars[root] + 1)
    paragraph_chars = np.bincount(
        parent, np.where(kind == _PARAGRAPH, chars, 0), len(node)
    )
    subtree = [
        chars,
        n_blocks,
        link_density,
        text_density,
        page_share,
        n_titles,
        paragraph_chars / (chars + 1),
    ]

    chars_before = lengths_to_offsets(own_chars)
    titles_before = lengths_to_offsets(kind == _TITLE)
    title_ancestor = forest.nearest(n_titles > 0)
    position = [
        depth,
        (chars_before[node] - chars_before[root]) / (chars[root] + 1),
        titles_before[node] - titles_before[root],
        depth - depth[title_ancestor],
        depth[title_ancestor],
        link_density[title_ancestor],
    ]

    n_siblings = np.bincount(parent, depth > 0, len(node))[parent]
    next_sibling = np.where(forest.end < forest.end[parent], forest.end, node)
    prev_sibling = node.copy()
    prev_sibling[next_sibling[next_sibling != node]] = node[next_sibling != node]
    siblings = [
        n_siblings,
        chars / (chars[parent] + 1),
        (chars[parent] - chars) / np.maximum(1, n_siblings - 1),
    ]
    siblings += [
        values[sibling]
        for values in (chars, link_density)
        for sibling in (prev_sibling, next_sibling)
    ]

    markup = [kind == kind_id for kind_id in range(len(_TAGS_BY_KIND))]
    main_ancestor = forest.nearest(forest.plays(MAIN))
    n_main = subtree_sums(forest.plays(MAIN))
    for kind_id in (MAIN, CLUTTER, HEADER):
        ancestor = forest.nearest(forest.plays(kind_id))
        markup += [
            forest.hint == kind_id,
            ancestor != root,
            n_titles[ancestor] * (ancestor != root),
            subtree_sums(kind == kind_id),
        ]
        markup += [
            page_share[ancestor] * (ancestor != root),
            depth[ancestor] - depth[main_ancestor],
        ]
    n_main_closed = np.cumsum(
        np.bincount(forest.end[(kind == MAIN) & (n_titles > 0)], minlength=len(node))
    )
    markup += [
        n_main[root],
        n_main[main_ancestor],
        n_main_closed[node] - n_main_closed[root],
    ]
    # A misleadingly named wrapper contains the page title, whereas real boilerplate does not.
    markup.append(
        forest.nearest(forest.plays(CLUTTER) & (n_titles == 0) & (n_titles[root] > 0))
        != root
    )
    return np.array(
        [
            *subtree,
            *(values[parent] for values in subtree),
            *position,
            *siblings,
            *markup,
        ],
        np.float32,
    )


def _parse_page(
    page: str,
    nodes: list[list[int]],
    texts: list[str],
    classify: Callable[[str, str], tuple[int | None, int]],
) -> None:
    """Append a page's nodes to `nodes` and `texts`. Skipped elements go on the stack with None as their node index."""
    stack: list[tuple[str, int | None]] = [("", len(nodes))]
    nodes.append([len(nodes), 0, 0, _BOX, _NO_HINT, 0])
    texts.append("")
    open_tags: dict[str, int] = Counter()
    text_buffer: list[str] = []
    link_chars, in_link = 0, False

    def flush_text_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            nodes.append(
                [
                    stack[-1][1],
                    len(nodes) + 1,
                    len(stack),
                    TEXT,
                    _NO_HINT,
                    min(link_chars, len(text)),
                ]
            )
            texts.append(text)
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        if (node := stack[-1][1]) is not None:
            if text_buffer:
                flush_text_block()
            nodes[node][1] = len(nodes)
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    tokens = iter([*_MARKUP.split(page.removeprefix("\ufeff")), None, None, None, None])
    for text, _, closing, tag, attributes in zip(*[tokens] * 5, strict=True):
        if text and stack[-1][1] is not None:
            text_buffer.append(_unescape(text) if "&" in text else text)
            link_chars += in_link and len(text)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            in_link = in_link and tag != "a"
            if open_tags.get(tag):
                while close_element() != tag:
                    pass
            continue
        kind, hint = classify(tag, attributes)
        if kind or tag == "hr":
            while (
                open_tags["p"]
                and stack[-1][0] not in _KIND_BY_TAG
                and stack[-1][0] not in _NON_CONTENT_TAGS
            ):
                close_element()
            while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            if text_buffer and stack[-1][1] is not None:
                flush_text_block()
        if kind and hint != _HIDDEN and stack[-1][1] is not None:
            nodes.append([stack[-1][1], 0, len(stack), kind, hint, 0])
            texts.append("")
            stack.append((tag, len(nodes) - 1))
            open_tags[tag] += 1
        elif (
            kind
            or hint == _HIDDEN
            or (
                stack[-1][1] is None and open_tags[tag] and not attributes.endswith("/")
            )
        ):
            stack.append((tag, None))
            open_tags[tag] += 1
        elif tag == "a":
            in_link = True
        elif tag == "br":
            text_buffer.append(" ")
    while stack:
        close_element()


def _unescape(text: str) -> str:
    """Decode HTML character references. Overlong numeric ones, which `int` may refuse to parse, become U+FFFD."""
    return html.unescape(
        re.sub(r"&#\d{99,};?", "\ufffd", text) if "&#" in text else text
    )


def _classify_element(tag: str, attributes: str) -> tuple[int | None, int]:
    """Return an element's kind (None for inline elements) and its attribute hint."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    is_custom = "-" in tag
    words = _extract_attribute_words(
        [
            tag * is_custom,
            *(attrs.get(name, "") for name in ("class", "id", "role", "itemprop")),
        ]
    )
    keywords_by_kind = {
        CLUTTER: _BOILERPLATE_WORDS,
        HEADER: _HEADER_WORDS,
        MAIN: _MAIN_WORDS,
    }
    hint = next(
        (kind_id for kind_id, keywords in keywords_by_kind.items() if words & keywords),
        _NO_HINT,
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    if kind := _KIND_BY_TAG.get(tag, _BOX if is_custom and hint else None):
        return kind, _HIDDEN if is_hidden else hint
    is_excluded = (
        is_hidden or tag in _NON_CONTENT_TAGS or words & _INLINE_BOILERPLATE_WORDS
    )
    return None, (
        _HIDDEN
        if is_excluded and tag not in _NON_HIDING_TAGS and not attributes.endswith("/")
        else _NO_HINT
    )


def _extract_attribute_words(values: Iterable[str]) -> set[str]:
    """Tokenize attribute values, skipping qualified and auto-generated names. `commentlist` counts as `comment`."""
    keywords = set()
    for name in " ".join(values).split():
        words = [word.lower() for word in _ATTRIBUTE_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]) and not _GENERATED_NAME.search(name):
            keywords.update(_CONTAINER_SUFFIX.sub("", word) for word in words)
    return keywords
