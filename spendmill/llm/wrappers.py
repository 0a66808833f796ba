"""Wrapper induction and article extraction from a site's pages.

A wrapper is a tree of slots. Pages are aligned with it sequentially using simple tree matching
(Yang, 1991), and unmatched nodes become new slots (Zhai and Liu, 2005). Text that appears in the
same slot on most pages is template text. Slots with varying text are also excluded if they are
marked up as boilerplate, have a high link density or fall outside the main container.

Page nesting can exceed Python's recursion limit, so all tree traversals are iterative.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from spendmill.llm.alignment import (
    LabelTree,
    find_best_alignment,
    count_matched_nodes,
    make_gain_function,
)
from spendmill.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Minimum share and number of distinct pages that template text must appear on. Text among article
# paragraphs requires more pages, since articles can also share lines by chance.
TEMPLATE_SHARE = 0.8
MIN_PAGES = 2
MIN_PAGES_IN_PROSE = 8
# Pages are near-duplicates if more than this share of the article, but not all of it, is constant.
DUPLICATE_SHARE_THRESHOLD = 0.5
MENU_LINK_SHARE, MAIN_SHARE = 0.6, 0.6

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
# Unlike sections, siblings sharing one of these bare labels may not belong to the same article.
_GENERIC_TAGS = {"article", "div", "td", "tr"}


@dataclass(eq=False)
class Slot:
    """A wrapper or page node. Adjacent blocks of the same type, such as paragraphs, share a slot.

    In a page tree, ``blocks`` holds those blocks and ``partner`` is the matching wrapper slot.
    """

    tag: str
    label: str
    children: list[Slot] = field(default_factory=list)
    blocks: list[Node] = field(default_factory=list)
    partner: Slot | None = None
    pages_with: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in document order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)


def extract_articles(trees: Sequence[Node]) -> list[str]:
    """Extract the main text from each page of a single site, one line per block."""
    pages = [build_slot_tree(_strip_marked_boilerplate(tree)) for tree in trees]
    wrapper = Slot("body", "body")
    distinct_pages = set()
    for page in pages:
        _align(wrapper, page)
        texts = frozenset(block.text for slot in page.walk() for block in slot.blocks)
        if texts and texts not in distinct_pages:
            distinct_pages.add(texts)
            for slot in page.walk():
                slot.partner.pages_with.update({block.text for block in slot.blocks})
                slot.partner.chars += sum(len(block.text) for block in slot.blocks)
                slot.partner.link_chars += sum(
                    block.link_chars for block in slot.blocks
                )
    template = _infer_template(wrapper, len(distinct_pages))
    return [_extract_text(page, template) for page in pages]


def build_slot_tree(node: Node) -> Slot:
    """Build a page's slot tree, merging consecutive blocks of the same type into one slot."""

    def get_group_key(child: Node) -> tuple[str, str] | None:
        is_text_only = all(grandchild.tag == TEXT_TAG for grandchild in child.children)
        return (child.tag, child.label) if is_text_only else None

    root = Slot(node.tag, node.label)
    stack = [(node, root)]
    while stack:
        parent, slot = stack.pop()
        for key, group in groupby(parent.children, get_group_key):
            if key:
                blocks = [
                    block for child in group for block in child.children or [child]
                ]
                slot.children.append(Slot(*key, blocks=blocks))
            else:
                for child in group:
                    slot.children.append(Slot(child.tag, child.label))
                    stack.append((child, slot.children[-1]))
    return root


def simple_tree_matching(
    left: Slot, right: Slot, cache: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Return the size and child index pairs of a maximum matching preserving order and ancestry.

    Siblings can match at any distance. Ties favour the matching that assigns the most children to
    slots where one of their texts was already seen, so constant text stays in one slot.
    """
    if left.label != right.label:
        return 0, []
    if not left.children or not right.children:
        return 1, []
    left_trees = _to_label_tree(left, cache).children
    right_trees = _to_label_tree(right, cache).children
    indices_by_text: dict[str, list[int]] = {}
    for j, child in enumerate(right.children):
        for text in {block.text for block in child.blocks}:
            indices_by_text.setdefault(text, []).append(j)
    shared_texts = [
        child.pages_with.keys() & indices_by_text.keys() for child in left.children
    ]
    shared_indices = {
        text: np.array(indices_by_text[text]) for text in set().union(*shared_texts)
    }

    # Match the common prefix of identical subtrees directly, unless their text was seen elsewhere.
    start = 0
    for a, b, texts, child in zip(
        left_trees, right_trees, shared_texts, right.children
    ):
        if a is not b or texts != {
            block.text for block in child.blocks if block.text in shared_indices
        }:
            break
        start += 1
    pairs = [(n, n) for n in range(start)]
    if start < min(len(left_trees), len(right_trees)):
        node_gains = make_gain_function(left_trees[start:], right_trees[start:])

        def compute_gains(i: int) -> np.ndarray:
            """Score matches so that one extra node outweighs all shared-text bonuses combined."""
            n_matched = node_gains(i)
            shares_text = np.zeros(len(right_trees), bool)
            for text in shared_texts[start + i]:
                shares_text[shared_indices[text]] = True
            return n_matched * (len(right_trees) + 1) + (
                shares_text[start:] & (n_matched > 0)
            )

        suffix_pairs = find_best_alignment(
            compute_gains, len(left_trees) - start, len(right_trees) - start
        )
        pairs += [(start + i, start + j) for i, j in suffix_pairs]
    return (
        1 + sum(count_matched_nodes(left_trees[i], right_trees[j]) for i, j in pairs),
        pairs,
    )


def _to_label_tree(root: Slot, cache: dict) -> LabelTree:
    """Return a slot's interned label tree. ``cache`` is keyed by slot and by (label, children)."""
    if root not in cache:
        for slot in reversed(list(root.walk())):
            key = slot.label, tuple(cache[child] for child in slot.children)
            if key not in cache:
                cache[key] = LabelTree(*key, 1 + sum(child.size for child in key[1]))
            cache[slot] = cache[key]
    return cache[root]


def _strip_marked_boilerplate(root: Node) -> Node:
    """Remove nodes marked as boilerplate, keeping only main-content elements if there are any."""
    nodes, article_nodes = list(root.walk()), set()
    for node in nodes:
        if node.tag == "article" or node in article_nodes:
            article_nodes.update([node], node.children)

    def prune(node: Node, children: list[Node]) -> list[Node]:
        """Prune a node. Inside boilerplate, keep only article headings or nested main content."""
        if not node.is_furniture:
            return (
                [Node(node.tag, node.label, children=children)]
                if children
                else [node] * bool(node.text)
            )
        if node in article_nodes and "header" in (node.tag, node.label):
            return [
                title
                for child in children
                for title in _find_outermost(child, _is_heading)
            ]
        main_nodes = (
            main for child in children for main in _find_outermost(child, _is_main)
        )
        return [
            main
            for main in main_nodes
            if any(n.tag in ("main", "h1") for n in main.walk())
        ]

    pruned: dict[Node, list[Node]] = {}
    for node in reversed(nodes[1:]):
        pruned[node] = prune(
            node, [n for child in node.children for n in pruned.pop(child)]
        )
    body = Node(
        root.tag, root.label, children=[n for c in root.children for n in pruned[c]]
    )
    body.children = _find_outermost(body, _is_main) or body.children
    return body


def _is_heading(node: Node) -> bool:
    return node.tag in HEADING_TAGS


def _is_main(node: Node) -> bool:
    return node.tag in ("article", "main") or node.label == "main"


def _find_outermost(root: Node, predicate: Callable[[Node], bool]) -> list[Node]:
    matches, stack = [], [root]
    while stack:
        if predicate(node := stack.pop()):
            matches.append(node)
        else:
            stack += reversed(node.children)
    return matches


def _align(wrapper: Slot, page: Slot) -> None:
    """Match each page slot to a wrapper slot, inserting missing slots into the wrapper."""
    page.partner, cache = wrapper, {}
    for slot in page.walk():
        wrapper_slot = slot.partner
        wrapper_indices = {
            j: i for i, j in simple_tree_matching(wrapper_slot, slot, cache)[1]
        }
        merged, cursor = [], 0
        for j, child in enumerate(slot.children):
            if j in wrapper_indices:
                merged += wrapper_slot.children[cursor : wrapper_indices[j] + 1]
                cursor = wrapper_indices[j] + 1
            else:
                merged.append(Slot(child.tag, child.label))
            child.partner = merged[-1]
        wrapper_slot.children = merged + wrapper_slot.children[cursor:]


def _infer_template(wrapper: Slot, n_pages: int) -> dict[Slot, set[str]]:
    """Return the constant texts per wrapper slot, excluding those in near-duplicate articles."""
    min_count = max(TEMPLATE_SHARE * n_pages, MIN_PAGES)

    def get_constant_texts(wrapper_slot: Slot) -> set[str]:
        return {
            text
            for text, count in wrapper_slot.pages_with.items()
            if count >= min_count
        }

    def get_constant_share(sizes: Iterable[tuple[int, int]]) -> float:
        constant_chars, total_chars = _sum_pairs(sizes)
        return constant_chars / max(total_chars, 1)

    # (constant, total) character counts per slot, excluding and including its descendants.
    slot_sizes, subtree_sizes = {}, {}
    for slot in reversed(list(wrapper.walk())):
        counts = slot.pages_with.items()
        slot_sizes[slot] = _sum_pairs(
            (len(text) * n * (n >= min_count), len(text) * n) for text, n in counts
        )
        subtree_sizes[slot] = _sum_pairs(
            [slot_sizes[slot], *(subtree_sizes[child] for child in slot.children)]
        )

    template, stack = {}, [wrapper]
    while stack:
        slot = stack.pop()
        prose_share = get_constant_share(
            slot_sizes[child] for child in slot.children if child.tag in _PROSE_TAGS
        )
        if (
            DUPLICATE_SHARE_THRESHOLD
            < (
                get_constant_share([subtree_sizes[slot]])
                if slot.tag == "article"
                else prose_share
            )
            < 1
        ):
            continue
        for child in slot.children:
            share = (
                prose_share
                if child.tag in _PROSE_TAGS
                else get_constant_share([slot_sizes[child]])
            )
            has_enough_support = n_pages >= MIN_PAGES_IN_PROSE or (
                share == 1 and child.tag != "h1"
            )
            if has_enough_support and not DUPLICATE_SHARE_THRESHOLD < share < 1:
                template[child] = get_constant_texts(child)
        stack += (child for child in slot.children if child.children)
    return template


def _sum_pairs(pairs: Iterable[tuple[int, int]]) -> tuple[int, int]:
    return tuple(map(sum, zip((0, 0), *pairs)))


def _extract_text(page: Slot, template: dict[Slot, set[str]]) -> str:
    sizes: dict[Slot, int] = {}
    slots_with_title: set[Slot] = set()
    for slot in reversed(list(page.walk())):
        wrapper_slot = slot.partner
        is_menu = (
            slot.tag not in _PROSE_TAGS
            and wrapper_slot.link_chars > MENU_LINK_SHARE * wrapper_slot.chars
        )
        template_texts = template.get(wrapper_slot, ())
        slot.blocks = (
            [] if is_menu else [b for b in slot.blocks if b.text not in template_texts]
        )
        slot_size = sum(len(block.text) for block in slot.blocks)
        sizes[slot] = slot_size + sum(sizes[child] for child in slot.children)
        if (slot.tag == "h1" and sizes[slot]) or not slots_with_title.isdisjoint(
            slot.children
        ):
            slots_with_title.add(slot)

    while page.tag != "article" and (
        main_child := _find_main_child(page, sizes, slots_with_title)
    ):
        page = main_child
    return "\n".join(block.text for slot in page.walk() for block in slot.blocks)


def _find_main_child(
    slot: Slot, sizes: dict[Slot, int], slots_with_title: set[Slot]
) -> Slot | None:
    """Return the child container with most of the text, unless a sibling continues the article."""
    non_empty = [child for child in slot.children if sizes[child]]
    largest = max(non_empty, key=sizes.get, default=None)
    if not largest or not largest.children or sizes[largest] < MAIN_SHARE * sizes[slot]:
        return None
    is_self_contained = largest.label in _GENERIC_TAGS and largest in slots_with_title

    def continues_article(sibling: Slot) -> bool:
        is_related = sibling.label == largest.label and not is_self_contained
        return sibling.tag in _PROSE_TAGS or is_related or sibling in slots_with_title

    return (
        None
        if any(continues_article(c) for c in non_empty if c is not largest)
        else largest
    )
