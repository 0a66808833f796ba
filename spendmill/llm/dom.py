"""Lenient HTML parser that builds a tree of block elements, with browser-like error recovery."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block, and elements whose content is excluded from the page text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, and words in a class, id or role attribute, that mark a block as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

# Elements that each start tag implicitly closes, in addition to an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""  <!--.*?(?:-->|\Z)
        | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | <[!?/][^>]*+>? """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
# Truncates numeric character references: eight digits already exceed the Unicode range, and
# Python raises an error when parsing integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Node:
    """A block element, or a text node between block elements if the tag is ``TEXT_TAG``."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse(html: str) -> Node:
    """Parse any string into a tree, decoding character references and collapsing whitespace."""
    stack = [Node("body", "body")]
    fragments = []
    link_chars = 0
    in_link = False
    open_tags: Counter[str] = Counter()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            fragments.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in BLOCK_TAGS or tag is None:
            if block := " ".join("".join(fragments).split()):
                stack[-1].children.append(
                    Node(TEXT_TAG, TEXT_TAG, text=block, link_chars=link_chars)
                )
            fragments = []
            link_chars = 0
            in_link = in_link and not is_end_tag
            if is_end_tag:
                _close_element(stack, open_tags, tag)
            elif tag:
                _open_element(stack, open_tags, tag, attributes)
    return stack[0]


def _tokenize(html: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield each tag with its preceding text, then the trailing text with a tag of None."""
    pos, unclosed_tags = 0, set()
    while markup := _MARKUP.search(html, pos):
        end_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[pos : markup.start()], bool(end_slash), tag, attributes
        pos = markup.end()
        if (
            tag not in SKIPPED_TAGS
            or tag in unclosed_tags
            or end_slash
            or attributes.endswith("/")
        ):
            continue
        if end_match := _END_TAG_PATTERNS[tag].search(html, pos):
            pos = end_match.end()
        elif tag in ("script", "style"):
            pos = len(html)
        else:
            unclosed_tags.add(tag)
    yield html[pos:], False, None, ""


def _open_element(
    stack: list[Node], open_tags: Counter[str], tag: str, attributes: str
) -> None:
    tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
    while (
        stack[-1].tag == "p"
        or stack[-1].tag in tags_to_close
        or stack[-1].tag in HEADING_TAGS
    ):
        open_tags[stack.pop().tag] -= 1
    if tag != "hr":
        stack[-1].children.append(element := _create_element(tag, attributes))
        stack.append(element)
        open_tags[tag] += 1


def _close_element(stack: list[Node], open_tags: Counter[str], tag: str) -> None:
    """Close the innermost open ``tag``. The counts avoid a stack scan for unmatched end tags."""
    if count := open_tags[tag]:
        while open_tags[tag] == count:
            open_tags[stack.pop().tag] -= 1


def _create_element(tag: str, attributes: str) -> Node:
    """Create a node labelled by its tag and first class or id, with serial numbers stripped."""
    if not attributes:
        return Node(tag, tag, tag in BOILERPLATE_TAGS)
    attr_map = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role")).split()
    words = re.findall(
        "[a-z]+", " ".join(name for name in names if not _STATE_CLASS.match(name))
    )
    boilerplate_hints = BOILERPLATE_WORDS.intersection(words)
    if "hidden" in attr_map or _HIDDEN_STYLE.search(attr_map.get("style", "")):
        return Node(tag, "hidden", True)
    if boilerplate_hints == {"header"}:
        return Node(tag, "header", True)
    if attr_map.get("role") == "main":
        return Node(tag, "main")
    serial_pattern = r"\d{3,}" if attr_map.get("class") else r"\d{3,}|[-_]\d+"
    label = f"{tag}.{re.sub(serial_pattern, '', names[0])}" if names else tag
    return Node(tag, label, tag in BOILERPLATE_TAGS or bool(boilerplate_hints))
