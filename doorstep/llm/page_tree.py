"""Parses a page into the simplified DOM tree used to build a site style tree.

Nodes represent containers, main headings, and text elements with their own class. Plain paragraphs
and list items belong to the nearest enclosing node, so the tree is independent of article length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Node categories: container; table cell; plain list, table or figure; running text;
# h2; h1.
BOX, CELL, GROUP, FLOW, SUBTITLE, TITLE = range(6)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = _HEADINGS.union(
    "p li dt dd pre blockquote tr thead tbody tfoot caption figcaption summary address".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form dialog menu ul ol dl table td th figure "
    "details fieldset center".split()
)
_GROUP_TAGS = frozenset("ul ol dl table figure".split())
_INLINE_TAGS = frozenset("span ins small label".split())
_TAG_CATEGORIES = dict.fromkeys(_FLOW_TAGS | _INLINE_TAGS, FLOW) | dict.fromkeys(
    _GROUP_TAGS, GROUP
)
_TAG_CATEGORIES |= {"td": CELL, "th": CELL, "h2": SUBTITLE, "h1": TITLE}
# Elements whose text is not page content.
_NON_TEXT_TAGS = frozenset(
    "button select svg template object canvas audio video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Words that mark a header as part of the article rather than boilerplate.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# State and topic classes vary between pages that share a template.
_VOLATILE_CLASS = re.compile(r"\b(?<!-)(?:has|is|no|with|tag|category)-\S*")
_WORD = re.compile(r"[a-z0-9]+")
# These are not valid code points, and Python rejects integer strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A page node. ``path`` identifies its position across a site's pages; ``parent`` is an index.

    ``kind`` is the path without sibling positions. ``named`` is true if the markup labels the node
    as boilerplate, and ``declared`` holds its tag if that is ``main`` or ``article``.
    """

    path: int
    kind: int
    parent: int = -1
    sort: int = BOX
    named: bool = False
    declared: str = ""
    style: list[str] = field(default_factory=list)


class Run(NamedTuple):
    """A text run in one node, preceded by ``gap``: a newline between blocks, a space or nothing."""

    node: int
    gap: str
    text: str
    linked_chars: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    silent: bool


def digest(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a signed long."""
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass
class PageTree:
    """A page's nodes, parents first, and its text runs in document order."""

    nodes: list[Node]
    runs: list[Run] = field(default_factory=list)

    @property
    def layout(self) -> int:
        """A structural hash, shared by pages of a site that have the same tree."""
        return digest(repr([node.path for node in self.nodes]))


def parse(html: str, site: str) -> PageTree:
    """Parse HTML leniently: skip unmatched end tags and close open elements with their parent."""
    parser = _PageParser(site)
    leading_text, *tokens = _MARKUP.split(html)
    parser.add_text(leading_text)
    for _, closing_slash, tag, attributes, text in zip(*[iter(tokens)] * 5):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_run()
    return parser.tree


class _PageParser:
    def __init__(self, site: str) -> None:
        self.tree = PageTree([Node(digest(site), kind=0)])
        self.stack = [_OpenElement("", 0, False)]
        self.open_tags = Counter()
        self.siblings = Counter()
        self.places = {}
        self.pieces = []
        self.gap = ""
        self.linked_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if not self.stack[-1].silent:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self.pieces.append(text)
            self.linked_chars += self.in_link * len(text.strip())

    def end_run(self, ends_block: bool = True) -> None:
        if self.pieces:
            raw_text = "".join(self.pieces)
            self.gap = self.gap or " " * raw_text[:1].isspace()
            if text := " ".join(raw_text.split()):
                linked_chars = min(self.linked_chars, len(text))
                self.tree.runs.append(
                    Run(self.stack[-1].node, self.gap, text, linked_chars)
                )
                self.gap = " " * raw_text[-1].isspace()
            self.pieces, self.linked_chars = [], 0
        if ends_block:
            self.gap = "\n"

    def start(self, tag: str, attributes: str) -> None:
        if tag in _FLOW_TAGS or tag in _CONTAINER_TAGS:
            self.end_run()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self.stack[-1].tag) == "p"
                or open_tag in tags_to_close
                or open_tag in _INLINE_TAGS
            ):
                self._pop()
            parsed_attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
            is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
                "style", ""
            ).replace(" ", "")
            self._push(
                tag,
                self._node(
                    tag,
                    _stable_attribute_words(tag, parsed_attrs) if parsed_attrs else [],
                ),
                is_hidden,
            )
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_run()
        elif tag in _INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._push(tag, self.stack[-1].node, silent=True)

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _CONTAINER_TAGS:
            self.in_link = False
        if self.open_tags[tag]:
            if tag in _FLOW_TAGS or tag in _CONTAINER_TAGS:
                self.end_run()
            while self._pop() != tag:
                pass

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open an inline element, creating a node only if it is labelled as boilerplate.

        Attributes inside ``pre`` are ignored because classes there are for syntax highlighting.
        """
        node = self.stack[-1].node
        parsed_attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        words = (
            _stable_attribute_words(tag, parsed_attrs)
            if parsed_attrs and not self.open_tags["pre"]
            else []
        )
        if _BOILERPLATE_WORDS.intersection(words):
            self.end_run(ends_block=False)
            node = self._node(tag, words)
        self._push(tag, node, silent=False)

    def _push(self, tag: str, node: int, silent: bool) -> None:
        self.stack.append(_OpenElement(tag, node, silent or self.stack[-1].silent))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        if self.stack[-1].node != self.stack[-2].node:
            self.end_run(ends_block=False)
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag

    def _node(self, tag: str, words: list[str]) -> int:
        """Get or create an element's node and return its index. Plain text uses the parent node."""
        parent_index = self.stack[-1].node
        category = _TAG_CATEGORIES.get(tag, BOX)
        parent = self.tree.nodes[parent_index]
        label = " ".join([tag, *words])
        parent.style.append(label)
        if category == FLOW and not words:
            return parent_index

        self.siblings[parent_index, label] += tag in _CONTAINER_TAGS
        path = digest(f"{label} {self.siblings[parent_index, label]}", parent.path)
        if path not in self.places:
            self.places[path] = len(self.tree.nodes)
            self.tree.nodes.append(
                Node(
                    path,
                    digest(label, parent.kind),
                    parent_index,
                    BOX if category == GROUP and words else category,
                    self._is_called_furniture(tag, words),
                    tag if tag in ("main", "article") else "",
                )
            )
        return self.places[path]

    def _is_called_furniture(self, tag: str, words: list[str]) -> bool:
        boilerplate_markers = _BOILERPLATE_WORDS.intersection(words) | (
            {tag} & _BOILERPLATE_TAGS
        )
        in_article = self.open_tags["article"] or self.open_tags["main"]
        if in_article or tag in _HEADINGS or _ARTICLE_WORDS.intersection(words):
            boilerplate_markers -= {"header"}
        return bool(boilerplate_markers)


def _stable_attribute_words(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return the class, role and id words that are likely to be stable across pages."""
    classes = _VOLATILE_CLASS.sub("", attributes.get("class", ""))
    # Heading ids are derived from their text, and other ids often contain counters.
    identifier = (
        "" if tag in _HEADINGS else re.sub(r"\d+", "0", attributes.get("id", ""))
    )
    words = _WORD.findall(f"{classes} {attributes.get('role', '')} {identifier}")
    return [word for word in words if not word.isdigit()]
