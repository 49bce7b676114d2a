"""Locates HTML elements, the only extraction step with no built-in Spark function.

The Python code here only returns the positions and contents of selected elements. They are
interpreted by column expressions in ``page_fields``.

Parsing is lenient: an element ends at its own end tag, an ancestor's end tag, or the end of the
page. Unmatched end tags are ignored.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extraction modes for an element's text nodes: trimmed and concatenated, trimmed and joined with
# a space, or verbatim.
_TEXT_KINDS = TEXT, SPACED_TEXT, VERBATIM_TEXT = "#text", "#spaced", "#verbatim"
_ALL_ATTRIBUTES = "#attributes"

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML void elements, plus script and style, whose tokens include their content and end tag.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

_TAG_REST = r"""(?:[^>=]++|="[^"]*+"|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_SCRIPT_OPENS = r"(?i:script)(?=[\s/>])"
_SCRIPT_CONTENT = r"(?:[^<]++|<(?!/(?i:script)\s*+>))*+"

# Other tokens starting with "<": end tag, whole style element, start tag, comment, declaration.
# Each may be truncated at the end of the page. Possessive quantifiers keep matching linear-time.
_OTHER_MARKUP = "|".join(
    [
        r"/[^>]*+>?",
        rf"(?i:style)(?=[\s/>]){_TAG_REST}(?:[^<]++|<(?!/(?i:style)\s*+>))*+[^>]*+>?",
        rf"[a-zA-Z]{_TAG_REST}>?",
        r"!--(?:[^-]++|-(?!->))*+(?:-->)?",
        r"[!?][^>]*+>?",
    ]
)
_MARKUP = re.compile(
    rf"(<(?:{_SCRIPT_OPENS}{_TAG_REST}{_SCRIPT_CONTENT}[^>]*+>?|{_OTHER_MARKUP}))"
)
_NEXT_SCRIPT = re.compile(
    rf"(?:[^<]++|<(?!{_SCRIPT_OPENS})(?:{_OTHER_MARKUP})?+)*+"
    rf"<{_SCRIPT_OPENS}({_TAG_REST})>({_SCRIPT_CONTENT})"
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_REST})>")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

_MAX_CACHED_TAG_LENGTH = 512
_MAX_CACHED_TAGS = 4096

# Convert results to Arrow in small batches, before Python's garbage collector has to scan them.
_PAGE_BATCH_SIZE = 32

_ELEMENT_TYPE = pa.struct(
    {
        "tag": pa.string(),
        "value": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "parent_start": pa.int32(),
        "parent_end": pa.int32(),
    }
)


class Condition(NamedTuple):
    """Matches elements whose ``attribute`` contains the regex ``pattern``; by default, all."""

    attribute: str = ""
    pattern: str = ""


def attribute_is(attribute: str, value: str) -> Condition:
    """Builds a condition that matches an exact attribute value."""
    return Condition(attribute, rf"\A{re.escape(value)}\Z")


def class_contains(substring: str) -> Condition:
    """Builds a condition that matches a class substring, allowing for build-generated prefixes."""
    return Condition("class", re.escape(substring))


class Selector(NamedTuple):
    """Selects elements with the given ``tag`` (any, if empty) that satisfy ``where``.

    ``reads`` is the attribute name or text extraction mode that supplies each element's value.
    """

    tag: str = ""
    where: Condition = Condition()
    reads: str = TEXT
    first_only: bool = False


def select_elements(html: Column, selectors: dict[str, Selector]) -> Column:
    """Returns a struct with one array of matching elements per selector, in document order.

    Each element has a ``tag``, a ``value``, and start and end positions for itself and its parent,
    so nesting can be checked by comparing positions.
    """
    result_type = pa.struct({name: pa.list_(_ELEMENT_TYPE) for name in selectors})
    selector_list = list(selectors.values())
    return map_pages(
        "find_elements", lambda: _ElementFinder(selector_list).find, result_type, html
    )


def first_value(elements: Column | str) -> Column:
    """Returns the value of the first selected element, or null if there is none."""
    return F.get(elements, 0)["value"]


def is_ancestor(ancestor: Column, element: Column) -> Column:
    """Checks whether one selected element is an ancestor of another."""
    return (ancestor["start"] < element["start"]) & (element["start"] < ancestor["end"])


def inside(ancestor: Column, elements: Column | str) -> Column:
    """Filters ``elements`` to the descendants of ``ancestor``."""
    return F.filter(elements, lambda element: is_ancestor(ancestor, element))


def map_pages(
    name: str,
    make_reader: Callable[[], Callable],
    result_type: pa.DataType,
    html: Column,
    *extra_cols: Column,
) -> Column:
    """Applies a reader, created once per Arrow batch, to each page and its ``extra_cols`` values.

    Null pages are treated as empty, and invalid UTF-8 bytes are replaced.
    """

    def read_batch(*batch: pa.Array) -> pa.Array:
        read = make_reader()
        results = [pa.array([], result_type)]
        for start in range(0, len(batch[0]), _PAGE_BATCH_SIZE):
            rows = zip(
                *(
                    column[start : start + _PAGE_BATCH_SIZE].to_pylist()
                    for column in batch
                )
            )
            values = [
                read((page or b"").decode(errors="replace"), *args)
                for page, *args in rows
            ]
            results.append(pa.array(values, result_type))
        return pa.concat_arrays(results)

    read_batch.__name__ = name
    # Mark the UDF nondeterministic so Catalyst does not duplicate it in downstream filters.
    udf = F.arrow_udf(read_batch, from_arrow_type(result_type)).asNondeterministic()
    return udf(html.cast("binary"), *extra_cols)


def iter_scripts(page: str, media_type: str) -> Iterator[str]:
    """Lazily yields the contents of the page's scripts with the given media type."""
    pos = 0
    while script := _NEXT_SCRIPT.match(page, pos):
        if _parse_attributes(script[1]).get("type") == media_type:
            yield script[2]
        pos = script.end()


class Element(NamedTuple):
    """An HTML element spanning the text nodes from ``start`` (inclusive) to ``end`` (exclusive).

    ``parent`` is the parent's index in the page's element list, or -1 if it has none.
    """

    tag: str
    attributes: dict[str, str]
    start: int
    end: int
    parent: int


class TreeReader:
    """Parses every element of a page, for jobs whose selectors are not known in advance."""

    def __init__(self):
        self._finder = _ElementFinder([Selector(reads=_ALL_ATTRIBUTES)])

    def read(self, page: str) -> tuple[list[Element], Iterator[str]]:
        """Returns the elements in document order and the text nodes with entities decoded."""
        tokens = _MARKUP.split(page)
        elements, idx_by_start = [], {0: -1}
        for tag, [match], (start, end), (parent_start, _) in self._finder.walk(tokens):
            idx_by_start[start] = len(elements)
            element = (
                tag,
                match[-1],
                (start + 1) // 2,
                (end + 1) // 2,
                idx_by_start[parent_start],
            )
            elements.append(Element._make(element))
        return elements, (
            _decode_entities(node) if "&" in node else node for node in tokens[::2]
        )


class _TagCache(dict):
    """Bounded cache of recently parsed short tags. Cache hits execute no Python code."""

    def __init__(self, parse_tag: Callable[[str], tuple]):
        self._read = parse_tag

    def __missing__(self, markup: str) -> tuple:
        tag = self._read(markup)
        if len(markup) <= _MAX_CACHED_TAG_LENGTH:
            if len(self) >= _MAX_CACHED_TAGS:
                self.clear()
            self[markup] = tag
        return tag


class _ElementFinder:
    """Matches selectors in one pass per page. Pages share a template, so most tags are cached."""

    def __init__(self, selectors: list[Selector]):
        self._selectors = selectors
        self._recall_tag = _TagCache(self._read_tag).__getitem__
        self._recall_tests = lru_cache(maxsize=256)(self._tests_for)

    def find(self, page: str) -> tuple[list, ...]:
        """Returns the matching elements for each selector."""
        tokens = _MARKUP.split(page)
        results = [[] for _ in self._selectors]
        for tag, matches, (start, end), (parent_start, parent_end) in self.walk(tokens):
            for idx, reads, first_only, value in matches:
                if first_only and results[idx]:
                    continue
                if reads in _TEXT_KINDS:
                    value = _join_text_nodes(tokens[start + 1 : end : 2], reads)
                results[idx].append((tag, value, start, end, parent_start, parent_end))
        return tuple(results)

    def walk(self, tokens: list[str]) -> list[tuple]:
        """Returns the matching elements in ``tokens``, which alternate between text and markup.

        Text inside a ``template`` is not rendered, so it is cleared from ``tokens`` in place.
        """
        size, is_hidden = len(tokens), False
        stack = [("", [0, size])]
        open_counts = defaultdict(int)
        selected = []
        for pos, (is_end_tag, tag, matches) in zip(
            range(1, size, 2), map(self._recall_tag, tokens[1::2])
        ):
            if is_end_tag:
                while open_counts[tag]:
                    innermost, span = stack.pop()
                    open_counts[innermost] -= 1
                    span[1] = pos
                    if innermost == tag:
                        break
            elif tag:
                span = [pos, pos]
                if matches:
                    selected.append((tag, matches, span, stack[-1][1]))
                if tag not in _LEAF_TAGS:
                    span[1] = size
                    stack.append((tag, span))
                    open_counts[tag] += 1
            if (is_hidden or tag == "template") and (
                is_hidden := open_counts["template"] > 0
            ):
                tokens[pos + 1] = ""
        return selected

    def _read_tag(self, markup: str) -> tuple[bool, str, list]:
        """Parses a markup token into an end-tag flag, a tag name and its selector matches."""
        tag_match = _TAG.match(markup)
        if not tag_match:
            return False, "", []
        tag = tag_match[2].lower()
        matchers = self._recall_tests(tag)
        attributes = _parse_attributes(tag_match[3])
        values = attributes | {_ALL_ATTRIBUTES: attributes}
        matches = [
            (idx, selector.reads, selector.first_only, values.get(selector.reads, ""))
            for name in ("", *attributes)
            if name in matchers
            for idx, selector, search in matchers[name]
            if search(attributes.get(name, ""))
        ]
        return bool(tag_match[1]), tag, matches

    def _tests_for(self, tag: str) -> dict[str, list]:
        """Returns the selectors applicable to a tag, grouped by the attribute they check."""
        matchers = defaultdict(list)
        for idx, selector in enumerate(self._selectors):
            if selector.tag in ("", tag):
                attribute, pattern = selector.where
                matchers[attribute].append((idx, selector, re.compile(pattern).search))
        return matchers


def _parse_attributes(text: str) -> dict[str, str]:
    attrs = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text)
    }
    return (
        {name: _decode_entities(value) for name, value in attrs.items()}
        if "&" in text
        else attrs
    )


def _join_text_nodes(nodes: list[str], mode: str) -> str:
    if len(nodes) == 1 and mode != VERBATIM_TEXT and "&" not in nodes[0]:
        return nodes[0].strip(_WHITESPACE)
    decoded = [
        _decode_entities(node) if "&" in node else node for node in nodes if node
    ]
    if mode == VERBATIM_TEXT:
        return "".join(decoded)
    trimmed = [text for node in decoded if (text := node.strip(_WHITESPACE))]
    return (" " if mode == SPACED_TEXT else "").join(trimmed)


def _decode_entities(text: str) -> str:
    """Decodes HTML entities. Returns the text as is if a numeric entity has thousands of digits."""
    try:
        return unescape(text)
    except ValueError:
        return text
