"""Rules that say where a field stands in a page: applying them, and proposing them from a value.

This is the part of relearning a layout that looks at one page. Which rules to trust is decided
across all pages, in ``operators.relearning``.
"""

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, groupby
from json.encoder import encode_basestring
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.functions.markup import Element, TreeReader, map_pages

# This module travels with its tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How far below its anchor a value may stand, and how long a label, an attribute that serves as an
# anchor, or the fixed wording around a value may be.
_MAX_STEPS = 3
_MAX_AFFIX_LENGTH = 60

# A task hands its counts over to Spark whenever it holds them for this many rules.
_COUNT_BATCH_SIZE = 50_000


class Rule(NamedTuple):
    """Where a ``field`` stands, and how to read it.

    The ``anchor`` is a ``tag``, ``.class``, ``[attribute=value]`` or ``"label" + *``, the element
    after one with that text in any case. ``steps`` are the tags of the children that lead on from
    there. Of the elements so reached, the rule reads the first or the ``last``. It ``reads`` the
    ``text``, an ``@attribute``, or ``each tag`` below as a JSON list. What is read must have the
    ``prefix`` and ``suffix``, which are dropped.
    """

    field: str
    anchor: str
    steps: str
    last: bool
    reads: str
    prefix: str
    suffix: str

    def __str__(self) -> str:
        path = " > ".join([self.anchor, *self.steps.split()])
        wording = (
            f" as '{self.prefix}…{self.suffix}'" if self.prefix or self.suffix else ""
        )
        return f"{path} :{'last' if self.last else 'first'} {self.reads}{wording}"


_RULE_TYPE = pa.struct(
    {name: pa.bool_() if name == "last" else pa.string() for name in Rule._fields}
)
_SUPPORT_SCHEMA = pa.schema(
    {"rule": _RULE_TYPE, "listings": pa.int64(), "property_id": pa.string()}
)
_EVALUATION_TYPE = pa.struct(
    {"field": pa.string(), "fired": pa.list_(pa.int32()), "right": pa.list_(pa.int32())}
)
_EXTRACTION_TYPE = pa.struct(
    dict.fromkeys(("field_name", "value", "selector"), pa.string())
)


def generate_candidate_rules(examples: DataFrame) -> DataFrame:
    """Each ``rule`` that reads a known value from a page, with partial counts of its ``listings``.

    An example has a page's ``html`` and its listing's ``property_id``, number of ``pages`` and
    ``known`` values, a struct with one per field. A listing is counted in the task where all its
    pages come in a row. Any other may be met again, so its rules come with its ``property_id``.
    """

    def batch_of(counts: Counter, listing: str | None = None) -> pa.RecordBatch:
        columns = [list(counts), list(counts.values()), [listing] * len(counts)]
        return pa.record_batch(columns, schema=_SUPPORT_SCHEMA)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, counts = _make_page_parser(), Counter()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (listing, pages, values), own in groupby(rows, lambda row: row[:-1]):
            rules, seen = set(), 0
            for *_, html in own:
                rules.update(
                    read((html or b"").decode(errors="replace")).rules_for(values)
                )
                seen += 1
            if seen == pages:
                counts.update(rules)
            else:
                yield batch_of(Counter(rules), listing)
            if len(counts) >= _COUNT_BATCH_SIZE:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    rows = examples.select(
        "property_id", "pages", "known", F.col("html").cast("binary")
    )
    return rows.mapInArrow(propose, from_arrow_schema(_SUPPORT_SCHEMA))


def evaluate_rules(html: Column, known: Column, rules: Sequence[Rule]) -> Column:
    """For each field, the places in ``rules`` of those that ``fired`` and that were ``right``.

    Most rules are other routes to the same few elements, which are read once for all of them.
    """

    def new_reader() -> Callable:
        read = _make_page_parser()
        trials = _RuleEvaluator(rules)
        return lambda page, values: trials.outcomes(read(page), values)

    return map_pages("try_rules", new_reader, pa.list_(_EVALUATION_TYPE), html, known)


def extract_with_rules(
    html: Column, fields: Sequence[str], rules: Sequence[Rule]
) -> Column:
    """For each field, the ``value`` and ``selector`` of its first rule that fires; else ``''``."""
    named = {
        name: [(rule, str(rule)) for rule in rules if rule.field == name]
        for name in fields
    }

    def read_fields(page: _Page) -> list[tuple]:
        def reading(field: str) -> tuple:
            fired = (
                (value, name)
                for rule, name in named[field]
                if (value := page.read(rule))
            )
            return field, *next(fired, ("", ""))

        return [reading(field) for field in named]

    return _map_parsed_pages(read_fields, pa.list_(_EXTRACTION_TYPE), html)


def _map_parsed_pages(
    work: Callable, result_type: pa.DataType, html: Column, *also: Column
) -> Column:
    def new_reader() -> Callable:
        read = _make_page_parser()
        return lambda page, *more: work(read(page), *more)

    return map_pages(work.__name__, new_reader, result_type, html, *also)


def _make_page_parser() -> Callable[[str], "_Page"]:
    trees = TreeReader()
    anchors_of = lru_cache(maxsize=4096)(_anchors_in_tag)
    return lambda html: _Page(*trees.read(html), anchors_of)


def _anchors_in_tag(tag: str, *attributes: tuple[str, str]) -> tuple[str, ...]:
    anchors = [tag]
    for name, value in attributes:
        if name == "class":
            anchors += [f".{each}" for each in value.split()]
        elif len(value) <= _MAX_AFFIX_LENGTH:
            anchors.append(f"[{name}={value}]")
    return tuple(anchors)


class _RuleEvaluator:
    """Rules by the way that they take to an element. Pages of one template offer the same ways."""

    def __init__(self, rules: Sequence[Rule]):
        by_way = defaultdict(list)
        for number, (field, anchor, steps, last, *reading) in enumerate(rules):
            by_way[anchor, steps, last].append((number, (field, *reading)))
        self._takers = list(by_way.values())
        self._ways = defaultdict(list)
        for way, (anchor, steps, last) in enumerate(by_way):
            self._ways[steps, last].append((anchor, way))
        self._recall_readings = lru_cache(maxsize=1024)(self._readings)

    def outcomes(self, page: "_Page", values: dict[str, str | None]) -> list[tuple]:
        """Each field with the numbers of its rules that fire on the page, and that are right."""
        ways_to = defaultdict(list)
        fired = defaultdict(list)
        right = defaultdict(list)
        for (steps, last), ways in self._ways.items():
            if reached := page.reach(steps, last):
                for anchor, way in ways:
                    if anchor in reached:
                        ways_to[reached[anchor]].append(way)
        wanted = {
            field: _remove_whitespace(value or "") for field, value in values.items()
        }
        for at, ways in ways_to.items():
            for (field, reads), wordings in self._recall_readings(*ways).items():
                text = page.content(at, reads)
                for (prefix, suffix), numbers in wordings.items():
                    if text.startswith(prefix) and (
                        value := _strip_affixes(text, prefix, suffix)
                    ):
                        fired[field] += numbers
                        if _remove_whitespace(value) == wanted[field]:
                            right[field] += numbers
        return [
            (field, sorted(numbers), sorted(right[field]))
            for field, numbers in fired.items()
        ]

    def _readings(self, *ways: int) -> dict[tuple, dict[tuple, list[int]]]:
        """The rules that take any of the ways, by what they read and then by their wording."""
        readings = defaultdict(lambda: defaultdict(list))
        for way in ways:
            for number, (field, reads, prefix, suffix) in self._takers[way]:
                readings[field, reads][prefix, suffix].append(number)
        return readings


class _Page:
    """A page's elements with their anchors. An element's text is a span of the whole page's."""

    def __init__(
        self, elements: list[Element], nodes: Iterator[str], anchors_of: Callable
    ):
        spaced = [
            " ".join(words) + " " if (words := node.split()) else "" for node in nodes
        ]
        text = "".join(spaced)
        offsets = list(accumulate(map(len, spaced), initial=0))
        self._elements = elements
        self._whole_text = text
        self._spans = []
        self._anchors = []
        last_child_spans = {}
        for tag, attributes, first_node, end_node, parent in elements:
            anchors = anchors_of(tag, *attributes.items()) if attributes else (tag,)
            start, end = last_child_spans.get(parent, (0, 0))
            if 0 < end - start <= _MAX_AFFIX_LENGTH:
                anchors += (f'"{text[start:end].rstrip().casefold()}" + *',)
            last_child_spans[parent] = span = offsets[first_node], offsets[end_node]
            self._spans.append(span)
            self._anchors.append(anchors)
        self._tags = [element.tag for element in elements]
        self._paths = {"": list(enumerate(range(len(elements))))}
        self._reached = {}

    def read(self, rule: Rule) -> str:
        """The value that the rule finds, or ``''``."""
        at = self.reach(rule.steps, rule.last).get(rule.anchor)
        return (
            ""
            if at is None
            else _strip_affixes(self.content(at, rule.reads), rule.prefix, rule.suffix)
        )

    def reach(self, steps: str, last: bool) -> dict[str, int]:
        """For each anchor from which the steps lead anywhere, the first or last element reached."""
        if (steps, last) not in self._reached:
            paths = self._paths_of(steps) if last else reversed(self._paths_of(steps))
            anchors = self._anchors
            self._reached[steps, last] = {
                each: at for top, at in paths for each in anchors[top]
            }
        return self._reached[steps, last]

    def rules_for(self, values: dict[str, str | None]) -> list[tuple]:
        """The rules, as plain tuples, that find each field's value, white space aside."""
        written = [
            value for element in self._elements for value in element.attributes.values()
        ]
        in_attributes = _remove_whitespace("".join(written))
        rules = []
        for field, value in values.items():
            wanted = _remove_whitespace(value or "")
            for at, reads in (
                self._places_to_look(wanted, in_attributes) if wanted else ()
            ):
                if wording := _find_affixes(self.content(at, reads), wanted):
                    rules += self._rules_to(at, field, reads, *wording)
        return rules

    def _paths_of(self, steps: str) -> list[tuple[int, int]]:
        """Each two elements of which the steps lead from one to the other, ordered by the other."""
        if steps not in self._paths:
            tag, _, later_steps = steps.partition(" ")
            tags, elements = self._tags, self._elements
            self._paths[steps] = [
                (parent, at)
                for top, at in self._paths_of(later_steps)
                if tags[top] == tag and (parent := elements[top].parent) >= 0
            ]
        return self._paths[steps]

    def _rules_to(
        self, at: int, field: str, reads: str, prefix: str, suffix: str
    ) -> list[tuple]:
        rules, tags, top = [], [], at
        while top >= 0 and len(tags) <= _MAX_STEPS:
            steps = " ".join(reversed(tags))
            for last in False, True:
                reached = self.reach(steps, last)
                rules += [
                    (field, anchor, steps, last, reads, prefix, suffix)
                    for anchor in self._anchors[top]
                    if reached[anchor] == at
                ]
            tags.append(self._tags[top])
            top = self._elements[top].parent
        return rules

    def _places_to_look(
        self, wanted: str, in_attributes: str
    ) -> Iterator[tuple[int, str]]:
        """Each element and way to read it that can give the value."""
        if wanted in in_attributes:
            for at, element in enumerate(self._elements):
                for name, value in element.attributes.items():
                    if wanted in _remove_whitespace(value):
                        yield at, f"@{name}"
        # Spaces at most double a text, so a longer one has too much besides the value.
        shortest = len(wanted)
        longest = 2 * (len(wanted) + _MAX_AFFIX_LENGTH)
        text = self._whole_text
        for at, (start, end) in enumerate(self._spans):
            if shortest <= end - start <= longest and wanted in text[start:end].replace(
                " ", ""
            ):
                yield at, "text"
        if wanted.startswith("["):
            # What JSON has neither added nor escaped must stand in the element's text.
            clue = max(re.split(r'[][",]', wanted.partition("\\")[0]), key=len)
            short = {
                at
                for at, (start, end) in enumerate(self._spans)
                if len(clue) < end - start <= longest
                and clue in text[start:end].replace(" ", "")
            }
            children = (
                element for element in self._elements if element.parent in short
            )
            yield from {(child.parent, f"each {child.tag}") for child in children}

    def content(self, at: int, reads: str) -> str:
        """What a rule that ``reads`` in this way finds in an element."""
        if reads == "text":
            start, end = self._spans[at]
            return self._whole_text[start:end].rstrip()
        if reads.startswith("@"):
            return " ".join(self._elements[at].attributes.get(reads[1:], "").split())
        items = []
        tag = reads.removeprefix("each ")
        below = at + 1
        while below < len(self._elements) and self._elements[below].parent >= at:
            if self._tags[below] == tag and (item := self.content(below, "text")):
                items.append(encode_basestring(item))
            below += 1
        return f"[{', '.join(items)}]" if items else ""


def _strip_affixes(text: str, prefix: str, suffix: str) -> str:
    if not (text.startswith(prefix) and text.endswith(suffix)):
        return ""
    return text[len(prefix) : len(text) - len(suffix)].strip()


def _remove_whitespace(text: str) -> str:
    return "".join(text.split())


def _find_affixes(text: str, wanted: str) -> tuple[str, str] | None:
    """What stands before and after the value in the text, if that is little and splits no word."""
    letters = text.replace(" ", "")
    if letters == wanted:
        return "", ""
    if len(letters) - len(wanted) > _MAX_AFFIX_LENGTH or wanted not in letters:
        return None
    places = [place for place, letter in enumerate(text) if letter != " "]
    for start in range(len(letters) - len(wanted) + 1):
        if letters.startswith(wanted, start):
            before = text[: places[start]]
            after = text[places[start + len(wanted) - 1] + 1 :]
            if not re.search(r"\w", before[-1:] + after[:1]):
                return before.rstrip(), after.lstrip()
    return None
