"""Uses a site's style tree to select the nodes of a page layout that contain the article.

A node's information score is its average text length per page, multiplied by its importance.
The article body is the highest-scoring node. The article extends from its title to the last node
with a comparable score. Subtrees outside that range are pruned, as are low-importance subtrees
within it.

Nodes marked up as boilerplate are excluded first, unless the style tree contradicts the markup.
"""

from operator import or_
from typing import NamedTuple

from doorstep.llm.page_tree import BOX, FLOW, GROUP, SUBTITLE, TITLE

# Minimum number of pages needed to estimate what varies across a site.
_MIN_PAGES = 3

# Fractions of a page's information. A declared article is trusted above the first. A boilerplate
# label is overridden above the second if the subtree has a title, or above the third without one.
_CREDIBLE, _MOST, _NEARLY_ALL = 0.25, 0.5, 0.9

# Fractions of the body's information. Any node above the first is part of the article. A node
# that appears on every page and falls below the second is part of the site template.
_COMPARABLE, _SLIGHT = 2 / 3, 0.15

# Repeated flow text counts as a label up to this length, and as a boilerplate notice beyond it.
_LABEL_CHARS = 40


class ScoredNode(NamedTuple):
    """A layout node (see ``page_tree.Node``) with its statistics from the style tree."""

    kind: int
    parent: int
    sort: int
    named: bool
    declared: str
    pages: int
    presentation: float
    content: float
    linked: float
    chars: float

    @property
    def importance(self) -> float:
        """The content score excluding link text, which only points to other content."""
        return self.content * (1 - self.linked)

    @property
    def information(self) -> float:
        return self.importance * self.chars


class Layout:
    """Layout nodes in document order; ``mean_information`` is the site's average per page."""

    def __init__(
        self, nodes: list[ScoredNode], mean_information: float, threshold: float
    ) -> None:
        self.nodes = nodes
        self.usual = mean_information
        self.threshold = threshold
        self.places = range(len(nodes))
        self.branch_information = self._upwards(
            [node.information for node in nodes], float.__add__
        )
        self.furniture = self._downwards(self._rightly_named())

        # Flow text, lists and figures count towards the weight of their enclosing container.
        self.weights = [0.0] * len(nodes)
        self.lengths = [0.0] * len(nodes)
        containers = list(self.places)
        for index, node in enumerate(nodes):
            containers[index] = container = (
                containers[node.parent] if node.sort >= GROUP else index
            )
            if not self.furniture[index]:
                self.weights[container] += node.information
                self.lengths[container] += node.chars

    def kept(self) -> list[bool]:
        """Return a mask of the nodes whose text is retained."""
        candidates, content_tag = self._candidates()
        body = max(candidates, key=self.weights.__getitem__)
        parts = self._parts(body, candidates)
        titles = self._titles(body)
        if not titles and self._is_empty_frame(body):
            return [False] * len(self.nodes)

        core = {*parts, *titles}
        core_counts = self._upwards(
            [int(index in core) for index in self.places], int.__add__
        )
        common_ancestor = max(
            index for index in self.places if core_counts[index] == len(core)
        )
        in_article = self._downwards(
            [
                index in parts
                or (core_counts[index] > 0 and node.declared == content_tag)
                for index, node in enumerate(self.nodes)
            ]
        )
        span_nodes = parts if content_tag else core
        span = range(min(span_nodes), max(span_nodes) + 1)
        # Scale the threshold to the body: if a site duplicates whole articles, all scores are low.
        cutoff = self.threshold * self.weights[body] / (self.lengths[body] or 1)
        is_important = self._important_branches(cutoff)

        reachable, keep_mask = [], []
        for index, node in enumerate(self.nodes):
            if core_counts[index]:
                reachable.append(index >= common_ancestor or in_article[index])
                keep_mask.append(
                    reachable[index] and (index in core or node.importance >= cutoff)
                )
                continue
            is_flow = node.sort >= FLOW or (node.sort != BOX and in_article[index])
            is_near = in_article[index] or index in span or node.sort == GROUP
            is_near |= node.sort != BOX and not core_counts[node.parent]
            is_eligible = (
                not _is_notice(node, cutoff)
                if is_flow
                else is_near and is_important[index]
            )
            reachable.append(
                reachable[node.parent] and is_eligible and not self.furniture[index]
            )
            keep_mask.append(
                reachable[index] and (is_flow or node.importance >= cutoff)
            )
        return keep_mask

    def _rightly_named(self) -> list[bool]:
        """Flag nodes marked up as boilerplate whose subtree does not contradict that label."""
        is_title = [
            node.sort == TITLE and node.content >= self.threshold for node in self.nodes
        ]
        has_min_pages = [node.pages >= _MIN_PAGES for node in self.nodes]
        has_title = self._upwards(is_title, or_)
        has_varying_title = self._upwards(list(map(min, is_title, has_min_pages)), or_)
        has_article = self._upwards([bool(node.declared) for node in self.nodes], or_)
        baseline = max(self.branch_information[0], self.usual)

        def is_mislabelled(index: int) -> bool:
            information = self.branch_information[index]
            if has_title[index] or self.nodes[index].declared:
                return (
                    has_varying_title[index]
                    or information > _MOST * self.branch_information[0]
                )
            return (
                has_min_pages[index] or has_article[index]
            ) and information > _NEARLY_ALL * baseline

        return [
            node.named and not is_mislabelled(index)
            for index, node in enumerate(self.nodes)
        ]

    def _candidates(self) -> tuple[list[int], str | None]:
        """Return the candidate body nodes and the semantic tag used to filter them, if any."""
        candidates, content_tag = [
            index for index in self.places if not self.furniture[index]
        ], None
        for tag in "main", "article":
            in_tag = self._downwards([node.declared == tag for node in self.nodes])
            tag_candidates = [index for index in candidates if in_tag[index]]
            if self._weight_of(tag_candidates) > _CREDIBLE * self._weight_of(
                candidates
            ):
                candidates, content_tag = tag_candidates, tag
        return candidates, content_tag

    def _parts(self, body: int, candidates: list[int]) -> set[int]:
        """Return the body, nodes of comparable weight, and others of its kind, such as sections."""

        def get_min_weight_ratio(node: ScoredNode) -> float:
            if node.kind != self.nodes[body].kind:
                return _COMPARABLE
            return _SLIGHT if node.pages >= self.nodes[body].pages >= _MIN_PAGES else 0

        return {body} | {
            index
            for index in candidates
            if self.weights[index]
            > get_min_weight_ratio(self.nodes[index]) * self.weights[body]
        }

    def _titles(self, body: int) -> list[int]:
        """Return at most one title: the highest varying heading in or nearest before the body."""
        in_body = self._downwards([index == body for index in self.places])
        in_non_root_body = [body > 0 and inside for inside in in_body]

        def is_title_candidate(index: int, node: ScoredNode) -> bool:
            if node.sort == TITLE:
                return node.content >= self.threshold and (
                    in_non_root_body[index] or not self.furniture[index]
                )
            is_important = node.importance >= self.threshold
            return node.sort == SUBTITLE and is_important and not self.furniture[index]

        ranked = [
            (node.sort, in_body[index], -abs(index - body), index)
            for index, node in enumerate(self.nodes)
            if (index < body or in_body[index]) and is_title_candidate(index, node)
        ]
        return [max(ranked)[-1]] if ranked else []

    def _is_empty_frame(self, body: int) -> bool:
        """Return whether the page has little content beyond the site template."""
        is_on_most_pages = 2 * self.nodes[body].pages > self.nodes[0].pages
        return is_on_most_pages and self.branch_information[0] < _SLIGHT * self.usual

    def _important_branches(self, cutoff: float) -> list[bool]:
        """Flag subtrees whose importance is at least ``cutoff``.

        A subtree's importance is the length-weighted mean over its text, boosted where styles vary.
        """
        chars = [node.chars for node in self.nodes]
        weights = [node.information for node in self.nodes]
        for index in reversed(self.places[1:]):
            node = self.nodes[index]
            weights[index] += node.presentation * (chars[index] - weights[index])
            if not self.furniture[index]:
                weights[node.parent] += weights[index]
                chars[node.parent] += chars[index]
        return [weight >= cutoff * length for weight, length in zip(weights, chars)]

    def _weight_of(self, indices: list[int]) -> float:
        return sum(self.weights[index] for index in indices)

    def _upwards(self, values: list, combine) -> list:
        """Aggregate ``values`` bottom-up over each node's subtree."""
        values = list(values)
        for index in reversed(self.places[1:]):
            parent = self.nodes[index].parent
            values[parent] = combine(values[parent], values[index])
        return values

    def _downwards(self, flags: list[bool]) -> list[bool]:
        """Propagate ``flags`` top-down from each flagged node to all of its descendants."""
        flags = list(flags)
        for index in self.places[1:]:
            flags[index] |= flags[self.nodes[index].parent]
        return flags


def _is_notice(node: ScoredNode, cutoff: float) -> bool:
    is_long = node.chars * (1 - node.linked) > _LABEL_CHARS
    return node.sort < SUBTITLE and node.content < cutoff and is_long
