"""Wrapper induction: infer union-free regular expressions over page tokens by alignment.

Follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page serves as its own initial wrapper. Aligning
two wrappers generalizes them: text mismatches become slots, and tag mismatches become optional groups, or
repeated groups if they recur. The result is also a wrapper, so partial wrappers can be merged the same way.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, takewhile

from tallyhouse.llm.html_tokens import TEXT, Element

_MAX_GROUPS = 64
_LIST_TAGS = frozenset(("p", "li", "tr"))


@dataclass(slots=True)
class Node:
    """A tag with its sequence of child groups, or a text node. Counts are summed over the pages that contain it.

    `constant` is the checksum of text that is identical on all those pages, or None for a slot. `prose` and
    `record_box` cache extraction results on a finished wrapper and are not serialized.
    """

    key: str
    pages: int
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    groups: list["Group"] = field(default_factory=list)
    prose: float | None = field(default=None, compare=False)
    record_box: bool | None = field(default=None, compare=False)

    def __str__(self) -> str:
        if self.key == TEXT:
            return "#slot" if self.constant is None else "#constant"
        return f"<{self.key}>{''.join(map(str, self.groups))}</>"


@dataclass(slots=True)
class Group:
    """A single node or, if `repeated`, any sequence of its nodes, in the union-free form `(a? b? c?)+`."""

    nodes: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    @property
    def flexible(self) -> bool:
        """Whether the group is optional or repeated."""
        return self.optional or self.repeated

    def meets(self, other: "Group") -> bool:
        """Return whether both groups can match the same token."""
        return not self.nodes.keys().isdisjoint(other.nodes)

    def __str__(self) -> str:
        body = "".join(
            f"({node})?" if len(self.nodes) > 1 else str(node)
            for node in self.nodes.values()
        )
        return (
            f"({body}){'?+*'[self.repeated + (self.repeated and self.optional)]}"
            if self.flexible
            else body
        )


def build_wrapper(element: Element) -> Node:
    """Build the wrapper for one page or subtree. Marginal elements become leaves, as their content is never read."""
    if element.marginal:
        return Node(element.key, 1)
    if element.tag == TEXT:
        return Node(
            TEXT,
            1,
            element.chars,
            element.link_chars,
            zlib.crc32(element.text.encode()),
        )
    groups = [
        Group({child.key: build_wrapper(child)}, False, child.tag in _LIST_TAGS)
        for child in element.children
    ]
    return Node(
        element.key, 1, groups=_collapse_repeats(groups) if len(groups) > 1 else groups
    )


def merge(wrapper: Node, other: Node, same_pages: bool = False) -> Node:
    """Generalize `wrapper` to also match what `other` matches. Both inputs are mutated and must not be reused.

    With `same_pages`, the inputs are occurrences within one repetition, not the same position on different pages.
    """
    if not same_pages:
        wrapper.constant = (
            wrapper.constant if wrapper.constant == other.constant else None
        )
        wrapper.pages += other.pages
    elif (
        None not in (wrapper.constant, other.constant) and wrapper.pages == other.pages
    ):
        wrapper.constant += other.constant
    else:
        wrapper.constant, wrapper.pages = None, max(wrapper.pages, other.pages)
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if wrapper.groups or other.groups:
        wrapper.groups = _align(wrapper.groups, other.groups, same_pages)
    return wrapper


def _merge_groups(group: Group, other: Group, same_pages: bool) -> Group:
    for key, node in other.nodes.items():
        group.nodes[key] = (
            merge(group.nodes[key], node, same_pages) if key in group.nodes else node
        )
    group.optional |= other.optional
    group.repeated |= other.repeated
    return group


def _distance_to_match(groups: list[Group], start: int, wanted: Group) -> float:
    return next(
        (
            distance
            for distance, group in enumerate(groups[start:])
            if group.meets(wanted)
        ),
        float("inf"),
    )


def _align(left: list[Group], right: list[Group], same_pages: bool) -> list[Group]:
    """Align two sequences. On a mismatch, mark a group optional on the side that reaches the other's token sooner."""
    aligned, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        in_bounds = i < len(left) and j < len(right)
        if in_bounds and left[i].meets(right[j]):
            aligned.append(_merge_groups(left[i], right[j], same_pages))
            i, j = i + 1, j + 1
            continue
        if (
            _distance_to_match(left, i, right[j])
            <= _distance_to_match(right, j, left[i])
            if in_bounds
            else i < len(left)
        ):
            skipped, i = left[i], i + 1
        else:
            skipped, j = right[j], j + 1
        skipped.optional = True
        aligned.append(skipped)
    return (
        aligned
        if len(aligned) == len(left) == len(right)
        else _collapse_repeats(aligned)
    )


def _find_repetition_start(
    preceding: list[Group], group: Group, following: list[Group]
) -> int | None:
    """Return the start index of the span in `preceding` that `group` begins to repeat, or None.

    Every required group in between must also recur in the optional groups that immediately follow.
    """
    start = next(
        (i for i in reversed(range(len(preceding))) if preceding[i].meets(group)), None
    )
    if start is None or not (group.flexible or preceding[start].flexible):
        return None
    optional_groups = list(takewhile(lambda candidate: candidate.optional, following))
    between = preceding[start + 1 :]
    return (
        start
        if all(
            other.flexible or any(map(other.meets, optional_groups))
            for other in between
        )
        else None
    )


def _collapse_repeats(groups: list[Group]) -> list[Group]:
    """Collapse recurring spans, and sequences too long to be a page layout, into repeated groups."""
    result: list[Group] = []
    for i, group in enumerate(groups):
        after = groups[i + 1 : i + _MAX_GROUPS]
        while (
            start := (
                0
                if len(result) >= _MAX_GROUPS
                else _find_repetition_start(result, group, after)
            )
        ) is not None:
            span = [*result[start:], group]
            result = result[:start]
            group = Group({}, repeated=True)
            for member in span:
                _merge_groups(group, member, same_pages=True)
            group.optional = all(member.optional for member in span)
        result.append(group)
    return result


def match_children(element: Element, wrapper: Node) -> Iterator[tuple[Element, Node]]:
    """Yield each child element with its matching node, falling back to a wrapper built from the child."""
    groups, position = wrapper.groups, 0
    for child in element.children:
        for i in chain(range(position, len(groups)), reversed(range(position))):
            if child.key in groups[i].nodes:
                position = i if groups[i].repeated else i + 1
                yield child, groups[i].nodes[child.key]
                break
        else:
            yield child, build_wrapper(child)


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper tree to JSON."""

    def encode_node(node: Node) -> list:
        groups = [
            [list(map(encode_node, g.nodes.values())), g.optional, g.repeated]
            for g in node.groups
        ]
        return [
            node.key,
            node.pages,
            node.chars,
            node.link_chars,
            node.constant,
            groups,
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize a wrapper produced by `to_json`."""

    def decode_node(values: list) -> Node:
        groups = [
            Group({child[0]: decode_node(child) for child in members}, *flags)
            for members, *flags in values[-1]
        ]
        return Node(*values[:-1], groups)

    return decode_node(json.loads(text))
