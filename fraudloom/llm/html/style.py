"""Resolve an element's display style from its tag, its attributes and the page's CSS rules."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Default element display, from the rendering section of the HTML standard.
SPACED_BLOCKS = frozenset(
    "blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split()
)
BLOCKS = SPACED_BLOCKS | frozenset(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form
    header hgroup legend li main nav option search section summary tbody td tfoot th thead tr
    xmp""".split()
)
PREFORMATTED = frozenset("pre textarea xmp".split())
NOT_RENDERED = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?",
    re.I,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_BRACE = re.compile(r"([{}])")
_NAME = re.compile(r"[.#]?[\w-]++|\*")
_COMBINATOR = re.compile(r"(\s*+>\s*+|\s++)")
_COMPOUND = re.compile(rf"(?:{_NAME.pattern})++")
_DESCENDANT, _CHILD = " ", ">"
_INLINE_RANK = (math.inf,)

Style = dict[str, str]
# Maps each property to (cascade rank, value); the highest rank takes precedence.
_RankedDeclarations = dict[str, tuple[tuple, str]]


@dataclass(eq=False, slots=True)
class _Prefix:
    """A selector trie node, with edges keyed by tag, class, id or combinator."""

    steps: dict[str, "_Prefix"] = field(default_factory=dict)
    declared: _RankedDeclarations = field(default_factory=dict)


class Context(NamedTuple):
    """Partially matched selectors that can continue on an element's descendants or children."""

    in_descendants: frozenset[_Prefix] = frozenset()
    in_children: frozenset[_Prefix] = frozenset()

    def within(self, matched: list[_Prefix]) -> "Context":
        """Return the context inside a child that matches the given selector prefixes."""
        if not matched and not self.in_children:
            return self
        descendants, children = (
            frozenset(
                node.steps[combinator] for node in matched if combinator in node.steps
            )
            for combinator in (_DESCENDANT, _CHILD)
        )
        return Context(self.in_descendants | descendants, children)


def _merge_declarations(
    target: _RankedDeclarations, source: _RankedDeclarations
) -> None:
    for name, value in source.items():
        target[name] = max(target.get(name, value), value)


def _parse_declarations(text: str) -> _RankedDeclarations:
    declarations = {}
    for i, (name, value, important) in enumerate(_DECLARATION.findall(text)):
        _merge_declarations(
            declarations, {name.lower(): ((bool(important), i), value.lower())}
        )
    return declarations


def _with_rank(declarations: _RankedDeclarations, rank: tuple) -> _RankedDeclarations:
    return {
        name: ((important, *rank), value)
        for name, ((important, _), value) in declarations.items()
    }


def _parse_selectors(selector_list: str) -> Iterator[list[str]]:
    """Yield the trie steps of each supported selector; commas in brackets are not separators."""
    depth = 0
    for selector in selector_list.split(","):
        parts = _COMBINATOR.split(selector.strip())
        if not depth and all(map(_COMPOUND.fullmatch, parts[::2])):
            steps = []
            for part in parts:
                names = {
                    name if name[0] in ".#" else name.lower()
                    for name in _NAME.findall(part)
                }
                steps += sorted(names) or [part.strip() or _DESCENDANT]
            yield steps
        depth += sum(map(selector.count, "([")) - sum(map(selector.count, ")]"))


def _specificity(steps: list[str]) -> tuple[int, int, int]:
    kinds = [step[0] for step in steps if step not in (_DESCENDANT, _CHILD, "*")]
    n_ids, n_classes = kinds.count("#"), kinds.count(".")
    return n_ids, n_classes, len(kinds) - n_ids - n_classes


class StyleSheet:
    """CSS rules that select by tag, class, id and ancestor, excluding conditional ones like @media.

    Matching visits only the selectors reachable from an element's ancestors and its own tag, id and
    classes, so unrelated rules add no cost.
    """

    def __init__(self, sources: list[str]):
        self._root = _Prefix()
        self._rules_read = 0
        for source in sources:
            self._read(source)

    def _read(self, source: str) -> None:
        parts = _BRACE.split(_COMMENT.sub("", source))
        depth, selectors = 0, ""
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                selectors = "" if depth else text.rpartition(";")[2]
                depth = depth + 1
                continue
            if declarations := _parse_declarations(text):
                self._add_rule(selectors, declarations)
            selectors, depth = "", max(depth - 1, 0)

    def _add_rule(self, selectors: str, declarations: _RankedDeclarations) -> None:
        self._rules_read += 1
        for steps in _parse_selectors(selectors):
            node = self._root
            for step in steps:
                node = node.steps.setdefault(step, _Prefix())
            _merge_declarations(
                node.declared,
                _with_rank(declarations, (*_specificity(steps), self._rules_read)),
            )

    def _matches(
        self, tag: str, attributes: dict[str, str], context: Context
    ) -> list[_Prefix]:
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
        matched, frontier = [], [
            self._root,
            *context.in_descendants,
            *context.in_children,
        ]
        while frontier:
            frontier = [
                node.steps[name]
                for node in frontier
                for name in node.steps.keys() & names
            ]
            matched += frontier
        return matched

    def style(
        self, tag: str, attributes: dict[str, str], context: Context
    ) -> tuple[Style, Context]:
        """Return the element's own style and the selector context for its children.

        Precedence is by `!important`, then specificity, then source order (last wins).
        """
        if tag in NOT_RENDERED:
            return {"display": "none"}, context
        style = {"display": "block" if tag in BLOCKS else "inline"}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if tag in PREFORMATTED:
            style["white-space"] = "pre"
        declarations, child_context = {}, context
        if "style" in attributes:
            declarations = _with_rank(
                _parse_declarations(attributes["style"]), _INLINE_RANK
            )
        if self._root.steps:
            matched = self._matches(tag, attributes, context)
            child_context = context.within(matched)
            for node in matched:
                _merge_declarations(declarations, node.declared)
        for name, (_, value) in declarations.items():
            style[name] = value
        return style, child_context

    def body_context(self) -> Context:
        """Return the selector context inside `body`.

        Styles on `html` and `body` themselves are ignored because scripts usually override them.
        """
        _, root_context = self.style("html", {}, Context())
        return self.style("body", {}, root_context)[1]
