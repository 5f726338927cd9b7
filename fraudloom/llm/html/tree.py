"""Parse possibly malformed HTML into a tree of its visible content in linear time."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

from fraudloom.llm.html.style import BLOCKS, Context, StyleSheet

# As in browsers, elements nested deeper than this are flattened, but their content is kept.
MAX_DEPTH = 128

# Tag categories from the parsing section of the HTML standard.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_IMPLIED = frozenset("body colgroup head html".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SCOPE = frozenset("caption object table td template th".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
LISTS = frozenset("menu ol ul".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_FRAME = ROW_GROUPS | {"table", "tr"}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE),
    "dd": ({"dd", "dt"}, _SCOPE | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE | {"dl"}),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
}

# Unterminated markup matches to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in _RAW_TEXT}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_START, _END, _TEXT = "start", "end", "text"


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    is_block: bool = True
    is_visible: bool = True
    keeps_space: bool = False
    children: list["Element | str"] = field(default_factory=list)
    context: Context = Context()


@dataclass(slots=True, eq=False)
class _Open:
    """A node in the doubly linked stack of open elements; `rank` increases with nesting depth."""

    element: Element
    rank: int = 0
    outer: "_Open | None" = None
    inner: "_Open | None" = None


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating overlong numbers, which are out of range anyway."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag, text or attributes); text tokens have a tag only in raw text elements."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _TEXT, "", _decode_char_refs(html[pos : match.start()])
        pos = match.end()
        is_end, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            yield _END if is_end else _START, tag, attributes
            if not is_end and tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                start = pos
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                raw = html[start:pos]
                yield _TEXT, tag, (
                    _decode_char_refs(raw) if tag in ("textarea", "title") else raw
                )
    yield _TEXT, "", _decode_char_refs(html[pos:])


class _TreeBuilder:
    """Builds the tree from tokens. `display: none` elements are opened but never attached."""

    def __init__(self, stylesheet: StyleSheet):
        self.body = Element("body", context=stylesheet.body_context())
        self._sheet = stylesheet
        self._innermost, self._depth = _Open(self.body), 1
        self._open_tags: dict[str, list[_Open]] = defaultdict(list)
        self._open_blocks: list[_Open] = []

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _IMPLIED or (
            tag in _TABLE_PARTS and not self._make_room_in_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS and tag != "option":
            self._close({"p"}, _SCOPE | {"button"})
        if tag in _HEADINGS and self._innermost.element.tag in _HEADINGS:
            self._close(_HEADINGS, _SCOPE)
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        element = self._element(
            tag, {name.lower(): "".join(value) for name, *value in matches}
        )
        can_self_close = self._open_tags["svg"] or tag == "svg" or tag in _RAW_TEXT_ENDS
        if tag not in _VOID and not (can_self_close and raw_attributes.endswith("/")):
            self._link(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag == "template":
            self._close({tag}, ())
        elif (
            not self._close(_HEADINGS if tag in _HEADINGS else {tag}, _SCOPE)
            and tag == "p"
        ):
            self._element(tag, {})

    def text(self, text: str) -> None:
        parent = self._innermost.element
        if parent.is_visible and not (parent.tag in _TABLE_FRAME and text.isspace()):
            self._attach(text, "")

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._innermost.element
        style, context = self._sheet.style(tag, attributes, parent.context)
        element = Element(tag, attributes, True, parent.is_visible, parent.keeps_space)
        element.context = (
            context if self._depth < MAX_DEPTH else parent.context.within([])
        )
        element.is_block = not style["display"].startswith(
            ("inline", "contents", "none")
        )
        if style.get("visibility", "inherit") != "inherit":
            element.is_visible = style["visibility"] not in ("hidden", "collapse")
        if style.get("white-space", "inherit") != "inherit":
            element.keeps_space = style["white-space"].startswith("pre")
        if style["display"] == "none":
            return element
        if self._depth < MAX_DEPTH:
            self._attach(element, tag)
        elif self._attach(
            Element("br" if tag == "br" else "span", is_block=element.is_block), tag
        ):
            element.children = parent.children
        return element

    def _attach(self, child: Element | str, tag: str) -> bool:
        parent = self._innermost.element
        if (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        ):
            return False
        parent.children.append(child)
        return True

    def _link(self, element: Element) -> None:
        outer = self._innermost
        self._innermost = outer.inner = _Open(element, outer.rank + 1, outer)
        self._depth += 1
        self._open_tags[element.tag].append(self._innermost)
        if element.tag in BLOCKS:
            self._open_blocks.append(self._innermost)

    def _unlink(self, node: _Open) -> None:
        """Remove a node from the stack of open elements.

        It must be the innermost node with its tag and, if it is a block, the innermost block.
        """
        node.outer.inner = node.inner
        if node.inner:
            node.inner.outer = node.outer
        else:
            self._innermost = node.outer
        self._depth -= 1
        self._open_tags[node.element.tag].pop()
        if node.element.tag in BLOCKS:
            self._open_blocks.pop()

    def _find(self, tags: Collection[str], scope: Collection[str]) -> _Open | None:
        """Find the innermost open element in `tags`, unless a `scope` element is open inside it."""
        match = None
        for tag in tags:
            if (nodes := self._open_tags[tag]) and (
                not match or nodes[-1].rank > match.rank
            ):
                match = nodes[-1]
        if match and match.inner:
            for tag in scope:
                if (nodes := self._open_tags[tag]) and nodes[-1].rank > match.rank:
                    return None
        return match

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost matching element in scope and return whether one was found.

        Closing a displayed inline element leaves any blocks inside it open.
        """
        node = self._find(tags, scope)
        if node is None:
            return False
        is_attached = any(
            child is node.element for child in node.outer.element.children[-1:]
        )
        has_open_block = self._open_blocks and self._open_blocks[-1].rank > node.rank
        if is_attached and node.element.tag not in BLOCKS and has_open_block:
            self._unlink(node)
        else:
            self._close_within(node.outer)
        return True

    def _close_within(self, node: _Open) -> None:
        while node.inner:
            closed = self._innermost.element
            self._unlink(self._innermost)
            if closed.is_block and closed.children is self._innermost.element.children:
                closed.children.append(Element("span"))

    def _make_room_in_table(self, tag: str) -> bool:
        """Apply the end and start tags implied by a table part; return False outside a table."""
        parents = (
            _TABLE_FRAME
            if tag in CELLS
            else {"table", *(ROW_GROUPS if tag == "tr" else ())}
        )
        parent_node = self._find(parents, {"template"})
        if parent_node is None:
            return False
        self._close_within(parent_node)
        if tag in CELLS and self._innermost.element.tag != "tr":
            self.start("tr")
        return True


def parse(html: str) -> tuple[str | None, Element]:
    """Parse a page and return its title (None if absent) and body element."""
    cleaned = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokenize(cleaned))
    raw_texts = [(tag, text) for kind, tag, text in tokens if kind == _TEXT and tag]
    builder = _TreeBuilder(
        StyleSheet([text for tag, text in raw_texts if tag == "style"])
    )
    for kind, tag, content in tokens:
        if kind == _START:
            builder.start(tag, content)
        elif kind == _END:
            builder.end(tag)
        elif content:
            builder.text(content)
    titles = (" ".join(text.split()) for tag, text in raw_texts if tag == "title")
    return next(titles, None), builder.body
