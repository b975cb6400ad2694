"""A lenient, linear-time HTML parser that builds a tree of a page's visible elements from any input text."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Standard HTML elements, grouped by their role in layout and parsing.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary table tbody td tfoot "
    "th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_ALWAYS_OPEN_TAGS = frozenset("body head html".split())
# Each rule is (tags to close, scope tags). A start tag implicitly closes the innermost open element in the first set,
# unless an element in the second set is open inside it.
_TABLE_CELL_END_RULE = ({"td", "th"}, {"table"})
_DEFINITION_END_RULE = ({"dd", "dt"}, {"dl"})
_IMPLIED_END_RULES = {
    "a": ({"a"}, set()),
    "dd": _DEFINITION_END_RULE,
    "dt": _DEFINITION_END_RULE,
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": _TABLE_CELL_END_RULE,
    "th": _TABLE_CELL_END_RULE,
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python limits the length of strings passed to int(), so long numeric character references are truncated.
# Eight significant digits are already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. The counts cover its whole subtree and are populated by the extractor."""

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    disputed_chars: int = 0
    thread_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    in_link: bool = False
    is_boilerplate: bool = False
    is_thread: bool = False
    is_frame: bool = False
    landmark: "Node | None" = None
    density: float = 0.0
    density_sum: float = 0.0

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body")]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = {}

    def add(self, tag: str, attributes: dict[str, str], text: str = "") -> Node:
        node = Node(tag, self._open[-1], attributes, text)
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end({"p"})
            if self._open[-1].tag in HEADING_TAGS:
                self.end(HEADING_TAGS)
        if tag in _IMPLIED_END_RULES:
            self.end(*_IMPLIED_END_RULES[tag])
        node = self.add(
            tag,
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(attributes)
            },
        )
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(node)

    def end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element in ``tags`` and its open descendants, unless one is in ``scope_tags``."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [0, *(depths[-1] for tag in tags if (depths := self._depths.get(tag)))]
        )


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Skips scripts, styles, comments and the title."""
    builder = _TreeBuilder()
    position = 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            builder.add(
                TEXT_TAG,
                {},
                (
                    unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                ),
            )
        if markup is None:
            break
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _ALWAYS_OPEN_TAGS:
            continue
        if markup["closing"]:
            builder.end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).start()
        else:
            builder.start(tag, markup["attributes"])
    return builder.nodes
