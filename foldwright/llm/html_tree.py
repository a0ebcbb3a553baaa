"""A lenient HTML tree builder that infers omitted tags."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Element categories defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noframes noscript script style xmp".split())
ESCAPABLE_RAW_TEXT_TAGS = frozenset({"textarea", "title"})
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main nav p pre search section summary table
    xmp""".split(),
)
# Scope boundaries: an end tag inside one of these can't close an element outside it.
SCOPE_TAGS = CELL_TAGS | {"caption", "marquee", "object", "table", "template"}

# Maps each start tag to the tags it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "table": ({"table"}, SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
}
# Maps each table part to its allowed parent tags.
TABLE_PART_PARENTS = {
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, {"table"}),
    "tr": ROW_GROUP_TAGS | {"table"},
    **dict.fromkeys(CELL_TAGS, ROW_GROUP_TAGS | {"table", "tr"}),
}
PARAGRAPH_SCOPE_TAGS = SCOPE_TAGS | {"button"}

# These patterns avoid backtracking, so parsing takes linear time even on malformed input.
MARKUP_PATTERN = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS | ESCAPABLE_RAW_TEXT_TAGS
}
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML tree node whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page into a single ``body`` element that also contains the head content.

    Accepts any input, with no limit on nesting depth.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := MARKUP_PATTERN.search(html, pos):
        builder.add(decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body", "colgroup"):
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(Element(tag, _parse_attributes(markup["attributes"])))
        if markup["attributes"].endswith("/") and builder.find(("svg", "math"), ()):
            builder.end(tag)
        elif tag in RAW_TEXT_END_PATTERNS:
            end_match = RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            content = html[pos : end_match.start() if end_match else None]
            builder.add(content if tag in RAW_TEXT_TAGS else decode_entities(content))
            pos += len(content)
    builder.add(decode_entities(html[pos:]))
    return builder.open[0]


def decode_entities(text: str) -> str:
    """Decode named and numeric character references, such as ``&amp;``."""
    return (
        unescape(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = reversed(ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): "".join(values) for name, *values in pairs}


class _TreeBuilder:
    """Builds the element tree from start and end tags using a stack of open elements."""

    def __init__(self) -> None:
        # An element closed before its descendants is replaced with None to keep depths stable.
        self.open: list[Element | None] = [Element("body")]
        # Depths of open elements indexed by tag, so lookups don't scan the stack.
        self.depths: dict[str, list[int]] = {}

    def find(self, tags: Collection[str], scopes: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``.

        Return 0 if there is no match or an element in ``scopes`` is open inside it.
        """
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scopes) else 0

    def add(self, node: Element | str) -> None:
        if node:
            self.open[-1].children.append(node)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in TABLE_PART_PARENTS and not self._make_room_in_table(tag):
            self.add(" ")
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), PARAGRAPH_SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close_from(len(self.open) - 1)
        self.add(element)
        if tag not in VOID_TAGS:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self.find(("p",), PARAGRAPH_SCOPE_TAGS)):
            self.add(Element(tag))
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in TABLE_PART_PARENTS:
            self._close((tag,), ("table", "template"))
        elif tag in BLOCK_TAGS:
            scopes = IMPLIED_END_TAGS[tag][1] if tag in IMPLIED_END_TAGS else SCOPE_TAGS
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scopes)
        elif tag in FORMATTING_TAGS and not self.find((tag,), BLOCK_TAGS):
            # Close a misnested formatting tag but leave the block open: <b>one<p>two</b> three</p>.
            if depth := self.find((tag,), SCOPE_TAGS):
                self.depths[tag].pop()
                self.open[depth] = None
        else:
            self._close((tag,), SCOPE_TAGS)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> None:
        if depth := self.find(tags, scopes):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] is None:
            if element := self.open.pop():
                self.depths[element.tag].pop()

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the previous cell or row and open any implied row. Return False outside a table."""
        depth = self.find(TABLE_PART_PARENTS[tag], ("template",))
        if depth:
            self._close_from(depth + 1)
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start(Element("tr"))
        return depth > 0
