"""Resolve element styles from inline ``style`` attributes and embedded stylesheets.

Simple selectors (tag, classes and id) follow the CSS cascade. Other rules depend on ancestors,
user interaction or media queries, so they never hide text. If such a rule could make an element
visible, stylesheet rules that hide it are ignored, so text is preserved in ambiguous cases.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from foldwright.llm.html_tree import Element

# CSS property values that hide an element.
HIDDEN_VALUES_BY_PROPERTY = {"display": ("none",), "visibility": ("hidden", "collapse")}
# Opacity is excluded because stylesheets mostly use it to fade content in.
STYLESHEET_PROPERTIES = frozenset(
    [*HIDDEN_VALUES_BY_PROPERTY, "white-space", "text-align"]
)
SCREEN_MEDIA_TYPES = ("", "all", "screen")

PROPERTY_PATTERN = re.compile("|".join(sorted(STYLESHEET_PROPERTIES)), re.IGNORECASE)
COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
BRACKETED_PATTERN = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)*+")
PSEUDO_SELECTOR_PATTERN = re.compile(r":++[\w-]*+")
SIMPLE_SELECTOR_PATTERN = re.compile(r"(?:\*|[\w-]++)?(?:[.#][\w-]++)*+")
SELECTOR_PART_PATTERN = re.compile(r"[.#]?[\w-]+")
COMBINATOR_PATTERN = re.compile(r"[\s>+~]")


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    rank: tuple[int, ...]
    name: str
    value: str


class _Rule(NamedTuple):
    """A CSS rule for elements matching all selector ``parts``. Conditional unless ``certain``."""

    parts: frozenset[str]
    certain: bool
    declarations: list[_Declaration]


class Styles:
    """The CSS rules of one page, each indexed by one part of its selector."""

    def __init__(self, body: Element) -> None:
        self._rules = _build_rule_index(tuple(_iter_stylesheets(body)))
        self._known: dict[tuple[str, str, str], list[_Declaration]] = {}

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's cascaded property values, excluding inherited ones."""
        attributes, declarations = element.attributes, []
        if self._rules:
            cache_key = (
                element.tag,
                attributes.get("id", ""),
                attributes.get("class", ""),
            )
            if cache_key not in self._known:
                self._known[cache_key] = self._from_sheets(*cache_key)
            declarations += self._known[cache_key]
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"], (1,))
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }

    def _from_sheets(
        self, tag: str, element_id: str, classes: str
    ) -> list[_Declaration]:
        parts = {"*", tag, f"#{element_id}", *(f".{name}" for name in classes.split())}
        rules = [
            r for part in parts for r in self._rules.get(part, ()) if r.parts <= parts
        ]
        unconditional = sorted(
            d for rule in rules if rule.certain for d in rule.declarations
        )
        conditional = (
            d for rule in rules if not rule.certain for d in rule.declarations
        )
        maybe_visible_properties = {
            d.name for d in conditional if not _hides_element(d)
        }
        cascaded = {d.name: d for d in unconditional}.values()
        return [
            d
            for d in cascaded
            if not (_hides_element(d) and d.name in maybe_visible_properties)
        ]


def _hides_element(declaration: _Declaration) -> bool:
    return declaration.value in HIDDEN_VALUES_BY_PROPERTY.get(declaration.name, ())


def _iter_stylesheets(parent: Element) -> Iterator[tuple[str, bool]]:
    """Yield each stylesheet that can affect the text, and whether it applies to all screens."""
    stack = parent.children[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str) or node.tag == "template":
            continue
        if node.tag != "style":
            stack += reversed(node.children)
        elif PROPERTY_PATTERN.search(sheet := "".join(node.children)):
            yield sheet, node.attributes.get(
                "media", ""
            ).strip().lower() in SCREEN_MEDIA_TYPES


@lru_cache(maxsize=8)
def _build_rule_index(sheets: tuple[tuple[str, bool], ...]) -> dict[str, list[_Rule]]:
    """Index CSS rules by selector part.

    Cached because pages from the same site tend to be adjacent and share stylesheets.
    """
    rules = defaultdict(list)
    blocks = (block for sheet in sheets for block in _blocks(*sheet))
    for source_order, (selectors, content, unconditional) in enumerate(blocks):
        for selector in map(
            str.strip, BRACKETED_PATTERN.sub(":", selectors).split(",")
        ):
            # CSS escapes aren't decoded, so a selector containing one may match any element.
            last_compound = (
                "" if "\\" in selector else COMBINATOR_PATTERN.split(selector)[-1]
            )
            subject = SELECTOR_PART_PATTERN.findall(
                PSEUDO_SELECTOR_PATTERN.sub("", last_compound)
            )
            parts = frozenset(
                part if part[0] in ".#" else part.lower() for part in subject
            )
            rank = (
                0,
                selector.count("#"),
                selector.count("."),
                len(subject),
                source_order,
            )
            declarations = [
                d
                for d in _parse_declarations(content, rank)
                if d.name in STYLESHEET_PROPERTIES
            ]
            if selector and declarations:
                always_applies = unconditional and bool(
                    SIMPLE_SELECTOR_PATTERN.fullmatch(selector)
                )
                rules[min(parts, default="*")].append(
                    _Rule(parts, always_applies, declarations)
                )
    return dict(rules)


def _blocks(sheet: str, unconditional: bool) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, content, unconditional)`` for each block with a relevant property.

    Nested blocks are always treated as conditional.
    """
    tokens = re.split(r"([{}])", COMMENT_OR_STRING_PATTERN.sub("", sheet) + "}")
    selector_stack = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            if PROPERTY_PATTERN.search(text):
                yield selectors, text, unconditional and not selector_stack


def _parse_declarations(content: str, rank: tuple[int, ...]) -> Iterator[_Declaration]:
    for source_order, text in enumerate(content.lower().split(";")):
        name, _, value = text.partition(":")
        value, _, priority = value.partition("!")
        if value := value.strip():
            yield _Declaration(
                priority.strip() == "important",
                (*rank, source_order),
                name.strip(),
                value,
            )
