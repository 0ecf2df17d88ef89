"""Resolve an element's style from the page's embedded stylesheets and its inline ``style`` attribute."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Properties read from stylesheets. Opacity is excluded because stylesheets mostly use it to fade text in.
SHEET_PROPERTIES = frozenset(
    {
        "display",
        "list-style",
        "list-style-type",
        "text-align",
        "visibility",
        "white-space",
    }
)

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMBINATOR = re.compile(r"[\s>+~]")
_COMPOUND = re.compile(r"(?P<tag>[\w-]*+)(?:[.#][\w-]++)*+")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")


class _Rule(NamedTuple):
    """A declaration for elements that match every simple selector in ``marks``. Rules sort in cascade order."""

    important: bool
    specificity: tuple[int, int, int]
    number: int
    marks: frozenset[str]
    certain: bool
    name: str
    value: str


class StyleSheet:
    """A page's CSS rules, each indexed by one of its simple selectors: a tag, a ``.class`` or an ``#id``.

    Rules that use only these selectors are applied. Rules that also depend on other elements, element state or
    media queries are conditional. They never set a value but cancel a conflicting rule, so text is kept when
    its visibility is uncertain.
    """

    def __init__(self) -> None:
        self._rules: dict[str, list[_Rule]] = {}
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def add(self, css: str, conditional: bool = False) -> None:
        """Parse a stylesheet and add its rules. With ``conditional``, treat all of them as conditional."""
        for selectors, block, is_nested in _iter_rule_blocks(css):
            for name, value, important in parse_declarations(block):
                if name in SHEET_PROPERTIES:
                    for selector in selectors.split(","):
                        self._file(
                            selector.strip(),
                            not (conditional or is_nested),
                            name,
                            value,
                            important,
                        )

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded property values. Only ``!important`` rules override its inline style."""
        selectors = {
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        matching_rules = sorted(
            rule
            for selector in selectors
            for rule in self._rules.get(selector, ())
            if rule.marks <= selectors
        )
        applied_rules: dict[str, _Rule] = {}
        for rule in matching_rules:
            if rule.certain:
                applied_rules[rule.name] = rule
            elif applied_rules.get(rule.name, rule).value != rule.value:
                del applied_rules[rule.name]
        style = {name: rule.value for name, rule in applied_rules.items()}
        for name, value, important in parse_declarations(attributes.get("style", "")):
            if (
                important
                or name not in applied_rules
                or not applied_rules[name].important
            ):
                style[name] = value
        return style

    def _file(
        self, selector: str, unconditional: bool, name: str, value: str, important: bool
    ) -> None:
        compounds = list(filter(None, _COMBINATOR.split(selector))) or [""]
        subject = _COMPOUND.match(compounds[-1])
        if simple_selectors := list(
            filter(None, (subject["tag"].lower(), *_CLASS_OR_ID.findall(subject[0])))
        ):
            num_tags = sum(compound[0].isalpha() for compound in compounds)
            specificity = (
                selector.count("#"),
                sum(map(selector.count, ".:[")),
                num_tags,
            )
            always_applies = unconditional and subject[0] == selector
            rule = _Rule(
                important,
                specificity,
                self._count,
                frozenset(simple_selectors),
                always_applies,
                name,
                value,
            )
            self._rules.setdefault(simple_selectors[-1], []).append(rule)
            self._count += 1


def parse_declarations(block: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each declaration's lowercased name and value, and whether it is ``!important``."""
    for declaration in block.lower().split(";"):
        name, colon, raw_value = declaration.partition(":")
        if colon:
            value, bang, _ = raw_value.partition("!")
            yield name.strip(), value.strip(), bool(bang)


def _iter_rule_blocks(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors and declarations, and whether it is nested in another rule such as ``@media``."""
    open_rules = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            open_rules.append(text.rpartition(";")[2])
        elif open_rules:
            yield open_rules.pop(), text, bool(open_rules)
