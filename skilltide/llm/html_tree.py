"""Parse HTML into an element tree, inferring implied tags and flagging elements that a browser wouldn't render."""

import html
import re
from collections.abc import Iterator

from skilltide.llm.html_style import StyleSheet, parse_declarations

# Element categories that the HTML standard defines for parsing and default rendering.
VOID_TAGS = frozenset(
    {
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    }
)
RAW_TEXT_TAGS = frozenset(
    {
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    }
)
NON_RENDERED_TAGS = RAW_TEXT_TAGS - {"textarea"} | {
    "audio",
    "canvas",
    "datalist",
    "rp",
    "svg",
    "template",
    "video",
}
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
LISTS = frozenset({"dir", "menu", "ol", "ul"})
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
SPACED_BLOCKS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
BLOCKS = (
    SPACED_BLOCKS
    | {
        "address",
        "article",
        "aside",
        "center",
        "dd",
        "details",
        "dialog",
        "div",
        "dt",
        "fieldset",
        "figcaption",
    }
    | {
        "footer",
        "form",
        "header",
        "hgroup",
        "legend",
        "li",
        "main",
        "nav",
        "search",
        "section",
        "summary",
    }
)
# ``input`` types that don't render their value as text.
NON_TEXT_INPUT_TYPES = frozenset(
    {"checkbox", "color", "file", "hidden", "image", "password", "radio", "range"}
)

_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}

# Unterminated markup consumes the rest of the page, as in a browser, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_ZERO = re.compile(r"[0.]+%?")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Element:
    """An HTML element with its attributes, inline style and children (elements and text strings)."""

    def __init__(self, name: str, attributes: str = "") -> None:
        self.name, self.children = name, []
        self.attributes = {
            key.lower(): "".join(value)
            for key, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        self.style = {
            name: value
            for name, value, _ in parse_declarations(self.attributes.get("style", ""))
        }

    @property
    def shown(self) -> bool:
        """Whether the element is included in the layout."""
        return not (
            self.name in NON_RENDERED_TAGS
            or self.style.get("display", "none" if "hidden" in self.attributes else "")
            == "none"
            or ("opacity" in self.style and _ZERO.fullmatch(self.style["opacity"]))
            or (self.name == "dialog" and "open" not in self.attributes)
        )


class _OpenElements:
    """The stack of open elements. Depths are indexed by tag name, so lookup cost is independent of nesting depth."""

    def __init__(self, body: Element) -> None:
        self.current = body
        self._elements: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}

    def __getitem__(self, depth: int) -> Element:
        return self._elements[depth]

    def push(self, element: Element) -> None:
        self._depths.setdefault(element.name, []).append(len(self._elements))
        self._elements.append(element)
        self.current = element

    def find(self, tags, boundary_tags=()) -> int | None:
        """Return the depth of the innermost open element in ``tags``, without searching past ``boundary_tags``."""
        if self.current.name in tags:
            return len(self._elements) - 1
        depth = self.innermost(tags)
        return depth if depth and depth >= self.innermost(boundary_tags) else None

    def innermost(self, tags) -> int:
        """Return the maximum depth of any open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def close(self, tags, boundary_tags=()) -> None:
        if (depth := self.find(tags, boundary_tags)) is not None:
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self._elements) > depth or self._elements[-1] is None:
            if element := self._elements.pop():
                self._depths[element.name].pop()
        self.current = self._elements[-1]

    def close_only(self, name: str) -> None:
        """Close the innermost ``name`` element, which must not be the current one. Descendants keep their depths."""
        self._elements[self._depths[name].pop()] = None


def build_tree(page: str) -> Element:
    """Parse a page and return its body. No head element is created because head content is never rendered."""
    stack = _OpenElements(Element("body"))
    stylesheet = StyleSheet()
    for name, attributes, text in _tokenize(page):
        if text and stack.current.name == "style":
            is_screen_media = stack.current.attributes.get("media", "").lower() in (
                "",
                "all",
                "screen",
            )
            stylesheet.add(
                text,
                conditional=not is_screen_media or stack.find({"template"}) is not None,
            )
        elif text:
            _insert_child(stack, text)
        elif name in ("html", "head", "body"):
            continue
        elif attributes is None:
            _handle_end_tag(stack, name)
        else:
            _handle_start_tag(stack, name, attributes)
    if stylesheet:
        _apply_stylesheet(stylesheet, stack[0])
    return stack[0]


def _apply_stylesheet(stylesheet: StyleSheet, body: Element) -> None:
    """Style all descendants of the body. Skip the body itself, which pages hide only until their scripts have run."""
    pending = list(body.children)
    while pending:
        if isinstance(child := pending.pop(), Element):
            child.style = stylesheet.style_of(child.name, child.attributes)
            pending += child.children


def _tokenize(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield (name, attributes, text) for each start tag, end tag (attributes is None) and text token (empty name)."""
    pos = 0
    while pos < len(page):
        markup = _MARKUP.search(page, pos)
        if text := _decode_character_references(
            page[pos : markup.start() if markup else None]
        ):
            yield "", None, text
        if not markup:
            return
        pos = markup.end()
        name = (markup["name"] or "").lower()
        if name:
            yield name, None if markup["slash"] else markup["attributes"], ""
        if name in RAW_TEXT_TAGS and not markup["slash"]:
            end = (
                re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
                .search(page, pos)
                .start()
            )
            if name in ("style", "textarea") and (
                text := _decode_character_references(page[pos:end])
            ):
                yield "", None, text
            pos = end


def _decode_character_references(text: str) -> str:
    """Decode character references, first truncating numeric ones that could exceed Python's integer digit limit."""
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _handle_start_tag(stack: _OpenElements, name: str, attributes: str) -> None:
    if name in TABLE_PARTS:
        if stack.find({"table"}, {"template"}) is None:
            return
        parent_tags = (
            _TABLE_CONTAINERS
            if name in CELLS
            else _TABLE_CONTAINERS - {"tr"} if name == "tr" else {"table"}
        )
        stack.close_from(stack.find(parent_tags) + 1)
        if name in CELLS and stack.current.name != "tr":
            _handle_start_tag(stack, "tr", "")
    if name in BLOCKS:
        stack.close({"p"}, _SCOPE)
    if name in _IMPLIED_END_TAGS:
        stack.close(*_IMPLIED_END_TAGS[name])
    element = Element(name, attributes)
    if (
        name == "input"
        and element.attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
    ):
        label = element.attributes.get("value") or element.attributes.get(
            "placeholder", ""
        )
        element.children.append(f" {_decode_character_references(label)} ")
    _insert_child(stack, element)
    if name not in VOID_TAGS and not (
        name in ("math", "svg") and attributes.endswith("/")
    ):
        stack.push(element)


def _handle_end_tag(stack: _OpenElements, name: str) -> None:
    if name == "table" or name in TABLE_PARTS:
        stack.close({name}, {"table", "template"})
    elif name in NON_RENDERED_TAGS:
        stack.close({name})
    elif (
        depth := stack.find({name}, _SCOPE | LISTS if name == "li" else _SCOPE)
    ) is None:
        if name in ("br", "p"):
            _insert_child(stack, Element(name))
    elif (
        name == stack.current.name
        or name in BLOCKS
        or name in _SCOPE
        or stack.innermost(BLOCKS) < depth
    ):
        stack.close_from(depth)
    else:
        # Misnested tags: closing an inline element inside a descendant block leaves that block open.
        stack.close_only(name)


def _insert_child(stack: _OpenElements, child: Element | str) -> None:
    """Append a child to the current element. Table content outside any cell is rendered before the table's rows."""
    if (
        stack.current.name not in _TABLE_CONTAINERS
        or getattr(child, "name", None) in TABLE_PARTS
    ):
        stack.current.children.append(child)
    else:
        stack[stack.find({"table"})].children.append(child)
