"""Parse possibly malformed HTML into an element tree, with browser-style error recovery."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a space-separated string."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset"
    )
    | tag_set(
        "figcaption figure footer form header hgroup hr legend li listing main nav p pre"
    )
    | tag_set("search section summary table xmp")
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_SCOPE_TAGS = tag_set("table template")
_SCOPE_TAGS = CELL_TAGS | _TABLE_SCOPE_TAGS | tag_set("caption object")

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    "option": (tag_set("option"), _SCOPE_TAGS | tag_set("select")),
    "optgroup": (tag_set("optgroup option"), _SCOPE_TAGS | tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE_TAGS | tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(_TABLE_PART_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE_TAGS)
    ),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
}

# Unterminated markup matches to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: =\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>] )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z") for tag in _RAW_TEXT_TAGS}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its element tree, first title, and style sheets as ``(media, css)`` pairs."""

    root: Element
    title: str | None = None
    style_sheets: list[tuple[str, str]] = field(default_factory=list)


class _OpenElementStack:
    """Stack of open elements with sequential IDs. Operation cost is independent of nesting depth."""

    def __init__(self, root: Element):
        self.innermost = root
        self._opened = 0
        # Track blocks separately because they stay open when an enclosing inline element closes.
        self._blocks = [(0, root)]
        self._others = [(0, root)]
        self._numbers: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        """Open ``element`` as the new innermost element."""
        self._opened += 1
        (self._blocks if element.tag in BLOCK_TAGS else self._others).append(
            (self._opened, element)
        )
        self._numbers.setdefault(element.tag, []).append(self._opened)
        self.innermost = element

    def pop(self) -> None:
        """Close the innermost element."""
        self._end_from(self._numbers[self.innermost.tag][-1])

    def nearest(self, tags: set | frozenset) -> int:
        """Return the ID of the innermost open element matching ``tags``, or 0 if there is none."""
        open_tags = self._numbers.keys() & tags
        return max(self._numbers[tag][-1] for tag in open_tags) if open_tags else 0

    def end_nearest(
        self, tags: set | frozenset, scope_tags: frozenset, keep_blocks: bool = False
    ) -> bool:
        """Close the innermost element matching ``tags`` and its descendants, if it is in scope."""
        element_id = self.nearest(tags)
        if not element_id or element_id < self.nearest(scope_tags):
            return False
        self._end_from(element_id, keep_blocks)
        return True

    def _end_from(self, element_id: int, keep_blocks: bool = False) -> None:
        for stack in (self._others,) if keep_blocks else (self._others, self._blocks):
            while stack[-1][0] >= element_id:
                tag = stack.pop()[1].tag
                self._numbers[tag].pop()
                if not self._numbers[tag]:
                    del self._numbers[tag]
        block = self._blocks[-1]
        non_block = self._others[-1]
        self.innermost = block[1] if block[0] > non_block[0] else non_block[1]


def parse(html: str) -> Page:
    """Parse a page into a tree, inserting implied tags. Malformed markup never raises an error."""
    implied = {tag: Element(tag) for tag in ("html", "head", "body")}
    implied["html"].children.append(implied["body"])
    page = Page(implied["html"])
    stack = _OpenElementStack(implied["body"])
    for token_type, value, attributes in _tokenize(
        re.sub("\r\n?", "\n", html).replace("\0", "")
    ):
        if token_type == "text":
            _add_text(page, stack, value)
        elif value in implied:
            # These tags only contribute attributes. Head content is already invisible by default.
            for name, attribute_value in _parse_attributes(attributes).items():
                implied[value].attributes.setdefault(name, attribute_value)
        elif token_type == "start" or value == "br":
            _handle_start_tag(stack, value, attributes)
        else:
            _handle_end_tag(stack, value)
    return page


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``text``, ``start`` and ``end`` tokens, skipping comments and declarations."""
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", _decode_char_refs(html[position : markup.start()]), ""
        position, (slash, tag, attributes) = markup.end(), markup.groups()
        if tag:
            tag = tag.lower()
            yield "end" if slash else "start", tag, attributes
            if tag in _RAW_TEXT_TAGS and not slash:
                raw_text = html[
                    position : _RAW_TEXT_END[tag].search(html, position).start()
                ]
                yield "text", (
                    _decode_char_refs(raw_text)
                    if tag in ("title", "textarea")
                    else raw_text
                ), ""
                position += len(raw_text)
    yield "text", _decode_char_refs(html[position:]), ""


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already invalid)."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def _add_text(page: Page, stack: _OpenElementStack, text: str) -> None:
    parent = stack.innermost
    if parent.tag == "style" and not stack.nearest({"template"}):
        page.style_sheets.append((parent.attributes.get("media", ""), text))
    elif (
        parent.tag == "title"
        and page.title is None
        and not stack.nearest(_FOREIGN_TAGS | {"template"})
    ):
        page.title = " ".join(text.split())
    elif parent.tag in ("listing", "pre", "textarea") and not parent.children:
        text = text.removeprefix("\n")
    parent.children.append(text)


def _handle_start_tag(stack: _OpenElementStack, tag: str, raw_attributes: str) -> None:
    if tag in _TABLE_PART_TAGS and not stack.nearest({"table"}):
        return
    if tag in BLOCK_TAGS:
        stack.end_nearest({"p"}, _SCOPE_TAGS)
    if tag in _IMPLIED_END_TAGS:
        while stack.end_nearest(*_IMPLIED_END_TAGS[tag]):
            pass
    if tag in _TABLE_PART_TAGS:
        while stack.innermost.tag not in ROW_GROUP_TAGS | _TABLE_SCOPE_TAGS | {"tr"}:
            stack.pop()
    if tag in CELL_TAGS and stack.innermost.tag != "tr":
        _handle_start_tag(stack, "tr", "")
    element = Element(tag, _parse_attributes(raw_attributes))
    stack.innermost.children.append(element)
    stack.push(element)
    if tag in _VOID_TAGS or (
        raw_attributes.endswith("/") and stack.nearest(_FOREIGN_TAGS)
    ):
        stack.pop()


def _handle_end_tag(stack: _OpenElementStack, tag: str) -> None:
    if stack.innermost.tag == tag:
        stack.pop()
    elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE_TAGS:
        stack.end_nearest({tag}, _TABLE_SCOPE_TAGS)
    elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
        if (
            not stack.end_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
            )
            and tag == "p"
        ):
            stack.innermost.children.append(Element("p"))
    else:
        # Blocks nested in an inline element stay open, so the inline element ends when they close.
        stack.end_nearest({tag}, _SCOPE_TAGS, keep_blocks=True)
