"""Single-pass, non-recursive parsing of possibly malformed HTML into elements and text blocks."""

import html
import re
from dataclasses import dataclass, field

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)

# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# A start tag closes an open element in the first set, unless one in the second is open inside it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
    "body": ({"head"}, set()),
}

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# References over eight digits are invalid, and very long ones exceed Python's int parsing limit.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `parent` and `box` (the nearest block element) index `Page.elements`."""

    tag: str
    attributes: dict[str, str]
    parent: int
    box: int
    in_link: bool


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, stored as (element index, text) runs."""

    box: int
    runs: list[tuple[int, str]] = field(default_factory=list)


class Page:
    """A parsed page, with `elements` in preorder (root first) and `blocks` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("html", {}, 0, 0, False)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = {}
        self._block: Block | None = None
        self._after_break = False
        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not markup["rest"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            elif tag:
                self._start(tag, markup["rest"])
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text.strip():
            self._after_break = False
            if self._block is None:
                self._block = Block(self.elements[self._open[-1]].box)
                self.blocks.append(self._block)
        if text and self._block is not None:
            decoded = html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._block.runs.append((self._open[-1], decoded))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
            self._block = None if self._after_break else self._block
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            return
        parent = self.elements[self._open[-1]]
        idx = len(self.elements)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        box = idx if tag in BLOCK_TAGS else parent.box
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(Element(tag, attributes, self._open[-1], box, in_link))
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(idx)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
        depth = self._innermost(HEADINGS if tag in HEADINGS else {tag})
        # A misnested formatting end tag must not close blocks opened inside that element.
        is_misnested = (
            tag in _FORMATTING_TAGS
            and self.elements[self._open[-1]].box > self._open[depth]
        )
        if depth and not is_misnested:
            self._close_from(depth)

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element with one of `tags`, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].tag].pop()
