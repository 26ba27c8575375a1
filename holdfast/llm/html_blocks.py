"""Parse an HTML page into text blocks and their enclosing elements. Malformed markup never raises an error."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag categories: block-level, void (no content), and raw (content that is not page text).
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
# Document-level tags are never treated as boilerplate, regardless of their attributes.
FRAME_TAGS = frozenset(("html", "head", "body"))
# Maps an open element's tag to the start tags that implicitly close it.
CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate is detected by tag, or by a whole word or substring in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
BOILERPLATE_WORDS = "ad adbox ads alert aside dialog foot modal nav rail related replies reply share social".split()
BOILERPLATE_STEMS = """adsby advert banner breadcrumb comment complementary consent contentinfo cookie copyright
    disclaimer discussion disqus footer gdpr header masthead menu navbar navigation newsletter notice pagination popup
    promo sidebar signup sponsor subscribe toolbar topbar widget""".split()

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>{RAW_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_BOILERPLATE_LABEL = re.compile(
    rf"(?<![a-z])(?:{'|'.join(BOILERPLATE_WORDS)})(?![a-z])|(?!commentary|subscriber)(?:{'|'.join(BOILERPLATE_STEMS)})"
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `path` is a per-page ID for its root-to-leaf path of tags, each with its first class."""

    tag: str
    parent: "Element | None"
    path: int
    furniture: bool


class Block(NamedTuple):
    """A run of text with inline markup flattened, and the number of its characters that are inside links."""

    element: Element
    text: str
    linked: int


def _classify_element(
    tag: str, raw_attributes: str, in_content: bool
) -> tuple[str, bool]:
    """Return an element's tag path segment and whether its markup identifies it as hidden or boilerplate."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    # Ignore prefixes that describe the page, not the element (e.g. has-sidebar), and headings, whose ids repeat their text.
    names = [
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    labels = (
        set()
        if re.fullmatch(r"h\d", tag)
        else set(_BOILERPLATE_LABEL.findall(" ".join(names)))
    )
    labels |= {tag} & BOILERPLATE_TAGS
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    first_class = re.match(r"\s*(\S*)", attributes.get("class", ""))[1]
    return f"{tag}.{first_class}", is_hidden or bool(
        labels - {"header"} if in_content else labels
    )


class _PageParser:
    """Incremental parser that tracks the stack of open elements and the current text block."""

    def __init__(self):
        self.elements = [Element("html", None, 0, False)]
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._paths = {}
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = None, 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._muted_depth:
            text = (
                html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._linked += len(text) if self._in_link else 0

    def end_block(self) -> Iterator[Block]:
        if text := " ".join("".join(self._parts).split()):
            yield Block(self._open[-1], text, min(self._linked, len(text)))
        self._parts, self._linked = [], 0

    def inline_tag(self, tag: str, is_closing: bool, raw_attributes: str) -> None:
        """Track link state, and skip inline boilerplate text until its end tag or the end of the block."""
        opens_no_element = (
            tag in VOID_TAGS
            or tag in FRAME_TAGS
            or (raw_attributes.endswith("/") and tag != "a")
        )
        if self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_closing else 1)
        elif tag == "br":
            self._parts.append(" ")
        elif is_closing or opens_no_element:
            self._in_link &= tag != "a"
        elif _classify_element(tag, raw_attributes, True)[1]:
            self._muted_tag, self._muted_depth = tag, 1
        else:
            self._in_link |= tag == "a" and "href" in raw_attributes.lower()

    def block_tag(self, tag: str, is_closing: bool, raw_attributes: str) -> None:
        """Open a block-level element, or close one along with any unclosed descendants."""
        self._muted_depth = 0
        if is_closing:
            self._in_link = False
            while self._open_tags[tag] and self._close() != tag:
                pass
            return
        while tag in CLOSED_BY.get(self._open[-1].tag, ()):
            self._close()
        if tag not in VOID_TAGS:
            segment, is_boilerplate = _classify_element(
                tag,
                raw_attributes,
                self._open_tags["article"] + self._open_tags["main"] > 0,
            )
            path_id = self._paths.setdefault(
                (self._open[-1].path, segment), len(self._paths) + 1
            )
            self.elements.append(Element(tag, self._open[-1], path_id, is_boilerplate))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements and text blocks in document order, in time linear in the page length."""
    parser, blocks, position = _PageParser(), [], 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            blocks += parser.end_block()
            parser.block_tag(tag, bool(markup["closing"]), markup["attributes"])
        elif tag:
            parser.inline_tag(tag, bool(markup["closing"]), markup["attributes"])
    parser.add_text(page[position:])
    return parser.elements, [*blocks, *parser.end_block()]
