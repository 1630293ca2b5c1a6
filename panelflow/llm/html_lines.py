"""Extract one text line per HTML block element, annotated with metadata from the markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

FURNITURE = "furniture"
UNMARKED = "unmarked"
CONTENT = "content"

_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr"
    " html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?![^\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric references: eight digits exceed any code point, and int() rejects thousands of digits.
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


class Line(NamedTuple):
    """A block element's text, page zone and tag, and whether it contains only link text."""

    text: str
    zone: str
    tag: str
    only_links: bool


class _Element(NamedTuple):
    tag: str
    zone: str
    block: str


def extract_text_lines(page: str) -> list[Line]:
    """Return non-blank blocks in document order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Malformed HTML is parsed on a best-effort basis.
    """
    reader = _LineReader()
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    reader.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
        if text:
            reader.add_text(text)
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [_Element("", UNMARKED, "")]
        self._open = Counter()
        self._pieces: list[str] = []
        self._owner = self._stack[0]
        self._only_links = True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            parent = self._stack[-1]
            block = tag if tag in _BLOCK_TAGS else parent.block
            self._stack.append(
                _Element(tag, _classify_zone(tag, attributes, parent.zone), block)
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        text = _unescape_html(text)
        if text.isspace():
            if self._pieces:
                self._pieces.append(" ")
            return
        # Drop inline boilerplate, such as an ad or a button in the middle of a sentence.
        if self._pieces and element.zone == FURNITURE != self._owner.zone:
            return
        if element.zone != FURNITURE == self._owner.zone:
            self.end_line()
        self._owner = element
        self._only_links &= self._open["a"] > 0 or not any(map(str.isalnum, text))
        self._pieces.append(text)

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                only_links = self._only_links and any(map(str.isalnum, text))
                self.lines.append(
                    Line(text, self._owner.zone, self._owner.block, only_links)
                )
            self._pieces, self._only_links = [], True


def is_prose(line: Line) -> bool:
    """Return whether a line is marked up as a paragraph, heading, list item or cell in the main content."""
    return line.zone == CONTENT and line.tag in _PROSE_TAGS


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    if tag in ("html", "body"):
        return parent_zone
    attr_map = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(_CAMEL_CASE.sub("-", attributes).lower())
    }
    if (
        tag == "main"
        or attr_map.get("role") == "main"
        or attr_map.get("itemprop") == "article-body"
    ):
        return CONTENT
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_zone != CONTENT)
    ):
        return FURNITURE
    if attr_map:
        labels = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        keywords = set(re.findall("[a-z]+", _STATE_CLASS.sub("", labels)))
        is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
            "style", ""
        ).replace(" ", "")
        if (
            is_hidden
            or keywords & _BOILERPLATE_KEYWORDS
            or ("header" in keywords and parent_zone != CONTENT)
        ):
            return FURNITURE
    return CONTENT if tag == "article" else parent_zone
