"""HTML markup stripping that produces one line per text block, plus the line ranges of layout containers."""

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul""".split()
)
# Elements with optional end tags, mapped to the parent tags that start a new nesting level.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("ul", "ol"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table",),
    "td": ("tr",),
    "th": ("tr",),
}

# Keywords in classes, ids and ARIA roles that identify boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply responses share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Qualifiers showing that a name describes layout or topic rather than boilerplate, e.g. "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Headings that mark the end of an article. Those in the "vague" group could also be section headings within it.
_ARTICLE_END_PATTERN = re.compile(
    r"""(?: \d+\ (?:comments?|responses?|replies) | (?:comments|responses|replies)\ \(\d+\)
          | (?:leave|add|post)\ a\ (?:comment|reply)
          | (?P<vague>(?:(?:reader|user)s?\ )?comments | related\ (?:articles|posts|stories)) ):?""",
    re.IGNORECASE | re.VERBOSE,
)
_MIN_ARTICLE_WEIGHT = 200

# Every alternative can match up to the end of input, so unclosed markup is never scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


class Line(NamedTuple):
    """A text block with its non-link character count (``weight``) and its semantic scope in the page."""

    text: str
    weight: int
    scope: int
    is_title: bool


class Box(NamedTuple):
    """A container element that separates the lines in ``[first, end)`` from the surrounding content."""

    tag: str
    first: int
    end: int


class _Element(NamedTuple):
    tag: str
    position: int
    first_line: int
    scope: int
    hidden_by: str | None


def strip_markup(page: str) -> tuple[list[Line], list[Box]]:
    """Return the page's non-boilerplate lines and their enclosing boxes, innermost boxes first.

    Names such as "content-sidebar-wrap" can be misclassified as boilerplate. If that removes the title and most
    of the text, the page is parsed again with the title's ancestors treated as plain wrappers.
    """
    reader = _Reader().read(page)
    if reader.around_titles and not any(line.is_title for line in reader.lines):
        fallback_reader = _Reader(wrappers=reader.around_titles).read(page)
        if fallback_reader.weight > max(2 * reader.weight, _MIN_ARTICLE_WEIGHT):
            reader = fallback_reader
    return reader.lines, reader.boxes


def _is_boilerplate(
    tag: str, attributes: dict[str, str], scope: int, is_wrapper: bool
) -> bool:
    if tag in ("html", "body", "main") or (tag == "form" and is_wrapper):
        return False
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return True
    if attributes and not is_wrapper and _has_boilerplate_name(attributes, scope):
        return True
    return tag in _BOILERPLATE_TAGS and not (tag == "header" and scope == IN_ARTICLE)


def _has_boilerplate_name(attributes: dict[str, str], scope: int) -> bool:
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_PART_PATTERN.findall(name)}
        if scope == IN_ARTICLE or words & _ARTICLE_KEYWORDS:
            words.discard("header")
        if words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIERS:
            return True
    return False


class _Reader:
    """A lenient HTML parser that tracks open elements and tolerates missing or unmatched end tags.

    ``wrappers`` and ``around_titles`` identify elements by the offset of their start tag.
    """

    def __init__(self, wrappers: Container[int] = ()) -> None:
        self.lines: list[Line] = []
        self.boxes: list[Box] = []
        self.weight = 0
        self.around_titles: set[int] = set()
        self._wrappers = wrappers
        self._stack = [_Element("", -1, 0, OUTSIDE, None)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._n_chars: Counter[bool] = Counter()

    def read(self, page: str) -> "_Reader":
        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            self.add_text(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self.close(match["tag"].lower())
            elif match["tag"]:
                self.open(match["tag"].lower(), match["attributes"], match.start())
        self.add_text(page[position:])
        self.close_from(1)
        self.end_line()
        return self

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].hidden_by:
            text = html.unescape(raw_text)
            self._pieces.append(text)
            self._n_chars[bool(self._depth("a")) and not self._depth("h1")] += len(
                text.strip(" \t\r\n|·•»>/")
            )

    def open(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        elif tag == "br":
            self.end_line()
        if (
            tag in _IMPLICITLY_CLOSED_TAGS
            and self._depth(tag) > max(map(self._depth, _IMPLICITLY_CLOSED_TAGS[tag]))
            or tag == "a"
        ):
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or raw_attributes == "/"
            or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            return

        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        *_, scope, hidden_by = self._stack[-1]
        if tag == "main" or attributes.get("role") == "main":
            scope, hidden_by = max(scope, IN_MAIN), None
        elif tag == "article":
            # Some sites wrap the whole page in a form.
            scope = IN_ARTICLE
            hidden_by = None if hidden_by == "form" else hidden_by
        if hidden_by in (None, "form") and _is_boilerplate(
            tag, attributes, scope, position in self._wrappers
        ):
            hidden_by = tag
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(_Element(tag, position, len(self.lines), scope, hidden_by))
        if tag == "h1":
            self._note_title()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if depth := self._depth(tag):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its descendants."""
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_line()
            element = self._stack.pop()
            self._depths[element.tag].pop()
            # A single-block container is just a paragraph, and containers inside <main> or <article> don't split text.
            n_lines = len(self.lines) - element.first_line
            is_box = (
                element.scope == OUTSIDE
                and element.tag in _CONTAINER_TAGS
                and n_lines > 1
            )
            if is_box or element.scope > self._stack[-1].scope:
                self.boxes.append(Box(element.tag, element.first_line, len(self.lines)))

    def end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if self._heads_aftermath(text):
            self._stack[-2] = self._stack[-2]._replace(hidden_by=self._stack[-1].tag)
        elif text:
            weight = (
                min(self._n_chars[False], len(text))
                if self._n_chars[True]
                else len(text)
            )
            self.lines.append(
                Line(text, weight, self._stack[-1].scope, bool(self._depth("h1")))
            )
            self.weight += weight
        self._pieces.clear()
        self._n_chars.clear()

    def _heads_aftermath(self, text: str) -> bool:
        """Return whether ``text`` is a heading that marks the rest of its parent element as comments or teasers."""
        if (
            self._stack[-1].tag not in _SUBHEADING_TAGS
            or self.weight < _MIN_ARTICLE_WEIGHT
        ):
            return False
        heading_match = _ARTICLE_END_PATTERN.fullmatch(text)
        parent = self._stack[-2]
        starts_container = parent.scope != IN_ARTICLE and parent.first_line == len(
            self.lines
        )
        return bool(heading_match) and (starts_container or not heading_match["vague"])

    def _note_title(self) -> None:
        for element in reversed(self._stack):
            if element.position in self.around_titles:
                break
            self.around_titles.add(element.position)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open ``tag``, or 0 if none is open."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0
