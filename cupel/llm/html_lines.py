"""Parse HTML into text lines and classify each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure form header hgroup html legend "
    "main ol section summary table tbody tfoot thead tr ul".split()
)
# Containers that can hold an entire article. Excludes section, which is only one part of several.
_ATOMIC_CONTAINER_TAGS = frozenset("center div td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | {"hr"}
_SIBLING_TAGS = {"li": {"li"}, **dict.fromkeys(("dd", "dt"), {"dd", "dt"})}
_SIBLING_TAGS |= {"tr": {"td", "th", "tr"}, **dict.fromkeys(("td", "th"), {"td", "th"})}

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright crumbs discussion disqus foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo rail recommended related replies reply respond responses share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Zone(IntEnum):
    """The page region of a line, ordered by increasing confidence that it is main content."""

    UNSEEN = 0
    FURNITURE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Line(NamedTuple):
    """The text of one block. Prose is text in a paragraph, heading, etc., not a plain container."""

    text: str
    zone: Zone
    is_prose: bool


class _Element(NamedTuple):
    tag: str
    zone: Zone
    is_prose: bool
    first_line: int = 0


def text_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, with entities decoded and whitespace collapsed.

    A line ends at a block boundary or a ``<br>``. Unclosed and unmatched tags are tolerated.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return _mark_boilerplate_outside_article(parser.lines, parser.title_boxes)


def _mark_boilerplate_outside_article(
    lines: list[Line], title_spans: list[range]
) -> list[Line]:
    """Classify unmarked lines outside the inferred article as boilerplate.

    The article is the smallest container holding the title and most of the other unmarked text.
    """
    if not title_spans:
        return lines
    sizes = [
        len(line.text) if line.zone == Zone.UNMARKED and i not in title_spans[0] else 0
        for i, line in enumerate(lines)
    ]
    offsets = list(accumulate(sizes, initial=0))
    candidates = (
        span
        for span in title_spans
        if 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
    )
    article_span = next(candidates, range(len(lines)))
    return [
        (
            line._replace(zone=Zone.FURNITURE)
            if sizes[i] and i not in article_span
            else line
        )
        for i, line in enumerate(lines)
    ]


class _LineParser(HTMLParser):
    """HTML parser that collects visible text lines.

    ``title_boxes`` holds the line ranges of the first unmarked ``h1`` and its enclosing containers,
    innermost first.
    """

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.title_boxes: list[range] = []
        self._open = [_Element("", Zone.UNMARKED, False)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holder = self._open[0]
        self._words_in_links: set[bool] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS and self._open[-1].zone > Zone.UNSEEN:
            self._close("p")
        while self._open[-1].tag in _SIBLING_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            zone = _classify_zone(
                tag, {name: value or "" for name, value in attrs}, parent.zone
            )
            starts_content = zone > max(parent.zone, Zone.UNMARKED)
            is_prose = (
                tag in _PROSE_TAGS
                or starts_content
                or (parent.is_prose and tag not in _CONTAINER_TAGS)
            )
            self._open.append(_Element(tag, zone, is_prose, len(self.lines)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone == Zone.UNSEEN:
            return
        if data.isspace():
            self._parts += [data] * bool(self._parts)
            return
        if self._parts and element.zone < self._holder.zone:
            # Skip inline boilerplate, such as an ad, so it does not split the surrounding sentence.
            return
        if self._parts and element.zone > self._holder.zone:
            self._end_line()
        self._parts.append(data)
        self._holder = element
        if any(map(str.isalnum, data)):
            self._words_in_links.add(self._open_counts["a"] > 0)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            closed = self._open.pop()
            self._open_counts[closed.tag] -= 1
            line_span = range(closed.first_line, len(self.lines))
            if self.title_boxes:
                has_title = (
                    closed.tag in _ATOMIC_CONTAINER_TAGS
                    and self.title_boxes[0].start in line_span
                )
            else:
                has_title = line_span and closed[:2] == ("h1", Zone.UNMARKED)
            if has_title:
                self.title_boxes.append(line_span)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_menu_item = (
                self._words_in_links == {True} and self._holder.zone == Zone.UNMARKED
            )
            zone = Zone.FURNITURE if is_menu_item else self._holder.zone
            self.lines.append(Line(text, zone, self._holder.is_prose))
        self._parts, self._words_in_links = [], set()


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in _INVISIBLE_TAGS or _is_hidden(attributes):
        return Zone.UNSEEN
    role = attributes.get("role")
    if parent_zone == Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    labels = _extract_label_words(attributes)
    is_in_content = parent_zone >= Zone.MAIN or labels & _ARTICLE_WORDS
    is_page_header = "header" in (tag, *labels) and not is_in_content
    if (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or role in _BOILERPLATE_ROLES
        or labels & _BOILERPLATE_WORDS
    ):
        return Zone.FURNITURE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    # Some frameworks wrap a whole page in one form, so an article inside a form is still content.
    return Zone.FORM if tag == "form" else parent_zone


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _extract_label_words(attributes: dict[str, str]) -> set[str]:
    """Return the lowercase words in an element's class names and id, skipping modifier names."""
    labels = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _MODIFIER_WORDS:
            labels |= words
    return labels
