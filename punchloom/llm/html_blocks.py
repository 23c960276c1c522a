"""Parse HTML into blocks of visible text, each linked to its DOM element. Runs on executors."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

from punchloom.llm.html_marks import (
    BOILERPLATE,
    SUSPECT_CLASS,
    class_marks,
    element_marks,
)

# Tags grouped by rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr
    noscript picture q rp rt ruby s samp script select small span strike strong style sub sup svg
    template time tt u var""".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Classes and ids within or on these tags describe syntax, anchors or cells, not page structure.
_IGNORE_NAMES_WITHIN_TAGS = HEADING_TAGS | {"code", "pre"}
_IGNORE_NAMES_ON_TAGS = frozenset("body html tbody tfoot th thead tr".split())

# Attributes that identify a component when its class names are generated and uninformative.
_NAME_ATTRIBUTES = frozenset(
    "itemprop data-component data-module data-qa data-role data-testid".split()
)
# Maximum word count for an aria-label to be treated as a component name rather than a title.
_LABEL_WORDS = 2

_PERMALINK_SIGNS = frozenset("#§¶🔗")
_NON_ANCHOR_CHARS = re.compile(r"[\W_]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with its marks and text statistics.

    ``marks`` combines ``base_marks`` with the marks of ``classes``; nothing is inherited.
    ``characters``, ``linked`` and ``blocks`` are totals over the element's subtree.
    ``inset`` is the outermost inline ancestor (or self) marked as known or suspected boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    classes: str = ""
    anchor: str = ""
    base_marks: int = 0
    marks: int = 0
    unseen: bool = False
    in_link: bool = False
    in_permalink: bool = False
    hides_names: bool = False
    inset: "Element | None" = None
    characters: int = 0
    linked: int = 0
    blocks: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_share: float
    element: Element


@dataclass(frozen=True)
class Page:
    """A parsed page. All lists are in document order: root first, parents before children.

    Each paragraph is a list of ``(block index, raw text)`` fragments. It spans multiple blocks only
    if it contains inline boilerplate, which can then be dropped without splitting the paragraph.
    """

    elements: list[Element]
    blocks: list[Block]
    paragraphs: list[list[tuple[int, str]]]

    def text(self, keep_mask: Sequence[bool]) -> str:
        """Join the selected blocks, with normalized whitespace and blank lines between paragraphs."""
        texts = (
            _join_normalized_text(raw for index, raw in fragments if keep_mask[index])
            for fragments in self.paragraphs
        )
        return "\n\n".join(filter(None, texts))


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML, handling missing and unmatched end tags much as a browser would."""
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    for element in reversed(parser.page.elements[1:]):
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.blocks += element.blocks
    _clear_anchor_marks(parser.page)
    return parser.page


def _clear_anchor_marks(page: Page) -> None:
    """Clear the base marks of sections whose id matches their heading, if any of them is unmarked.

    An unmarked match indicates that these ids describe topics rather than page structure.
    """

    def normalize_anchor(text: str) -> str:
        return _NON_ANCHOR_CHARS.sub("", text).lower()

    headings = (block for block in page.blocks if block.element.tag in HEADING_TAGS)
    parent_titles = ((block.element.parent, block.text) for block in headings)
    sections = {
        e
        for e, title in parent_titles
        if e.anchor and normalize_anchor(e.anchor) == normalize_anchor(title)
    }
    if any(not section.marks for section in sections):
        for section in sections:
            section.base_marks, section.marks = 0, class_marks(section.classes.split())


def _join_normalized_text(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.page = Page([root], [], [])
        # Stack of open elements, each paired with its nearest non-inline ancestor (or self).
        self._open = [(root, root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[Element, str]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self._break_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        if tag not in _INLINE_TAGS:
            self._break_block()
            self._end_implied(tag)
        parent, container = self._open[-1]
        element = _build_element(tag, dict(attrs), parent)
        self.page.elements.append(element)
        self._open.append((element, container if tag in _INLINE_TAGS else element))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self._break_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element, _ = self._open[-1]
        if not (
            element.unseen or element.in_permalink and data.strip() in _PERMALINK_SIGNS
        ):
            self._pieces.append((element, data))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        if not fragments:
            return
        _, container = self._open[-1]
        fragments_by_inset = defaultdict(list)
        block_indices = {}
        for element, raw in fragments:
            fragments_by_inset[element.inset].append((raw, element.in_link))
        for inset, block_fragments in fragments_by_inset.items():
            if char_count := sum(len(raw.strip()) for raw, _ in block_fragments):
                link_char_count = sum(
                    len(raw.strip()) for raw, in_link in block_fragments if in_link
                )
                owner, block_indices[inset] = inset or container, len(self.page.blocks)
                text = _join_normalized_text(raw for raw, _ in block_fragments)
                self.page.blocks.append(
                    Block(text, link_char_count / char_count, owner)
                )
                owner.characters += char_count
                owner.linked += link_char_count
                owner.blocks += 1
        self.page.paragraphs.append(
            [
                (block_indices[element.inset], raw)
                for element, raw in fragments
                if element.inset in block_indices
            ]
        )

    def _break_block(self) -> None:
        if not self._open[-1][0].unseen:
            self.end_block()

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._open[-1][0].tag not in _HIDDEN_TAGS:
            container = self._open[-1][1]
            if container.tag != "p" and container.tag not in tags_to_close:
                return
            self._close(container.tag)

    def _close(self, tag: str) -> None:
        while True:
            element, container = self._open[-1]
            if element is container and not element.unseen:
                self.end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    marks = element_marks(tag)
    is_link = tag == "a" and "href" in attributes
    # In-page links in headings or code are permalinks, so they do not count as link text.
    is_permalink = (
        is_link and parent.hides_names and (attributes["href"] or "").startswith("#")
    )
    element = Element(
        tag,
        parent,
        depth=parent.depth + 1,
        base_marks=marks,
        marks=marks,
        unseen=parent.unseen or tag in _HIDDEN_TAGS,
        in_link=parent.in_link or is_link and not is_permalink,
        in_permalink=parent.in_permalink or is_permalink,
        hides_names=parent.hides_names or tag in _IGNORE_NAMES_WITHIN_TAGS,
    )
    if attributes and tag not in ("html", "body"):
        role, classes, element_id, style = (
            attributes.get(key) or "" for key in ("role", "class", "id", "style")
        )
        element.classes = classes
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(style)
        )
        if not parent.hides_names and tag not in _IGNORE_NAMES_ON_TAGS:
            # Ignore heading ids, which are slugs of the heading text.
            element_id = "" if tag in HEADING_TAGS else element_id
            element.anchor = element_id if tag == "section" and not role else ""
            element.base_marks = element_marks(tag, role, element_id) | class_marks(
                _extra_element_names(tag, attributes)
            )
            element.marks = element.base_marks | class_marks(classes.split())
    if tag in _INLINE_TAGS:
        is_marked = element.marks & (BOILERPLATE | SUSPECT_CLASS)
        element.inset = parent.inset or (element if is_marked else None)
    return element


def _extra_element_names(tag: str, attributes: dict[str, str | None]) -> Iterator[str]:
    """Yield component names from attributes other than ``class`` and ``id``."""
    for key, value in attributes.items():
        if key == "data-ad" or key.startswith("data-ad-"):
            yield "ad"
        elif value and key in _NAME_ATTRIBUTES:
            yield from value.split()
        elif value and key == "aria-label" and tag not in _INLINE_TAGS:
            if len(value.split()) <= _LABEL_WORDS:
                yield value
