"""Compute numeric features for the text blocks of a page. Runs on executors.

Features cover a block's own text, the surrounding text and link densities, and its position
relative to the page's *core*, the element most likely to contain the body text. Only marks on the
path from a block to its lowest common ancestor (LCA) with the core penalize the block. A wrapper
around both cannot distinguish them, whatever its name. Neither can a class shared with the core's
ancestor at the same depth, e.g. when a page builder gives every component a "widget" class.
"""

import math
import re
from collections import defaultdict
from typing import NamedTuple

from punchloom.llm import html_marks as mark
from punchloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page

_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_PAGE_TAGS = ("", "html", "body")
_SENTENCE_ENDS = ".!?。！？।؟"
# Phrases typical of legal notices, consent banners and adverts.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|privacy policy|terms of (use|service)|uses? cookies"
    r"|^(advertisement|sponsored|copyright)\b|(subscribe to|sign up for) our",
    re.IGNORECASE,
)
_NOTICE_LENGTH = 250
# Standalone advert labels, and prefixes of links to related articles.
_ADVERT_LABEL_PATTERN = re.compile(
    r"\W*(advertisement|sponsored( content)?|anzeige|werbung|publicité|publicidad"
    r"|(story|article) continues (below|after)( this)?( ad| advertisement)?)\W*",
    re.IGNORECASE,
)
_RELATED_LINK_PATTERN = re.compile(
    r"(read (also|more|next)|also read|related|lesen sie auch|(à )?lire aussi|lee también) ?:",
    re.IGNORECASE,
)
# Headings of sections that follow an article, such as comments or related posts.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ )?((reader |user )?comments?|responses|replies)( \(\d+\))?|leave a (reply|comment)"
    r"|(related|more|popular) (posts|articles|stories)|you m(ay|ight) also like"
    r"|(\d+|one) (comments?|thoughts?|responses?|repl(y|ies)) (on|to) [“\"].*"
    r"|(\d+ )?(kommentare?|commentaires?|comentarios?)( \(\d+\))?",
    re.IGNORECASE,
)
# Score adjustments for core candidates, each the log of an equivalent text length multiplier.
_CORE_ODDS = {
    mark.BOILERPLATE: -5.0,
    mark.SUSPECT_CLASS | mark.SUSPECT_ID | mark.HEADER: -2.0,
    mark.FORM | mark.HINT: -0.7,
    mark.CONTENT: 0.7,
}
_NEAR_TITLE_ODDS = 1.5
_WEAK_MARKS = mark.SUSPECT_CLASS | mark.SUSPECT_ID | mark.HINT


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the classifier's weight for each feature."""

    constant: float
    # The block's own text and tag.
    length: float
    link_share: float
    ends_sentence: float
    paragraph: float
    item: float
    heading: float
    notice: float
    interjection: float
    # Densities of its branch (the largest subtree containing it but not the core) and its siblings.
    text_density: float
    link_density: float
    group_link_density: float
    # Position in the page.
    headline: float
    title: float
    in_appendix: float
    nearness: float
    like_core: float
    in_story: float
    in_content: float
    beside_content: float
    beside_article: float
    # Marks on its branch, and proximity to the nearest weak mark.
    furniture: float
    suspect_class: float
    hint: float
    form: float
    other_article: float
    inner_article: float
    page_header: float
    byline: float
    mark_nearness: float


class _Branch(NamedTuple):
    """The path to an element from ``fork``, its lowest common ancestor with the core."""

    fork: Element
    top: Element
    marks: int = 0
    marked_depth: float = -math.inf


def block_features(page: Page) -> list[BlockFeatures]:
    if not page.blocks:
        return []
    inherited_marks = _inherited_marks(page)
    core = _find_core_element(page, inherited_marks)
    branches = _branches_from_core(page, core)
    headline_index = _find_headline(page, branches, inherited_marks, core)
    headline_branch = branches[
        core if headline_index is None else page.blocks[headline_index].element
    ]
    # The story container is the LCA of the headline and the core, unless that is the whole page.
    story_depth = next(
        (e.depth for e in (headline_branch.fork, core) if e.tag not in _PAGE_TAGS),
        math.inf,
    )
    # Articles nested in the core's article are replies; sibling articles may be further entries.
    article_depth = next(
        (e.depth for e in _ancestors(core) if e.marks & mark.ARTICLE), math.inf
    )
    trailing_elements = _trailing_section_elements(page)

    def compute_features(index: int, block: Block) -> BlockFeatures:
        element, text = block.element, block.text
        lca, branch_root, marks, marked_depth = branches[element]
        is_heading = element.tag in HEADING_TAGS
        ends_sentence = text[-1] in _SENTENCE_ENDS
        in_story = lca.depth >= story_depth
        in_content = bool(inherited_marks[lca] & mark.CONTENT)
        core_only_marks = inherited_marks[core] & ~inherited_marks[lca]
        is_inner = (
            branch_root is headline_branch.top
            or (in_content or in_story)
            and index > (headline_index or -1)
        )
        is_title = index == headline_index and element.tag == "h1"
        is_prose = (
            element.tag in _PARAGRAPH_TAGS or ends_sentence and not block.link_share
        )
        may_be_menu = not is_prose and index != headline_index
        group = element if element is branch_root else element.parent
        return BlockFeatures(
            constant=1,
            length=_saturate(len(text), 100),
            link_share=block.link_share,
            ends_sentence=ends_sentence,
            paragraph=element.tag in _PARAGRAPH_TAGS,
            item=element.tag in _ITEM_TAGS,
            heading=is_heading,
            notice=not in_content
            and len(text) < _NOTICE_LENGTH
            and bool(_NOTICE_PATTERN.search(text)),
            interjection=not is_heading and _is_advert_or_related_link(block),
            text_density=_saturate(
                (branch_root.characters - branch_root.linked) / branch_root.blocks, 100
            ),
            link_density=branch_root.linked / branch_root.characters * may_be_menu,
            group_link_density=group.linked / group.characters * may_be_menu,
            headline=index == headline_index,
            title=is_title,
            in_appendix=element in trailing_elements,
            nearness=1 / (1 + core.depth - lca.depth),
            like_core=_is_similar_container(element, core)
            or _is_similar_container(element.parent, core)
            or lca is core,
            in_story=in_story,
            in_content=in_content,
            beside_content=bool(core_only_marks & mark.CONTENT) and not is_title,
            beside_article=bool(core_only_marks & mark.ARTICLE) and not is_title,
            furniture=bool(marks & mark.BOILERPLATE) and not is_title,
            suspect_class=bool(marks & mark.SUSPECT_CLASS),
            hint=bool(marks & (mark.SUSPECT_ID | mark.HINT)),
            form=bool(marks & mark.FORM),
            other_article=bool(marks & mark.ARTICLE),
            inner_article=bool(marks & mark.ARTICLE) and lca.depth >= article_depth,
            page_header=_is_page_header(marks) and not is_inner,
            byline=bool(marks & mark.HEADER) and not (is_heading or ends_sentence),
            mark_nearness=1 / (1 + element.depth - marked_depth),
        )

    return [compute_features(index, block) for index, block in enumerate(page.blocks)]


def _saturate(value: float, half_saturation: float) -> float:
    return value / (value + half_saturation)


def _is_advert_or_related_link(block: Block) -> bool:
    """Return whether a block is just an advert label or a link to a related article."""
    if block.link_share > 0.5 and _RELATED_LINK_PATTERN.match(block.text):
        return True
    return len(block.text) < _NOTICE_LENGTH and bool(
        _ADVERT_LABEL_PATTERN.fullmatch(block.text)
    )


def _is_page_header(marks: int) -> bool:
    return marks & (mark.HEADER | mark.CONTENT) == mark.HEADER


def _is_similar_container(element: Element | None, core: Element) -> bool:
    """Return whether an element has the same tag, classes and depth as the core.

    This detects body text that is split across several containers of the same kind.
    """
    if element is None or not (core.classes or core.tag == "section"):
        return False
    return (element.tag, element.classes, element.depth) == (
        core.tag,
        core.classes,
        core.depth,
    )


def _ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    path = []
    while element is not None:
        path.append(element)
        element = element.parent
    return path


def _inherited_marks(
    page: Page, wrappers: frozenset[Element] = frozenset()
) -> dict[Element, int]:
    """Map each element to its own and its ancestors' marks. ``wrappers`` add only ``CONTENT``."""
    root, *elements = page.elements
    inherited_marks = {root: 0}
    for element in elements:
        own_marks = (
            element.marks & mark.CONTENT if element in wrappers else element.marks
        )
        inherited_marks[element] = inherited_marks[element.parent] | own_marks
    return inherited_marks


def _find_core_element(page: Page, inherited_marks: dict[Element, int]) -> Element:
    """Return the element with the most prose in or just below it.

    Scores are adjusted for marks and title proximity. Ties go to the first candidate.
    """
    prose_scores: dict[Element, float] = defaultdict(float)
    for block in page.blocks:
        container = block.element
        if container.tag in HEADING_TAGS and _is_page_header(
            inherited_marks[container]
        ):
            continue
        length = len(block.text) * (
            1 - block.link_share / (2 if container.tag == "p" else 1)
        )
        if container.blocks == 1 and container.parent and not container.marks:
            container = container.parent
        prose_scores[container] += length * _saturate(length, 50)
        if container.parent and not container.marks & ~mark.CONTENT:
            prose_scores[container.parent] += length * _saturate(length, 50) / 3

    def title_sort_key(heading: Element) -> tuple:
        marks = inherited_marks[heading]
        return (
            _is_page_header(marks),
            heading.tag,
            heading.linked > 0,
            not marks & mark.CONTENT,
        )

    headings = (
        block.element for block in page.blocks if block.element.tag in ("h1", "h2")
    )
    title_ancestors = _ancestors(min(headings, key=title_sort_key, default=None))
    root = page.elements[0]
    half_non_link_chars = (root.characters - root.linked) / 2
    wrappers = (
        e
        for e in title_ancestors[2:]
        if e.marks and e.characters - e.linked > half_non_link_chars
    )
    inherited_marks = _inherited_marks(page, frozenset(wrappers))

    def score_candidate(element: Element) -> float:
        mark_score = sum(
            value
            for marks, value in _CORE_ODDS.items()
            if inherited_marks[element] & marks
        )
        contains_title = element in title_ancestors[1:3]
        follows_title = not contains_title and element.parent in title_ancestors[1:3]
        title_bonus = _NEAR_TITLE_ODDS * (contains_title + follows_title / 2)
        return math.log1p(prose_scores[element]) + mark_score + title_bonus

    candidates = (
        e
        for e in prose_scores
        if not e.marks & mark.BOILERPLATE or e in title_ancestors[1:2]
    )
    return max(candidates, key=score_candidate, default=root)


def _branches_from_core(page: Page, core: Element) -> dict[Element, _Branch]:
    branches = {element: _Branch(element, element) for element in _ancestors(core)}
    wrappers_by_depth = {e.depth: e for e in branches if e.marks & mark.SUSPECT_CLASS}
    for element in page.elements:
        if element.blocks and element not in branches:
            lca, branch_root, marks, marked_depth = branches[element.parent]
            own_marks = _marks_without_shared_classes(
                element, wrappers_by_depth.get(element.depth)
            )
            branches[element] = _Branch(
                lca,
                element if branch_root is lca else branch_root,
                marks | own_marks,
                element.depth if own_marks & _WEAK_MARKS else marked_depth,
            )
    return branches


def _marks_without_shared_classes(element: Element, wrapper: Element | None) -> int:
    """Return an element's marks, ignoring a suspect class shared with the core's ``wrapper``.

    The shared class is also stripped as a prefix, so "x-widget-share" is treated as "share".
    """
    if wrapper is None or not element.marks & mark.SUSPECT_CLASS:
        return element.marks
    class_names = element.classes.split()
    shared_classes = set(class_names).intersection(wrapper.classes.split())
    prefix = min(
        (n for n in shared_classes if mark.class_marks([n]) == mark.SUSPECT_CLASS),
        default="",
    )
    return element.base_marks | mark.class_marks(
        name.removeprefix(prefix) for name in class_names
    )


def _find_headline(
    page: Page,
    branches: dict[Element, _Branch],
    inherited_marks: dict[Element, int],
    core: Element,
) -> int | None:
    """Return the block index of the headline, or None if there is no candidate.

    Considers headings before the core's text, excluding site names. Prefers an ``h1``, then the
    heading nearest the core.
    """
    candidates = []
    for index, block in enumerate(page.blocks):
        (lca, branch_root, marks, _), tag = branches[block.element], block.element.tag
        # A banner within the content that contains only an h1 is a headline, not boilerplate.
        is_title_banner = (
            tag == "h1"
            and inherited_marks[lca] & mark.CONTENT
            and branch_root.blocks + branch_root.linked == 1
        )
        is_boilerplate = bool(marks & mark.BOILERPLATE)
        if (
            tag in HEADING_TAGS
            and not marks & mark.ARTICLE
            and (is_title_banner or not is_boilerplate)
        ):
            is_inner = (
                lca is core
                and core.tag not in _PAGE_TAGS
                or inherited_marks[lca] & mark.CONTENT
            )
            is_home_link = (
                block.link_share and lca.tag in _PAGE_TAGS and lca is not core
            )
            if is_inner or not (_is_page_header(marks) or is_home_link):
                is_far = core.depth - lca.depth > 1
                in_header = _is_page_header(marks)
                may_be_site_name = in_header and not inherited_marks[lca] & mark.CONTENT
                rank = (
                    may_be_site_name,
                    tag != "h1",
                    is_boilerplate,
                    not is_inner,
                    tag,
                    in_header,
                )
                candidates.append((*rank, is_far, index))
        elif (
            lca is core
            and not marks & ~mark.CONTENT
            and block.text[-1] in _SENTENCE_ENDS
        ):
            break
    return min(candidates)[-1] if candidates else None


def _trailing_section_elements(page: Page) -> set[Element]:
    """Return the elements of sections that start with a heading such as "3 comments".

    A section ends at the next sibling heading of the same or a higher level.
    """
    headings = (block for block in page.blocks if block.element.tag in _SUBHEADINGS)
    trailing_elements = {
        block.element
        for block in headings
        if _TRAILING_SECTION_PATTERN.fullmatch(block.text)
    }
    open_heading_tags: dict[Element, str] = {}
    for element in page.elements if trailing_elements else ():
        if element in trailing_elements:
            open_heading_tags[element.parent] = element.tag
        elif element.tag in HEADING_TAGS and element.tag <= open_heading_tags.get(
            element.parent, ""
        ):
            del open_heading_tags[element.parent]
        if element.parent in open_heading_tags or element.parent in trailing_elements:
            trailing_elements.add(element)
    return trailing_elements
