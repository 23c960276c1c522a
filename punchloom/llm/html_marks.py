"""Derive marks (bit flags) from an element's tag, role, class and id. Runs on executors.

Marks are heuristic signals, not final labels: ``class="has-sidebar"`` may well be the article, and
``id="side-effects"`` one of its sections.
"""

import re
from collections.abc import Iterable
from functools import lru_cache

# A boilerplate tag or role, or an unambiguous boilerplate name such as "cookie-banner".
BOILERPLATE = 1
# A class or id that may indicate boilerplate, such as "legal" or "cookie-recipe".
SUSPECT_CLASS, SUSPECT_ID = 2, 4
# A name that only weakly suggests boilerplate, such as "legal-background".
HINT = 8
HEADER, FORM, CONTENT, ARTICLE = 16, 32, 64, 128
BOUNDARY_MARKS = BOILERPLATE | SUSPECT_CLASS | HEADER | FORM

_TAGS_AND_ROLES = {
    BOILERPLATE: """alert alertdialog aside complementary contentinfo dialog footer menu menubar
        nav navigation search toolbar""",
    HEADER: "banner header",
    FORM: "form",
    CONTENT: "main",
    CONTENT | ARTICLE: "article",
}
_STRUCTURAL_MARKS = {
    name: mark for mark, names in _TAGS_AND_ROLES.items() for name in names.split()
}

# Keywords in class names and ids. Strong words (English, then German, French and Spanish) almost
# always indicate boilerplate; weak words often do.
_STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense adslot advert adverts advertisement advertising aside banner
    breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disqus
    footer gdpr login menu modal nav navbar navigation newsletter notice outbrain pager pagination
    popup promo recommended related replies reply respond share sharing sidebar signup
    sponsor sponsored subscribe taboola toolbar topbar widget widgets
    anzeige kommentar kommentare seitenleiste werbung commentaire commentaires partage publicite
    comentario comentarios compartir publicidad""".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    """alert bio byline cta disclaimer discussion feedback foot legal meta popular rail responses
    search side social subscription tags teaser trending""".split()
)
_HEADER_WORDS = frozenset("brand branding head header logo masthead".split())
_STORY_WORDS = frozenset("article articlebody entry post story".split())
_CONTENT_WORDS = _STORY_WORDS | {"content", "main"}
# Layout words only describe position or shape. Qualifiers make a name describe a state or topic.
_LAYOUT_WORDS = frozenset(
    """area author bar block body bottom box btn button buttons col column container form global
    icons inline inner item items label left link links list mid outer page panel paywall posts
    primary reader right secondary section site slot sticky text thread title top unit user wrap
    wrapper""".split()
)
_QUALIFIERS = frozenset("cat category has is no tag topic with without".split())
_KNOWN_WORDS = (
    _STRONG_BOILERPLATE_WORDS
    | _WEAK_BOILERPLATE_WORDS
    | _HEADER_WORDS
    | _CONTENT_WORDS
    | _LAYOUT_WORDS
)

# Common CSS classes for screen-reader-only text.
_OFF_SCREEN_CLASSES = frozenset(
    "screen-reader-text skip-link sr-only visually-hidden visuallyhidden".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def element_marks(tag: str, role: str = "", element_id: str = "") -> int:
    """Return the bitmask of marks for an element's tag, role and id, excluding its classes."""
    if "-" in tag:
        # Custom element tags give the component type after a vendor prefix, e.g. "app-footer".
        component_type = tag.partition("-")[2]
        marks = _name_mark(tag, SUSPECT_CLASS) | _name_mark(
            component_type, SUSPECT_CLASS
        )
    else:
        marks = _STRUCTURAL_MARKS.get(tag, 0)
    marks |= _STRUCTURAL_MARKS.get(role, 0)
    return marks | _name_mark(element_id, SUSPECT_ID) if element_id else marks


def class_marks(names: Iterable[str]) -> int:
    """Return the combined marks for class names or other component names."""
    marks = 0
    for name in names:
        marks |= (
            BOILERPLATE
            if name in _OFF_SCREEN_CLASSES
            else _name_mark(name, SUSPECT_CLASS)
        )
    return marks


@lru_cache(maxsize=4096)
def _name_mark(name: str, suspect: int) -> int:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    if not words.isdisjoint(_QUALIFIERS) or {"content", "sidebar"} < words:
        return 0
    has_strong_word = not words.isdisjoint(_STRONG_BOILERPLATE_WORDS)
    all_words_known = words <= _KNOWN_WORDS
    if has_strong_word or not words.isdisjoint(_WEAK_BOILERPLATE_WORDS):
        return (HINT, suspect, BOILERPLATE)[has_strong_word + all_words_known]
    if all_words_known and not words.isdisjoint(_HEADER_WORDS):
        return HEADER if words.isdisjoint(_STORY_WORDS) else HEADER | CONTENT
    return 0 if words.isdisjoint(_CONTENT_WORDS) else CONTENT
