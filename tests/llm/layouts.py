"""Web pages whose main text is known, in common layouts. All are made up for the tests.

The default weights of the block classifier are fitted to these pages. After a change to its
features, ``python -m tests.llm.layouts`` prints new weights and how they fare on unseen layouts.
"""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np

from punchloom.llm.html_blocks import parse_page
from punchloom.llm.html_extraction import (
    score_blocks,
    fit_blocks,
    labelled_blocks,
    main_text,
)
from punchloom.llm.html_features import BlockFeatures
from tests.llm.corpus import words

NO_PRIOR = BlockFeatures(*[0.0] * len(BlockFeatures._fields))

# Each placeholder is filled by the _PageBuilder method of the same name, from left to right.
LAYOUTS = {
    "semantic": """{cookies}<header>{site}{menu}</header><nav>{menu}</nav>{advert}<main><article>
        {title}{story}</article>{comments}</main><aside>{chatter}</aside>
        <footer>{legal}</footer>""",
    "bare article": "<nav>{menu}</nav>{advert}<article>{title}{story}</article>{aside}{footer}",
    "blog": """<div id=page class="site has-sidebar"><div id=masthead>{site}{menu}</div>
        <div class=content-sidebar-wrap><article class="post category-social tag-legal">
        <header class=entry-header>{title}{byline}</header><div class=entry-content>{story}</div>
        <footer>{links}</footer>{thread}</article>{comments}{aside}</div>{footer}</div>""",
    "named divisions": """<div id=header>{site}</div><div class=navbar>{menu}</div>{cookies}
        <div id=content><div class=post>{title}<div class=text>{story}</div></div>{comments}</div>
        {aside}<div>{chatter}</div>{footer}""",
    "unmarked": """<div>{menu}</div><div><div>{title}{story}</div><div>{link_box}{link_box}</div>
        </div><div>{links}{legal}</div>""",
    "generated names": """<div class=x1f><div class=k9>{links}</div><div class=q7><div class=zz3>
        {title}{story}</div></div><div class=m2>{link_box}<div>{slogan}</div></div></div>
        <div class=u8>{legal}</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{menu}<td>{title}{story}<td>{link_box}
        <tr><td colspan=2>{legal}</table>""",
    "inside a form": """<form id=pageForm><div class=top-nav>{menu}</div><div class=wrapper>
        <article>{title}{story}{thread}</article>{aside}</div>{footer}</form><div>{slogan}</div>""",
    "manual": """<div class=side-nav>{menu}{menu}</div><div role=main>{crumbs}<div>{title}
        {paragraph}{section}{section}{section}</div><div class=pager>{links}</div></div>{footer}""",
    "news": """<header>{site}{menu}</header><main>{crumbs}<article><header><div>{title}</div>
        {paragraph}{byline}</header><div class=part>{story}</div>{advert}<div class=part>{story}
        </div>{comments}</article><section>{teasers}</section></main>{footer}""",
    "story beside teasers": """{cookies}<div class=menu>{menu}</div><div>{title}{paragraph}
        {paragraph}{story}</div><div>{teasers}</div>{footer}""",
    "headline above": """<div class=topbar>{links}</div><div class=hero>{top_title}</div>
        <div class=row><div class=content>{paragraph}{story}</div>{aside}</div>
        {comments}{footer}""",
    "page header only": """<header>{site}{links}</header><div><div>{title}{story}</div></div>
        {slogan}{footer}""",
    "short note": """<nav>{menu}</nav>{advert}<article>{top_title}<p>{remark}</p></article>
        <div>{slogan}</div>{footer}""",
    "own header": "<nav>{menu}</nav><article><header>{title}{byline}</header>{story}</article>",
    "page builder": """<div>{menu}</div><main><div>{top_title}</div>{boxes}{boxes}</main>
        <div>{slogan}{links}</div>""",
    "one wrapper": "<div class=main><header>{site}{menu}</header>{top_title}{story}{footer}</div>",
    "flat": "<div>{links}</div>{title}{paragraph}{story}<hr>{menu}{legal}",
    "replies within": """<nav>{menu}</nav><article>{top_title}{paragraph}{story}<section>{replies}
        </section></article>{footer}""",
    "live report": """<header>{site}{menu}</header><article>{top_title}<article>{paragraph}
        </article><article>{story}</article><article>{story}</article></article>{footer}""",
    "widgets": """<nav>{menu}</nav><div><div class="kit-widget kit-widget-title">{top_title}</div>
        <div class="kit-widget kit-widget-copy">{paragraph}{paragraph}</div>{widgets}</div>
        {aside}{footer}""",
    "components": """<app-header>{site}{menu}</app-header><app-story>{title}{story}</app-story>
        <div class=x7 data-testid=comments>{replies}</div><app-footer>{chatter}</app-footer>""",
}


class _PageBuilder(dict):
    """Generates the random components of one page and records its expected main text."""

    def __init__(self, seed: str):
        self.draw, self.wanted = random.Random(seed), []

    def __missing__(self, part: str) -> str:
        return getattr(self, part)()

    def one_of(self, *templates: str) -> str:
        return self.draw.choice(templates).format_map(self)

    def several(self, min_count: int, max_count: int, *templates: str) -> str:
        return "".join(
            self.one_of(*templates)
            for _ in range(self.draw.randint(min_count, max_count))
        )

    def words(self, min_words: int = 2, max_words: int = 6) -> str:
        return " ".join(
            words(self.draw.randint(min_words, max_words), self.draw.random())
        ).capitalize()

    def sentences(self) -> str:
        return " ".join(
            f"{self.words(4, 18)}." for _ in range(self.draw.choice([1, 1, 2, 3, 5]))
        )

    def main(self, text: str) -> str:
        self.wanted.append(text)
        return text

    def phrase(self) -> str:
        return self.main(self.words())

    def prose(self) -> str:
        return self.main(f"{self.words(6, 20)}. {self.sentences()}")

    def remark(self) -> str:
        templates = (
            "{words}.",
            "{words}",
            "{words}:",
            "{sentences}",
            "{sentences} {words}",
        )
        return self.main(self.one_of(*templates))

    def top_title(self) -> str:
        return self.one_of("<h1>{phrase}</h1>", "<h1 class=entry-title>{phrase}</h1>")

    def title(self) -> str:
        linked_titles = (
            "<h1><a href=/this>{phrase}</a></h1>",
            "<h2><a href=/this>{phrase}</a></h2>",
        )
        return self.one_of(
            *["{top_title}"] * 5, *["<h2>{phrase}</h2>"] * 3, *linked_titles, ""
        )

    def paragraph(self) -> str:
        first_sentence, _, rest = self.prose().partition(". ")
        inline_ad = self.one_of(
            *[""] * 8, "<span class=ad>{words}</span>", "<ins id=ad1>{links}</ins>"
        )
        templates = ("{}", "{}", "{}", "<em>{}</em>", "<a href=/source>{}</a>")
        return f"<p>{self.draw.choice(templates).format(first_sentence)}. {inline_ad}{rest}</p>"

    def story(self) -> str:
        return self.paragraph() + self.several(
            *(0, 7),
            *["{paragraph}"] * 8,
            *["<p>{remark}</p>"] * 4,
            "<div>{remark}</div>{paragraph}",
            "<p><a href=/source>{phrase}</a></p>{paragraph}",
            "<h2>{phrase}</h2>{paragraph}",
            "<h3 id=side-effects>{phrase}</h3>{paragraph}",
            "<blockquote><p>{prose}</p></blockquote>",
            "<ul><li>{remark}<li>{remark}<li>{phrase}</ul>",
            "<table><tr class=header><th>{phrase}<th>{phrase}<tr><td>{phrase}<td>{phrase}</table>",
            "<figure><img src=a.png><figcaption>{remark}</figcaption></figure>",
            "<pre><code><span class=comment>{phrase}</span></code></pre>",
            "{section}",
            *["{intrusion}"] * 3,
        )

    def boxes(self) -> str:
        templates = (
            "{paragraph}",
            "{paragraph}",
            "<p>{remark}</p>",
            "<h2>{phrase}</h2>",
            "{advert}",
        )
        return self.several(
            2, 3, *(f"<div><div>{template}</div></div>" for template in templates)
        )

    def widgets(self) -> str:
        body_by_kind = {
            "copy": "{story}",
            "title": "<h2>{phrase}</h2>",
            "share": "{slogan}{links}",
        }
        template = '<div class="kit-widget kit-widget-{}">{}</div>'
        return self.several(
            1, 4, *(template.format(*widget) for widget in body_by_kind.items())
        )

    def replies(self) -> str:
        templates = ("<p>{sentences}</p>", "<b>{words}</b><p>{sentences}</p>")
        return self.several(
            1, 4, *(f"<article>{template}</article>" for template in templates)
        )

    def thread(self) -> str:
        return self.one_of("", "", "<div>{replies}</div>")

    def section(self) -> str:
        attribute = self.one_of(
            *(
                "",
                "",
                "id=methods",
                "id=discussion",
                "id=related-work",
                "id=cookie-recipe",
            ),
            *("id=legal-background", "class=social-history", "id=search-strategy"),
        )
        heading = self.one_of("<h2>{phrase}</h2>", "<h2>{phrase}</h2>", "")
        return f"<section {attribute}>{heading}{self.several(1, 2, '{paragraph}', '<p>{remark}')}</section>"

    def intrusion(self) -> str:
        return self.one_of(
            *["{advert}"] * 3,
            "<div class=share-buttons>{links}</div>",
            "<div class=social>{slogan}{links}</div>",
            "<div class=fancy-social-row><h4>{words}</h4>{links}</div>",
            "<div id=taboola-below-story><div>{words}</div>{links}</div>",
            "<div class=related>{link_box}</div>",
            "<div class=newsletter><p>{sentences}</p>{form}</div>",
            "<aside><p>{sentences}</p></aside>",
            "<div>{menu}</div>",
            "<div>{link_box}</div>",
            "{form}",
            *["{interjection}"] * 2,
        )

    def interjection(self) -> str:
        return self.one_of(
            "<p>Advertisement</p>",
            "<div>Story continues below this ad</div>",
            "<p>Read more: <a href=/next>{words} {words} {words}</a></p>",
        )

    def advert(self) -> str:
        attribute = self.one_of(
            *(
                "class=ad",
                "class=advert",
                "id=ad-slot-2",
                "class=sponsored",
                "class=notice",
            ),
            *(
                "class=promo-box",
                "class=dfp-ad",
                "class=partner-promo",
                "class='banner wide'",
            ),
        )
        body = self.one_of(
            "{sentences}", "<p>{sentences}</p>", "{links}", "Advertisement"
        )
        depth = self.draw.choice([0, 0, 0, 1, 3, 6])
        return f"<div {attribute}>{'<div>' * depth}{body}{'</div>' * depth}</div>"

    def form(self) -> str:
        return self.one_of(
            "<form><label>{words}</label><input><button>Go</button></form>",
            "<form><h3>{words}</h3><p>{sentences}</p><input></form>",
        )

    def site(self) -> str:
        return self.one_of(
            "<h1>{words}</h1>", "<h1><a href=/>{words}</a></h1>{slogan}", "{slogan}"
        )

    def slogan(self) -> str:
        return self.one_of(
            "<p>{words}</p>", "<p>{words}.</p>", "<div>{words}</div>", "{facts}"
        )

    def facts(self) -> str:
        return "<ul><li>{words}<li>{words}</ul>".format_map(self)

    def byline(self) -> str:
        return self.one_of(
            "", "<p>By {words}</p>", "<div>By <a href=/me>{words}</a>, May 2</div>"
        )

    def menu(self) -> str:
        active_item = self.one_of("", "", "<li>{words}</li>")
        return f"<ul>{active_item}{self.several(3, 6, '<li><a href=/to>{words}</a></li>')}</ul>"

    def links(self) -> str:
        return self.several(1, 5, "<a href=/to>{words}</a> | ")

    def crumbs(self) -> str:
        return self.one_of(
            "", "<div class=breadcrumb>{links}{words}</div>", "<div>{links}</div>"
        )

    def link_box(self) -> str:
        return self.one_of(
            "<h3>{words}</h3>{menu}", "<div>{words}</div>{menu}", "{menu}"
        )

    def chatter(self) -> str:
        return self.several(
            1, 2, "<h3>{words}</h3><p>{sentences}</p>", "{link_box}", "{slogan}"
        )

    def aside(self) -> str:
        attributes = (
            "id=sidebar",
            "class=widget-area",
            "class=right-rail",
            "id=blog-sidebar",
        )
        return self.one_of(
            *(f"<div {attribute}>{{chatter}}</div>" for attribute in attributes), ""
        )

    def teasers(self) -> str:
        return self.several(
            *(1, 3),
            "<article><h3><a href=/next>{words}</a></h3><p>{words} {words}.</p></article>",
            "<article><p>{words} {words}.</p></article>",
            "<article>{words}</article>",
        )

    def comments(self) -> str:
        template = self.draw.choice(
            (
                "<article><footer>{words}</footer><p>{sentences}</p></article>",
                "<div class=comment><b>{words}</b><p>{sentences}<p>{sentences}</div>",
                "<div><p>{sentences}</p></div>",
                "<p>{sentences}</p>",
            )
        )
        opening = self.one_of(
            *("<section id=comments>", "<section class=comments-area><h3>{words}</h3>"),
            *("<section class=responses>", "<section><h3>4 comments</h3>", "", ""),
        )
        return opening and f"{opening}{self.several(1, 8, template)}</section>"

    def cookies(self) -> str:
        opening = self.one_of("<div id=cookieBanner>", "<div role=dialog>", "<div>", "")
        return opening and f"{opening}<p>We use cookies. {self.words()}.</p></div>"

    def legal(self) -> str:
        return self.one_of(
            "<p>© {words}</p>", "<div>{words}. All rights reserved.</div>"
        )

    def footer(self) -> str:
        return self.one_of(
            "<footer>{chatter}{legal}</footer>", "<div id=footer>{sentences}</div>"
        )


def generate_labelled_pages(
    layouts: Iterable[str], pages_per_layout: int = 60, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``pages_per_layout`` (HTML, main text) pairs for each layout."""
    pages = []
    for layout in layouts:
        for page_index in range(pages_per_layout):
            builder = _PageBuilder(f"{layout}/{page_index}/{seed}")
            html = f"<html><title>Tab</title><body>{LAYOUTS[layout].format_map(builder)}</body></html>"
            pages.append((html, "\n\n".join(builder.wanted)))
    return pages


def fit_weights(pages: list[tuple[str, str]]) -> BlockFeatures:
    return fit_blocks(
        np.array([row for page in pages for row in labelled_blocks(*page)]), NO_PRIOR
    )


def evaluate_extraction(
    pages: list[tuple[str, str]], weights: BlockFeatures
) -> Counter:
    """Count extracted, expected and correct paragraphs, and exact page matches.

    ``exact`` counts page matches after the min cut; ``exact_alone`` uses only the classifier.
    """
    counts = Counter(pages=len(pages))
    for html, expected_text in pages:
        page, extracted_text = parse_page(html), main_text(html, weights)
        actual, expected = (
            set(filter(None, text.split("\n\n")))
            for text in (extracted_text, expected_text)
        )
        classifier_text = page.text(
            [score > 0 for score in score_blocks(page, weights)]
        )
        counts.update(
            got=len(actual), wanted=len(expected), right=len(actual & expected)
        )
        counts.update(
            exact=int(extracted_text == expected_text),
            exact_alone=int(classifier_text == expected_text),
        )
    return counts


if __name__ == "__main__":
    for feature, weight in (
        fit_weights(generate_labelled_pages(LAYOUTS))._asdict().items()
    ):
        print(f"    {feature}={weight:.2f},")
    total = Counter()
    for unseen in LAYOUTS:
        weights = fit_weights(
            generate_labelled_pages(name for name in LAYOUTS if name != unseen)
        )
        total += (
            result := evaluate_extraction(
                generate_labelled_pages([unseen], seed=1), weights
            )
        )
        print(f"{unseen}: {dict(result)}")
    print(f"all unseen layouts: {dict(total)}")
