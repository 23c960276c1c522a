import html as markup
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punchloom.llm import jobs
from punchloom.llm.html_blocks import parse_page
from punchloom.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    score_blocks,
    block_edges,
    extract_main_text,
    main_text,
    train_block_weights,
)
from punchloom.llm.min_cut import min_cut_labels
from tests.llm import layouts
from tests.llm.corpus import prose, read_stored_rows
from tests.support import assert_same_rows, make_local_df, collect_tuples

# All pages are synthetic test data.
ONE, TWO, CHATTER = (f"{prose(40, seed)}." for seed in range(3))
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
TEXT = f"<p>{ONE}<p>So.<p>{TWO}</p>"
ARTICLE = f"Title\n\n{ONE}\n\nSo.\n\n{TWO}"
BODY = f"<h1>Title</h1>{TEXT}"
SMALL = f"<h2>Title</h2>{TEXT}"
HTML_FRAGMENTS = (
    "<p> </p> <b> </b> <li> <svg> </div> <div> <![ <! & x <td> < <h1> <i/id=ad>".split()
)

LAYOUTS = {
    "semantic": f"""<html><head><title>Tab</title><script>var t="</p>";</script><body>
        <header>Site</header><nav>{LINKS}</nav><div class=ad>{CHATTER}</div><article>{BODY}
        </article><aside><p>{CHATTER}</aside><footer>&copy; Site</footer>""",
    "named": f"""<div id=cookieBanner>We use cookies.</div><div class="page with-sidebar">
        <div class=post-body>{BODY}</div><div class=sidebar><p>{CHATTER}</div></div>""",
    "unmarked": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}© Site, all rights reserved</div>",
    "headline above": f"""<div class=menu>{LINKS}</div><h1 class=entry-header>Title</h1>
        <div class=content><p>{ONE}<p>So.<p>{TWO}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Top</a></table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><button>Send</button></form>",
    "more comments than text": f"""<main><article>{BODY}</article><section id=comments>
        {f"<article><p>{CHATTER}</article>" * 9}</section></main>""",
    "furniture within": f"""<article><header><h1>Title</h1><p>By a writer</header><p>{ONE}
        <div class=advert>{CHATTER}</div><p>So.<p hidden>{CHATTER}<p>{TWO}<form><label>Mail</label>
        </form><div>{LINKS}{LINKS}</div></article>""",
    "named for its topics": f'<article class="post category-social tag-legal">{SMALL}</article>',
    "named like furniture": f'<nav>{LINKS}</nav><div class="sidebar-layout">{SMALL}</div><p>Bye',
    "small title in a form": f"<form id=aspnetForm>{LINKS}<article>{SMALL}</article></form>",
    "headline above a wrapper": f"""<h1>Title</h1><div class="content has-sidebar"><article>{TEXT}
        </article></div>""",
    "long comments": f"""<article class="post has-comments">{BODY}</article><section class=comments>
        <h2>Talk</h2>{f"<p>{CHATTER}" * 30}</section>""",
    "teaser": f"<div>{BODY}</div><article>Read our next story, which is just as good.</article>",
    "section named by its topic": f"""<article><h1>Title</h1><p>{ONE}</p>
        <section id=legal-background><p>So.<p>{TWO}</section></article>""",
    "anchor": f"<article><h1>Title</h1><p>{ONE}<h2 id=side-effects>So.</h2><p>{TWO}</article>",
    "nested headline": f"<article><header><div><h1>Title</h1></div></header>{TEXT}</article>",
    "inline adverts": f"""<article><h1>Title</h1><p>{ONE}</p><ins class=adsbygoogle>{CHATTER}</ins>
        <p>So<span class=ad> Buy now!</span>.<p>{TWO}</p><span class=ad>Buy now</span></article>""",
    "site name above": f"""<header><h1>Site</h1></header><div><div>{SMALL}</div>
        <div><h3>Archive</h3>{LINKS}</div></div>""",
    "site name beside": f"<header><h1>Site</h1><p>The best news in town.</header>{BODY}",
    "unmarked comments": f"<article>{BODY}<h2>2 Comments</h2><p>{CHATTER}<p>Nice!</article>",
    "a wrapper for each paragraph": f"""<main><div><h1>Title</h1></div><div><div><p>{ONE}</div>
        </div><div><div><p>So.</div></div><div><div><p>{TWO}</div></div></main>
        <div>{LINKS}</div>""",
    "line breaks": f"""<div>{LINKS}</div><div><h2>Title</h2>{ONE}<br><br>So.<br><br>{TWO}</div>
        <div>Copyright Site</div>""",
    "long sidebar first": f"""<div id=sidebar><h2>About</h2>{f"<p>{CHATTER}" * 6}</div>
        <div id=main>{SMALL}</div>""",
    "replies as articles": f"""<article>{BODY}<section>{f"<article><p>{CHATTER}</article>" * 3}
        </section></article>""",
    "entries as articles": f"""<article><h1>Title</h1><article><p>{ONE}</article>
        <article><p>So.<p>{TWO}</article></article>""",
    "every part a widget": "<div>{}</div>".format(
        "".join(
            f'<div class="maker-widget maker-widget-{kind}"><div>{content}</div></div>'
            for kind, content in [
                ("heading", "<h1>Title</h1>"),
                ("editor", f"<p>{ONE}<p>So."),
                ("advert", f"<p>{prose(12, 5)}."),
                ("editor", f"<p>{TWO}"),
            ]
        )
    ),
    "generated classes": f"""<div class=css-1><div class=css-2>{BODY}</div>
        <div class=css-3 data-testid=comments>{f"<p>{CHATTER}" * 5}</div></div>""",
    "custom elements": f"""<x-header><p>{CHATTER}</x-header><x-story>{BODY}</x-story>
        <x-comments><p>{CHATTER}</x-comments><x-footer><p>{CHATTER}</x-footer>""",
    "adverts without a class": f"""<article>{BODY}<div aria-label=Advertisement><p>{CHATTER}</div>
        <div data-ad-slot=1><p>{CHATTER}</div><amp-ad><div>{CHATTER}</div></amp-ad></article>""",
    "interjections": f"""<article><h1>Title</h1><p>{ONE}<p>Advertisement<p>So.
        <p>Read more: <a href=/next>{prose(8, 6)}</a><p>{TWO}</article>""",
    "for screen readers": f"""<article><h1>Title</h1><p>{ONE}<span class=sr-only>(new window)</span>
        <p>So.<p>{TWO}</article>""",
    "German comments": f"<article>{BODY}<h3>3 Kommentare</h3><p>{CHATTER}</article>",
    "French names": f"""<article>{BODY}<div class=commentaires><p>{CHATTER}</div>
        <div class=publicite><p>{CHATTER}</div></article>""",
    "headings that link to themselves": f"""<article><h1>Title<a href=#top>¶</a></h1><p>{ONE}
        <h2><a href=#so>So.</a></h2><p>{TWO}</article>""",
    "text for subscribers": f"""<article><h1>Title</h1><p>{ONE}<div class=paywall><p>So.<p>{TWO}
        </div><div class=paywall-banner><p>{CHATTER}</div></article>""",
    "headline on a banner": f"<main><div class=banner><h1>Title</h1></div><div>{TEXT}</div></main>",
    "about the author": f"""<article>{BODY}<div class=entry-meta>Posted on May 2</div>
        <div class=author-bio><p>{CHATTER}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><div class=ad>{CHATTER}</div><footer>Site</footer>"
        )
        == ""
    )


def test_site_name_is_not_extracted():
    assert (
        main_text(
            f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article></article>"
        )
        == ""
    )


def test_heading_slug_ids_are_not_treated_as_boilerplate():
    cookies_section = f"<section id=cookies><h2>Cookies</h2><p>{TWO}</section>"
    template = f"<main><section id={{}}><h1>First steps</h1><p>{ONE}</p>{cookies_section}</section></main>"
    assert (
        main_text(template.format("first-steps"))
        == f"First steps\n\n{ONE}\n\nCookies\n\n{TWO}"
    )
    assert main_text(template.format("story")) == f"First steps\n\n{ONE}"


def test_extracts_article_titled_comments():
    html = f"<article><h1>Comments</h1>{TEXT}</article>"
    assert main_text(html) == ARTICLE.replace("Title", "Comments")


def test_decodes_entities_and_normalizes_whitespace():
    html = "<article><p> a&amp;b\n\t&#233;<b>x<br>y<!-- no --><![odd]><p>1 < 2<br><br>&lt;p&gt;"
    assert main_text(html) == "a&b éx y\n\n1 < 2\n\n<p>"


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    ambiguous_block = "<div>Part two</div>"
    assert "Part" in main_text(f"<div><p>{ONE}</p>{ambiguous_block}<p>{TWO}</p></div>")
    assert "Part" not in main_text(
        f"<div><p>{ONE}</p></div><div>{LINKS}{ambiguous_block}{LINKS}</div>"
    )


def test_min_cut_improves_accuracy_over_classifier_alone():
    counts = layouts.evaluate_extraction(
        layouts.generate_labelled_pages(layouts.LAYOUTS, seed=1), DEFAULT_WEIGHTS
    )
    assert counts["exact"] > max(counts["exact_alone"], 0.93 * counts["pages"])


def test_extraction_matches_brute_force_labelling():
    def extract_by_brute_force(html: str) -> str:
        page = parse_page(html)
        scores = score_blocks(page)
        edges = list(block_edges(page.blocks))
        labellings = product((False, True), repeat=len(scores))
        return page.text(
            min(
                labellings,
                key=lambda labels: (labelling_cost(labels, scores, edges), sum(labels)),
            )
        )

    pages = [
        html for html, _ in layouts.generate_labelled_pages(layouts.LAYOUTS, seed=2)
    ]
    small_pages = [
        html
        for html in [*LAYOUTS.values(), *pages]
        if len(parse_page(html).blocks) <= 11
    ]
    assert len(small_pages) > 50
    assert list(map(main_text, small_pages)) == list(
        map(extract_by_brute_force, small_pages)
    )


def test_min_cut_breaks_ties_by_fewest_content_blocks():
    assert min_cut_labels([0], []) == [False]
    assert min_cut_labels([5, -5], [(0, 1, 9)]) == [False, False]
    assert min_cut_labels([9, -5], [(0, 1, 5)]) == [True, False]


def labelling_cost(labels, scores, edges) -> int:
    unary_cost = sum(
        max(-score if is_content else score, 0)
        for score, is_content in zip(scores, labels)
    )
    return unary_cost + sum(
        capacity for a, b, capacity in edges if labels[a] != labels[b]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    costs = (
        labelling_cost(labels, scores, edges)
        for labels in product((False, True), repeat=6)
    )
    assert labelling_cost(min_cut_labels(scores, edges), scores, edges) == min(costs)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_extracts_edge_case_and_large_pages_without_truncation(spark):
    nested_html = "<div>" * 5_000 + f"<p>{ONE}" * 5_000
    pages = [
        (None, "old"),
        ("", None),
        (nested_html, "old"),
        *[(LAYOUTS["semantic"], "old")] * 2,
    ]
    result_df = extract_main_text(
        make_local_df(spark, pages, "html string, text string")
    ).select("text")
    assert_same_rows(
        collect_tuples(result_df),
        zip(["", "", "\n\n".join([ONE] * 5_000), ARTICLE, ARTICLE]),
    )


def test_weights_trained_from_scratch_generalize_to_unseen_layout(spark):
    training_rows = [
        (html, ARTICLE) for name, html in LAYOUTS.items() if name != "named"
    ] + [(None, None)]
    pages_df = make_local_df(spark, training_rows, "html string, text string")
    weights = train_block_weights(pages_df, prior=layouts.NO_PRIOR)
    assert main_text(LAYOUTS["named"], weights) == ARTICLE


def test_default_weights_match_weights_fitted_to_known_layouts(spark):
    pages_df = make_local_df(
        spark,
        layouts.generate_labelled_pages(layouts.LAYOUTS),
        "html string, text string",
    )
    weights = train_block_weights(pages_df, prior=layouts.NO_PRIOR)
    assert weights == pytest.approx(DEFAULT_WEIGHTS, abs=0.01)


def test_high_precision_and_recall_on_held_out_layouts():
    held_out = list(layouts.LAYOUTS)[::3]
    weights = layouts.fit_weights(
        layouts.generate_labelled_pages(sorted(layouts.LAYOUTS.keys() - held_out))
    )
    counts = layouts.evaluate_extraction(
        layouts.generate_labelled_pages(held_out, seed=1), weights
    )
    assert counts["right"] > 0.97 * max(counts["got"], counts["wanted"])


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        block_texts = (
            re.sub("<[^>]*>", "", block.replace("<br>", " ")) for block in blocks
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(markup.unescape(block).split()) for block in block_texts),
            )
        )

    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (*metadata, text := extract_article(html), len(text))
        for *metadata, html in pages
    ]
    assert_same_rows(collect_tuples(jobs.html_extraction(spark, sample_dir)), expected)
