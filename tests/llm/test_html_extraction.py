"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from clientele.llm.documents import read_table
from clientele.llm.html_extraction import (
    PathRatios,
    extract_main_text,
    html_to_main_text,
    score_blocks,
)
from clientele.runtime import create_literal_df
from clientele.schemas import LONG, STRING, struct
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

ARTICLE_PARAGRAPHS = [
    f"Paragraph {n} tells, at some length, what happened next. It goes on, and ends."
    for n in range(4)
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in ARTICLE_PARAGRAPHS)
NAV_LINKS = "<ul>" + "<li><a href='/'>Another section of the site</a>" * 9 + "</ul>"
LONG_COMMENT = "<p>" + "Well, I never; what a thing to write. " * 30 + "</p>"
COMMENT_THREAD = (
    "<h3>What readers say</h3>"
    + f"<div class=r><b>A reader</b>{LONG_COMMENT}</div>" * 12
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main><article><header>"
    f"<h1>Title</h1></header>{ARTICLE_HTML}<footer>Tags.</footer></article><aside>{LONG_COMMENT}</aside></main>",
    "class names": f"<div class='cookie-notice'>{LONG_COMMENT}</div><div class='post'><h1>Title</h1>"
    f"<div class='adSlot'>Buy, now!</div>{ARTICLE_HTML}<div id='comments'>{LONG_COMMENT * 3}</div></div>",
    "no hints": f"<div class=a>{NAV_LINKS}</div><div class=b>Offer ends soon.</div><div class=c>"
    f"<h1>Title</h1><div class=d>{ARTICLE_HTML}{NAV_LINKS}</div></div><div class=e><p>Who we are.</p></div>",
    "a table": f"<table><tr><td class=l>{NAV_LINKS}<p>Call us.<td class=m><h1>Title</h1>{ARTICLE_HTML}"
    "<tr><td>All rights reserved.</table>",
    "wrappers": f"<form><div class='with-sidebar'><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    "<div class=sidebar><p>More, elsewhere.</p></div></div></form>",
    "unseen parts": f"<title>Tab</title><style>p{{}}</style><article><h1>Title</h1>{ARTICLE_HTML}<script>"
    f"x='</p>'</script><div hidden>{LONG_COMMENT}</div><!-- <p>no --><form>Sign up.</form></article>",
    "unnamed comments": f"<div class=a><h1>Title</h1>{ARTICLE_HTML}</div><div class=b>{COMMENT_THREAD}</div>",
    "unnamed comments inside": f"<article><h1>Title</h1>{ARTICLE_HTML}<div>{COMMENT_THREAD}</div></article>",
    "comments as articles": f"<article><h1>Title</h1>{ARTICLE_HTML}<section>"
    + f"<article><footer>A reader</footer>{LONG_COMMENT}</article>" * 3,
    "unnamed teasers": f"<div class=a><h2>Title</h2>{ARTICLE_HTML}</div><ul>"
    + f"<li><h3><a href=x>Read on</a></h3>{LONG_COMMENT}" * 4,
    "a long unnamed sidebar": f"<div class=a>{ARTICLE_HTML * 3}</div><div class=b><h1>Title</h1>{ARTICLE_HTML}",
    "an unnamed masthead": f"<div class=a><h1>Site</h1><p>News daily</p></div><div class=b>"
    f"<div class=c><h1>Title</h1>{ARTICLE_HTML}</div><div class=d>{ARTICLE_HTML}</div></div>",
    "an outweighed wrapper": f"<div class='sidebar-layout'><div><h1>Title</h1>{ARTICLE_HTML}</div></div>"
    f"<div id=comments>{LONG_COMMENT * 3}</div>",
    "a wrapper without h1": f"<form><nav>{NAV_LINKS}</nav><div><h2>Title</h2>{ARTICLE_HTML}</div></form>",
    "describing names": f"<div class='post tag-social has-comments'><h2 id='on-the-menu'>Title</h2>"
    f"{ARTICLE_HTML}</div><div class=e>Who we are</div>",
    "a post's header": f"<header><h1>Site</h1></header><div class=post><header><h1>Title</h1>"
    f"</header><div>{ARTICLE_HTML}</div></div>",
    "small furniture": f"<article><h1>Title<span class='share'>Share</span></h1>{ARTICLE_HTML}"
    "<div><a href=x>Buy now!</a></div><p aria-hidden=true>Loading</p></article>",
    "an anchor left open": f"<div><a name=top><h1>Title</h1>{ARTICLE_HTML}</div>",
    "a link left open": f"<a href=x>Home <a href=y>News</a><div><h1>Title</h1>{ARTICLE_HTML}</div>",
    "a name for a state": f"<div class=a>Hello</div><div class=comments-open><h2>Title</h2>{ARTICLE_HTML}",
    "a lone teaser": f"<div class=a><h2>Title</h2>{ARTICLE_HTML}</div><article><p>Read on</article>",
    "a post in a widget": f"<div class=a><p>My diary, daily.</div><div class='widget Blog'>"
    f"<h3>Title</h3>{ARTICLE_HTML}</div><div class='widget Archive'><h2>Archive</h2>{NAV_LINKS}</div>",
    "a body in a widget": f"<main><h1>Title</h1><div class='social-icons'>Follow us</div>"
    f"<div class=elementor-widget>{ARTICLE_HTML}</div></main>",
    "a subject for a class": f"<article class='post social-media'><h2>Title</h2>{ARTICLE_HTML}</article>",
    "embedded comments": f"<article><h1>Title</h1>{ARTICLE_HTML}<div id=disqus_thread>{LONG_COMMENT}</div>",
    "doubtful furniture": f"<article><h1>Title</h1><div class=share-bar>Share this:</div>{ARTICLE_HTML}"
    f"<div class=related-posts><h3>More</h3>{NAV_LINKS}</div></article>",
    "a headline before main": f"<div><h1>Title</h1></div><main>{ARTICLE_HTML}</main><div class=a>{LONG_COMMENT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert html_to_main_text(f"<html><body>{LAYOUTS[layout]}") == "\n".join(
        ["Title", *ARTICLE_PARAGRAPHS]
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        ("<article><h1>Title</h1><p>Ok</article>", "Title\nOk"),
        ("<article><p>Ok</article>", "Ok"),
        ("<main><p>Ok</main>", "Ok"),
    ],
)
def test_prefers_short_article_over_long_unlabelled_boilerplate(content, expected):
    assert html_to_main_text(f"<div class=a>{LONG_COMMENT}</div>{content}") == expected


def test_uncommon_and_custom_inline_tags_do_not_split_paragraphs():
    page = "<p>An <acronym>ABC</acronym> <picture><source><img></picture> of <x-y>terms</x-y>."
    assert html_to_main_text(page) == "An ABC of terms."
    price_page = "<p>It closed at <span class=share-price>$41.20</span> on Friday"
    assert html_to_main_text(price_page) == "It closed at $41.20 on Friday"


def test_block_scores_match_reference_and_threshold_controls_selection():
    texts_by_class = {
        "a": ARTICLE_PARAGRAPHS,
        "b": ["Short, but marked!"] * 2,
        "c": ["a long bare line " * 9 + "x"],
    }
    page = "".join(
        f"<div class={c}><p>{'<p>'.join(texts)}</div>"
        for c, texts in texts_by_class.items()
    )
    expected_scores = dict.fromkeys(texts_by_class, 0.0)
    for weight, metric in (
        (0.6, len),
        (0.4, lambda text: len(re.findall("[.,!]", text))),
    ):
        totals = {
            c: sum(map(metric, texts)) / len(texts) ** 0.5
            for c, texts in texts_by_class.items()
        }
        for css_class, total in totals.items():
            expected_scores[css_class] += weight * max(
                total / max(totals.values()), 0.3
            )
    expected_blocks = [
        (text, expected_scores[c])
        for c, texts in texts_by_class.items()
        for text in texts
    ]
    assert_same_rows(score_blocks(page), expected_blocks)
    for threshold, count in ((0.2, 7), (0.5, 5), (0.9, 4)):
        assert len(html_to_main_text(page, PathRatios(threshold)).splitlines()) == count


def test_markup_hints_act_as_weights_not_filters():
    page = f"<nav>{NAV_LINKS}</nav><div class=ad>Buy!</div><article>{ARTICLE_HTML}</article><footer>Bye."
    assert (
        len(html_to_main_text(page, PathRatios(threshold=0)).splitlines())
        == 9 + 1 + 4 + 1
    )
    assert html_to_main_text(
        page, PathRatios(furniture_weight=1, outside_weight=1)
    ) == "\n".join(ARTICLE_PARAGRAPHS)


def test_preserves_article_block_content_and_order():
    page = f"""<div>{ARTICLE_HTML}<p> A <b>bold\n <a href=x>link</a>ed &amp;amp; &#233;<p>Ok
        <ul><li>one<li>two</ul><blockquote><p>said</blockquote>
        <table><tr><td>1<td>2</table></div>"""
    trailing_blocks = ["A bold linked &amp; é", "Ok", "one", "two", "said", "1", "2"]
    assert html_to_main_text(page).split("\n") == ARTICLE_PARAGRAPHS + trailing_blocks


@pytest.mark.parametrize(
    "page",
    [
        "<h1>Title</h1>"
        + ARTICLE_HTML.replace("p>", "div>")
        + "<ul><li>one<li>two</ul>",
        f"<h1>Title</h1>{ARTICLE_HTML}<ol>" + f"<li><b>An item</b>{LONG_COMMENT}" * 3,
        f"<h1>Title</h1>{ARTICLE_HTML}<div>"
        + f"<section><h2>A part</h2>{ARTICLE_HTML}</section>" * 3,
        f"<h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}<div>"
        + f"<div><div>A part</div>{ARTICLE_HTML}</div>" * 3,
        f"<div class=a><h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}</div><div class=b><p>{ARTICLE_PARAGRAPHS[1]}</div>",
        f"{ARTICLE_HTML}<div>"
        + f"<div><b>A voice</b><p>{ARTICLE_PARAGRAPHS[0]}</div>" * 2
        + f"</div>{ARTICLE_HTML}",
        f"{ARTICLE_HTML}<pre><span class=comment># a remark</span></pre>",
        f"{ARTICLE_HTML}<table><tr class=header><th>Year<th>Sum<tr><td>1<td>2</table>",
        f"<main><section class=a>{ARTICLE_HTML}</section><section class=b><h2>End</h2><p>So.</section>",
        f"<article>{ARTICLE_HTML * 2}<section id=related-work><h2>Related work</h2><p>{ARTICLE_PARAGRAPHS[0]}</section>",
        f"<h1>Title</h1>{ARTICLE_HTML}<div>"
        + f"<div class=step><b>Step 1</b><p>{ARTICLE_PARAGRAPHS[0]}</div>" * 3,
        f"<article>{ARTICLE_HTML}<div>"
        + f"<article><time>10:42</time><p>{ARTICLE_PARAGRAPHS[0]}</article>" * 3,
        f"<article>{ARTICLE_HTML}<h2>Sources</h2><ul>"
        + "<li><a href=x>A study of it</a>" * 3,
    ],
    ids="divs list sections parts lead quotes code table ending named steps live sources".split(),
)
def test_keeps_article_content_that_resembles_boilerplate(page):
    blocks = filter(None, map(str.strip, re.split("<[^>]*>", page)))
    assert html_to_main_text(f"<nav>{NAV_LINKS}</nav><div>{page}") == "\n".join(blocks)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <a> </div> <div> <svg> <![ <!-- < & x. </".split()
        )
        | st.sampled_from(
            [
                "<h1>",
                "<article>",
                "</article>",
                "<ul>",
                "<form>",
                ARTICLE_HTML,
                COMMENT_THREAD,
            ]
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    assert isinstance(html_to_main_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    schema = struct(page_id=LONG, html=STRING, text=STRING)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "bare text", "bare text"),
        *[(3, f"<nav>{NAV_LINKS}</nav><footer>Bye.</footer>", "")] * 2,
        (4, "<div>" * 20_000 + "Deep.", "Deep."),
        (5, "<p>Long, long." * 50_000, "\n".join(["Long, long."] * 50_000)),
    ]
    pages_df = add_conflicting_columns(
        create_literal_df(spark, [(*case[:2], "stale") for case in cases], schema)
    )
    assert_same_rows(extract_main_text(pages_df).select(*schema.names).collect(), cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
