"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortsmith.llm.html_extraction import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    label_by_markup,
)
from cohortsmith.llm.html_tokens import LINK_WORDS, UNMARKED, WORDS
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal

ONE = generate_text(60, seed=1)
TWO = generate_text(50, seed=2)
NOISE = generate_text(8, seed=3)
MENU = "<ul>" + "<li><a href='/'>Home page</a></li>" * 8 + "</ul>"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>End.</p>"
STORY = f"<h1>Title</h1>{BODY}"
STORY_TEXT = f"Title {ONE} {TWO} End."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{STORY}</article>"
    f"<aside><p>{ONE}</p></aside><footer>{NOISE}</footer>",
    "classes": f"<div id=siteHeader><h1>Site</h1>{NOISE}</div>"
    f"<div class='x has-sidebar'>{STORY}</div>"
    f"<div class='comment-list'><p>{ONE} {TWO} {ONE}</p></div>",
    "no hints": f"<div>{MENU}</div><div>{NOISE}</div><div>{STORY}</div><div>{NOISE}</div>",
    "unnamed comments": f"<div><div>{STORY}</div><div><p>{ONE} {TWO} {ONE}</p></div></div>",
    "divisions as paragraphs": f"<div>{MENU}</div><div>{STORY.replace('p>', 'div>')}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{NOISE}</table>",
    "advert inside": f"<div><h1>Title</h1><p>{ONE}<div class=ad><p>{NOISE}</div><p>{TWO}"
    f"<form><label>Mail</label><input></form><p>End.</div>",
    "comments inside": f"<main><article>{STORY}<section id=comments><article><p>{ONE}</p></article>"
    "</section></article></main>",
    "long text beside": f"<article>{STORY}</article><div><p>{ONE} {TWO} {ONE}</p></div>",
    "byline": f"<article><header><h1><a>Title</a></h1><p>By someone</p></header><p>{ONE}</p>"
    f"<div><p>{TWO}</p></div><p>End.</p><footer>Tags</footer></article>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><article>{STORY}</article></form>",
    "unclosed menu": f"<nav>{MENU}<article>{STORY}",
    "notice": f"<div role=dialog>{ONE}</div><p hidden>{TWO}</p><BODY>{STORY}"
    "<p style='display: none'>x",
    "layout named for its sidebar": f"<div class=content-sidebar-wrap><div>{STORY}</div>"
    f"<div class=sidebar><p>{ONE} {TWO} {ONE}</p></div></div>",
    "unmarked in a form": f"<form><div id=header><h1>Site</h1></div><div class=with-menu>{STORY}"
    f"</div><div class=footer>{NOISE}</div></form>",
    "unmarked after an unclosed menu": f"<nav>{MENU}<div>{STORY}</div>",
    "class of a feature": f"<article class='share-enabled'>{STORY.replace('h1', 'h2')}</article>",
    "nested header": f"<main><div><header><div><h1><b>Title</b></h1><p>By someone</p></div>"
    f"</header>{BODY}</div></main>",
    "header of the story": f"<div class=site-header><h1>Site</h1></div><div>"
    f"<div class=entry-header><h1>Title</h1><p>By someone</p></div>{BODY}</div>",
    "titled furniture inside": f"<article>{STORY}<aside><h1>Related</h1>{NOISE}</aside></article>",
    "titled article beside": f"<aside><article><h1>Other</h1><p>{ONE} {TWO} {ONE}</p></article>"
    f"</aside><article>{STORY}</article>",
    "site header in the main part": "<main><header class=site-header><h1>Site</h1></header>"
    f"<div>{STORY}</div></main>",
    "titled advert first": f"<main><div class=ad><h1>Buy</h1></div>{STORY}</main>",
    "only the comments have a title": f"<article>{STORY.replace('h1', 'h2')}"
    f"<div id=comments><h1>Comments</h1>{NOISE}</div></article>",
    "bare byline": f"<article><header><a><h1>Title</h1></a> by someone</header>{BODY}</article>",
    "talkative header": f"<header><h1>Site</h1><p>{TWO} {ONE}</p></header>"
    f"<div>{STORY.replace('h1', 'h2')}</div>",
}


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    return TokenWeights.train(
        label_by_markup(spark.read.parquet(f"{small_dir}/pages.parquet"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_every_layout(learned, layout):
    assert learned.main_text(LAYOUTS[layout]) == STORY_TEXT
    assert TokenWeights().main_text(LAYOUTS[layout]) == STORY_TEXT


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a&amp;lt; &#x41;&#66;&nbsp;\n c &copy</p>", "a&lt; AB c ©"),
        (
            "<p>un<b>bro</b>ken<br>line <a title='>' href=x>link</a></p>",
            "unbroken line link",
        ),
        (
            "<p>1 < 2 <!-- <p>no --> ok<script>x='</p>'</script><style>p{}</style>!</p>",
            "1 < 2 ok!",
        ),
        ("<title>Not this</title><p>cut off <a href='x", "cut off"),
        ("<p>&#" + "9" * 5_000 + "; &#0000000000065;", "� A"),
        ("only text", "only text"),
        ("<nav>only a menu</nav><article></article>", ""),
        (f"<div class=comments><p>{ONE}</p><p>{TWO}</p></div>", ""),
        (
            f"<h1>Hi</h1><p>all<div id=comments><h1>Comments</h1>{ONE} {TWO}</div>",
            "Hi all",
        ),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        ("<script src=/scripts/>var x</script><script src='y'/><p>text", "text"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_within_blocks(learned, html, text):
    assert learned.main_text(html) == text


def test_words_score_positive_and_tags_negative(learned):
    assert all(
        (weight > 0) == (token_type in (WORDS, LINK_WORDS))
        for (_, token_type), weight in learned.learned.items()
    )


def test_training_on_labelled_pages_changes_extracted_text(frame):
    def build_page(seed):
        article = (
            f"<div>{generate_text(40, seed)}</div><div>And that was all of it.</div>"
        )
        return f"{article}<section>Buy now</section>"

    labelled_rows = [
        (build_page(n), f"{generate_text(40, n)} And that was all of it.")
        for n in range(200)
    ]
    edge_cases = [(None, None), (build_page(1), ""), (build_page(2), "not on the page")]
    weights = TokenWeights.train(
        frame("html string, main_text string", *labelled_rows, *edge_cases)
    )
    assert weights.learned[UNMARKED, "section"] < -5 < weights.learned[UNMARKED, "div"]
    assert TokenWeights().main_text(build_page(999)) == generate_text(40, 999)
    assert (
        weights.main_text(build_page(999))
        == f"{generate_text(40, 999)} And that was all of it."
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_subarray_matches_brute_force(scores):
    start, end = max_sum_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &!-", "<p>", "</p>", "<h1>", "<nav>", "<article>", "a", "script"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalised_text(fragments):
    text = TokenWeights().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_deeply_nested_pages(frame):
    nested_html = "<div>" * 20_000 + "<p>word</p>" * 20_000
    rows = [(1, None), (2, ""), (None, STORY), (None, STORY), (3, nested_html)]
    pages = frame("page_id long, html string", *rows).withColumn("text", F.lit(0))
    weights = TokenWeights.train(label_by_markup(pages))
    assert_rows_equal(
        extract_main_text(pages, weights).drop("html"),
        [
            (1, ""),
            (2, ""),
            (None, STORY_TEXT),
            (None, STORY_TEXT),
            (3, " ".join(["word"] * 20_000)),
        ],
    )
    assert extract_main_text(pages.limit(0), weights).collect() == []
