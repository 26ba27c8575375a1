"""Tests for main-text extraction on synthetic pages and reader comments with known content."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.main_text import extract_main_text, extract_page_text
from holdfast.llm.queries import page_texts
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns
from tests.support import read_table_rows

FIRST, SECOND = (
    f"{generate_text(seed, 25)}, {generate_text(seed + 1, 20)}. {generate_text(seed + 2, 15)}."
    for seed in (1, 5)
)
BODY_HTML = (
    f"<p>{FIRST}<h2>Part two</h2><ul><li>Eggs<li>Flour</ul><p>{SECOND}</p><p>Bye.</p>"
)
ARTICLE_TEXT = f"Title {FIRST} Part two Eggs Flour {SECOND} Bye."
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_text(seed, 6)}</a>' for seed in range(12)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(seed, 30)}, {generate_text(seed, 9)}!</p></div>"
    for seed in range(6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Title</h1></header>
        {BODY_HTML}<aside>{FIRST}</aside><footer>Filed, long ago.</footer></article><section id=comments>{COMMENTS_HTML}</section>
        </main><footer>{SECOND}</footer>""",
    "classes": f"""<div class="cookieBar">{FIRST}</div><div class="page has-sidebar"><div class=post><h1>Title</h1>
        <div class="ad-slot">Buy now, pay later.</div>{BODY_HTML}<form><p>Sign up, please.</p></form></div>
        <div class=sidebar><p>{SECOND}</p></div><div class="comment-list">{COMMENTS_HTML * 9}</div></div>""",
    "no labels": f"""<div class=a>{LINKS_HTML}</div><div class=b>We use biscuits.</div><div class=c><h1>Title</h1>{BODY_HTML}
        </div><div class=d>{COMMENTS_HTML}</div><div class=e>All rights reserved, 2001.</div>""",
    "no classes": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div><p>All rights reserved.</p></div>",
    "nested body": f"<div class=a><h1>Title</h1><div class=b>{BODY_HTML}</div></div><div class=c>Made by us.</div>",
    "table": f"<table><tr><td class=a>{LINKS_HTML}<td class=b><h1>Title</h1>{BODY_HTML}<tr><td>Made by us.</table>",
    "form around all": f"<form><nav>{LINKS_HTML}</nav><div><h1><a href=/>Title</a></h1>{BODY_HTML}</div></form>",
    "no headline": f"<div>Log in</div><div class=a><h2>Title</h2>{BODY_HTML}</div><div class=b>{LINKS_HTML}<p>Imprint</p></div>",
    "site name as headline": f"<div><h1>Site</h1><p>Our motto</p></div><article><h2>Title</h2>{BODY_HTML}</article>",
    "lead apart": f"""<div class=a><h1>Title</h1><div class=b><p>{FIRST}</div><div class=c>Part two</div><div class=d>
        <p>Eggs<p>Flour<p>{SECOND}<p>Bye.</div></div><div class=e><h1>Next story</h1><p>Soon.</div>""",
    "only divisions": f"""<div class=a><div>Title</div><div>{FIRST}</div><div>Part two Eggs Flour</div>
        <div>{SECOND}</div><div>Bye.</div></div><div class=b>{COMMENTS_HTML}</div>""",
    "flat": f"<div>{LINKS_HTML}</div><h1>Title</h1>{BODY_HTML}<div>Made by us.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_low_threshold_keeps_unlabelled_paths():
    assert "We use biscuits." in extract_page_text(
        LAYOUTS["no labels"], threshold=0.001
    )


def test_keeps_all_paths_tied_for_best_score():
    assert (
        extract_page_text(
            "<div class=a>One.</div><div class=b>Two.</div><div>No</div>", threshold=1
        )
        == "One. Two."
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A&amp;B &lt;i&gt; &#233;&#x1F642; \n\t un<b>bro</b>ken<br>line",
            "A&B <i> é🙂 unbroken line",
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>Seen<span hidden>not <span>at</span> all</span>.<button>Share</button></p>",
            "Seen.",
        ),
        (f"<div class=x>{FIRST}</div><article><h1>Hi</h1><p>Hi</p></article>", "Hi Hi"),
        (f"<nav>{FIRST}</nav>{LINKS_HTML}", ""),
        ("No markup", "No markup"),
        ("<div>" * 30_000 + "Deep &#" + "9" * 9000 + ";", "Deep �"),
    ],
    ids=[
        "references",
        "scripts",
        "hidden",
        "short article",
        "only furniture",
        "plain",
        "extreme",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <td> <article> <nav> <a/href> < > ' = x. &".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalised_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_text = generate_text(0, 200_000)
    schema = "page_id bigint, url string, html string"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>é🙂"),
        (3, "u", f"<p>{long_text}"),
        (3, "u", f"<p>{long_text}"),
    ]
    expected = [
        (1, "u", "", 0),
        (2, None, "", 0),
        (None, "u", "é🙂", 2),
        *[(3, "u", long_text, len(long_text))] * 2,
    ]
    assert to_multiset(
        extract_main_text(
            with_conflicting_columns(create_local_df(spark, rows, schema))
        )
    ) == to_multiset(expected)
    assert extract_main_text(create_local_df(spark, [], schema)).count() == 0


def test_extracts_articles_from_sample_pages(spark, medium):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_table_rows(medium, "pages")
    ]
    assert to_multiset(
        page_texts(spark, medium).select("page_id", "text")
    ) == to_multiset(expected)
