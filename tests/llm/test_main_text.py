"""Tests for main text extraction, using synthetic web pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm.main_text import extract_main_text, extract_text_from_html
from tests.llm.corpus import with_extra_columns
from tests.support import create_df, collect_tuples

FIRST_PARAGRAPH = "The river rose overnight, flooding fields, lanes and two barns, before it fell back at dawn."
SECOND_PARAGRAPH = "Farmers, who had moved their herds uphill, reported no losses, though fences need mending."
BOILERPLATE_TEXT = "Buy now, pay later, save more, and tell your friends, because this offer, like all others, ends soon."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
LINK_LIST_HTML = "<ul>" + f'<li><a href="/more">{BOILERPLATE_TEXT}</a>' * 4 + "</ul>"

ARTICLES = [
    f"<article>{BODY}</article>",
    f"<main><div>{BODY}</div></main>",
    f'<div class="post-content">{BODY}</div>',
    f'<div class="c7">{BODY}</div>',
    f"<table><tr><td>{LINK_LIST_HTML}<td>{BODY}</table>",
    f"<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>Yes.<p>{SECOND_PARAGRAPH}</section></article>",
    f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    f"<div>Flood<br>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}</div>",
]
BOILERPLATE_BLOCKS = [
    *(
        f"<{tag}><p>{BOILERPLATE_TEXT}</p></{tag}>"
        for tag in ("nav", "header", "footer", "aside", "form", "noscript")
    ),
    *(
        f'<div class="{name}"><p>{BOILERPLATE_TEXT}</p></div>'
        for name in ("ad", "cookie-notice", "leftSidebar", "werbung")
    ),
    f'<section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 30}</section>',
    f'<div style="display: none">{BOILERPLATE_TEXT}</div><!-- <p>{BOILERPLATE_TEXT} --><script>a = "</p>"</script><style>p {{}}</style>',
    f"<div>{LINK_LIST_HTML}</div>",
    f'<ins class="adsbygoogle"><div>{BOILERPLATE_TEXT}</div></ins><a class="sponsored" href="/buy">{BOILERPLATE_TEXT}</a>',
    f"<span hidden><span>{BOILERPLATE_TEXT}</span>{BOILERPLATE_TEXT}</span>",
]


@pytest.mark.parametrize("article", ARTICLES)
def test_extracts_article_regardless_of_layout_and_boilerplate(article):
    for boilerplate in ["", *BOILERPLATE_BLOCKS, "".join(BOILERPLATE_BLOCKS)]:
        assert (
            extract_text_from_html(
                f"<html><head><title>Site</title></head><body>{boilerplate}{article}{boilerplate}"
            )
            == TEXT
        )


@pytest.mark.parametrize(
    "clutter", BOILERPLATE_BLOCKS, ids=range(len(BOILERPLATE_BLOCKS))
)
def test_removes_boilerplate_inside_article(clutter):
    assert (
        extract_text_from_html(
            f"<article><p>{FIRST_PARAGRAPH}</p>{clutter}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<form>", '<div class="has-sidebar">', '<div class="layout sidebar-left">'],
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        extract_text_from_html(f"{wrapper}<nav>Home</nav><article>{BODY}</article>")
        == TEXT
    )


def test_keeps_headline_from_article_header_and_ignores_misleading_class():
    page = f'<article class="comments-open"><header>By <p>us</p><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<button>More</article>'
    assert extract_text_from_html(page) == f"Flood {FIRST_PARAGRAPH}"


def test_hidden_inline_element_ends_with_block_and_empty_elements_hide_nothing():
    first = f"<p>{FIRST_PARAGRAPH}<span hidden>{BOILERPLATE_TEXT}</p>"
    second = f'<p><img class="ad"><i hidden/><input hidden>{SECOND_PARAGRAPH}'
    assert (
        extract_text_from_html(f'<body class="ads"><article>{first}{second}')
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_unmarked_comment_thread_is_not_merged_as_sibling_content():
    thread = f'<div><a href="/user">Someone</a><p>{BOILERPLATE_TEXT}</p></div>' * 2
    assert extract_text_from_html(f"<div>{BODY}</div><div>{thread}</div>") == TEXT


def test_content_scores_distinguish_article_from_unmarked_blocks():
    assert (
        extract_text_from_html(
            f"<div>Open daily</div><div>{BODY}</div><div>{LINK_LIST_HTML}</div><div>All rights reserved</div>"
        )
        == TEXT
    )


def test_handles_entities_whitespace_inline_tags_and_unclosed_tags():
    page = "<article><p> a&amp;b&nbsp;&#233;\n&lt;p&gt; un<b>bro</b>ken <a href=x>link</a> and <i>open<br>line<p>next"
    assert extract_text_from_html(page) == "a&b é <p> unbroken link and open line next"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <svg> </svg> <![x <!-- <a < > & &#0; text".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_text_from_html("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_cases_ties_deep_and_long_pages_and_column_collisions(spark):
    cases = [
        *((html, "") for html in (None, None, "", "<p> </p>")),
        ("bare 𝒳", "bare 𝒳"),
        (
            '<div><div class="post">one</div></div><div><div class="post">two</div></div>',
            "one",
        ),
        ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000,
            " ".join([FIRST_PARAGRAPH] * 30_000),
        ),
    ]
    pages_df = with_extra_columns(
        create_df(
            spark, "url string, html string", [(None, html) for html, _ in cases]
        ),
        "text",
        "a.b",
    )
    assert collect_tuples(extract_main_text(pages_df)) == [
        (None, html, "a.b", text, len(text)) for html, text in cases
    ]
    assert extract_main_text(create_df(spark, "html string", [])).collect() == []
