"""Test main text extraction by page diffing and by markup. All pages and hosts are synthetic."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.alignment import longest_common_subsequence
from cupel.llm.html_extraction import extract_main_text
from cupel.llm.html_lines import text_lines
from tests.comparing import assert_same_rows
from tests.llm import corpus

NUMBERS = st.lists(st.integers(0, 4), max_size=14)


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, *pages: tuple[str | None, str | None], **options) -> list[str]:
    pages_df = corpus.create_pages_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@given(NUMBERS, NUMBERS)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    left_indices, right_indices = longest_common_subsequence(
        np.array(left), np.array(right)
    )
    assert [left[index] for index in left_indices] == [
        right[index] for index in right_indices
    ]
    assert (
        len(set(left_indices))
        == len(set(right_indices))
        == len(left_indices)
        == lcs_length(0, 0)
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;\n <b>b</b>c&#33;&nbsp; d<p>e", ["a & bc! d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<ul><li>a<li>b</ul></div></b><p hidden>c</p>d<br>e", ["a", "b", "d", "e"]),
        ("<![if x]>a < b", ["a < b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unseen", "unclosed", "bogus", "deep"],
)
def test_parses_block_elements_into_lines(html, lines):
    assert [line.text for line in text_lines(html)] == lines


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;='\" \nax", "<p>", "<h1>", "<script>", "</", "&#x"]
        )
    )
)
def test_parser_tolerates_arbitrary_markup(fragments):
    assert all(
        line.text == line.text.strip() != "" for line in text_lines("".join(fragments))
    )


def test_removes_lines_shared_with_nearest_neighbour(spark, as_if_large):
    news_pages = [
        (f"http://a.example/news/{n}", wrap_in_divs("News", f"story {n}", "©"))
        for n in range(40)
    ]
    shop_pages = [
        (f"https://A.example/shop/{n}?x", wrap_in_divs("Cart", f"item {n}", "©"))
        for n in range(2)
    ]
    other_host_page = ("http://b.example/news/1", wrap_in_divs("News", "own", "©"))
    assert extract_texts(spark, *news_pages, *shop_pages, other_host_page) == [
        *[f"story {n}" for n in range(40)],
        "item 0",
        "item 1",
        "News\nown\n©",
    ]


def test_duplicate_pages_are_not_diffed_against_each_other(spark):
    duplicate_pages = [
        (f"http://a.example/{n}", wrap_in_divs("Menu", "same story")) for n in range(3)
    ]
    assert extract_texts(spark, *duplicate_pages) == ["Menu\nsame story"] * 3
    other_page = ("http://a.example/9", wrap_in_divs("Menu", "other story"))
    assert extract_texts(spark, *duplicate_pages, other_page) == ["same story"] * 3 + [
        "other story"
    ]


def test_markup_rules_remove_boilerplate_and_preserve_shared_paragraph(spark):
    def make_page(n: int) -> tuple[str, str]:
        return (
            f"http://a.example/{n}",
            f"""
            <header>site {n}</header><nav>menu {n}</nav><div class="cookie-notice">ok {n}</div>
            <article><h1>title {n}</h1><div class="ad">buy {n}</div><p>quoted</p>
            <div>Print this</div><form><label>mail {n}</label></form></article>
            <section id="comments"><article>first {n}</article></section><footer>{n}</footer>""",
        )

    assert extract_texts(spark, make_page(1), make_page(2)) == [
        "title 1\nquoted",
        "title 2\nquoted",
    ]
    diff_only_text = extract_texts(spark, make_page(1), make_page(2), use_markup=False)[
        0
    ]
    assert "menu 1" in diff_only_text and "quoted" not in diff_only_text


def test_extracts_untagged_article_among_labelled_and_shared_containers(spark):
    def make_page(n: int) -> tuple[str, str]:
        return (
            f"http://a.example/{n}",
            f"""
            <div id="siteHeader">today is {n}</div><div class="x1"><a href="/{n}">link {n}</a></div>
            <div class="has-sidebar"><div class="post-header"><h1>title {n}</h1></div>
            <p>text {n}</div>
            <div class="x2"><p>We use cookies.</p></div><ol class="replies"><li>first {n}</ol>""",
        )

    assert extract_texts(spark, make_page(1), make_page(2)) == [
        "title 1\ntext 1",
        "title 2\ntext 2",
    ]


def test_uses_title_container_to_exclude_unlabelled_dynamic_boilerplate(spark):
    def make_page(n: int, story: str) -> tuple[str, str]:
        return (
            f"http://a.example/{n}",
            f"""
            <table><tr><td>buy {n}<td><div><h1>title {n}</h1><p>by {n}</div><p>{story}<p>Share
            <p><a href="/">back {n}</a> | <a href="/">on</a></table><div>first {n}</div>""",
        )

    stories = [corpus.generate_text(30, n) for n in range(2)]
    expected = [f"title {n}\nby {n}\n{story}" for n, story in enumerate(stories)]
    assert extract_texts(spark, *map(make_page, range(2), stories)) == expected


def test_returns_one_result_per_edge_case_row(spark):
    many_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (None, None, None, ""),
        (1, "", "plain", "plain"),
        *[(2, "http://a.example/x", wrap_in_divs("top", "a"), "a")] * 2,
        (
            2,
            "http://a.example/x",
            wrap_in_divs("top", *many_lines),
            "\n".join(many_lines),
        ),
        (3, "http://a.example/y", "", ""),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.create_pages_df(spark, [case[:3] for case in cases])
    )
    expected = [
        (page_id, url, text, int(page_id == 2)) for page_id, url, _, text in cases
    ]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(corpus.create_pages_df(spark, [])).collect() == []
