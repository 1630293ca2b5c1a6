"""Tests for HTML line extraction, line alignment and main-text extraction by page differencing."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelflow.llm import queries
from panelflow.llm.html_lines import FURNITURE, extract_text_lines
from panelflow.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
    find_url_neighbours,
)
from panelflow.session import settings as session_settings
from tests.llm.samples import (
    make_df,
    random_text,
    read_input_rows,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return make_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id BIGINT, url STRING, html STRING",
    )


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<P>a&amp;b &#x1F600;&nbsp;\n <b>c</b>d<br>e<p>&lt;p&gt; 1 < 2",
            ["a&b 😀 cd e", "<p> 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">y<style>z',
            ["y"],
        ),
        ("<p class='ad'>x<p>y<ul><li class=promo>z<li>w</ul>", ["y", "w"]),
        (
            "<p>a <span class=ad>x</span> b<button>go</button></p></div></nav>c<a href='",
            ["a b", "c"],
        ),
        (
            "<header>x</header><article><header><h1>t</h1></header><footer>y</footer></article>",
            ["t"],
        ),
        (
            "<div class='has-sidebar shadow'>a<div id=comments><article>x</article></div><p hidden>y</div>",
            ["a"],
        ),
        ("<form><nav>x</nav><main><p>a</p></main></form>", ["a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;<p class=siteFooter>x", ["\ufffdA"]),
    ],
    ids=range(9),
)
def test_extracts_lines_from_valid_and_malformed_html(page, lines):
    assert [
        line.text for line in extract_text_lines(page) if line.zone != FURNITURE
    ] == lines


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_line in enumerate(left):
        for j, right_line in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if left_line == right_line
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert len(indices) == lengths[-1][-1] and indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)


def test_neighbours_are_exact_across_partitions(spark):
    rows = [(f"https://{'ab'[i // 150]}.test/{i:03}#part", "") for i in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = (
            find_url_neighbours(make_pages_df(spark, rows))
            .select("page_id", "neighbour_id")
            .collect()
        )
    expected = [
        (i, j)
        for i in range(200)
        for j in (i - 1, i + 1)
        if j < 200 and j // 150 == i // 150
    ]
    assert sorted(pairs) == expected


@pytest.mark.parametrize("check_markup", [True, False])
def test_differencing_removes_boilerplate_without_markup_hints(spark, check_markup):
    articles = [random_text(seed, 30) for seed in range(6)]
    rows = [
        (
            "http://a.test/news/1",
            wrap_in_divs("News desk", articles[0], "Share this", "Imprint"),
        ),
        (
            "https://A.test:443/news/2",
            wrap_in_divs("News desk", "Imprint", articles[1], "Share this", "Imprint"),
        ),
        (
            "http://a.test/news/2?print",
            wrap_in_divs("News desk", "Imprint", articles[1], "Share this", "Imprint"),
        ),
        (
            "http://a.test/news/3",
            wrap_in_divs("News desk", articles[2], "Share this", "Imprint"),
        ),
        ("http://a.test/shop/1", wrap_in_divs("Basket", articles[3], "Imprint")),
        ("http://a.test/shop/2", wrap_in_divs("Basket", articles[4], "Imprint")),
        ("http://a.test/shop/2", wrap_in_divs("Basket", articles[4], "Imprint")),
        ("http://b.test/shop/1", wrap_in_divs("Basket", articles[5])),
    ]
    result = sorted(
        extract_main_text(make_pages_df(spark, rows), check_markup).collect()
    )
    duplicate_texts = [f"Imprint\n\n{articles[1]}"] * 2
    assert [row.text for row in result] == [
        articles[0],
        *duplicate_texts,
        *articles[2:5],
        articles[4],
        f"Basket\n\n{articles[5]}",
    ]
    assert [row.neighbour_id for row in result] == [1, 0, 3, 2, 5, 4, 4, None]


def test_markup_check_keeps_shared_paragraph_and_drops_dynamic_boilerplate(spark):
    def make_page(n):
        article = f"<article><h1>Title {n}</h1><p>A common saying.<p>Story {n}<div>Print this page</div></article>"
        return (
            f"http://a.test/{n}",
            f"<div class=ad>Offer {n}</div>{article}<div class=comments>Reply {n}</div>",
        )

    result = sorted(
        extract_main_text(make_pages_df(spark, map(make_page, range(2)))).collect()
    )
    assert [(row.text, row.n_shared) for row in result] == [
        (f"Title {n}\n\nA common saying.\n\nStory {n}", 2) for n in range(2)
    ]


def test_handles_edge_case_rows(spark):
    lines = [f"line {number}" for number in range(20_000)]
    rows = [
        (None, None),
        ("", ""),
        (None, "😀"),
        ("::", "<p>"),
        ("a.test/1", None),
        ("a.test/2", "plain"),
    ]
    rows += [
        ("b.test/1", wrap_in_divs("top", *lines)),
        ("b.test/2", wrap_in_divs("top", "short")),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "text", "path", "host", "neighbours"
    )
    result = sorted(
        extract_main_text(pages_df.union(pages_df)).collect(),
        key=lambda row: row.page_id,
    )
    assert result[::2] == result[1::2]
    assert [row.text for row in result[::2]] == [
        "",
        "",
        "😀",
        "",
        "",
        "plain",
        "\n\n".join(lines),
        "short",
    ]
    assert all(row.n_chars == len(row.text) for row in result)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_each_article(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_input_rows(data_dir, "pages")
    }
    assert {
        row.page_id: row.text
        for row in queries.page_main_text(spark, data_dir).collect()
    } == expected
