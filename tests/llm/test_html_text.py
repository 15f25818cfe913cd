"""Tests for article extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest

from parcelhouse.llm.html_pages import ParsedPage
from parcelhouse.llm.html_text import (
    extract_articles_with_paths,
    extract_articles,
    find_consensus_paths,
)
from parcelhouse.llm.queries import page_articles
from tests.llm.texts import to_sorted_tuples, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = prose(1, 40)
TWO = prose(2, 30)
NOISE = prose("noise", 200)
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>section {i}</a>" for i in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"


def alone(page_html: str) -> str:
    page = ParsedPage(page_html)
    return page.text_of(next(iter(page.containers().values())))


@pytest.mark.parametrize(
    "body",
    [
        f"<nav>{MENU_HTML}</nav><div class=ad>{NOISE}</div><article>{ARTICLE_HTML}</article><footer>{NOISE}",
        f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}<aside>{NOISE}</aside></article></main>",
        f"<div id='cookieBanner'>{NOISE}</div><div class='post'>{ARTICLE_HTML}</div><div id=comments><p>{NOISE}</div>",
        f"<article>{ARTICLE_HTML}<section class='comments'><article><p>{NOISE}</article></section></article>",
        f"<article><header><h1>Title</h1><p>by someone</header><div><p>{ONE}</div><div><p>{TWO}</div></article>",
        f"<div><h1>Title</h1><div class=entry-content><p>{ONE}<div class=share-links>Share</div><p>{TWO}</div></div>",
        f"<div class='post tag-ads'><header><h1>Title</h1>today</header><p><i class=notice>{ONE}</i><p>{TWO}</div>",
        f"<div class=a>{ARTICLE_HTML}</div><div class=b><div><p>{NOISE[:700]}</div><div><p>{NOISE[700:]}</div></div>",
        f"<form id=all><div class='layout has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>More</div></div></form>",
        f"<div class='sidebar-layout'><div>{ARTICLE_HTML}</div><div class=sidebar><p>{NOISE}</div></div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright</table>",
        f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}{MENU_HTML}<form><p>Sign up<input></form></div><div>Legal</div>",
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div><div hidden>{NOISE}</div>",
        f"<div>{ARTICLE_HTML}<script>var end = '</div>' + \"<p>{NOISE}\";</script><!-- <p>{NOISE} --></div>",
        f"{MENU_HTML}{ARTICLE_HTML}<div style='display: none'>{NOISE}</div>",
    ],
)
def test_extracts_article_without_boilerplate(body):
    page_html = f"<!DOCTYPE html><HTML><head><title>Tab</title><style>p{{}}</style></head><BODY class=nav-open>{body}"
    assert alone(page_html) == f"Title\n{ONE}\n{TWO}"


def test_handles_block_elements_character_references_and_whitespace():
    page_html = (
        "<article><h2>A &amp; B&nbsp;&#x1F642;</h3><p> in<b>line\n\t <a href=x title='a>b'>link</a> 1 < 2 &lt;p&gt;"
        "<br>next<p><ul><li>one<li>two</ul><table><tr><td>cell<td>cell</table>tail"
    )
    assert (
        alone(page_html)
        == "A & B 🙂\ninline link 1 < 2 <p>\nnext\none\ntwo\ncell\ncell\ntail"
    )


def test_decodes_very_long_numeric_character_references():
    assert (
        alone(f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};")
        == "A \N{REPLACEMENT CHARACTER}"
    )


def test_parser_tolerates_malformed_and_deeply_nested_markup():
    fragments = [
        "<div>",
        "</div>",
        "<p",
        ">",
        "</p>",
        "<a href='",
        "<!--",
        "-->",
        "<script>",
        "</b>",
        "<td>",
        "&#0;",
        "x ",
    ]
    for seed in range(500):
        alone("".join(random.Random(seed).choices(fragments, k=30)))
    assert alone("<div>" * 20_000 + "deep") == "deep"
    assert alone(f"<nav>{MENU_HTML}</nav><footer>{NOISE}</footer>") == ""


def test_host_consensus_corrects_single_page_extraction_errors(spark):
    def make_page(page_id: int) -> str:
        comments = prose(-page_id, 300 if page_id < 3 else 5)
        return f"<div class='q7 n-{page_id}'><p>{prose(page_id, 40 + page_id)}</div><div class=z3><p>{comments}</div>"

    rows = [
        (page_id, f"https://User@News.example:8080/{page_id}", make_page(page_id))
        for page_id in range(10)
    ]
    rows += [
        (10, "http://news.example/other", f"<main>{ARTICLE_HTML}</main>"),
        (11, "http://elsewhere.example/", make_page(1)),
    ]
    rows += [(12, None, ARTICLE_HTML), (13, "not a url", None), (None, "", ""), rows[0]]
    articles_df = extract_articles(
        spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
            "*", "1 AS host", "2 AS paths", "3 AS text"
        )
    )
    expected = [(page_id, prose(page_id, 40 + page_id)) for page_id in (0, *range(10))]
    expected += [
        (10, alone(ARTICLE_HTML)),
        (11, prose(-1, 300)),
        (12, alone(ARTICLE_HTML)),
        (13, ""),
        (None, ""),
    ]
    assert to_sorted_tuples(articles_df.select("page_id", "text")) == to_sorted_tuples(
        expected
    )


def test_removes_host_boilerplate_but_preserves_duplicate_page_text(spark):
    def make_page(page_id: int) -> str:
        article_html = (
            f"<p>{prose(page_id, 9)}<div class=k3>Buy now</div><p>{prose(-page_id, 9)}"
        )
        return f"<div class=k1><h1>Site</h1></div><div class=k2>{article_html}</div><div class=k4><p>{NOISE}</div>"

    rows = [
        (page_id, "//varied.example", make_page(page_id)) for page_id in range(1, 5)
    ]
    rows += [(9, "//copies.example", f"<div>{ARTICLE_HTML}</div>")] * 4
    expected = [
        (page_id, f"{prose(page_id, 9)}\n{prose(-page_id, 9)}")
        for page_id in range(1, 5)
    ]
    articles_df = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_sorted_tuples(articles_df) == to_sorted_tuples(
        expected + [(9, alone(ARTICLE_HTML))] * 4
    )


def test_article_at_multiple_urls_is_not_treated_as_boilerplate(spark):
    article_html = (
        f"<article><h1>Title</h1><div class=body><p>{ONE}<p>{TWO}</div></article>"
    )
    rows = [
        (
            page_id,
            f"//once.example/{page_id}",
            f"{article_html}<div class=q>Visitor {page_id}</div>",
        )
        for page_id in range(3)
    ]
    assert [
        row.text
        for row in extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    ] == [alone(ARTICLE_HTML)] * 3


def test_applies_consensus_to_every_host_template(spark):
    def make_page(page_id: int) -> str:
        article_text = prose(page_id, 40)
        comments = prose(f"remarks {page_id}", 300 if page_id % 5 == 0 else 5)
        return f"<div class='post category-c{page_id // 5}'><p>{article_text}</div><div class=z3><p>{comments}</div>"

    pages_df = spark.createDataFrame(
        [(page_id, "//many.example", make_page(page_id)) for page_id in range(200)],
        PAGES_SCHEMA,
    )
    for articles_df in (
        extract_articles(pages_df),
        extract_articles_with_paths(pages_df, find_consensus_paths(pages_df)),
    ):
        assert (
            sum(row.text == prose(row.page_id, 40) for row in articles_df.collect())
            == articles_df.count()
            == 200
        )


def test_removes_every_host_boilerplate_block(spark):
    boilerplate = "".join(f"<div class=k{i}>Offer {i}</div>" for i in range(20))
    rows = [
        (
            page_id,
            "//offers.example",
            f"<article><p>{prose(page_id, 60)}{boilerplate}</article>",
        )
        for page_id in range(4)
    ]
    articles_df = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_sorted_tuples(articles_df) == [
        (page_id, prose(page_id, 60)) for page_id in range(4)
    ]


def test_removes_short_boilerplate_from_pages_with_many_containers(spark):
    def make_paragraphs(page_id: int) -> list[str]:
        return [prose(f"{page_id} {i}", 12) for i in range(60)]

    def make_page(page_id: int) -> str:
        article_html = "".join(
            f"<div class=s{i}><p>{text}</div>"
            for i, text in enumerate(make_paragraphs(page_id))
        )
        return f"<article>{article_html}<div class=k3>Buy now</div></article>"

    rows = [(page_id, "//long.example", make_page(page_id)) for page_id in range(4)]
    articles = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert [
        row.text == "\n".join(make_paragraphs(row.page_id)) for row in articles
    ] == [True] * 4


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = spark.read.parquet(f"{sample.path}/pages.parquet").collect()
    expected = [
        (page.page_id, page.url, text := extract_expected_text(page.html), len(text))
        for page in pages
    ]
    assert to_sorted_tuples(page_articles(spark, sample.path)) == to_sorted_tuples(
        expected
    )
