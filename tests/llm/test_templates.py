"""Tests for main text extraction from web pages. All pages and comments are synthetic."""

import re
from collections import Counter
from html import unescape

import pytest

from tests.llm.corpus import table, count_row_occurrences
from tests.support import read_rows
from tillbook.llm.markup import Page
from tillbook.llm.templates import extract_main_text, page_texts, detect_site_templates


def _texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, "pages", rows)).collect())
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&#x21;\n\t&copy; <b>c</b>d<p><b>e<br>f",
            ["a &lt; b! © cd", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p>kept',
            ["kept"],
        ),
        (
            "<p title='a > b'>1 < 2</p></div></span>tail<script>never closed",
            ["1 < 2", "tail"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<header>h</header><nav><div>n</div></nav><aside>s</aside><form>f</form>x<footer>f",
            ["x"],
        ),
        (
            '<div class="top-ad"><div>buy</div>now</div><p class="lead shadow">read<p id=comments>no',
            ["read"],
        ),
        (
            '<body class="menu-open"><div class="has-sidebar">a<span hidden>b</span></div>',
            ["a"],
        ),
        (
            "<form><main><article><header><h1>Title</h1></header></article></main></form>",
            ["Title"],
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + '<a href="' * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_untagged_boilerplate_is_removed_only_on_the_host_where_it_repeats(
    spark, many_tasks
):
    def make_page(story: str) -> str:
        return f"<div><div>Welcome to <b>us</b></div><div><p>{story} <b>us</b></p><p>Call today</p></div></div>"

    site_pages = [
        (
            f"HTTPS://user@Shop.example:80{n}/{n}?from=http://b.example",
            make_page(f"Story {n}"),
        )
        for n in range(6)
    ]
    other_pages = [
        ("http://b.example/1", make_page("Quote")),
        *((None, make_page(f"Lost {n}")) for n in range(6)),
    ]
    full_texts = [
        f"Welcome to us\n{story} us\nCall today"
        for story in ("Quote", *(f"Lost {n}" for n in range(6)))
    ]
    assert (
        _texts(spark, site_pages + other_pages)
        == [f"Story {n} us" for n in range(6)] + full_texts
    )


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_templates(spark):
    stories = [
        f"Story {n}\nOften quoted" if n < 6 else f"Story {n}" for n in range(10)
    ] + ["Popular"] * 60
    articles = (
        story.replace("\n", "<p>") + "<div>Tell your friends</div>" for story in stories
    )
    pages = (
        f"<div>Offer {n}</div><article><p>{article}</article>"
        for n, article in enumerate(articles)
    )
    assert _texts(spark, [("http://a.example/", html) for html in pages]) == stories


def test_template_from_tagged_articles_applies_to_untagged_pages_on_same_host(spark):
    bodies = [
        f'<article class="category-social">Story {n}</article>' for n in range(5)
    ] + ["<p>Story 5</p>"]
    pages = [("http://a.example/", f"<div>Welcome</div>{body}") for body in bodies]
    assert _texts(spark, pages) == [f"Story {n}" for n in range(6)]


def test_handles_edge_case_rows(spark):
    long_html = "<p>word" * 100_000
    menu_html = "<div><a href=/>Home</a> | <a href=/x>About us</a></div><p>See <a href=/y>this</a> 😀"
    rows = [
        (1, None, None),
        (None, "", ""),
        *[(2, "?", "plain")] * 2,
        (3, "http://a", long_html),
        (4, "b", menu_html),
    ]
    texts = ["", "", "plain", "plain", "\n".join(["word"] * 100_000), "See this 😀"]
    expected = Counter(
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    )
    assert (
        count_row_occurrences(extract_main_text(table(spark, "pages", rows)))
        == expected
    )


def test_handles_empty_table(spark):
    pages = table(spark, "pages", [])
    assert extract_main_text(pages, detect_site_templates(pages)).collect() == []


def test_page_texts_returns_full_article_for_every_page(spark, large_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    result = page_texts(spark, large_dir)
    assert (
        result.schema.simpleString()
        == "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(large_dir, "pages")
    }
    assert dict(result.select("page_id", "text").collect()) == expected
