import html
import re

import pytest

from crewledger.llm.extraction import extract_main_text, extract_page_text
from crewledger.llm.jobs import page_texts
from tests.llm.corpus import collect_by_id, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"

# Synthetic pages and HTML fragments.
FIRST_PARAGRAPH = "The river rose in the night, and by morning, to nobody's surprise, the bridge was shut."
SECOND_PARAGRAPH = (
    "Engineers came at noon, measured the piers, and left again without saying a word."
)
BOILERPLATE_TEXT = "Something else, long and full of commas, that is no part of the article, not at all."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A rather long link, number {n}</a>' for n in range(30)
)

PAGE_LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{BOILERPLATE_TEXT}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    "class names": f'<div id="cookieBanner"><p>{BOILERPLATE_TEXT}</div><div class="x">{ARTICLE_HTML}</div>'
    f'<div class="site-footer"><p>{BOILERPLATE_TEXT}</div>',
    "no hints": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Printed here</div>",
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="comments">{f"<article><p>{BOILERPLATE_TEXT}</article>" * 9}',
    "advert inside": f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</article>',
    "links inside": f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></article>",
    "form inside": f"<article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}<button>Go</button></form></article>",
    "hidden": f'<p hidden>{BOILERPLATE_TEXT}</p><div style="display: none">{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}',
    "code": f'<title>T</title><script>x="<p>{BOILERPLATE_TEXT}</p>"</script><style>p{{}}</style>'
    f"<!-- note -->{ARTICLE_HTML}",
    "siblings": f"<div><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div><div>Tiny</div></div>",
    "opaque names": f'<div class="c1"><p>{BOILERPLATE_TEXT}</div><div class="c2">{ARTICLE_HTML}</div>',
    "false hint": f'<div><div class="text">Hello</div><hr>Shop</div><div>{ARTICLE_HTML}</div>',
    "layout table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Side</table>",
    "breaks": f"<div>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</div>",
    "state class": f'<div class="page has-sidebar">{ARTICLE_HTML}<div class="sidebar">{BOILERPLATE_TEXT}</div></div>',
    "unclosed": f"<article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</article></span></div>{BOILERPLATE_TEXT}",
    "wrapping form": f"<form><nav>{BOILERPLATE_TEXT}</nav><main>{ARTICLE_HTML}</main></form>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><p>{BOILERPLATE_TEXT[:40]}</article></div>",
}


@pytest.mark.parametrize("page", PAGE_LAYOUTS.values(), ids=PAGE_LAYOUTS)
def test_removes_boilerplate(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_content():
    page = (
        f"<article><header><h1>Flood</h1></header><section><p>Yes.<h2>Why</h2>{ARTICLE_HTML}</section>"
        '<section><ul><li>One<li><a href="/">Two</a> of them</ul><blockquote>Said</blockquote>'
        '<table><tr><td>1<td>2</table><p><a href="/">Source</a></p></section>Last</article>'
    )
    blocks = [
        "Flood",
        "Yes.",
        "Why",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "One",
        "Two of them",
        "Said",
        "1",
        "2",
        "Source",
    ]
    assert extract_page_text(page).split("\n\n") == [*blocks, "Last"]


def test_keeps_short_blocks_sharing_article_css_class():
    page = f'<div class="c1">{ARTICLE_HTML}</div><div class="c2">Buy</div><div class="c1"><p>End.</div>'
    assert extract_page_text(page).split("\n\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "End.",
    ]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p>\n A&amp;B &lt;b&gt;\t&#233;&#x1F600; &amp;lt; un<i>believ</i>able<br>too&nbsp;</p>"
    assert extract_page_text(page) == "A&B <b> é😀 &lt; unbelievable too"


@pytest.mark.parametrize(
    "page",
    ["", "<![bad]>", f"<nav>{FIRST_PARAGRAPH}", f"<ul>{LINKS_HTML}</ul>", "<p> </p>"],
)
def test_returns_empty_string_for_page_without_article(page):
    assert extract_page_text(page) == ""


def test_parses_deeply_nested_and_malformed_html():
    assert extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_page_text(f'<p>{FIRST_PARAGRAPH}<a href="/cut')
        == extract_page_text(f"<p>{FIRST_PARAGRAPH}<![bad")
        == FIRST_PARAGRAPH
    )
    assert (
        extract_page_text(FIRST_PARAGRAPH + "<a " * 50_000)
        == extract_page_text(FIRST_PARAGRAPH + "<!--" * 50_000)
        == FIRST_PARAGRAPH
    )
    assert (
        extract_page_text(f"{FIRST_PARAGRAPH} 1 < 2 &amp")
        == f"{FIRST_PARAGRAPH} 1 < 2 &"
    )
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH} &#{'9' * 5000};")
        == f"{FIRST_PARAGRAPH} �"
    )


def test_selects_first_article_when_non_siblings_tie():
    format_article = "<div><article>{}</article></div>".format
    assert (
        extract_page_text(format_article("First text") + format_article("Other text"))
        == "First text"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (3, ARTICLE_HTML * 10_000),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "n_chars"
    )
    actual = extract_main_text(pages_df).collect()
    article = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    assert [row.text for row in actual] == [
        "",
        article,
        article,
        article,
        "\n\n".join([article] * 10_000),
    ]
    assert all(row.n_chars == len(row.text) and row.row == "extra" for row in actual)
    assert extract_main_text(table(spark, [], "html string")).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_firm):
    actual = collect_by_id(page_texts(spark, sample_firm), "page_id")
    for page in spark.read.parquet(f"{sample_firm}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id].text == "\n\n".join(filter(None, blocks))
