"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from cohortloom.llm import queries
from cohortloom.llm.html_blocks import Page
from cohortloom.llm.html_extraction import with_main_text
from cohortloom.llm.tag_paths import extract_main_text
from cohortloom.sources.literals import literal_table
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpora import generate_text, stored_rows


def generate_line(num_words, seed):
    return " ".join(generate_text(num_words, seed).split())


BLOCKS = [
    "A title",
    generate_line(70, 1),
    "A heading",
    generate_line(50, 2),
    "an item",
    "another",
    generate_line(8, 3),
    generate_line(90, 4),
    "End.",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote><p>{}</p></blockquote><p>{}<p>{}</p>"
).format(*BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_line(6, n)}</a></li>' for n in range(30))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_line(150, f'comment {n}')}</p></div>"
    for n in range(9)
)
THREAD = "".join(
    f'<div class="c"><div class="u">reader {n}</div><p>{generate_line(90, n)}</p></div>'
    for n in range(6)
)
NOTE = f"<p>{generate_line(25, 'note')}</p>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NOTE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS}</section></main><aside>{NOTE}</aside><form>{NOTE}</form><footer>{NOTE}</footer>",
    "telling names": f'<div id="cookieNotice">{NOTE}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="side-bar">{NOTE}</div><div id="comments">{COMMENTS}</div></div>',
    "meaningless names": f'<div class="x1">{LINKS}</div><div class="q">{NOTE}</div><div class="zz">{ARTICLE_HTML}</div>'
    f'<div class="k">{NOTE}{NOTE}</div>',
    "numbered names": f'<div class="c1">{NOTE}</div><div class="c2">{ARTICLE_HTML}</div><div class="c3">{NOTE}{NOTE}</div>',
    "no names": f"<div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{NOTE}{NOTE}</div></div><div>{NOTE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{NOTE}<tr><td>{NOTE}</table>",
    "flat": f"{LINKS}{ARTICLE_HTML}<div>{NOTE}</div>",
    "wrapped in a form": f"<form><nav><a href='/'>Home</a></nav><div>{ARTICLE_HTML}</div></form>",
    "boilerplate inside": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="ad">{NOTE}</div><aside>{NOTE}</aside><p hidden>x</p><div>{LINKS}</div><h2>',
    )
    + f'<section class="comments"><article>{COMMENTS}</article></section></article>',
    "title apart": "<article><header>"
    + ARTICLE_HTML.replace(
        "</h1>", '</h1><p>By nobody</p></header><div class="entry-content">'
    )
    + f"</div><footer>{NOTE}</footer></article><article>{NOTE}</article>",
    "containers as paragraphs": f'<div>{NOTE}</div><div class="w">'
    + re.sub(
        "<p>([^<]*)(</p>)?",
        r'<div class="t">\1</div>',
        ARTICLE_HTML.replace("<blockquote><p>", "<blockquote>"),
    )
    + "</div>",
    "sections": f"<div>{NOTE}</div><div><section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>")
    + "</div>",
    "unlabelled comments": f'<div class="zz">{ARTICLE_HTML}</div><div class="k">{THREAD}</div>',
    "unlabelled comments inside": f"<article>{ARTICLE_HTML}<div>{COMMENTS}</div></article>",
    "comments as list items": f"<div>{ARTICLE_HTML}<ol>{COMMENTS.replace('div', 'li')}</ol></div>",
    "comments as articles": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS.replace('div', 'article')}</div>",
    "wordy sidebar": f'<div class="zz">{ARTICLE_HTML}</div><div class="k"><h3>About</h3><p>{generate_line(70, "about")}</p></div>',
    "title outside": '<div class="top">'
    + ARTICLE_HTML.replace("</h1>", '</h1></div><div class="text">')
    + "</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page, 0.5).split("\n") == BLOCKS


def test_keeps_short_article_next_to_longer_notice():
    page = f'<div class="a"><h1>Title</h1><p>{generate_line(20, 1)}</p></div><div class="b"><p>{generate_line(50, 2)}</p></div>'
    assert extract_main_text(page, 0.5).split("\n")[:2] == [
        "Title",
        generate_line(20, 1),
    ]


def test_keeps_body_when_headline_and_lead_are_in_separate_container():
    lead = generate_line(60, "lead")
    body = [generate_line(60, n) for n in range(4)]
    page = f'<div class="a"><h1>Title</h1><p>{lead}</p></div><div class="b"><p>{"<p>".join(body)}</div>'
    assert extract_main_text(page, 0.5).split("\n") == ["Title", lead, *body]


def test_sections_with_short_first_paragraph_are_not_treated_as_comments():
    sections = [(f"Part {n}", generate_line(60, n)) for n in range(3)]
    body_html = "".join(
        f'<div class="s"><p><b>{heading}</b></p><p>{text}</p></div>'
        for heading, text in sections
    )
    main_text = extract_main_text(
        f"<article><h1>Title</h1><p>{generate_line(40, 'lead')}</p>{body_html}</article>",
        0.5,
    )
    assert main_text.split("\n")[2:] == [
        block for section in sections for block in section
    ]


def test_extracts_forum_posts_as_main_text():
    main_text = extract_main_text(
        f"<nav>{LINKS}</nav><h1>Topic</h1><div>{THREAD}</div>", 0.5
    )
    assert main_text.split("\n") == ["Topic", *(generate_line(90, n) for n in range(6))]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; \n\t c&copy", ["a &lt; b éA c©"]),
        ("<P>un<B>bro</B>ken<BR/>next<p>last", ["unbroken", "next", "last"]),
        (
            '<script>s="</p><p>no"</script ><!-- <p>no --><p title="a>b" x=\'>\'>yes',
            ["yes"],
        ),
        ("1 < 2 <3 </div></p>stray<p>cut <a href=", ["1 < 2 <3", "stray", "cut"]),
        ("text<!-- never closed <p>no", ["text"]),
        ("<svg/>text<style>never closed", ["text"]),
    ],
)
def test_parses_malformed_and_edge_case_markup(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_with_main_text_handles_edge_case_pages_and_existing_text_column(spark):
    paragraphs = [generate_line(20, n) for n in range(5000)]
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{NOTE}</footer>": "",
        "<div>" * 20_000 + "deep" + "<a " * 20_000: "deep",
        "".join(f"<p>{paragraph}" for paragraph in paragraphs): "\n".join(paragraphs),
    }
    df = literal_table(
        spark,
        [(None, markup) for markup in [*expected_by_html, *expected_by_html]],
        "page_id long, html string",
    )
    result_df = with_main_text(df.withColumn("text", lit(1)))
    assert_rows(
        result_df,
        [(None, markup, text) for markup, text in [*expected_by_html.items()] * 2],
    )
    assert with_main_text(df.limit(0)).isEmpty()


def test_page_texts_extracts_articles_without_shuffle(spark, data):
    expected = []
    for page in stored_rows(data, "pages"):
        article = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*?)(</article>|$)", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    texts_df = queries.page_texts(spark, data)
    assert_rows(texts_df, expected)
    assert "Exchange" not in get_query_plan(texts_df)
