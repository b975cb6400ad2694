"""Tests for article extraction on synthetic pages with a variety of layouts."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.llm import queries
from starlex.llm.dom import parse
from starlex.llm.main_text import (
    extract_article_text,
    extract_articles,
    compute_node_metrics,
)
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import read_rows

TITLE = "A title"
ONE = generate_text(1, 80)
TWO = "Short."
THREE = generate_text(2, 50)
ARTICLE = "\n".join([TITLE, ONE, TWO, THREE])
HEADING = f"<h1>{TITLE}</h1>"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{index}">{generate_text(index, 3)}</a>' for index in range(8)
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(20 + index, 60)}</p></div>"
    for index in range(8)
)
NOTICE = generate_text(30, 25)

BOILERPLATE_VARIANTS = {
    "semantic": (
        f"<header><h1>Site</h1>{NOTICE}</header><nav>{LINKS}</nav>",
        f'<aside><p>{NOTICE}</p></aside><section id="comments">{COMMENTS}</section><footer>{NOTICE}</footer>',
    ),
    "named": (
        f'<div id="header"><h1>Site</h1></div><div class="cookieNotice"><p>{NOTICE}</p></div>',
        f'<div class="comment-list">{COMMENTS}</div><form><p>{NOTICE}</p><input></form><div id=footer>{NOTICE}</div>',
    ),
    "unnamed": (
        f'<div class="x1">{LINKS}</div><div class="x2"><p>{NOTICE}</p></div>',
        f'<div class="x3"><h3>More</h3>{LINKS}</div><div class="x4">{COMMENTS}</div><div><p>{NOTICE}</p></div>',
    ),
}
LAYOUTS = {
    "article": f"<article>{HEADING}{BODY}</article>",
    "own header": f"<main><article><header>{HEADING}</header><div>{BODY}</div><footer>Tags</footer></article></main>",
    "no container": f"{HEADING}{BODY}",
    "comments inside": f'<article class="comments-open">{HEADING}{BODY}<div>{COMMENTS}</div></article>',
    "opening outside": f"<div><div>Today</div>{HEADING}<p>{ONE}<p>{TWO}</p><section>{THREE}</section></div>",
    "div": f"<div>{HEADING}{BODY}</div>",
    "title apart": f'<div class="post has-sidebar"><div>{HEADING}</div><div><div>{BODY}</div></div></div>',
    "sections": f"<div>{HEADING}<section><p>{ONE}</section><section><p>{TWO}</section><section><p>{THREE}</div>",
    "split by advert": (
        f'<div>{HEADING}<div class="part"><p>{ONE}<p>{TWO}</div><div class="ad-slot">{NOTICE}</div>'
        f'<div class="part"><p>{THREE}</div></div>'
    ),
    "links inside": f"<div>{HEADING}<p>{ONE}</p><div><h4>See</h4>{LINKS}</div><ul><li>{TWO}</ul><p>{THREE}</p></div>",
    "divs as paragraphs": f"<div>{HEADING}<div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>",
    "table cell": f"<table><tr><td>{LINKS}<td>{HEADING}{ONE}<br><br>{TWO}<br><br>{THREE}</table>",
    "unclosed": f"<DIV><H1>{TITLE}<p><b>{ONE}<br><p><i>{TWO}</b><blockquote>{THREE}</DIV>",
}


@pytest.mark.parametrize("wrapper", ["", '<div id="page">'])
@pytest.mark.parametrize("surroundings", BOILERPLATE_VARIANTS)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, surroundings, wrapper):
    before, after = BOILERPLATE_VARIANTS[surroundings]
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>a="</p><p>x"</script></head>'
    assert (
        extract_article_text(
            f"{head}<body>{wrapper}{before}<!-- <p>x</p> -->{LAYOUTS[layout]}{after}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("heading", ["", HEADING], ids=["untitled", "titled"])
@pytest.mark.parametrize(
    "page",
    [
        "<div><div>{article}</div><div><h3>Readers</h3>{comments}</div></div><div>{side}</div>",
        "<table><tr><td>{side}<td>{article}<tr><td><div><h3>Readers</h3>{comments}</div><tr><td>{side}</table>",
    ],
    ids=["boxes", "table"],
)
@pytest.mark.parametrize(
    "thread, comment",
    [
        ("{}", "<div><p>A reader wrote:</p><p>{}</p></div>"),
        (
            "{}",
            '<div><p>{}</p><a href="/reader">A reader</a> <a href="/reply">Reply</a></div>',
        ),
        ("<ol>{}</ol>", '<li><a href="/reader">A reader</a>: {}'),
    ],
    ids=["introduced", "signed", "listed"],
)
def test_removes_unlabelled_comment_thread_longer_than_article(
    heading, page, thread, comment
):
    comments = thread.format(
        "".join(comment.format(generate_text(20 + index, 70)) for index in range(8))
    )
    actual = extract_article_text(
        page.format(
            article=heading + BODY, comments=comments, side=f"<p>{NOTICE}</p>{LINKS}"
        )
    )
    assert actual == (ARTICLE if heading else ARTICLE.removeprefix(f"{TITLE}\n"))


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "group, item",
    [
        ("<div><ul>{}</ul></div>", "<li><b>Term</b><br>{}"),
        ("<table>{}</table>", "<tr><td><p>Term<p>{}"),
    ],
    ids=["glossary", "table"],
)
def test_keeps_lists_and_tables_inside_article(container, group, item):
    texts = [generate_text(40 + index, 70) for index in range(6)]
    page = f"<div>{LINKS}</div><{container}>{HEADING}{BODY}{group.format(''.join(map(item.format, texts)))}"
    assert extract_article_text(page) == "\nTerm\n".join([ARTICLE, *texts])


@pytest.mark.parametrize("surroundings", [*BOILERPLATE_VARIANTS, "none"])
@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "section",
    [
        '<section id="discussion">{}</section>',
        '<div id="related-work">{}</div>',
        '<div><section class="side-effects">{}</section></div>',
        '<div id="discussion"><div id="social-costs">{}</div></div>',
    ],
    ids=["section", "div", "wrapped", "nested"],
)
def test_keeps_content_sections_with_boilerplate_like_names(
    section, container, surroundings
):
    before, after = BOILERPLATE_VARIANTS.get(surroundings, ("", ""))
    texts = [generate_text(50, 90), generate_text(51, 120)]
    section = section.format("<h2>Topic</h2><p>{}</p><p>{}</p>".format(*texts))
    page = f"{before}<{container}>{HEADING}{BODY}{section}</{container}>{after}"
    assert extract_article_text(page) == "\n".join([ARTICLE, "Topic", *texts])


@pytest.mark.parametrize("container", ["article", "div"])
def test_extracts_article_whose_only_section_has_boilerplate_like_name(container):
    page = f'<{container}>{HEADING}<section id="discussion">{BODY}</section></{container}><div><p>{NOTICE}</p></div>'
    assert extract_article_text(page) == ARTICLE


def test_keeps_block_with_boilerplate_like_name_after_matching_sibling():
    parts = f'<div class="part"><p>{ONE}<p>{TWO}</div><div class="part" id="discussion"><p>{THREE}</div>'
    assert (
        extract_article_text(f"<div>{LINKS}</div><div>{HEADING}{parts}</div>")
        == ARTICLE
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "box",
    [
        # The reader comments are synthetic test data.
        f'<div class="promo"><p>{NOTICE}</p></div>',
        f'<div class="related"><p>{THREE}</p>{LINKS * 4}</div>',
        f'<a href="/next"><div class="related"><p>{THREE}</p></div></a>',
        f'<section id="discussion"><h2>Readers</h2><div>{COMMENTS}</div></section>',
        f'<section id="comments"><h2>Readers</h2><div><b>reader</b><p>{ONE}</p></div></section>',
        f'<div id="comments"><div class="comment"><p>{ONE}</p></div></div>',
        f'<aside id="discussion"><p>{ONE}</p></aside>',
        f'<div hidden><section id="discussion"><p>{ONE}</p></section></div>',
    ],
    ids=[
        "short",
        "links",
        "in a link",
        "thread",
        "one comment",
        "named comment",
        "aside",
        "hidden",
    ],
)
def test_removes_labelled_boilerplate_inside_article(box, container):
    assert (
        extract_article_text(
            f"<div>{LINKS}</div><{container}>{HEADING}{BODY}{box}</{container}>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("wrapper", ["", '<div id="page">'])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_long_labelled_boilerplate_around_article(layout, wrapper):
    class_names = ("cookies", "sidebar", "footer")
    before, *after = (
        f'<div class="{name}"><p>{generate_text(60, 300)}</p></div>'
        for name in class_names
    )
    assert (
        extract_article_text(f"{wrapper}{before}{LAYOUTS[layout]}{''.join(after)}")
        == ARTICLE
    )


def test_text_density_matches_formula():
    nodes = parse(
        '<div><p>aaaaaaaaaaaa<a href="x">bbbb</a></p><p>cccc</p></div><a href="y">ddddd</a>'
    )
    compute_node_metrics(nodes)
    log_base = math.log(20 / 16 * 4 + 9 / 25 * 20 + math.e)
    assert nodes[1].density == pytest.approx(
        20 / 3 * math.log(20 / 4 * 3 / 1, log_base)
    )
    assert nodes[1].density_sum == pytest.approx(
        sum(child.density for child in nodes[1].children)
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p id="a > b"> x &amp;lt; y&nbsp;&#233;&#x1F642;\n un<em>bro</em>ken <a href=z>link</a> 1 < 2<p hidden>no'
    assert extract_article_text(page) == "x &lt; y é🙂 unbroken link 1 < 2"


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a ", '<a b="', "<!--", "</x>", "<li><ul>", "<script", "&#9", "<p>x"],
)
def test_pathological_markup_takes_linear_time(piece):
    assert extract_article_text(
        f"<p>{ONE}</p>{piece * 50_000}&#{'1' * 5000}"
    ).startswith(ONE)


@pytest.mark.parametrize(
    "piece",
    ["<table><tr><td><p>x<p>", "<div><i></i>", "<div><p>x:</p><p>yyyy</p></div>"],
)
def test_nested_tables_and_long_comment_threads_take_linear_time(piece):
    assert (
        extract_article_text(f"<article><p>{ONE}</p></article><aside>{piece * 20_000}x")
        == ONE
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", " ".join(LAYOUTS.values()))[::3]
            + ["<", "&", "\0"]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (None, "u", "é🙂"),
        (None, "u", "é🙂"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, text string, html string")
    )
    assert [
        (row.text, row.n_chars) for row in extract_articles(pages_df).collect()
    ] == [("", 0)] * 3 + [("é🙂", 2)] * 2
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_query_returns_article_element_text_for_each_page(spark, medium_folder):
    expected = []
    for page in read_rows(medium_folder, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_articles(spark, medium_folder).collect()) == sorted(
        expected
    )
