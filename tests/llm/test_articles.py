"""Tests for main text extraction on synthetic HTML pages."""

import html
import re

import pytest

from lastleg.llm.articles import extract_main_text
from lastleg.llm.corpus import read_corpus
from lastleg.llm.jobs import html_extraction
from tests.llm.support import collect_sorted_by_id
from tests.support import get_sample_data_dir

FIRST_PARAGRAPH = "The river rose overnight, and by morning the bridge, the mill and the lane were closed."
SECOND_PARAGRAPH = "Crews, working in shifts, cleared the road before noon, according to the town's clerk."
THIRD_PARAGRAPH = "More rain is expected on Friday, though less, and the school will stay open as planned."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, worth reading, number {n}</a>' for n in range(9)
)
READER_COMMENTS = (
    "<p>Well, I think, honestly, that this, too, is wrong, and I'll say why.</p>" * 6
)

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside>{READER_COMMENTS}</aside><footer>{READER_COMMENTS}</footer>",
    "named": f'<div id="topMenu">Home</div><div class="post has-sidebar">{BODY}'
    f'<div class="ad-slot">Buy</div></div><div id="comments">{READER_COMMENTS}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><p>All rights kept</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "split": f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div><ul>{LINKS}</ul></div><div><p>{SECOND_PARAGRAPH}</p></div>",
    "nested comments": f'<article>{BODY}<section class="comments"><article>{READER_COMMENTS}</article>',
    "link list inside": f"<article><p>{FIRST_PARAGRAPH}<ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</article>",
    "wrapped in a form": f"<form><main>{BODY}<form>Name, please<input></form></main></form>",
    "wrapper named like furniture": f'<div class="sidebar-layout"><main>{BODY}</main></div>',
    "unseen": f'<head><title>T</title><script>s="<p>x</p>"</script></head><div>{BODY}'
    "<!-- <p>c</p> -->"
    '<p hidden>h</p><p style="display: none">n</p><button>Go</button><![bad]></div>',
    "inline advert": f'<div>{BODY}<ins class="ads">Buy now, pay later</ins></div>',
    "parts": f'<div id="story"><div class="a">{FIRST_PARAGRAPH}</div><div class="b">{SECOND_PARAGRAPH}</div></div>End',
    "cut off": f'<div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<a href="/nex',
    "deep": "<div>" * 20_000 + BODY,
}


@pytest.mark.parametrize("layout", PAGES)
def test_removes_boilerplate(layout):
    assert (
        extract_main_text(PAGES[layout]) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_all_article_blocks_in_order(container):
    page = (
        f"<nav>{LINKS}</nav><{container}><h1> Caf&eacute; &amp;\n&#x1F6F5; </h1><p>Yes.</p>"
        f"<blockquote>{BODY}<p>{THIRD_PARAGRAPH}</p></blockquote>"
        '<ul><li>o<i>n</i>e<li>see <a href="/">this</a> too'
        f"</ul>loose<br>text<table><tr><th>a<td>b</table></{container}><div>Imprint</div>"
    )
    expected_blocks = [
        "Café & 🛵",
        "Yes.",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
        "one",
        "see this too",
        "loose text",
        "a",
        "b",
    ]
    assert extract_main_text(page) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html></html>",
        f"<ul>{LINKS}</ul>",
        '<div class="cookie-notice">Accept</div>',
    ],
)
def test_returns_empty_text_for_page_without_article(page):
    assert extract_main_text(page) == ""


@pytest.mark.parametrize(
    "piece", ["<a ", "<!-->", "<!--", '<p a="', "</", "<?", "<script ", "<svg/>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert extract_main_text(f"<P TITLE='a > b'>1 < 2</P>{piece * 100_000}") == "1 < 2"


def test_prefers_titled_article_over_longer_comments_with_obfuscated_classes():
    comments = f'<div class="k3"><b>Ann</b><p>{THIRD_PARAGRAPH}</p></div>' * 6
    page = (
        f'<body><div class="q1"><h1>Site</h1></div><div class="z8"><p>{THIRD_PARAGRAPH}</p></div>'
        f'<div class="x7"><h1>Flood</h1>{BODY}</div><div class="m2">{comments}</div><p>{THIRD_PARAGRAPH}</p>'
    )
    assert (
        extract_main_text(page) == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_keeps_headings_with_boilerplate_like_attributes():
    page = f'<div><h2 id="social-ads" class="header">&#{"0" * 5000}65;&#{"9" * 5000};</h2>{BODY}'
    assert (
        extract_main_text(page) == f"A\ufffd\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_extracted_text_matches_article_element_on_sample_pages(spark):
    data_dir = get_sample_data_dir("sf0.01")
    pages = collect_sorted_by_id(read_corpus(spark, data_dir, "pages"))
    for page, actual in zip(
        pages, collect_sorted_by_id(html_extraction(spark, data_dir)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected_text = "\n\n".join(filter(None, blocks))
        assert actual == (page.page_id, page.url, expected_text, len(expected_text))
