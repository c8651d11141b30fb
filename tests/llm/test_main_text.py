"""All HTML pages in this module, including reader comments and malformed markup, are synthetic test data."""

import html
import re
import time

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import collect_column, make_text, with_extra_columns
from tillflow.llm.main_text import extract_main_text
from tillflow.llm.markup import extract_text_lines
from tillflow.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, html string"
FIRST = make_text(40, 1)
SECOND = make_text(30, 2)
NOISE = make_text(25, 3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}</aside>",
    "telling names": f"<div id=cookieNotice>{NOISE}</div><div class=post>{BODY}</div><div class=side-ad>{NOISE}</div>",
    "other names": f"<div class=a>{MENU}</div><div class=b>{NOISE}</div><div class=c>{BODY}</div><div>{NOISE}</div>",
    "no names": f"<div>{MENU}</div><div>{NOISE}</div><div>{BODY}</div><div><p>{NOISE}</p><p>(c) Site</p></div>",
    "loose text around": f"<p>We use cookies.</p><div class=c>{BODY}</div><p>All rights reserved.</p>",
    "table": f"<table><tr><td>{MENU}<p>{NOISE}<td>{BODY}<td>{NOISE}<tr><td colspan=3>(c) Site</table>",
    "long comments": f"<main><article>{BODY}</article><section>{f'<article>{NOISE}</article>' * 20}</section></main>",
    "plain comments": f"<div class=c>{BODY}</div><div class=d>{f'<div class=e><b>Ann</b><p>{NOISE}</div>' * 30}</div>",
    "comments inside": f"<article>{BODY}<section id='comments'><h2>Replies</h2><p>{NOISE}</p></section></article>",
    "ad inside": f"<div><h1>Title</h1><p>{FIRST}<div class=ad>{NOISE}</div><p>{SECOND}<form>Mail</form><p>End.</div>",
    "own header": f"<article><header><h1><a href=/>Title</a></h1></header>"
    f"<div><p>{FIRST}<p>{SECOND}<p>End.</div></article>",
    "headline apart": f"<div class=t><h1>Title</h1></div><div class=c><p>{FIRST}<p>{SECOND}<p>End.</div>",
    "paragraphs as boxes": f"<div class=c><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div><div>End.</div></div>",
    "sections": f"<div class=c><h1>Title</h1><section><p>{FIRST}</section><section><p>{SECOND}<p>End.</section></div>",
    "split by an advert": f"<div class=c><h1>Title</h1><p>{FIRST}</div><div class=z>Buy!</div>"
    f"<div class=c><p>{SECOND}<p>End.</div>",
    "flat": f"<div>{NOISE}</div>{BODY}<div>{NOISE}</div><div class=q><p>Ann<p>{NOISE}</div>",
    "line breaks": f"<div>{NOISE}</div><div><b>Title</b><br>{FIRST}<br><br>{SECOND}<br>End.</div><div>(c) Site</div>",
    "nested articles": f"<article>{BODY}<article><p>{NOISE}</article></article>",
    "named header": f"<div class=c><div class=post-header><h1>Title</h1></div><p>{FIRST}<p>{SECOND}<p>End.</div>",
    "last section": f"<div class=c><h1>Title</h1><p>{FIRST}<section><p>{SECOND}<p>End.</section></div>",
    "plain parts": f"<main><h1>Title</h1><div class=a><p>{FIRST}</div><div><p>{SECOND}<p>End.</div></main>",
    "generated names": f"<div class=c3ad9><h1>Title</h1><p id=7ad2f>{FIRST}<p class=ad2>Buy!<p>{SECOND}<p>End.</div>",
    "deep box": f"<div class=c><h1>Title</h1><p>{FIRST}</p><div><div><p>{SECOND}</div></div><p>End.</div>",
    "wrappers": f"<form><div class='page has-sidebar'><div>{BODY}</div><div class=sidebar>{NOISE}</div></div></form>",
    "unseen": f"<div>{BODY}<p hidden>{NOISE}</p><svg><text>x</text></svg><!-- <p>x --><noscript>No</noscript></div>",
}


def extract_texts(spark, pages):
    return collect_column(
        extract_main_text(make_df(spark, PAGES_SCHEMA, enumerate(pages))),
        "text",
        "page_id",
    )


def test_extracts_article_from_each_layout(spark):
    head = "<!doctype html><html><head><title>Site</title><script>x='</p><p>' < 1</script></head><body>"
    pages = [
        f"{head}{layout}<footer>{NOISE}</footer></body></html>"
        for layout in LAYOUTS.values()
    ]
    assert dict(zip(LAYOUTS, extract_texts(spark, pages))) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_decodes_entities_once_and_adds_spaces_only_at_block_boundaries(spark):
    page = """<ARTICLE><P title="a>b">  un<b>broken</b>\n\t&amp;lt; &#233;&#x41;&nbsp;1 < 2<br>next
        <ul><li>one<li>two <a href=x>link</a> too</ul><p><a href=y>All link.</a></ARTICLE>"""
    assert extract_texts(spark, [page]) == [
        "unbroken &lt; éA 1 < 2 next one two link too All link."
    ]


def test_handles_missing_article_and_malformed_markup(spark):
    expected_by_page = {
        f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
        f"<div>{MENU}</div><div class=z>(c) Site</div>": "",
        "just text": "just text",
        f"{MENU}<div class=t><h1>Title</h1></div><div class=c>Short.</div>": "Title Short.",
        "<p>cut <a href='x": "cut",
        "<p>open</div></b><script>never closed": "open",
        f"<p>&#{'9' * 5000};": "�",
    }
    assert extract_texts(spark, expected_by_page) == list(expected_by_page.values())


def test_handles_edge_case_rows(spark):
    long_html = f"<article>{f'<p>{FIRST}' * 10_000}</article>"
    pages_df = with_extra_columns(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(1, None), (2, ""), (None, BODY), (3, long_html), (3, long_html)],
        ),
        "text",
        "url",
    )
    long_text = " ".join([FIRST] * 10_000)
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, ARTICLE),
        (1, ""),
        (2, ""),
        (3, long_text),
        (3, long_text),
    ]
    assert result_df.columns == pages_df.columns
    assert extract_texts(spark, []) == []


def test_parses_pathological_markup_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<b>",
        "</b>",
        "<div>x",
        "<script ",
        "&#0",
        "<p><b>",
    ):
        extract_text_lines(fragment * 20_000)
    assert time.process_time() - start_time < 3


def test_query_extracts_articles_from_sample_data(spark, data_root):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, f"{data_root}/sf0.01")) == expected
