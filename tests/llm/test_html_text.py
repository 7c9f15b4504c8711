"""Tests for main text extraction, using synthetic sites with known article text."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapetalk.llm import queries
from tapetalk.llm.html_text import describe_wrapper, extract_main_text, infer_wrappers
from tapetalk.llm.kernels.main_slots import MainTextExtractor
from tapetalk.llm.kernels.page_tokens import PageParser
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import parametrize_concurrently

# Only the first layout identifies its sections with semantic HTML.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside></article><section id="comments">{comments}</section></main>
        <form><label>Name</label><input></form><footer>{advert}</footer>""",
    "boxes": """<div class="a">{menu}</div><div class="b">We use biscuits.</div><div class="c"><div class="d">
        <h1>{title}</h1>{body}<div class="e">Tell your friends!</div><div class="f">{menu}</div></div>
        <div class="g">{comments}</div></div><div class="h">{advert}</div>""",
    "one_box": """<div>{menu}</div><div class="x1"><h1>{title}</h1>{body}{comments}</div><div>{advert}</div>""",
    "headline_apart": """<h1>{title}</h1><div class="k">{advert}</div><div class="m">{body}</div>{menu}""",
    "grid": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</tr><tr><td>All rights kept.</table>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)

    def generate_words(count: int) -> str:
        return plain.generate_text(rng.getrandbits(32), count)

    title, blocks, body = generate_words(5), [], ""
    for tag in [
        "p",
        *rng.choices(["p", "p", "p", "h2", "blockquote", "ul"], k=rng.randint(1, 9)),
    ]:
        texts = (
            [generate_words(6) for _ in range(rng.randint(1, 3))]
            if tag == "ul"
            else [generate_words(rng.randint(20, 60))]
        )
        body += (
            f"<{tag}>{'<li>'.join(['', *texts]) if tag == 'ul' else texts[0]}</{tag}>"
        )
        blocks += texts
    menu = f"<ul>{''.join(f'<li><a href=/>{generate_words(1)}</a>' for _ in range(rng.randint(2, 5)))}</ul>"
    comment_template = "<div class='z'><div class='y'>{}</div><p>{}</p></div>"
    comments = "".join(
        comment_template.format(generate_words(2), generate_words(50))
        for _ in range(rng.choice([0, 1, 3, 12]))
    )
    page = LAYOUTS[layout].format(
        menu=menu, title=title, body=body, advert=generate_words(12), comments=comments
    )
    return (
        f"<html><head><title>{title}</title></head><body>{page}</body></html>",
        " ".join([title, *blocks]),
    )


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "text", "wrapper", "shape", "lane", "a.b")}
    )


SITE_PAGES = [
    (n, f"https://{name}.test/{n}", *make_page(name, n))
    for name in LAYOUTS
    for n in range(30)
]


def extract_single_page(page: str) -> str:
    parser = PageParser()
    return MainTextExtractor(parser.read(page)[0]).main_text(
        *parser.read(page, marked=True)
    )


@parametrize_concurrently(LAYOUTS)
def test_extracts_articles_without_boilerplate(name, strained):
    pages = [page for page in SITE_PAGES if f"//{name}." in page[1]]
    result_df = extract_main_text(make_pages_df(strained, [page[:3] for page in pages]))
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in pages])


def test_pages_exceeding_wrapper_size_limit_are_aligned_during_extraction(spark):
    pages = [page for page in SITE_PAGES if "//semantic." in page[1]]
    result_df = extract_main_text(
        make_pages_df(spark, [page[:3] for page in pages]), max_terms=1
    )
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in pages])


@parametrize_concurrently(["boxes", "one_box", "grid"])
def test_wrapper_built_in_parts_extracts_same_articles(name, spark):
    pages = [page for page in SITE_PAGES if f"//{name}." in page[1]]
    result_df = extract_main_text(
        make_pages_df(spark, [page[:3] for page in pages]), max_terms=1
    )
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in pages])


def test_detects_multiple_large_templates_per_host(spark):
    pages, expected = [], []
    for n, template_id in enumerate("aaaaaabbbccc"):
        url = f"http://large.test/{n}"
        title = plain.generate_text(n, 5)
        body = plain.generate_text(100 + n, 40)
        boilerplate_html = "".join(
            f"<div class='{template_id}{i // 26}{chr(97 + i % 26)}'>fixed</div>"
            for i in range(550)
        )
        article_html = f"<div class='{template_id}'><h1>{title}</h1><p>{body}</p><div class='e'>Tell your friends!</div></div>"
        pages.append((n, url, boilerplate_html + article_html))
        expected.append((n, url, f"{title} {body}"))
    assert_same_rows(extract_main_text(make_pages_df(spark, pages)), expected)


def test_infers_slots_and_optional_and_repeated_groups_from_mismatches(spark):
    pages = [
        (1, "http://Shop.test:80/a", "<h1>Books</h1><h2>Ann</h2><dl><dt>One<dd>1</dl>"),
        (
            2,
            "https://shop.test?b",
            "<h1>Books</h1><h2>Bo</h2><p>New!<dl><dt>Two<dd>2<dt>Three<dd>3</dl>",
        ),
    ]
    ((host, wrapper),) = infer_wrappers(make_pages_df(spark, pages)).collect()
    expected = "<h1>#fixed</h1><h2>#slot</h2>(<p>#fixed</p>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>"
    assert (host, describe_wrapper(wrapper)) == (
        "shop.test",
        f"<page>{expected}</page>",
    )


SINGLE_PAGE_CASES = {
    "references": (
        "<p>a&amp;lt;b &eacute;&#x1F600;&nbsp; &unknown; 1 < 2</p>",
        "a&lt;b é😀 &unknown; 1 < 2",
    ),
    "inline": (
        "<p>un<b>bro</b>k<!-- <p>x -->en<br>next\n\t<a href='>'>link</a> text",
        "unbroken next link text",
    ),
    "scripts": (
        "<P>a<SCRIPT>'</p>'</SCRIPT >b<style>p{}</style><p hidden>c</p><p>d<script>never closed",
        "ab d",
    ),
    "unclosed": (
        "<article><p><b>one<br><p>two<ul><li>three<li>four</article></div>after",
        "one two three four",
    ),
    "cut_off": ("<article><p>one</p><p class='tw", "one"),
    "bare_text": (" just words ", "just words"),
    "only_furniture": (
        "<nav>Home</nav><div class='cookie-notice'>Accept?</div><footer>Us</footer>",
        "",
    ),
    "page_in_a_form": (
        "<form><div><h1>Title</h1><p>text</p><button>Send</button></div></form>",
        "Title text",
    ),
    "a_table_in_the_article": (
        "<article><p>See:<table><tr><td>a<td>b<tr><td>c<td>d</table></article>",
        "See: a b c d",
    ),
    "deep": ("<div>" * 5000 + "deep<nav>menu</nav>down" + "</div>" * 5000, "deep down"),
    "long": (
        "<article>" + "<p>a</p><h2>b</h2><p>c</p><pre>d</pre>" * 5000,
        " ".join(["a b c d"] * 5000),
    ),
}


@pytest.mark.parametrize("name", SINGLE_PAGE_CASES)
def test_extracts_article_from_single_page(name):
    page, article = SINGLE_PAGE_CASES[name]
    assert extract_single_page(page) == article


def test_returns_text_for_every_edge_case_row(spark):
    duplicate = (
        1,
        "http://copies.test/",
        "<div class='a'><p>the same</p><p>everywhere</p></div>",
    )
    pages = [
        duplicate,
        duplicate,
        duplicate,
        (None, None, "<p>one"),
        (2, "", "<p>two"),
        (3, "not a url", None),
        (3, None, ""),
    ]
    texts = 3 * ["the same everywhere"] + ["one", "two", "", ""]
    expected = [(*page[:2], text) for page, text in zip(pages, texts, strict=True)]
    assert_same_rows(extract_main_text(make_pages_df(spark, pages)), expected)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_full_article_from_duplicate_pages(spark):
    template = "<article><h1>{}</h1><p>{}</p>{}</article>"
    page_with_quote = template.format("Title", "Body", "<blockquote>Quote</blockquote>")
    distinct_pages = [
        (template.format(f"Title {n}", f"Body {n}", ""), f"Title {n} Body {n}")
        for n in range(4)
    ]
    pages_by_host = {
        "copies": 3 * [(template.format("Title", "Body", ""), "Title Body")],
        "crowded": distinct_pages
        + [(f"<!-- {n} -->{page_with_quote}", "Title Body Quote") for n in range(8)],
        "adverts": distinct_pages
        + [
            (f"<div class='ad'>Offer {n}</div>{page_with_quote}", "Title Body Quote")
            for n in range(8)
        ],
        "retitled": [
            (template.format(f"Title {n}", "Body", ""), f"Title {n} Body")
            for n in range(3)
        ],
    }
    pages = sorted(
        (n, f"http://{host}.test/{n}", *page)
        for host in pages_by_host
        for n, page in enumerate(pages_by_host[host])
    )
    result_df = extract_main_text(make_pages_df(spark, [page[:3] for page in pages]))
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in pages])


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
            ).split()
        )

    pages = collect_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
