import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickscore.llm import page_blocks as reading
from clickscore.llm import tables
from clickscore.llm.host_counts import window_digests
from clickscore.llm.html_extraction import extract_main_text
from clickscore.llm.page_blocks import parse_page_blocks
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import bag, random_text, with_clashing_columns

# Synthetic templates for five sites, ranging from fully semantic markup to none.
SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><script>var a = "</p>";</script>
<body class="has-sidebar"><header><h1>The Daily Test</h1></header><nav><a href=/>Home</a></nav>
<div class="cookieBanner">{noise}</div><main><article><header><h1>{title}</h1></header>{body}
<div class="ad-slot">{noise}</div><form><p>{noise}<input></form>
<section id="comments"><article><p>{noise}</p></article></section></article>
<article><a href="/next">{noise}</a></article></main>
<aside>{noise}</aside><footer>{noise}</footer>"""
NAMED_CLASSES_TEMPLATE = """<body><div id="header">{noise}</div><div class="wrap"><h1>{title}</h1>
<div class="entry-content">{body}</div><div class="sidebar"><p>{noise}</div></div>
<div class="comment"><p>{noise}</p></div>"""
OPAQUE_CLASSES_TEMPLATE = """<div class=k1><div class=k2>{noise}</div><div class=k3><h1>{title}</h1>
<div class=k4>{body}</div>
<div class=k5><h3>What our readers say</h3>{comments}</div></div></div>""".replace(
    "{comments}", "<div class=k6><b>A reader</b><p>{noise} {noise}</p></div>" * 9
)
TABLE_LAYOUT_TEMPLATE = """<table><tr><td><a href=/>Home</a><p>{noise}<td><h1>{title}</h1>{body}<td><p>{noise}
<tr><td>Best viewed in any browser at all.</table>"""
BARE_TEMPLATE = """<body><div><a href="/a">News</a> <a href="/b">{noise}</a></div>
<p>We use small files to remember you, and by staying you agree.</p><h1>{title}</h1>{body}
<p>All rights are reserved by the owners of this site.</p>"""


def make_site_pages(template, host, n_pages):
    """Return input ``(id, url, html)`` rows and expected ``(id, url, article text)`` rows."""
    rng = random.Random(host)
    pages, articles = [], []
    for page_id in range(n_pages):
        title = random_text(rng, 5)
        paragraphs = [
            random_text(rng, rng.choice([2, 15, 40, 90]))
            for _ in range(rng.randint(1, 5))
        ]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        url = f"https://{host}/{page_id}"
        pages.append(
            (
                page_id,
                url,
                template.format(title=title, body=body, noise=random_text(rng, 12)),
            )
        )
        articles.append((page_id, url, "\n\n".join([title, *paragraphs])))
    return pages, articles


def run_extraction(spark, pages, **options):
    pages_df = create_small_dataframe(
        spark, pages, "page_id long, url string, html string"
    )
    return bag(extract_main_text(with_clashing_columns(pages_df), **options))


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;lt; b&#33; <b>bo</b>ld\n\t x<br>y<p>next",
            ["a &lt; b! bold x y", "next"],
        ),
        ("<P title='a>b'>one</P ><!-- <p>no --><STYLE>p{}</STYLE>two", ["one", "two"]),
        (
            "1 < 2 and 3 > 2</span><li>a<li>b<script>never closed",
            ["1 < 2 and 3 > 2", "a", "b"],
        ),
        ("<p>text <button>Like</button>goes on<p> &nbsp; <p", ["text goes on"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ('<a href="' * 20_000, []),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
    ],
    ids=[
        "references",
        "attributes",
        "stray",
        "inline-furniture",
        "deep",
        "unclosed",
        "number",
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_page_blocks(html)] == texts


def test_main_element_is_not_boilerplate_regardless_of_wrapper_class():
    blocks = parse_page_blocks(
        '<div class="content-sidebar-wrap"><main>text</main><p>links</div>'
    )
    assert [block.furniture for block in blocks] == [False, True]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_extracts_articles_from_multiple_hosts_with_sharding(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    page_counts = {
        SEMANTIC_TEMPLATE: 20,
        NAMED_CLASSES_TEMPLATE: 2,
        OPAQUE_CLASSES_TEMPLATE: 60,
        TABLE_LAYOUT_TEMPLATE: 9,
        BARE_TEMPLATE: 200,
    }
    sites = [
        make_site_pages(template, f"{i}.test", page_counts[template])
        for i, template in enumerate(page_counts)
    ]
    pages, articles = (sum(parts, []) for parts in zip(*sites))
    assert run_extraction(spark, pages, shard_pages=30) == Counter(articles)


def test_unmarked_boilerplate_is_not_detected_across_hosts(spark):
    pages = [
        make_site_pages(BARE_TEMPLATE, f"host{n}.test", 1)[0][0] for n in range(10)
    ]
    assert all(
        "All rights are reserved" in text for _, _, text in run_extraction(spark, pages)
    )


def test_removes_sitewide_notice_but_keeps_shared_quotation(spark):
    template = "<article><h1>{title}</h1>{body}<p>Tell your friends about us!"
    pages, articles = make_site_pages(template, "a.test", 20)
    quotation = "A saying that a third of the articles happen to quote."
    for i in range(0, 20, 3):
        pages[i] = (*pages[i][:2], f"{pages[i][2]}<p>{quotation}")
        articles[i] = (*articles[i][:2], f"{articles[i][2]}\n\n{quotation}")
    assert run_extraction(spark, pages) == Counter(articles)


@pytest.mark.parametrize(
    "template",
    [SEMANTIC_TEMPLATE, NAMED_CLASSES_TEMPLATE, OPAQUE_CLASSES_TEMPLATE],
    ids=["semantic", "named", "opaque"],
)
def test_keeps_article_duplicated_within_host(spark, template):
    [(_, url, html)], [(_, _, text)] = make_site_pages(template, "a.test", 1)
    pages = [(n, url, f"<!-- {n} -->{html}") for n in range(12)]
    assert run_extraction(spark, pages) == Counter((n, url, text) for n in range(12))


def test_removes_section_footers_on_large_host(spark):
    pages, articles = make_site_pages(BARE_TEMPLATE, "a.test", 600)
    for step, start in [(8, 0), (20, 1), (60, 2)]:
        footer = random_text(random.Random(step), 40)
        for i in range(start, 600, step):
            pages[i] = (*pages[i][:2], f"{pages[i][2]}<p>{footer} {i}")
    assert run_extraction(spark, pages, shard_pages=30) == Counter(articles)


@pytest.mark.parametrize("n_notices, stays", [(184, False), (176, True)])
def test_boilerplate_threshold_uses_host_level_frequency(spark, n_notices, stays):
    pages, articles = make_site_pages("<article><h1>{title}</h1>{body}", "a.test", 200)
    notice = "Tell your friends about us!"
    for i in range(n_notices):
        pages[i] = (*pages[i][:2], f"{pages[i][2]}<p>{notice}")
        articles[i] = (*articles[i][:2], articles[i][2] + f"\n\n{notice}" * stays)
    assert run_extraction(spark, pages, shard_pages=20) == Counter(articles)


def test_sharding_preserves_output_with_duplicate_and_empty_pages(spark):
    pages = make_site_pages(BARE_TEMPLATE, "a.test", 20)[0]
    pages += [
        (n, pages[0][1], f"{pages[0][2]}<p>A late addition.") for n in range(20, 60)
    ]
    pages += [(n, "//b.test", None if n % 2 else "word") for n in range(12)]
    assert run_extraction(spark, pages, shard_pages=2) == run_extraction(spark, pages)


@pytest.mark.parametrize(
    "template", [BARE_TEMPLATE, OPAQUE_CLASSES_TEMPLATE], ids=["bare", "opaque"]
)
def test_duplicate_article_on_large_host_is_not_section_boilerplate(spark, template):
    pages, articles = make_site_pages(template, "a.test", 300)
    rng = random.Random(0)
    title = random_text(rng, 5)
    body = random_text(rng, 80)
    for n in range(300, 315):
        html = template.format(
            title=title, body=f"<p>{body}", noise=random_text(rng, 12)
        )
        pages.append((n, "//a.test", html))
        articles.append((n, "//a.test", f"{title}\n\n{body}"))
    assert run_extraction(spark, pages) == Counter(articles)


def test_handles_edge_case_rows_and_very_long_page(spark):
    paragraphs = [f"paragraph {n} " + "word " * 40 + "end" for n in range(20_000)]
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "bare"),
        (None, "no url", "bare"),
    ]
    pages.append((3, "//a.test", "<article><p>" + "<p>".join(paragraphs)))
    texts = ["", "", "bare", "bare", "\n\n".join(paragraphs)]
    assert run_extraction(spark, pages) == Counter(
        (*page[:2], text) for page, text in zip(pages, texts)
    )
    assert not run_extraction(spark, [])


def test_repeated_attributes_are_parsed_once(monkeypatch):
    read_attributes = reading._read_attributes
    calls = []
    monkeypatch.setattr(
        reading,
        "_read_attributes",
        lambda text: calls.append(text) or read_attributes(text),
    )
    for _ in range(3):
        blocks = parse_page_blocks('<div class="promo of-the-day">Buy</div><p>Text')
        assert [block.furniture for block in blocks] == [True, False]
    assert calls.count(' class="promo of-the-day"') == 1


def test_window_digests_match_iff_tokens_match():
    words = [
        b"a" * size + suffix for size in range(26) for suffix in (b"a", b"b", b"\0")
    ]
    words += [b"12345678abcdefgh", b"abcdefgh12345678"]
    tokens = random.Random(0).choices(words, k=30_000)
    digests = window_digests(pa.array(tokens), np.arange(len(tokens) - 1), 2).tolist()
    windows = list(zip(tokens, tokens[1:]))
    assert len(set(digests)) == len(set(windows)) == len(set(zip(digests, windows)))
    assert not len(window_digests(pa.array([], pa.binary()), np.arange(0), 5))
