"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest

from samplekin.llm import queries
from samplekin.llm.tables import read_table
from samplekin.llm.webpages import extract_main_text, main_text
from samplekin.llm.webpages.line_blocks import find_dense_regions
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)

ONE, TWO, THREE, ASIDE = (generate_text(seed, 40) for seed in range(4))
LINKS = "<ul>" + '<li><a href="/x">Another page</a>' * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>Title</h1></header>
        <p>{ONE}<div class="ad-slot">{ASIDE}</div><section><p>{TWO}</section><div><p>End.</div>
        <footer>{ASIDE}</footer></article>
        <section id="comments"><article><p>{ASIDE * 9}</article></section></main>
        <aside><p>{ASIDE}</aside><form><label>{ASIDE}</label></form>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieBanner">{ASIDE}</div>
        <div id="header">Site</div>
        <div class="post"><h1>Title</h1><div class="text"><p>{ONE}</p></div>
        <div class="text"><p>{TWO}<p>End.</div>
        </div><div class="sidebar"><p>{ASIDE}</p></div><div class="comment-list"><p>{ASIDE * 9}</p></div>""",
    "nameless boxes": f"""<div>{LINKS}</div><div>We use biscuits.</div><div><h1>Title</h1></div>
        <div><p>{ONE}</p><p>{TWO}</p><p>End.</p></div><div><p>{ASIDE}</p><p>{THREE}</p><p>{ASIDE}</p></div>
        <div>© Nobody</div>""",
    "a box per paragraph": f"<div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div><div>End.</div></div>{LINKS}",
    "links in the middle": f"<article><h1><a href=/>Title</a></h1><p>{ONE}<p>{TWO}{LINKS}<p>End.</article>",
    "wrapped in a form": f"""<form><div><h1>Title</h1><p>{ONE}<p>{TWO}<p>End.</div>
        <div class=menu>Home</div></form>""",
    "teasers": f"""<article><h2>Other</h2><p>{ASIDE}</article>
        <article><h1>Title</h1>{ONE}<br>{TWO}<p>End.</article>""",
    "a misnamed wrapper": f"""<header><h1>Site</h1></header><div class="page sidebar-left"><h1>Title</h1>
        <p>{ONE}<p>{TWO}<p>End.</p><div class="sidebar"><p>{ASIDE}</div></div>""",
    "a banner with a headline": f"""<div class="banner"><h1>Site</h1><p>{ASIDE * 9}</div>
        <div><h1 id="social-notice">Title</h1><p>{ONE}<p>{TWO}<p>End.</div>""",
    "sections": f"""<main><h1>Title</h1><section id=intro><p>{ONE}</section>
        <section id=method><p>{TWO}<p>End.</section></main><div><p>{ASIDE}</div>""",
    "parts of a post": f"""<div class=post><h1>Title</h1>
        <div class=lead>{ONE}</div><div class=outro><p>{TWO}<p>End.</div><div class=likes>3 likes</div></div>
        <div class=other><p>{ASIDE}</div>""",
    "a topic that sounds like furniture": f"""<article><h1>Title</h1><p>{ONE}
        <section id="related-work"><p>{TWO}<p>End.</section><div class="related-posts"><p>{ASIDE}</div>
        <div class="share-everywhere">Tell a friend</div></article>""",
    "a table": f"""<table><tr><td>Home | News | About<tr><td>We use biscuits. {ASIDE}
        <tr><td><h1>Title</h1>{ONE}<br>{TWO}<p>End.</td><tr><td>Copyright Nobody</table>""",
    "a table of data at the end": f"""<div><h1>Title</h1><p>{ONE}<table><tr><td>{TWO}<td>End.</table></div>
        <div>Imprint</div>""",
    "no boxes": f"<title>Tab</title>{LINKS}<h1>Title</h1><p>{ONE}<p>{TWO}<p>End.{LINKS}<p>© Nobody",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}\nEnd."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&#33; &#x1F600;\n\t c</p>", "a &lt; b! 😀 c"),
        (
            "<p>un<b>bro</b>ken, with <a href=x>a link</a> inside it</p>",
            "unbroken, with a link inside it",
        ),
        (
            '<script>let s = "<p>no</p>"</script><!-- <p>no --><p title="a > b">1 < 2',
            "1 < 2",
        ),
        (
            '<pre><code>x = 1 <span class="token comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        ('<p>The price <span class="share-price">42</span> rose', "The price 42 rose"),
        ("<P>text<SCRIPT>never closed", "text"),
        (
            "<p>before <button>Like</button> after <span hidden>no</span>",
            "before after",
        ),
        ('<script src="x"/></div></p><svg/>stray', "stray"),
        (f"<p>&#{'9' * 5000};", "�"),
        (f"<nav>{ONE}</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_markup_is_stripped(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_dense_regions_match_naive_sliding_window(window):
    rng = random.Random(window)
    for _ in range(200):
        lengths = rng.choices([0, 0, 0, 7, 90], k=rng.randrange(30))
        expected = {}
        window_sums = []
        for end in range(len(lengths) + window):
            if total := sum(lengths[max(end - window + 1, 0) : end + 1]):
                window_sums.append(total)
            elif window_sums:
                (
                    expected[range(end - len(window_sums), end - window + 1)],
                    window_sums,
                ) = (max(window_sums), [])
        assert find_dense_regions(lengths, window) == expected


def test_density_threshold_determines_article_boundaries():
    parts = ["Posted today", ONE, "A short aside", TWO, "Thanks for reading"]
    page = "<main>" + "".join(
        f"<div id=part{n}>{part}</div>" for n, part in enumerate(parts)
    )
    assert main_text(page).split("\n") == parts[1:4]
    assert main_text(page, surge=15).split("\n") == parts[1:]


def test_tied_candidates_resolve_to_first():
    assert main_text(f"<div><p>{ONE}</div><div><p>{ONE[::-1]}</div>") == ONE


def test_extract_main_text_handles_edge_cases(spark):
    paragraphs = [generate_text(i, 10) for i in range(5_000)]
    expected = {
        None: "",
        "": "",
        "plain": "plain",
        "<div>" * 20_000 + "deep": "deep",
        "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    pages_df = spark.createDataFrame(
        [(None, page) for page in [*expected, "plain"]], "page_id long, html string"
    )
    actual = extract_main_text(
        add_conflicting_columns(pages_df, "text", "n_chars")
    ).collect()
    assert len(actual) == 6 and conflicting_columns_preserved(actual)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(expected[row.html]))
        for row in actual
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_table(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, data_dir).collect()
    } == expected


def test_extracts_sample_articles_without_semantic_tags_or_attributes(spark, data_dir):
    def strip_semantic_markup(page):
        return re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav|section)\b[^>]*>",
            r"<\1div>",
            page,
        )

    pages = [page.html for page in read_table(spark, data_dir, "pages").collect()]
    assert sum(
        main_text(strip_semantic_markup(page)) == main_text(page) for page in pages
    ) >= 0.95 * len(pages)
