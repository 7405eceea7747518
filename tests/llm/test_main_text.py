"""Article text from made-up pages: by markup, and by repetition across a site."""

from __future__ import annotations

import pytest

from tallyspark.llm.main_text import count_runs, in_runs, main_text, page_blocks
from tests.llm.corpora import prose

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div id="cookie-notice">We use cookies</div><article><header><h1>Title &amp; more</h1></header>
<p>First  para&eacute;<br>goes <b>bo</b>ld.<p class="ad">Buy</p><p>Second &lt;tag&gt; <!-- no --> 2 < 3</p>
<form>Mail <input name=q></form><section class="comments"><p>Nice!</p></section><table><tr><td>a<td>b</table></article>
<aside>Related</aside><div class="reader-comments"><article>Agreed</article></div><footer>&copy; site</footer>"""


def texts(spark, pages, **options):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS host")
    return {r.page_id: (r.text, r.n_chars) for r in main_text(rows, **options).collect()}


def test_marked_article_and_odd_pages(spark):
    want = "Title & more\n\nFirst paraé goes bold.\n\nSecond <tag> 2 < 3\n\na b"
    found = texts(spark, [(1, "http://a/1", PAGE), (2, None, None), (3, "??", ""), (4, "http://a/2", "<nav>only menu"),
                          (5, "http://a/3", "plain &am text")])
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("plain &am text", 14)}
    assert texts(spark, []) == {}


@pytest.mark.parametrize("block_pages", [1000, 8])
def test_unmarked_pages_lose_what_the_site_repeats(spark, block_pages):
    frame, foot = " ".join(prose(1, 12)), " ".join(prose(2, 12))
    own = {i: " ".join(prose(100 + i, 30)) for i in range(40)}
    pages = [(i, f"http://www.b.com/{i}", f"<div>{frame}</div><div><p>{own[i]}</p></div><div>{foot}</div>") for i in own]
    found = texts(spark, pages, block_pages=block_pages)
    assert {i: t for i, (t, _) in found.items()} == own


@pytest.mark.parametrize("block_pages", [1000, 4])
def test_copies_of_a_page_do_not_erase_it(spark, block_pages):
    frame = " ".join(prose(1, 12))
    own = {i: " ".join(prose(100 + min(i, 15), 30)) for i in range(30)}  # half of the rows are one page
    pages = [(i, f"http://d/{i % 20}", f"<div>{frame}</div><p>{own[i]}") for i in own]
    assert {i: t for i, (t, _) in texts(spark, pages + pages[:1] * 3, block_pages=block_pages).items()} == own


def test_text_on_few_pages_of_a_large_site_is_cut(spark):
    notice = " ".join(prose(1, 12))
    own = {i: " ".join(prose(100 + i, 30)) for i in range(60)}
    pages = [(i, f"http://e/{i}", f"<p>{own[i]}" + f"<p>{notice}" * (i % 20 == 0)) for i in own]
    assert {i: t for i, (t, _) in texts(spark, pages, block_pages=3).items()} == own


@pytest.mark.parametrize("block_pages", [1000, 3])
def test_site_text_is_cut_from_main_but_quoted_passages_stay_in_articles(spark, block_pages):
    notice, passage = " ".join(prose(1, 12)), " ".join(prose(2, 12))
    own = {i: " ".join(prose(100 + i, 30)) for i in range(12)}
    marked = [(i, f"http://f/{i}", f"<article><p>{own[i]}<p>{passage}</article><div class='ad'>{passage}</div>") for i in own]
    # Every page lists the text of page 0; that does not make it site text.
    plain = [(100 + i, f"http://g/{i}", f"<nav>{own[0]}</nav><main><p>{own[i]}<p>{notice}</main>") for i in own]
    found = {i: t for i, (t, _) in texts(spark, marked + plain, block_pages=block_pages).items()}
    assert found == {i: f"{t}\n\n{passage}" for i, t in own.items()} | {100 + i: t for i, t in own.items()}


def test_whole_stories_beside_teasers_and_odd_attributes(spark):
    story, menu = " ".join(prose(3, 60)), " ".join(prose(4, 70))
    pages = {
        f"<main><p>{story}</main><article>Other story teaser</article>": story,
        f"<div>{story}</div><article>Other story teaser</article>": story,
        f'<article data-title="The hidden city" data-x="display: none">{story}</article>': story,
        f'<article><p class="byline">By Ann</p><p>{story}</p><p class="tags">city</p></article>': f"By Ann\n\n{story}\n\ncity",
        f"<article>{story}<p hidden>No</p><p aria-hidden='true'>No</p><p style='display:none'>No</p></article>": story,
    }
    # A longer text around an article that other pages have too is no article.
    short = {f"<div>{menu}</div><article>Short news {i}</article>": f"Short news {i}" for i in range(4)}
    found = texts(spark, [(i, "http://h/", page) for i, page in enumerate({**pages, **short})])
    assert [found[i][0] for i in range(9)] == [*pages.values(), *short.values()]


def test_articles_that_repeat_each_other_are_kept(spark):
    page = f"<nav>{' '.join(prose(1, 9))}</nav><article><p>{' '.join(prose(2, 40))}</p></article>"
    assert set(texts(spark, [(i, "http://c/", page) for i in range(9)]).values()) == {
        (" ".join(prose(2, 40)), len(" ".join(prose(2, 40))))}


def test_boilerplate_matches_brute_force():
    import numpy as np
    words = (prose(1, 10) + prose(2, 5) + prose(1, 10) + prose(3, 3) + prose(1, 10)[2:]) * 2
    pages = np.sort(np.arange(len(words)) % 5)
    want = [False] * len(words)
    starts = {}
    for i in range(len(words) - 5):
        if pages[i] == pages[i + 5]:
            starts.setdefault(tuple(words[i:i + 6]), []).append(i)
    for at in starts.values():
        if len({pages[i] for i in at}) >= 2:
            for i in at:
                want[i:i + 6] = [True] * 6
    runs, on_pages = count_runs(words, pages, run=6)
    assert in_runs(words, pages, runs[on_pages >= 2], run=6).tolist() == want and any(want)


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>Own text</div>',
    '<div class="content has-sidebar"><article>Own text</article></div>',
    '<div class="sidebar-right"><i>Menu</i><article>Own text</article></div>',
    '<article class="post category-social">Own text</article><div class="widget"><article>A longer teaser</article></div>',
    '<article id="share">Own text</article><div class="share">Send</div>',
    '<p>Own text<div class="related-posts"><article>Teaser</article></div>',
    '<p>Own text<div class="comments-area"><article>A remark longer than the text</article></div>',
])
def test_names_do_not_discard_the_article(page):
    blocks = page_blocks(page)
    assert [t for z, t in blocks if z == max(z for z, _ in blocks)] == ["Own text"]


def test_unclosed_markup_ends():
    assert page_blocks("a <b") == [(1, "a")]
    assert page_blocks("x<script>y") == page_blocks("x<!-- y") == [(1, "x")]
    assert page_blocks("<p title='q>z") != []
