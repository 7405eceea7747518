"""The article text of web pages, without what the site puts around it.

A page is cut into blocks of text. Markup sorts them: elements that sites use
for menus, notices, adverts, forms, comments and the like are furniture; text
inside an `article` or `main` element is the article. A class or id never
discards an article element, nor the page's main article with its wrapper.

Repetition then decides what the site put there. The pages of a host are dealt
into blocks of about `BLOCK_PAGES`. The text of a block is one stream of words,
whose suffixes are sorted by prefix doubling; suffixes that agree in their first
`RUN_WORDS` words are one run. The pages of each run are added up over all blocks
of the host, and runs on `LEAST_PAGES` or more pages are cut out: on pages that
mark no article, and in `main` elements if they repeat there. Inside a marked
article nothing is cut: articles repeat each other's titles and passages, and
adverts and menus quote them. Where a page marks only teasers as articles, the
text around them that no other page has is the longer, and it is the article.

Results per input row: a null or empty page, and one without an article, has
an empty text; pages without a usable address form one host; pages of a host
with equal content count once, and each gets the text of that content; an empty
table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import read_corpus, sent_if_small
from tallyspark.session import stage

RUN_WORDS = 8
LEAST_PAGES = 3
BLOCK_PAGES = 1000
# Unrepeated text outside an article that is so many times longer shows that the article is a teaser.
TEASER = 2

FURNITURE, BODY, MAIN, ARTICLE = range(4)
# Taken from the zone of text inside an element that only its name makes furniture.
NAMED = 4

# Elements whose content is never article text.
FURNITURE_TAGS = frozenset(
    "nav footer aside form button dialog menu noscript template select option svg canvas audio video object iframe"
    .split())
# Classes, ids and roles that name furniture, alone or in a compound with each other and `PLACE_NAMES`.
FURNITURE_NAMES = frozenset("""
    ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr hidden login masthead menu
    modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion
    recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription toolbar trending widget
""".split())
PLACE_NAMES = frozenset("""
    area bar block bottom box container form global head inline inner item items left links list main message
    mobile outer page panel placeholder posts primary reader right secondary section site slot text top unit user
    wrap wrapper
""".split())
# Articles under these names are readers' remarks, however long.
REMARK_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
# Elements that end the block of text before them.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul
""".split())
SPACE_TAGS = frozenset(["br", "td", "th"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?"
    r"|<[!?][^>]*>?", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")


def furniture_words(names: str) -> set[str]:
    """The words that make one of several names furniture: `has-sidebar` is none, `sidebar-left` is."""
    found: set[str] = set()
    for name in names.split():
        # "sidebar-content" is a sidebar's; "content-sidebar" is a page with both.
        parts = set(re.findall(r"[a-z]+", name.removesuffix("content")))
        if parts <= FURNITURE_NAMES | PLACE_NAMES:
            found |= parts & FURNITURE_NAMES
    return found


def zone_of(tag: str, attributes: str, zone: int) -> int:
    """The zone inside an element that opens in `zone`."""
    if zone == FURNITURE or tag in FURNITURE_TAGS:
        return FURNITURE
    named = NAMED if zone < 0 else 0
    zone += named
    names: dict[str, str] = {}
    if attributes and not attributes.isspace():
        names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
        if "hidden" in names or names.get("aria-hidden") == "true" or _NOT_SHOWN.search(names.get("style", "")):
            return FURNITURE
        if tag not in ("html", "body", "main", "article") and names.get("itemprop") != "articlebody":
            if found := furniture_words(" ".join(names.get(k, "") for k in ("class", "id", "role"))):
                return FURNITURE if found & REMARK_NAMES else BODY - NAMED
    if tag == "header":
        return zone - named if zone == ARTICLE else FURNITURE
    if tag == "article" or names.get("itemprop") == "articlebody":
        return ARTICLE - named
    return (max(zone, MAIN) if tag == "main" or names.get("role") == "main" else zone) - named


def settle_named(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Decide on text in elements with the name of furniture.

    It is furniture, unless it holds the page's main article: a marked one with
    more text than the rest of a page that marks no other.
    """
    held = sum(len(t) for z, t in blocks if BODY - NAMED < z < 0)
    if held > sum(len(t) for z, t in blocks if z >= BODY) and max(z for z, _ in blocks) < MAIN:
        return [(z + NAMED if BODY - NAMED < z < 0 else max(z, FURNITURE), t) for z, t in blocks]
    return [(max(z, FURNITURE), t) for z, t in blocks]


def page_blocks(page: str) -> list[tuple[int, str]]:
    """(zone, text) of every block of a page, in order, white space evened out."""
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    within: list[tuple[str, int]] = []  # open elements with the zone around each
    zone = BODY

    def end_block() -> None:
        text = "".join(parts)
        parts.clear()
        if text := " ".join((html.unescape(text) if "&" in text else text).split()):
            blocks.append((zone, text))

    at = 0
    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at:mark.start()])
        at = mark.end()
        tag = mark[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in SPACE_TAGS:
            parts.append(" ")
        if tag in BLOCK_TAGS:
            end_block()
            if within and within[-1][0] == "p" and (tag == "p" or not mark[2]):
                zone = within.pop()[1]  # an open paragraph ends where a block starts
        if mark[2]:
            for i in range(len(within) - 1, -1, -1):
                if within[i][0] == tag:
                    if within[i][1] != zone:
                        end_block()
                    zone = within[i][1]
                    del within[i:]
                    break
        elif tag not in VOID_TAGS and not mark[4].endswith("/"):
            inner = zone_of(tag, mark[4], zone)
            if inner != zone or tag in BLOCK_TAGS:
                if inner != zone:
                    end_block()
                within.append((tag, zone))
                zone = inner
    parts.append(page[at:])
    end_block()
    return settle_named(blocks)


def word_numbers(words: list[str]) -> np.ndarray:
    """A number for each word, the same on every machine."""
    numbers = {w: int.from_bytes(blake2b(w.encode(), digest_size=8).digest()) for w in set(words)}
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def runs_in_pages(numbers: np.ndarray, pages: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `run` words start that do not leave their page, and a key for the words of each."""
    ends = max(len(numbers) - run + 1, 0)
    keys = np.zeros(ends, np.uint64)
    for i in range(run):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[i:i + ends]
    starts = np.arange(ends)
    starts = starts[pages[starts] == pages[starts + run - 1]]
    return starts, keys[starts].view(np.int64)


def count_runs(words: list[str], pages: np.ndarray, run: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all different runs of `run` words, and on how many pages each starts.

    `pages` gives each word's page; runs do not cross pages. Ranks of suffixes
    by their first 1, 2, 4, ... words are built from the ranks of the halves.
    """
    numbers = word_numbers(words)
    starts, keys = runs_in_pages(numbers, pages, run)
    if not len(starts):
        return keys, starts
    n = len(words)
    ranks = np.unique(numbers, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < run:
        step = min(length, run - length)
        both = np.full(n, -1, np.int64)
        both[:n - step] = ranks[:n - step] * (ranks.max() + 2) + ranks[step:]
        ranks = np.unique(both, return_inverse=True)[1].astype(np.int64)
        length += step
    found, first, ranks = np.unique(ranks[starts], return_index=True, return_inverse=True)
    width = int(pages.max()) + 1
    return keys[first], np.bincount(np.unique(ranks * width + pages[starts]) // width, minlength=len(found))


def in_runs(words: list[str], pages: np.ndarray, common: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Which words lie in a run whose key is in `common`."""
    starts, keys = runs_in_pages(word_numbers(words), pages, run)
    found = starts[np.isin(keys, common)]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + run, -1)
    return covered.cumsum()[:-1] > 0


def words_of(pages: list[list[tuple[int, str]]], zone: int) -> tuple[list[str], np.ndarray]:
    """The words that pages have in a zone, and the page of each; furniture counts as body."""
    words: list[str] = []
    lengths = []
    for blocks in pages:
        before = len(words)
        for z, text in blocks:
            if max(z, BODY) == zone:
                words += text.split(" ")
        lengths.append(len(words) - before)
    return words, np.repeat(np.arange(len(pages)), lengths)


def without_runs(pages: list[list[str]], runs: np.ndarray) -> list[str]:
    """The text of each page, given as blocks, without the runs."""
    texts = ["\n\n".join(blocks) for blocks in pages]
    if not len(runs):
        return texts
    words, of_page = words_of([[(BODY, t) for t in blocks] for blocks in pages], BODY)
    cut = in_runs(words, of_page, runs)
    for i in np.unique(of_page[cut]):
        at = int(np.searchsorted(of_page, i))
        left = []
        for text in pages[i]:
            end = at + text.count(" ") + 1
            left.append(" ".join(w for w, c in zip(words[at:end], cut[at:end], strict=True) if not c))
            at = end
        texts[i] = "\n\n".join(filter(None, left))
    return texts


def article_texts(pages: list[list[tuple[int, str]]], common: dict[int, np.ndarray]) -> list[str]:
    """The article of each page, given as blocks; runs that are common in a zone do not count in it."""
    texts, marked = [""] * len(pages), [0] * len(pages)
    for zone in (ARTICLE, MAIN, BODY):
        blocks = [[t for z, t in page if z == zone] for page in pages]
        own = without_runs(blocks, common.get(zone, np.zeros(0, np.int64)))
        for i, text in enumerate(own):
            if blocks[i] and (not marked[i] or len(text) > TEASER * marked[i]):
                texts[i], marked[i] = text, sum(map(len, blocks[i]))
    return texts


def page_lists(site: pa.Table) -> list[list[tuple[int, str]]]:
    return [list(zip(z, t, strict=True)) for z, t in zip(
        site["zones"].to_pylist(), site["texts"].to_pylist(), strict=True)]


def different_pages(site: pa.Table) -> list[list[tuple[int, str]]]:
    """The pages of a block that count, each content once."""
    counted = site.filter(site["counts"])
    return page_lists(counted.take(np.unique(counted["content"].to_numpy(), return_index=True)[1]))


def run_table(host: str, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of host, zone, run and pages from (zone, runs, pages)."""
    zones = np.concatenate([np.full(len(runs), zone, np.int32) for zone, runs, _ in found])
    return pa.table({
        "host": pa.repeat(pa.scalar(host, pa.string()), len(zones)), "zone": zones,
        "run": np.concatenate([runs for _, runs, _ in found]).astype(np.int64),
        "pages": np.concatenate([pages for _, _, pages in found]).astype(np.int64)})


def count_around_articles(site: pa.Table) -> pa.Table:
    """The runs outside articles in a block of pages. A host's only block leaves out those on few pages."""
    pages, least = different_pages(site), LEAST_PAGES if site["blocks"][0].as_py() == 1 else 1
    found = []
    for zone in (BODY, MAIN):
        runs, n = count_runs(*words_of(pages, zone))
        found.append((zone, runs[n >= least], n[n >= least]))
    return run_table(site["host"][0].as_py(), found)


def extract(site: pa.Table, common: pa.Table) -> pa.Table:
    zones, runs = common["zone"].to_numpy(), common["run"].to_numpy()
    texts = article_texts(page_lists(site), {int(z): runs[zones == z] for z in np.unique(zones)})
    return pa.table({"page_id": site["page_id"], "url": site["url"], "text": pa.array(texts, pa.string()),
                     "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            blocks = [page_blocks(page) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *[part.column(c) for c in ("page_id", "url", "host")],
                pa.array([[z for z, _ in b] for b in blocks], pa.list_(pa.int32())),
                pa.array([[t for _, t in b] for b in blocks], pa.list_(pa.string())),
            ], ["page_id", "url", "host", "zones", "texts"])


def main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Per page: page_id, url, text and n_chars. Reads page_id, url and html."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    sited = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    large = sent_if_small(stage(sited.groupBy("host").agg(
        F.ceil(F.count(F.lit(1)) / block_pages).cast("int").alias("blocks")).where("blocks > 1"), "large_hosts"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = sited.mapInArrow(
        parse, f"page_id {id_type}, url string, host string, zones array<int>, texts array<string>",
    ).withColumn("content", F.xxhash64("zones", "texts")).withColumn("own", F.xxhash64("page_id", "url"))
    # Copies may lie in any block; one of them counts.
    copied = sent_if_small(stage(parsed.groupBy("host", "content").agg(
        F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copied_pages"))
    one_block = F.coalesce("blocks", F.lit(1))
    blocks = (
        parsed.join(copied, ["host", "content"], "left").join(large, "host", "left")
        .select("page_id", "url", "host", "zones", "texts", "content", one_block.alias("blocks"),
                F.coalesce(F.col("first") == F.col("own"), F.lit(True)).alias("counts"),
                F.pmod("own", one_block).alias("block"))
    ).groupBy("host", "block")

    def common(counts: DataFrame) -> DataFrame:
        return counts.groupBy("host", "zone", "run").agg(F.sum("pages").alias("pages")).where(
            F.col("pages") >= LEAST_PAGES).select("host", "zone", "run")

    def in_blocks(runs: DataFrame) -> GroupedData:
        every = F.explode(F.sequence(F.lit(0).cast("long"), one_block.cast("long") - 1))
        return runs.join(large, "host", "left").select("host", every.alias("block"), "zone", "run").groupBy("host", "block")

    counts = "host string, zone int, run long, pages long"
    around = common(blocks.applyInArrow(count_around_articles, counts))
    return blocks.cogroup(in_blocks(around)).applyInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page."""
    return main_text(read_corpus(spark, tables_dir, "pages"))
