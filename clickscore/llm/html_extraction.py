"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings
shared by many distinct pages. Blocks covered by these substrings are treated as the host's template
and removed. The article is the first container with a long run of the remaining unique text. Large
hosts use one suffix array per shard, with each substring's page count summed across shards.

Repetition alone gives both false positives and false negatives, so the markup is used as well: ads
and comments are removed even though they vary between pages, and an article is kept intact even if
its host publishes it twice.
"""

from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import (
    coverage_mask,
    flatten_lists,
    lengths_to_offsets,
    split_words,
    sum_by_item,
)
from clickscore.llm.host_counts import (
    SHARD_KEY,
    count_windows_by_host,
    window_digests,
    window_starts,
)
from clickscore.llm.page_blocks import Block, parse_page_blocks
from clickscore.llm.suffix_arrays import window_classes
from clickscore.llm.tables import broadcast_if_small, stored, text_or_empty

SHARD_PAGES = 100
SHARD_BYTES = 8 * 1024**2

# Minimum length of a repeated substring. Tokens are words plus each block's start and end tags.
_MIN_TOKENS = 5
# Minimum count and fraction of a host's distinct pages that template text must appear on.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.1
# Cap on the page threshold for a site section's template, regardless of host size.
_SECTION_PAGES = 10
# Inside the article, text counts as boilerplate only if it appears on nearly every page.
_STAMP_PAGES, _STAMP_SHARE = 8, 0.9
# Site-wide text longer than both this and the rest of the article is kept as a duplicated article.
_BOILERPLATE_CHARS = 300
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
# Blocks with at least this fraction of their text in links are not considered prose.
_MAX_LINK_DENSITY = 0.5
# A run of unique text counts as long if it is at least this fraction of the longest run.
_MIN_RUN_FRACTION = 1 / 3

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)|^([^/?#:]*)"


def extract_main_text(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Blocks are separated by a blank line, with HTML entities decoded and whitespace collapsed. Large
    hosts are hash-partitioned into shards of about ``shard_pages`` pages, so no task holds a whole
    host. Repeats are counted host-wide, so the result does not depend on the sharding.

    Pages with null HTML or no article produce empty text. Pages without a host are grouped as one
    host. Duplicate rows each get their text but count only once toward template detection. Pages
    are parsed without truncation. Other columns are ignored, and empty input produces empty output.
    """
    host_matches = (
        F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, group) for group in (1, 2)
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lower(F.concat(*host_matches)).alias("host"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    shards_needed = F.greatest(
        F.count("*") / shard_pages, F.sum(F.length("html")) / SHARD_BYTES
    )
    shard_counts = rows.groupBy("host").agg(F.ceil(shards_needed).alias("n_shards"))
    large_hosts = broadcast_if_small(
        stored(shard_counts.where("n_shards > 1"), "large-hosts")
    )
    shard_no = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("n_shards", F.lit(1))
    )
    sharded = rows.join(large_hosts, "host", "left").withColumn("shard_no", shard_no)
    distinct = stored(_distinct_pages(sharded.where("n_shards > 1")), "distinct-pages")
    page_counts = stored(
        distinct.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
    )
    cross_shard_duplicates = broadcast_if_small(
        distinct.where("first_shard < last_shard")
    )
    pages_to_count = sharded.where("n_shards > 1").withColumn("page", _page_digest())
    pages_to_count = pages_to_count.join(
        cross_shard_duplicates, ["host", "page"], "left"
    )
    is_counted = F.coalesce(F.col("shard_no") == F.col("first_shard"), F.lit(True))
    pages_to_count = pages_to_count.select(
        *SHARD_KEY, "n_shards", is_counted.alias("counted"), "html"
    )
    repeat_counts = count_windows_by_host(
        pages_to_count, _page_stream, _MIN_TOKENS, _TEMPLATE_PAGES
    )
    shards = sharded.join(broadcast_if_small(page_counts), "host", "left").groupBy(
        *SHARD_KEY
    )
    return shards.cogroup(repeat_counts.groupBy(*SHARD_KEY)).applyInArrow(
        _extract_shard, "page_id long, url string, text string"
    )


def _page_digest() -> Column:
    return F.unhex(F.sha2("html", 256))


def _distinct_pages(sharded: DataFrame) -> DataFrame:
    """Return each host's distinct pages, with the first and last shard that contain each page."""
    pages = sharded.groupBy("host", _page_digest().alias("page"))
    return pages.agg(
        F.min("shard_no").alias("first_shard"), F.max("shard_no").alias("last_shard")
    )


def _block_stream(block: Block) -> str:
    return f"<{block.tag}> {block.text} </{block.tag}>"


def _page_stream(html: bytes) -> str:
    return " ".join(
        map(_block_stream, parse_page_blocks(html.decode(errors="replace")))
    )


def _extract_shard(shard: pa.Table, repeat_counts: pa.Table) -> pa.Table:
    htmls = shard["html"].combine_chunks().dictionary_encode()
    pages = [
        parse_page_blocks(html.decode(errors="replace"))
        for html in htmls.dictionary.to_pylist()
    ]
    masks = _find_repeats(pages, shard["host_pages"][0].as_py(), repeat_counts)
    text = pa.array(
        [_extract_article(*page) for page in zip(pages, *masks)], pa.string()
    )
    return shard.select(["page_id", "url"]).append_column(
        "text", text.take(htmls.indices)
    )


def _find_repeats(
    pages: list[list[Block]], n_host_pages: int | None, repeat_counts: pa.Table
) -> list[list[np.ndarray]]:
    """Return per-page block masks for the host template, section templates and site-wide text.

    If ``n_host_pages`` is None, ``pages`` is the entire host and repeats are counted locally.
    Otherwise ``repeat_counts`` provides the host-wide counts.
    """
    streams = list(map(_block_stream, chain.from_iterable(pages)))
    tokens, block_offsets = split_words(pa.array(streams, pa.large_string()))
    first_blocks = lengths_to_offsets(list(map(len, pages)))
    starts, page_indices = window_starts(block_offsets[first_blocks], _MIN_TOKENS)
    classes = window_classes(
        tokens.dictionary_encode().indices.to_numpy(), _MIN_TOKENS
    )[starts]

    if n_host_pages is None:
        n_host_pages = len(pages)
        n_pages = np.bincount(
            np.unique(classes * n_host_pages + page_indices) // n_host_pages
        )[classes]
    else:
        class_starts = np.zeros(classes.max(initial=-1) + 1, np.int64)
        class_starts[classes] = starts
        digests, counts = (
            flatten_lists(repeat_counts[name])[0] for name in ("digests", "n_pages")
        )
        indices = pc.index_in(
            window_digests(tokens, class_starts, _MIN_TOKENS), pa.array(digests)
        )
        n_pages = pa.array(counts).take(indices).fill_null(0).to_numpy()[classes]

    def flag_blocks(min_pages: float) -> list[np.ndarray]:
        frequent = starts[n_pages >= min_pages]
        n_covered = sum_by_item(
            coverage_mask(frequent, frequent + _MIN_TOKENS, len(tokens)), block_offsets
        )
        # Allow 10% of the tokens to differ, e.g. a date or number in a standard notice.
        return np.split(n_covered >= 0.9 * np.diff(block_offsets), first_blocks[1:-1])

    template_min = max(_TEMPLATE_PAGES, _TEMPLATE_SHARE * n_host_pages)
    sitewide_min = max(_STAMP_PAGES, _STAMP_SHARE * n_host_pages)
    return [
        flag_blocks(template_min),
        flag_blocks(min(template_min, _SECTION_PAGES)),
        flag_blocks(sitewide_min),
    ]


def _extract_article(
    blocks: list[Block],
    in_template: np.ndarray,
    in_section: np.ndarray,
    is_sitewide: np.ndarray,
) -> str:
    content = [i for i, block in enumerate(blocks) if not block.furniture]
    # Some sites wrap the entire page in a single form.
    content = [i for i in content if not blocks[i].in_form] or [
        i for i in content if blocks[i].article
    ]
    prose = [i for i in content if blocks[i].link_share < _MAX_LINK_DENSITY]
    non_template = [i for i in prose if not in_template[i]]
    # A page with no unique text duplicates other pages, so use the shared text as its article.
    unique = (
        _drop_section_template(blocks, non_template, in_section)
        or non_template
        or prose
    )
    if marked := [i for i in content if blocks[i].article]:
        selected = _select_marked_article(blocks, marked, set(unique))
    else:
        selected = _select_unmarked_article(blocks, content, unique)
    filtered = [i for i in selected if not is_sitewide[i]]
    filtered_len, total_len = (
        sum(len(blocks[i].text) for i in indices) for indices in (filtered, selected)
    )
    if filtered and total_len - filtered_len <= max(filtered_len, _BOILERPLATE_CHARS):
        selected = filtered
    # Many sites put the heading just before the article's container.
    if selected and all(blocks[i].tag != "h1" for i in selected):
        preceding = [i for i in unique if i < selected[0]][-1:]
        selected = [i for i in preceding if blocks[i].tag == "h1"] + selected
    return "\n\n".join(blocks[i].text for i in selected)


def _drop_section_template(
    blocks: list[Block], prose: list[int], is_shared: np.ndarray
) -> list[int]:
    """Drop shared prose, unless a shared heading and first block indicate a duplicated article."""
    unique = [i for i in prose if not is_shared[i]]
    is_duplicate = all(blocks[i].tag != "h1" for i in unique) and any(
        blocks[i].tag == "h1" and is_shared[next_i] for i, next_i in pairwise(prose)
    )
    return prose if is_duplicate else unique


def _select_marked_article(
    blocks: list[Block], marked: list[int], unique: set[int]
) -> list[int]:
    """Select the marked article with the most prose, minus containers of only repeats and links."""

    def score_block(i: int) -> float:
        return (
            len(blocks[i].text)
            * (1 - blocks[i].link_share)
            * (1 if i in unique else 0.1)
        )

    scores = Counter()
    for i in marked:
        scores[blocks[i].article] += score_block(i)
    main_article = max(scores, key=scores.get)
    article_indices = [i for i in marked if blocks[i].article == main_article]
    longest = max(article_indices, key=lambda i: len(blocks[i].text))
    containers = {
        blocks[i].containers for i in article_indices if i in unique or i == longest
    }
    return [i for i in article_indices if blocks[i].containers in containers]


def _select_unmarked_article(
    blocks: list[Block], content: list[int], unique: list[int]
) -> list[int]:
    """Select the first container after the heading with a long unique run, and similar siblings."""
    heading = next((i for i in unique if blocks[i].tag == "h1"), 0)
    candidates = [i for i in unique if i >= heading]
    if not candidates:
        return []
    # A template subheading, such as "Comments", starts a section outside the article.
    non_unique = set(range(candidates[0], len(blocks))) - set(unique)
    end = min(
        (i for i in non_unique if blocks[i].tag in _SUBHEADINGS), default=len(blocks)
    )
    first_section = [blocks[i] for i in candidates if i < end and blocks[i].tag != "h1"]
    lead = _first_long_run(first_section or [blocks[i] for i in candidates])

    def matches_lead_container(block: Block) -> bool:
        is_sibling = (block.containers[:-1], block.style) == (
            lead.containers[:-1],
            lead.style,
        )
        # Plain divs and table cells are too generic to match on, unless the divs act as paragraphs.
        is_distinctive = (
            lead.style not in ("div", "td") or block.tag == lead.tag == "div"
        )
        return block.containers == lead.containers or (is_sibling and is_distinctive)

    run = [i for i in candidates if matches_lead_container(blocks[i])]

    def is_article_block(i: int) -> bool:
        block = blocks[i]
        if run[0] <= i <= run[-1]:
            return i not in non_unique or matches_lead_container(block)
        # Repeated text before or after the run is kept only if it is in the lead block's container.
        in_container = lead.style and block.containers == lead.containers
        return (
            bool(in_container) and i >= heading and block.link_share < _MAX_LINK_DENSITY
        )

    return list(filter(is_article_block, content))


def _first_long_run(blocks: list[Block]) -> Block:
    """Return the first block whose container has enough text relative to the largest container."""
    run_lengths = Counter()
    for block in blocks:
        run_lengths[block.containers] += len(block.text)
    min_length = _MIN_RUN_FRACTION * max(run_lengths.values())
    return next(
        block for block in blocks if run_lengths[block.containers] >= min_length
    )
