"""Count how many of a host's pages contain each token window, across all of the host's shards.

Every window is counted, since one that occurs once per shard may still be frequent on the host.
Windows are shuffled as 64-bit digests, in one array per shard and bucket. A host has as many
buckets as shards, and each shard receives counts only for its own windows, so task size does not
grow with host size.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    split_words,
    is_run_start,
    sum_by_item,
)
from clickscore.llm.tables import write_scratch_table, stored

SHARD_KEY = ("host", "shard_no")

# The digests are larger than the compressed pages, so shuffles run in parts, and each part is
# freed before the next starts.
_PARTS = 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STREAM_SCHEMA = (
    "host string, shard_no long, n_shards long, counted boolean, text string"
)
_COUNT_SCHEMA = "host string, shard_no long, digests array<long>, n_pages array<long>"


def count_windows_by_host(
    pages: DataFrame, to_stream: Callable[[bytes], str], width: int, min_pages: int
) -> DataFrame:
    """Return each shard's window ``digests`` and their host-wide page counts, ``n_pages``.

    ``pages`` must contain the shard key, the host's ``n_shards``, the ``html``, and a ``counted``
    flag that is false if the page is counted in another shard. A shard may span several output
    rows. Windows that appear on fewer than ``min_pages`` pages are omitted.
    """
    part_id = F.pmod(F.xxhash64(*SHARD_KEY), F.lit(_PARTS))
    streams, repeat_counts = [], []
    with ExitStack() as stack:
        for part in range(_PARTS):
            shards = pages.where(part_id == part).groupBy(*SHARD_KEY)
            parsed = shards.applyInArrow(
                lambda shard: _build_token_streams(shard, to_stream), _STREAM_SCHEMA
            )
            streams.append(
                stack.enter_context(write_scratch_table(parsed, "token-streams"))
            )
        for part in range(_PARTS):
            count_fn = partial(_count_in_shards, width, part)
            counts = reduce(DataFrame.union, streams).mapInArrow(
                count_fn, f"{_COUNT_SCHEMA}, bucket long"
            )
            buckets = counts.groupBy("host", "bucket")
            totals = buckets.applyInArrow(
                lambda bucket: _sum_bucket_counts(bucket, min_pages), _COUNT_SCHEMA
            )
            repeat_counts.append(stored(totals, "host-repeats"))
    return reduce(DataFrame.union, repeat_counts)


def window_starts(
    page_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and page index of every window that fits within a single page."""
    n_windows = np.maximum(np.diff(page_offsets) - width + 1, 0)
    return concat_ranges(page_offsets[:-1], n_windows), parent_indices(
        lengths_to_offsets(n_windows)
    )


def window_digests(tokens: pa.Array, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-token window at each start offset, deterministically across tasks."""
    digests = token_hashes = _hash_tokens(tokens)
    for offset in range(1, width):
        digests = digests[:-1] * _ODD_MULTIPLIER + token_hashes[offset:]
    return digests[starts].view(np.int64)


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash tokens in one vectorized pass, mixing each 8-byte chunk with the remaining length."""
    data, offsets = flatten_bytes(tokens)
    n_chunks = (np.diff(offsets) + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    token_indices = parent_indices(chunk_offsets)
    starts = (offsets - 8 * chunk_offsets)[token_indices] + 8 * np.arange(
        len(token_indices)
    )
    remaining_bytes = (offsets[1:][token_indices] - starts).view(np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = mix64(chunks + remaining_bytes * _ODD_MULTIPLIER).cumsum()[
        chunk_offsets[1:] - 1
    ]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)))


def _build_token_streams(
    shard: pa.Table, to_stream: Callable[[bytes], str]
) -> pa.Table:
    htmls = shard["html"].unique()
    pages = shard.drop_columns("html").take(pc.index_in(htmls, shard["html"]))
    return pages.append_column(
        "text", pa.array(map(to_stream, htmls.to_pylist()), pa.string())
    )


def _count_in_shards(
    width: int, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield window counts per shard, relying on each shard's pages being stored contiguously.

    A shard that spans a batch boundary yields partial counts, which are summed downstream.
    """
    for batch in batches:
        hosts, shards = (
            batch[name].to_numpy(zero_copy_only=False) for name in SHARD_KEY
        )
        for start, end in pairwise(
            run_offsets(is_run_start(hosts) | is_run_start(shards))
        ):
            yield _count_in_shard(batch[start:end], width, part)


def _count_in_shard(pages: pa.RecordBatch, width: int, part: int) -> pa.RecordBatch:
    tokens, page_offsets = split_words(pages["text"])
    starts, page_indices = window_starts(page_offsets, width)
    digests = window_digests(tokens, starts, width)
    order = np.flatnonzero(digests % _PARTS == part)
    order = order[np.argsort(digests[order], kind="stable")]
    digests = digests[order]
    page_indices = page_indices[order]
    is_first = is_run_start(digests)
    is_counted = pages["counted"].to_numpy(zero_copy_only=False)[page_indices]
    n_pages = sum_by_item(
        (is_first | is_run_start(page_indices)) & is_counted, run_offsets(is_first)
    )
    digests = digests[is_first]
    buckets = ((digests >> 32) + 2**31) * pages["n_shards"][0].as_py() >> 32
    offsets = run_offsets(is_run_start(buckets))
    key_cols = {name: pa.repeat(pages[name][0], len(offsets) - 1) for name in SHARD_KEY}
    count_cols = {
        "digests": to_list_array(digests, offsets),
        "n_pages": to_list_array(n_pages, offsets),
    }
    return pa.record_batch(key_cols | count_cols | {"bucket": buckets[offsets[:-1]]})


def _sum_bucket_counts(bucket: pa.Table, min_pages: int) -> pa.Table:
    digests, offsets = flatten_lists(bucket["digests"])
    codes = pa.array(digests).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, flatten_lists(bucket["n_pages"])[0]).astype(np.int64)[
        codes
    ]
    is_frequent = totals >= min_pages
    offsets = lengths_to_offsets(sum_by_item(is_frequent, offsets))
    columns = {name: bucket[name] for name in SHARD_KEY} | {
        "digests": to_list_array(digests[is_frequent], offsets),
        "n_pages": to_list_array(totals[is_frequent], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
