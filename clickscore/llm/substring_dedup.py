"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``length`` bytes within a document. The job has four steps.

1. Partition the text into shards. Windows with a unique fingerprint cannot be duplicates and are
   filtered out. The rest form passages, which are partitioned by their minimum fingerprint so that
   most duplicates are co-located.
2. Build each shard's suffix array and longest common prefix (LCP) array to find local duplicates.
3. Merge across shards. For fingerprints that also occur in other shards, each shard emits 128-bit
   digests of its distinct windows. Locally unique windows are then looked up by binary search in
   the digests from all shards, one digest range per task.
4. Join the duplicate windows back to their documents and remove the bytes they cover.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    to_binary_array,
    coverage_mask,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    is_run_start,
    sum_by_item,
)
from clickscore.llm.blocks import TextBlocks, RepeatedKeys
from clickscore.llm.suffix_arrays import window_classes
from clickscore.llm.tables import write_scratch_table, stored, text_or_empty
from clickscore.llm.winnowing import fingerprint_runs, expected_run_length

SHARD_BYTES = 256 * 1024

# Passages with more copies than this are salted across several shards to limit skew.
_COPIES_PER_SHARD = 64
_DIGESTS_PER_RANGE = 200_000

_PASSAGE_SCHEMA = (
    "route long, block_no long, start long, text binary, run_windows array<long>,"
    " run_keys array<long>, run_occurrences array<long>, run_totals array<long>"
)
# A row with a null digest is a run of duplicate windows. A row with a digest is a cross-shard
# candidate, whose block_no and start are null if it is already a duplicate within its own shard.
_MATCH_SCHEMA = "block_no long, start long, n_windows long, digest binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. ``shard_bytes`` and ``block_bytes`` only affect performance.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    (end exclusive) and the ``kept`` bytes, which are binary because removal can split a character.
    Null text is treated as empty. Identical rows count as duplicates, and ``doc_id`` may be null.
    Very long texts are searched in sections. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    text = text_or_empty().cast("binary").alias("text")
    blocks = TextBlocks(docs.select(F.col("doc_id").cast("long"), text), block_bytes)
    passages = blocks.map_with_counts(
        partial(_compute_fingerprints, length, shard_bytes),
        expected_run_length(length),
        partial(_extract_candidate_passages, length, shard_bytes),
        _PASSAGE_SCHEMA,
    )
    partitioned = passages.repartition("route").sortWithinPartitions("route")
    results = partitioned.mapInArrow(
        partial(_search_shards, length, shard_bytes), _MATCH_SCHEMA
    )
    with write_scratch_table(results, "shard-findings") as matches:
        in_shard = matches.where(F.col("digest").isNull())
        cross_shard = _find_cross_shard_duplicates(
            matches.where(F.col("digest").isNotNull())
        )
        duplicates = stored(
            in_shard.unionByName(cross_shard).drop("digest"), "repeated-windows"
        )
    return blocks.map_with(
        duplicates, partial(_remove_duplicate_spans, length), _RESULT_SCHEMA
    )


def _compute_fingerprints(length: int, section_size: int, texts: Texts) -> np.ndarray:
    runs = fingerprint_runs(*flatten_bytes(texts), length, section_size)
    return np.repeat(runs.fingerprint, runs.occurrences)


def _extract_candidate_passages(
    length: int, section_size: int, block: pa.Table, repeated_keys: RepeatedKeys
) -> pa.Table:
    """Extract the passages of a block in which every window's fingerprint occurs more than once."""
    data, offsets = flatten_bytes(block["text"])
    runs = fingerprint_runs(data, offsets, length, section_size)
    keys = repeated_keys.keys_of(runs.fingerprint)
    totals = repeated_keys.counts_of(keys)
    is_candidate = totals > 1
    bounds = run_offsets(
        (runs.opens_section | is_run_start(is_candidate))[is_candidate]
    )
    keys = keys[is_candidate]
    totals = totals[is_candidate]
    n_windows = runs.n_windows[is_candidate]
    starts = runs.start[is_candidate][bounds[:-1]]
    sizes = sum_by_item(n_windows, bounds) + length - 1

    block_no = block["block_no"][0].as_py()
    min_key_idx = np.lexsort((keys, parent_indices(bounds)))[bounds[:-1]]
    n_salts = (-(-totals[min_key_idx] // _COPIES_PER_SHARD)).astype(np.uint64)
    salts = mix64((starts + block_no).astype(np.uint64)) % n_salts
    return pa.table(
        {
            "route": keys[min_key_idx] ^ mix64(salts).view(np.int64),
            "block_no": np.full(len(starts), block_no),
            "start": starts,
            "text": to_binary_array(
                data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            ).cast(pa.binary()),
            "run_windows": to_list_array(n_windows, bounds),
            "run_keys": to_list_array(keys, bounds),
            "run_occurrences": to_list_array(runs.occurrences[is_candidate], bounds),
            "run_totals": to_list_array(totals, bounds),
        }
    )


def _search_shards(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches, shard_bytes):
        yield from _search_shard(shard, length).to_batches()


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split sorted passages into shards at route boundaries, or at twice ``shard_bytes``."""
    parts, size, last_route = [], 0, None
    for batch in batches:
        start = 0
        routes = batch["route"].to_pylist()
        sizes = pc.binary_length(batch["text"]).to_pylist()
        for row_idx, (route, n_bytes) in enumerate(zip(routes, sizes)):
            if size >= shard_bytes * (2 if route == last_route else 1):
                yield pa.Table.from_batches([*parts, batch[start:row_idx]])
                parts, size, start = [], 0, row_idx
            size, last_route = size + n_bytes, route
        parts.append(batch[start:])
    if size:
        yield pa.Table.from_batches(parts)


def _search_shard(passages: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_bytes(passages["text"])
    n_windows = np.diff(offsets) - length + 1
    windows = concat_ranges(offsets[:-1], n_windows)
    classes = window_classes(data, length)[windows]
    is_duplicate = np.bincount(classes)[classes] > 1
    block_nos = np.repeat(passages["block_no"].to_numpy(), n_windows)
    starts = concat_ranges(passages["start"].to_numpy(), n_windows)

    shared_idx = np.flatnonzero(_occurs_in_other_shards(passages))
    shared_idx = np.sort(
        shared_idx[np.unique(classes[shared_idx], return_index=True)[1]]
    )
    text = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(text[i : i + length])
        for i in windows[shared_idx].tolist()
    ]
    candidates = {
        "block_no": pa.array(block_nos[shared_idx], mask=is_duplicate[shared_idx]),
        "start": pa.array(starts[shared_idx], mask=is_duplicate[shared_idx]),
        "n_windows": pa.nulls(len(shared_idx), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
    }
    local_duplicates = _merge_consecutive_windows(
        block_nos[is_duplicate], starts[is_duplicate]
    )
    return pa.concat_tables([local_duplicates, pa.table(candidates)])


def _occurs_in_other_shards(passages: pa.Table) -> np.ndarray:
    """Flag windows whose fingerprint count in the corpus exceeds its count in this shard."""
    n_windows, keys, occurrences, totals = (
        flatten_lists(passages[name])[0]
        for name in ("run_windows", "run_keys", "run_occurrences", "run_totals")
    )
    key_codes = np.unique(keys, return_inverse=True)[1]
    return np.repeat(totals > np.bincount(key_codes, occurrences)[key_codes], n_windows)


def _merge_consecutive_windows(block_nos: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Merge each run of consecutive duplicate windows into one ``_MATCH_SCHEMA`` row."""
    is_first = is_run_start(block_nos) | is_run_start(starts - np.arange(len(starts)))
    return pa.table(
        {
            "block_no": block_nos[is_first],
            "start": starts[is_first],
            "n_windows": np.diff(run_offsets(is_first)),
            "digest": pa.nulls(is_first.sum(), pa.binary()),
        }
    )


def _find_cross_shard_duplicates(candidates: DataFrame) -> DataFrame:
    n_ranges = max(256, math.ceil(candidates.count() / _DIGESTS_PER_RANGE))
    by_range = candidates.withColumn(
        "range_no", F.pmod(F.xxhash64("digest"), F.lit(n_ranges))
    )
    return by_range.groupBy("range_no").applyInArrow(
        _find_duplicates_in_range, _MATCH_SCHEMA
    )


def _find_duplicates_in_range(candidates: pa.Table) -> pa.Table:
    """Return the locally unique windows whose digest was also emitted by another shard."""
    digests = np.sort(flatten_bytes(candidates["digest"])[0].view("S16"))
    pending = candidates.filter(candidates["start"].is_valid())
    pending = pending.sort_by([("block_no", "ascending"), ("start", "ascending")])
    probes = flatten_bytes(pending["digest"])[0].view("S16")
    next_idx = np.searchsorted(digests, probes) + 1
    matches = pending.filter(
        (next_idx < len(digests)) & (digests.take(next_idx, mode="clip") == probes)
    )
    return _merge_consecutive_windows(
        matches["block_no"].to_numpy(), matches["start"].to_numpy()
    )


def _remove_duplicate_spans(
    length: int, block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    data, offsets = flatten_bytes(block["text"])
    starts = duplicates["start"].to_numpy()
    removed = coverage_mask(
        starts, starts + duplicates["n_windows"].to_numpy() + length - 1, len(data)
    )
    bounds = np.union1d(np.flatnonzero(is_run_start(removed)), offsets)
    is_removed_span = removed[bounds[:-1]]
    begins = bounds[:-1][is_removed_span]
    ends = bounds[1:][is_removed_span]
    span_offsets = np.searchsorted(begins, offsets)
    doc_starts = offsets[parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [begins - doc_starts, ends - doc_starts], ["start", "end"]
    )
    n_kept = np.diff(offsets) - sum_by_item(ends - begins, span_offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(spans, span_offsets),
            "kept": to_binary_array(data[~removed], lengths_to_offsets(n_kept)).cast(
                pa.binary()
            ),
        }
    )
