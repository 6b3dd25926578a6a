import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickscore.llm.arrays import lengths_to_offsets, concat_ranges
from clickscore.llm.substring_dedup import remove_repeated_strings
from clickscore.llm.suffix_arrays import (
    longest_common_prefixes,
    suffix_array,
    window_classes,
)
from clickscore.llm.winnowing import fingerprint_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"abab", b"a" * 30, b"abcabd" * 7]),
    max_size=40,
).map(b"".join)


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\x01" * length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(b for b, removed in zip(text, removal_mask) if not removed),
        ] += 1
    return results


def run_substring_dedup(docs_df, length, **sizes):
    rows = remove_repeated_strings(docs_df, length, **sizes).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def make_corpus_with_duplicate_substrings(seed):
    """Generate document rows that share substrings of varying lengths."""
    rng = random.Random(seed)
    texts = [random_text(rng, 150)]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([39, 40, 41, 100, 500, 900])]
        texts.append(
            random_text(rng, rng.randrange(40))
            + substring
            + random_text(rng, rng.randrange(1, 40))
        )
    texts += [
        "q" * 40,
        "w" * 41,
        "xy" * 700,
        "z" * 400,
        "j" * 401,
        texts[0],
        texts[3] * 2,
    ]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


@given(repetitive_bytes, st.sampled_from([np.uint8, np.int32]))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text, dtype):
    symbols = np.frombuffer(text, np.uint8).astype(dtype)
    suffix_order = suffix_array(symbols, len(text))
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected = [
        max(n for n in range(51) if text[a : a + n] == text[b : b + n])
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert (
        longest_common_prefixes(symbols, suffix_order, 50).tolist()
        == ([0] + expected)[: len(text)]
    )


@given(repetitive_bytes, st.integers(1, 70))
@settings(deadline=None)
def test_windows_share_equivalence_class_iff_equal(text, length):
    classes = window_classes(np.frombuffer(text, np.uint8), length).tolist()
    windows = [text[i : i + length] for i in range(len(text))]
    assert len(set(zip(classes, windows))) == len(set(classes)) == len(set(windows))


def test_window_classes_handles_shard_too_large_for_packed_keys():
    half = np.random.default_rng(0).integers(0, 4, 1_100_000).astype(np.uint8)
    classes = window_classes(np.concatenate([half, half]), 40)
    assert (classes[: len(half) - 39] == classes[len(half) : -39]).all()
    assert len(np.unique(classes)) == len(half) + 39


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 40),
    st.integers(5, 99),
)
@settings(deadline=None)
def test_duplicate_windows_share_fingerprint_counted_at_least_twice(
    texts, length, chunk_size
):
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    runs = fingerprint_runs(np.frombuffer(data, np.uint8), offsets, length, chunk_size)
    starts = concat_ranges(runs.start, runs.n_windows).tolist()
    assert starts == [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - length + 1)
    ]
    fingerprint_counts = Counter(np.repeat(runs.fingerprint, runs.occurrences).tolist())
    windows = [data[i : i + length] for i in starts]
    pair_counts = Counter(
        zip(windows, np.repeat(runs.fingerprint, runs.n_windows).tolist())
    )
    assert len(pair_counts) == len(set(windows))
    assert all(
        fingerprint_counts[fingerprint] > 1
        for (_, fingerprint), n in pair_counts.items()
        if n > 1
    )


@pytest.mark.parametrize(
    "length, sizes",
    [
        (400, {}),
        (40, {"shard_bytes": 300, "block_bytes": 5000}),
        (3, {"shard_bytes": 2000}),
    ],
)
def test_dedup_matches_brute_force_across_shard_and_block_sizes(spark, length, sizes):
    rows = make_corpus_with_duplicate_substrings(length)
    docs_df = with_clashing_columns(documents(spark, rows))
    assert run_substring_dedup(docs_df, length, **sizes) == brute_force_substring_dedup(
        rows, length
    )


def test_dedup_handles_frequent_passage_and_very_long_text(spark):
    rng = random.Random(1)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 60_000)
    rows = [
        (n, f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}")
        for n in range(300)
    ]
    rows += [
        (300, long_text),
        (301, long_text[262_000:262_500]),
        (302, long_text[65_400:65_900]),
    ]
    assert run_substring_dedup(
        documents(spark, rows), 400
    ) == brute_force_substring_dedup(rows, 400)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_dedup_handles_empty_null_and_short_input(spark, rows):
    assert run_substring_dedup(
        documents(spark, rows), 400
    ) == brute_force_substring_dedup(rows, 400)
