"""Word shingle sets: hashed for candidate search, and exact for verification.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle
width yields one shingle containing all its words. A text with no words yields no shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from clickscore.llm.arrays import (
    Texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    split_words,
    is_run_start,
    sum_by_item,
)


def hashed_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words, word_offsets = split_words(texts, lower=True)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    offsets, columns = _word_columns(
        word_hashes[encoded.indices.to_numpy()], word_offsets, width
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + column)
    return _deduplicate_per_item(hashes, offsets)


def exact_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_shingle_sets``, but with collision-free ids comparable only within one call."""
    words, word_offsets = split_words(texts, lower=True)
    encoded = words.dictionary_encode()
    offsets, columns = _word_columns(
        encoded.indices.to_numpy() + 1, word_offsets, width
    )
    word_bits = len(encoded.dictionary).bit_length()
    ids = np.zeros(offsets[-1], np.int64)
    for column in columns:
        if int(ids.max(initial=0)).bit_length() + word_bits > 63:
            ids = pa.array(ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        ids = ids << word_bits | column
    return _deduplicate_per_item(ids, offsets)


def _word_columns(
    words: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return per-text shingle offsets and one array of words for each position in a shingle."""
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    # Zero-pad each text so that a short text still fills one shingle.
    padding = width - 1
    padded = np.zeros(len(words) + padding * (len(n_words) + 1), words.dtype)
    padded[np.arange(len(words)) + padding * parent_indices(word_offsets)] = words
    starts = concat_ranges(
        word_offsets[:-1] + padding * np.arange(len(n_words)), n_shingles
    )
    return lengths_to_offsets(n_shingles), (
        padded[shift:][starts] for shift in range(width)
    )


def _deduplicate_per_item(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_first = is_run_start(values) | is_run_start(parent_indices(offsets))
    return values[is_first], lengths_to_offsets(sum_by_item(is_first, offsets))
