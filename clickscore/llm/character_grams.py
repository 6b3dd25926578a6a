"""Extract hashed character n-grams from texts.

Texts are lowercased and split into words on non-alphanumeric ASCII characters. An n-gram lies
within one word, including the space on either side, so it can capture a word boundary.
Word-prefix n-grams may be longer, which distinguishes words made of the same syllables.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickscore.llm.arrays import (
    Texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)

NGRAM_SIZES = range(3, 7)
MAX_WORD_PREFIX = 16

_NGRAM_BITS = 40
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_CHARS = 1 << 15
_PREFILTER_MASK = (1 << 19) - 1
_SEPARATORS_AS_BLANKS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def distinct_ngrams(
    texts: Texts, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, and their offsets.

    Given a sorted ``vocab``, keep only the n-grams it contains and return their indices in it.
    """
    code_points, lengths = _code_points(texts)
    return _ngrams_by_part(code_points, lengths, vocab)


def window_ngrams(
    texts: Texts, vocab: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``distinct_ngrams``, but per sliding window; also return each text's window offsets.

    A window starts every ``stride`` characters and holds the n-grams that start within two strides,
    so none is truncated or dropped. A text of at most two strides is one window, even if empty.
    """
    code_points, lengths = _code_points(texts)
    num_segments = np.maximum(-(-lengths // stride), 2)
    segment_lengths = np.clip(
        np.repeat(lengths, num_segments) - stride * concat_ranges(0, num_segments),
        0,
        stride,
    )
    vocab_ids, offsets = _ngrams_by_part(code_points, segment_lengths, vocab)
    start_segments = concat_ranges(
        lengths_to_offsets(num_segments)[:-1], num_segments - 1
    )
    sizes = offsets[start_segments + 2] - offsets[start_segments]
    vocab_ids = vocab_ids[concat_ranges(offsets[start_segments], sizes)]
    pairs = np.sort(
        parent_indices(lengths_to_offsets(sizes)) << _NGRAM_BITS | vocab_ids,
        kind="stable",
    )
    window_ids, vocab_ids = np.divmod(pairs[is_run_start(pairs)], 1 << _NGRAM_BITS)
    return (
        vocab_ids,
        lengths_to_offsets(np.bincount(window_ids, minlength=len(sizes))),
        lengths_to_offsets(num_segments - 1),
    )


def _code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized, padded texts and their lengths."""
    padded = [
        _normalize_and_pad(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, padded), np.int64, len(padded))


def _ngrams_by_part(
    code_points: np.ndarray, lengths: np.ndarray, vocab: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams that start in each consecutive segment, and their offsets."""
    # Prefilter on the low bits to drop most out-of-vocabulary n-grams before sorting.
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    if vocab is not None:
        prefilter[vocab & _PREFILTER_MASK] = True
    segment_by_char = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    pair_chunks = [np.zeros(0, np.int64)]
    for start in range(0, len(code_points), _SLICE_CHARS):
        for positions, ngrams in _hash_ngrams(
            code_points[start : start + _SLICE_CHARS + MAX_WORD_PREFIX]
        ):
            if vocab is not None:
                candidates = np.flatnonzero(prefilter.take(ngrams & _PREFILTER_MASK))
                positions = positions[candidates]
                ngrams = ngrams[candidates]
            pairs = np.sort(
                segment_by_char[start + positions].astype(np.int64) << _NGRAM_BITS
                | ngrams
            )
            pair_chunks.append(pairs[is_run_start(pairs)])
    pairs = np.sort(np.concatenate(pair_chunks), kind="stable")
    segment_ids, ngrams = np.divmod(pairs[is_run_start(pairs)], 1 << _NGRAM_BITS)
    if vocab is not None:
        in_vocab = np.isin(ngrams, vocab)
        segment_ids = segment_ids[in_vocab]
        ngrams = np.searchsorted(vocab, ngrams[in_vocab])
    return ngrams, lengths_to_offsets(np.bincount(segment_ids, minlength=len(lengths)))


def _normalize_and_pad(text: bytes) -> str:
    return f" {text.translate(_SEPARATORS_AS_BLANKS).decode(errors='replace').lower()} "


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of the n-grams of each size."""
    is_space = code_points == ord(" ")
    positions = np.arange(len(code_points) - 1)
    hashes = code_points[:-1] * _MULTIPLIER
    for size in range(2, MAX_WORD_PREFIX + 1):
        last_chars = code_points[size - 1 :].take(positions)
        hashes = ((hashes ^ hashes >> np.uint64(32)) + last_chars) * _MULTIPLIER
        if size >= NGRAM_SIZES[0]:
            yield positions, (hashes >> np.uint64(64 - _NGRAM_BITS)).view(np.int64)
        extendable = (last_chars != ord(" ")) & (positions < len(code_points) - size)
        if size == NGRAM_SIZES[-1]:
            extendable &= is_space[positions]
        extendable = np.flatnonzero(extendable)
        positions = positions.take(extendable)
        hashes = hashes.take(extendable)
