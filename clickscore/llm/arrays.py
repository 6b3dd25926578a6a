"""Flat array representations of texts and words, for vectorised processing on executors.

A ragged array is its values plus ``offsets``: item ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024**2

# Per-row overhead, so that a chunk of empty texts is also bounded in size.
_ROW_BYTES = 64

Texts = pa.Array | pa.ChunkedArray


def flatten_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_item(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each item. Empty items sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def split_words(
    texts: Texts, lower: bool = False
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split on ASCII whitespace into words and per-text offsets. ``lower`` affects only A-Z."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    is_word_start = in_word & is_run_start(in_word)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    if lower:
        word_bytes |= is_between(word_bytes, "A", "Z").view(np.uint8) << 5
    words = to_binary_array(word_bytes, run_offsets(is_word_start[in_word]))
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def chunk_ranges(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Partition items into balanced, consecutive slices of about ``target_weight`` each."""
    offsets = lengths_to_offsets(weights)
    chunk_weight = offsets[-1] // max(round(offsets[-1] / target_weight), 1) + 1
    boundaries = run_offsets(is_run_start(offsets[:-1] // chunk_weight)).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_ranges(texts: Texts, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices with about ``target_bytes`` of text each. A text is never split."""
    return chunk_ranges(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, target_bytes
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with up to about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], target_bytes):
            yield batch[row_slice]
