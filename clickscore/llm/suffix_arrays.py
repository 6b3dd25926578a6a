"""Suffix and longest common prefix (LCP) arrays for finding duplicate windows within a shard."""

import numpy as np

from clickscore.llm.arrays import is_run_start

_WORD_BYTES = 8


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least their first ``depth`` symbols.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). Suffixes that share their
    first ``prefix_len`` symbols form a group, ranked by its position in the array. Each round sorts
    only the tied groups, by the rank ``prefix_len`` symbols ahead, which doubles ``prefix_len``.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    prefix_keys, prefix_len = _pack_prefix_keys(symbols, 63 - position_bits)
    packed = np.sort(prefix_keys << position_bits | np.arange(size))
    order = positions = packed & (1 << position_bits) - 1
    is_group_start = is_run_start(packed >> position_bits)
    indices = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while True:
        ranks = np.maximum.accumulate(np.where(is_group_start, indices + 1, 0))
        rank[positions] = ranks
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if prefix_len >= depth or not is_tied.any():
            return order
        indices = indices[is_tied]
        positions = positions[is_tied]
        ranks = ranks[is_tied]
        next_ranks = rank[np.minimum(positions + prefix_len, size)]
        positions, is_group_start = _sort_groups(
            ranks, next_ranks, positions, position_bits
        )
        order[indices] = positions
        prefix_len *= 2


def _pack_prefix_keys(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's longest prefix that fits in a key; return the keys and prefix length."""
    codes = np.cumsum(np.bincount(symbols) > 0)[symbols]
    symbol_bits = int(codes.max(initial=1)).bit_length()
    prefix_len = max(1, min(key_bits // symbol_bits, len(symbols)))
    keys = codes.copy()
    for shift in range(1, prefix_len):
        keys <<= symbol_bits
        keys[:-shift] |= codes[shift:]
    return keys, prefix_len


def _sort_groups(
    ranks: np.ndarray, next_ranks: np.ndarray, positions: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by (rank, next rank) and a mask of the new group starts."""
    if 3 * bits > 63:
        order = np.lexsort((next_ranks, ranks))
        return positions[order], is_run_start(ranks) | is_run_start(next_ranks[order])
    # The keys are already nearly sorted, which the stable sort exploits.
    packed = np.sort((ranks << bits | next_ranks) << bits | positions, kind="stable")
    return packed & (1 << bits) - 1, is_run_start(packed >> bits)


def longest_common_prefixes(
    symbols: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``limit``.

    As in Kasai et al. (2001), lengths are computed in text order: dropping the first symbol of two
    adjacent suffixes shortens their common prefix by one. This determines whole runs of positions
    at once, so symbols are only compared at the end of each run.
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    padded = np.append(symbols, np.zeros(limit + _WORD_BYTES, symbols.dtype))
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = (np.diff(predecessor) == 1) & (symbols == padded[predecessor])[
        :-1
    ]
    run_ends = np.flatnonzero(~is_reducible)
    max_lcps = size - np.maximum(run_ends, predecessor[run_ends])
    end_lcps = np.minimum(
        _match_lengths(padded, run_ends, predecessor[run_ends], limit), max_lcps
    )
    lengths = np.repeat(run_ends + end_lcps, np.diff(run_ends, prepend=-1)) - positions
    return np.minimum(lengths, limit)[order]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Compare pairs of suffixes a machine word at a time, until they differ or reach ``limit``."""
    step = _WORD_BYTES // symbols.itemsize
    words = np.ndarray(
        len(symbols) - step + 1, "<u8", symbols, strides=symbols.strides
    ).copy()
    lengths = np.full(len(left), limit)
    pairs = np.arange(len(left))
    for offset in range(0, limit, step):
        difference = words[offset:][left] ^ words[offset:][right]
        is_equal = difference == 0
        difference = difference[~is_equal]
        equal_bits = np.bitwise_count(~difference & difference - np.uint64(1)).astype(
            np.int64
        )
        lengths[pairs[~is_equal]] = offset + equal_bits // (8 * symbols.itemsize)
        pairs = pairs[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    return lengths


def window_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, equal exactly when the next ``length`` symbols are equal."""
    order = suffix_array(symbols, length)
    classes = np.empty(len(symbols), np.int64)
    classes[order] = (
        np.cumsum(longest_common_prefixes(symbols, order, length) < length) - 1
    )
    return classes
