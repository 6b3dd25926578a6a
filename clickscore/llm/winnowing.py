"""Winnowing fingerprints, guaranteed to match for identical text windows (Schleimer et al., 2003).

A window's fingerprint is its minimizer: the minimum hash over its substrings of three quarters the
window length. It depends only on the window's content, and consecutive windows tend to share it.
"""

from typing import NamedTuple

import numpy as np

from clickscore.llm.arrays import concat_ranges, run_offsets, mix64, is_run_start

_BASE = 0x9E3779B97F4A7C15
_SLICE_WINDOWS = 1 << 16


class Runs(NamedTuple):
    """Runs of consecutive windows that share a fingerprint, within a block's concatenated bytes."""

    start: np.ndarray
    n_windows: np.ndarray
    fingerprint: np.ndarray
    # Number of positions where the fingerprint occurs in the run; exceeds 1 only in periodic text.
    occurrences: np.ndarray
    # Whether the run starts a document or a section of a long document.
    opens_section: np.ndarray


def expected_run_length(window_size: int) -> float:
    """Return the expected run length for non-repeating text."""
    return (_substrings_per_window(window_size) + 1) / 2


def _substrings_per_window(window_size: int) -> int:
    return max(1, window_size // 4)


def fingerprint_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, section_size: int
) -> Runs:
    """Group each document's windows into runs, also splitting every ``section_size`` windows."""
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    n_sections = -((offsets[:-1] - ends) // section_size)
    section_starts = np.repeat(offsets[:-1], n_sections) + section_size * concat_ranges(
        0, n_sections
    )
    change_points, hashes = _find_minimizers(data, window_size)
    in_document = (
        change_points < ends[np.searchsorted(offsets, change_points, "right") - 1]
    )
    starts = np.union1d(change_points[in_document], section_starts)
    hashes = hashes[np.searchsorted(change_points, starts, "right") - 1]
    is_section_start = np.isin(starts, section_starts, assume_unique=True)
    is_new_run = is_section_start | is_run_start(hashes)
    starts = starts[is_new_run]
    document_ends = ends[np.searchsorted(offsets, starts, "right") - 1]
    stops = np.minimum(np.append(starts[1:], len(data)), document_ends)
    occurrences = np.diff(run_offsets(is_new_run))
    return Runs(
        starts,
        stops - starts,
        mix64(hashes[is_new_run]),
        occurrences,
        is_section_start[is_new_run],
    )


def _find_minimizers(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and each new minimizer's hash."""
    n_substrings = _substrings_per_window(window_size)
    ngram_size = window_size - n_substrings + 1
    chunk_size = min(_SLICE_WINDOWS + window_size - 1, len(data))
    powers = np.cumprod(np.full(chunk_size, _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(chunk_size, pow(_BASE, -1, 1 << 64), np.uint64))
    position_mask = np.uint64((1 << (_SLICE_WINDOWS + window_size).bit_length()) - 1)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for start in range(0, len(data) - window_size + 1, _SLICE_WINDOWS):
        chunk = data[start : start + chunk_size]
        sums = np.cumulative_sum(chunk * powers[: len(chunk)], include_initial=True)
        hashes = mix64(
            (sums[ngram_size:] - sums[:-ngram_size])
            * inverse_powers[: len(sums) - ngram_size]
        )
        keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, n_substrings)
        windows = np.flatnonzero(is_run_start(min_keys))
        positions = (min_keys[windows] & position_mask).astype(np.int64)
        results.append((start + windows, start + positions, hashes[positions]))
    windows, positions, hashes = map(np.concatenate, zip(*results))
    is_new_minimizer = is_run_start(positions)
    return windows[is_new_minimizer], hashes[is_new_minimizer]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
