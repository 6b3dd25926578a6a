"""Per-document text statistics for quality filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import (
    Texts,
    coverage_mask,
    flatten_bytes,
    is_between,
    is_space,
    parent_indices,
    concat_ranges,
    split_words,
    is_run_start,
    sum_by_item,
    text_chunks,
)
from clickscore.llm.tables import text_or_empty

STATISTICS = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a 3-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_exclamations": "exclamation marks",
    "n_stops": "full stops and commas",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts in ``STATISTICS`` for each input row.

    All counts are 0 for null or empty text. Texts are never truncated, and duplicate rows and null
    ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(_compute_batch_statistics, schema)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in text_chunks(batches):
        texts = rows["text"]
        counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
        yield pa.record_batch(
            {"doc_id": rows["doc_id"]} | {key: counts[key] for key in STATISTICS}
        )


def _character_counts(texts: Texts) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)

    def is_any_of(characters: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == character for character in characters])

    is_char_start = data & 0xC0 != 0x80
    masks = {
        "word_chars": is_char_start & ~is_space(data),
        "n_symbols": is_any_of(b"#*$%&|<>"),
        "n_capitals": is_between(data, "A", "Z"),
        "n_digits": is_between(data, "0", "9"),
        "n_exclamations": is_any_of(b"!"),
        "n_stops": is_any_of(b".,"),
    }
    return {name: sum_by_item(mask, offsets) for name, mask in masks.items()}


def _word_counts(texts: Texts) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    codes = _factorize_pairs(parent_indices(offsets), _factorize(words))
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 2, 0))
    bigrams = _factorize_pairs(codes[starts], codes[starts + 1])
    trigrams = _factorize_pairs(bigrams, codes[starts + 2])
    repeats = starts[np.bincount(trigrams)[trigrams] > 1]
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": sum_by_item(_is_first_occurrence(codes), offsets),
        "n_repeat_words": sum_by_item(
            coverage_mask(repeats, repeats + 3, len(words)), offsets
        ),
    }


def _line_counts(texts: Texts) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    data, line_offsets = flatten_bytes(lines)
    has_word = sum_by_item(~is_space(data), line_offsets) > 0
    is_duplicate = ~_is_first_occurrence(
        _factorize_pairs(parent_indices(offsets), _factorize(lines))
    )
    return {
        "n_lines": sum_by_item(has_word, offsets),
        "n_dup_lines": sum_by_item(has_word & is_duplicate, offsets),
    }


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left.astype(np.int64) << 32 | right))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return is_run_start(np.maximum.accumulate(codes))
