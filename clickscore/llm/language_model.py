"""Score documents with a byte-level context-tree model and a unigram word baseline.

Both models treat a text as a sequence of words (split on ASCII whitespace, with A-Z lowercased)
followed by an end-of-sequence (EOS) token. The byte model joins the words with spaces and uses a
newline for both EOS and left padding. Both model the same sequence, so their scores are comparable.

Each model is a lookup table that grows with the corpus, so only a bounded number of its most
frequent entries are broadcast. These cover nearly all lookups, including the hot keys; the
remaining keys are resolved with a join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_words,
    is_run_start,
    sum_by_item,
    text_chunks,
    text_ranges,
)
from clickscore.llm.context_tree import MAX_DEPTH, score_ngrams
from clickscore.llm.counting import sum_by_key
from clickscore.llm.key_table import VectorizedHashTable
from clickscore.llm.tables import write_scratch_table, stored, text_or_empty

BROADCAST_ENTRIES = 600_000

# Longer words are never broadcast, so the entry limit also bounds the broadcast size in bytes.
_BROADCAST_WORD_BYTES = 32
_CHUNK_BYTES = 4 * 1024**2
# Scoring allocates several longs per input byte, so it uses smaller chunks.
_SCORED_BYTES = 256 * 1024

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, training boolean, n_words long, n_bytes long,"
    " words struct<score: double, unsettled: array<binary>>,"
    " grams struct<score: double, unsettled: array<long>>"
)


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 5,
    smoothing: float = 0.1,
    *,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability using contexts of up to ``depth`` bytes, along with the
      number of bytes scored (``n_bytes``) and the code length (``bits_per_byte``).
    - ``base_score``: the unigram log10 probability with additive ``smoothing``, where all
      out-of-vocabulary tokens share one extra entry, along with the token count including EOS
      (``n_tokens``), in-vocabulary count (``n_known``) and training token count (``train_tokens``).

    Null text is treated as empty and contains only EOS. A null ``training`` is treated as false.
    Duplicate rows are each counted. Without training data, each byte costs 8 bits. Texts are never
    truncated, IDs may be null, and other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= depth <= MAX_DEPTH or smoothing <= 0:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, and smoothing above 0")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(training, F.lit(False)).alias("training"),
        text_or_empty().cast("binary").alias("text"),
    )
    train_df = input_df.where("training").select("text")
    word_counts = stored(
        sum_by_key(train_df, _count_words, "word binary, count long"), "word-counts"
    )
    n_words, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    n_eos = train_df.count()
    n_tokens = (n_words or 0) + n_eos
    normalizer = n_tokens + smoothing * (n_distinct + bool(n_eos) + 1)
    word_scores = word_counts.withColumn(
        "score", F.log10((F.col("count") + smoothing) / normalizer)
    )

    ngram_counts = sum_by_key(
        input_df, partial(_count_ngrams, depth), "gram long, count long"
    )
    with write_scratch_table(ngram_counts, "gram-counts") as ngram_counts:
        ngram_scores = score_ngrams(ngram_counts, depth)

    short_words = word_scores.where(F.length("word") <= _BROADCAST_WORD_BYTES)
    lookups = [
        _collect_most_frequent(df, broadcast_entries)
        for df in (short_words, ngram_scores)
    ]
    lookups_bc = docs.sparkSession.sparkContext.broadcast(lookups)
    scored = input_df.mapInArrow(
        partial(_score_with_broadcast, depth, lookups_bc), _PARTIAL_SCORE_SCHEMA
    )
    scored = stored(
        scored.withColumn("row_no", F.monotonically_increasing_id()), "partial-scores"
    )
    lookups_bc.destroy()

    joined = scored.join(
        _score_unmatched_keys(scored, "words", word_scores), "row_no", "left"
    )
    joined = joined.join(
        _score_unmatched_keys(scored, "grams", ngram_scores), "row_no", "left"
    )
    joined = joined.fillna(0, ["words_missing", "words_score", "grams_score"])
    base_score = (
        F.col("words.score")
        + F.col("words_score")
        + F.col("words_missing") * math.log10(smoothing / normalizer)
        + math.log10((n_eos + smoothing) / normalizer)
    )
    score = F.col("grams.score") + F.col("grams_score")
    return joined.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_words") - F.col("words_missing") + int(n_eos > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        "n_bytes",
        (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _collect_most_frequent(model_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` most frequent keys and scores, using a histogram to avoid a sort."""
    binned = model_df.withColumn("grade", F.floor(4 * F.log2(F.col("count") + 1)))
    min_bin, n_entries = math.inf, 0
    for bin_id, size in sorted(binned.groupBy("grade").count().collect(), reverse=True):
        n_entries += size
        if n_entries <= limit:
            min_bin = bin_id
    top_entries = binned.where(F.col("grade") >= min_bin).select(
        model_df.columns[0], "score"
    )
    return top_entries.toArrow().combine_chunks()


def _score_unmatched_keys(
    scored: DataFrame, struct_col: str, model_df: DataFrame
) -> DataFrame:
    """For each row, sum the scores of keys not in the broadcast and count unknown keys."""
    join_key = model_df.columns[0]
    unmatched = scored.select(
        "row_no", F.explode(f"{struct_col}.unsettled").alias(join_key)
    )
    joined = unmatched.join(
        model_df.select(join_key, "score").hint("shuffle_hash"), join_key, "left"
    )
    return joined.groupBy("row_no").agg(
        F.count_if(F.col("score").isNull()).alias(f"{struct_col}_missing"),
        F.sum("score").alias(f"{struct_col}_score"),
    )


def _extract_ngrams(
    words: pa.Array, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams (each byte plus ``depth`` context bytes) and per-text offsets."""
    padding, space, eos, empty = (
        pa.scalar(text, pa.large_binary()) for text in (b"\n" * 8, b" ", b"\n", b"")
    )
    joined = pc.binary_join(to_list_array(words, offsets), space)
    data, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, joined, eos, empty)
    )
    windows = np.ndarray(max(len(data) - 7, 0), ">i8", data, strides=(1,))
    is_scored = np.ones(len(data), bool)
    is_scored[concat_ranges(byte_offsets[:-1], np.full(len(joined), 8))] = False
    ngrams = windows[is_scored[7:]].byteswap(inplace=True).view("<i8")
    ngrams &= 256 ** (depth + 1) - 1
    return ngrams, lengths_to_offsets(np.diff(byte_offsets) - 8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words, counts = pc.value_counts(
            split_words(chunk["text"], lower=True)[0]
        ).flatten()
        yield pa.table({"word": words.cast(pa.binary()), "count": counts})


def _count_ngrams(depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Count training n-grams, emitting held-out ones with count 0 so they are also scored."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        for weight, mask in ((1, chunk["training"]), (0, pc.invert(chunk["training"]))):
            words = split_words(chunk["text"].filter(mask), lower=True)
            ngrams, counts = _count_unique_in_place(_extract_ngrams(*words, depth)[0])
            yield pa.table({"gram": ngrams, "count": counts * weight})


def _count_unique_in_place(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams and counts, sorting in place to avoid the copy in ``np.unique``."""
    ngrams.sort()
    offsets = run_offsets(is_run_start(ngrams))
    return ngrams[offsets[:-1]], np.diff(offsets)


def _score_with_broadcast(
    depth: int, lookups_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_lookup, ngram_lookup = lookups_bc.value
    ngram_index = VectorizedHashTable(ngram_lookup["gram"].to_numpy())
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words, offsets = split_words(chunk["text"], lower=True)
        keys = words.cast(pa.binary())
        indices = (
            pc.index_in(keys, word_lookup["word"])
            .fill_null(len(word_lookup))
            .to_numpy()
        )
        word_scores = _compute_partial_scores(keys, offsets, word_lookup, indices)
        for row_slice in text_ranges(chunk["text"], _SCORED_BYTES):
            ngrams, ngram_offsets = _extract_ngrams(
                words, offsets[row_slice.start : row_slice.stop + 1], depth
            )
            indices = ngram_index.places_of(ngrams)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][row_slice],
                    "training": chunk["training"][row_slice],
                    "n_words": np.diff(offsets)[row_slice],
                    "n_bytes": np.diff(ngram_offsets),
                    "words": word_scores[row_slice],
                    "grams": _compute_partial_scores(
                        pa.array(ngrams), ngram_offsets, ngram_lookup, indices
                    ),
                }
            )


def _compute_partial_scores(
    keys: pa.Array, offsets: np.ndarray, lookup: pa.Table, indices: np.ndarray
) -> pa.StructArray:
    """For each text, sum the scores of keys found in ``lookup`` and list the unmatched keys."""
    scores = np.append(lookup["score"].to_numpy(), 0.0)[indices]
    is_unmatched = indices == len(lookup)
    unmatched = to_list_array(
        keys.filter(is_unmatched),
        lengths_to_offsets(sum_by_item(is_unmatched, offsets)),
    )
    return pa.StructArray.from_arrays(
        [pa.array(sum_by_item(scores, offsets)), unmatched], ["score", "unsettled"]
    )
