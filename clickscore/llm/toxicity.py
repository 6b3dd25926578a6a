"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012): each feature is an n-gram's presence indicator multiplied by its
log-likelihood ratio between toxic and clean documents. A logistic regression is fitted on top.

Features are extracted per window, and a text's score is the maximum over its windows. Windows
overlap by 50% and cover the whole text, so distant spurious matches do not accumulate and text
outside a window cannot dilute its score. All windows use the same scaling factor, so a passage's
contribution is independent of document length.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscore.llm.arrays import (
    Texts,
    to_list_array,
    parent_indices,
    sum_by_item,
    text_chunks,
    text_ranges,
)
from clickscore.llm.character_grams import distinct_ngrams, window_ngrams
from clickscore.llm.counting import sum_by_key
from clickscore.llm.labels import sample_per_class
from clickscore.llm.tables import with_small_batches, write_scratch_table, text_or_empty

EXAMPLES_PER_CLASS = 25_000
MAX_GRAMS = 4096

# Critical value of the G-test for independence between an n-gram and the label, at p = 0.001.
_MIN_EVIDENCE = 10.8
_L2_PENALTY = 0.3
_LENGTH_SCALE = 1000
_WINDOW_CHARS = 4000
_CHUNK_BYTES = 256 * 1024
_MAX_BUFFERED_GRAMS = 600_000
_VECTORS_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-grams, their log-count ratios, and the regression weights and intercept."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        margins = np.full(len(texts), self.intercept)
        for chunk in text_ranges(texts, _CHUNK_BYTES):
            indices, values, offsets, text_offsets = _features(
                texts[chunk], self.grams, self.ratios
            )
            window_scores = sum_by_item(values * self.weights[indices], offsets)
            margins[chunk] += np.maximum.reduceat(window_scores, text_offsets[:-1])
        return np.exp(-np.logaddexp(0, -margins))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_grams: int = MAX_GRAMS,
) -> ToxicityModel:
    """Train a toxicity model on at most ``examples_per_class`` documents from each class.

    ``labels`` has a ``doc_id`` and a binary ``label_col``; null and conflicting labels are ignored.
    Texts are deduplicated. The model keeps the ``max_grams`` n-grams most associated with the
    label. If none qualify, it always predicts the fraction of toxic examples (0 for empty input).

    Training uses every window of a clean text, since none of them should be flagged, but only the
    highest-scoring window of a toxic text, since its other windows may be clean.
    """
    sampled_labels = sample_per_class(docs, labels, label_col, examples_per_class)
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    deduplicated = (
        texts.join(sampled_labels, "doc_id").select("text", "label").distinct()
    )
    with write_scratch_table(deduplicated, "toxicity-examples") as examples:
        n_toxic, n_clean = examples.agg(
            *(F.count_if(F.col("label") == k) for k in (1, 0))
        ).first()
        grams, ratios = _select_grams(
            with_small_batches(examples), n_toxic, n_clean, max_grams
        )
        if not len(grams):
            prior_odds = (n_toxic + 1e-9) / (n_clean + 1)
            return ToxicityModel(grams, ratios, np.zeros(0), float(np.log(prior_odds)))
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = examples.mapInArrow(partial(_vectorise, grams, ratios), schema)
        with write_scratch_table(vectors, "toxicity-vectors") as vectors:
            n_examples = vectors.count()
            estimator = LogisticRegression(
                regParam=_L2_PENALTY / n_examples, standardization=False, maxIter=60
            )
            model = estimator.fit(vectors.coalesce(1 + n_examples // _VECTORS_PER_TASK))
    return ToxicityModel(grams, ratios, model.coefficients.toArray(), model.intercept)


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the toxicity probability, from 0 to 1, of each text's highest-scoring window.

    Each text is scored in full, independently of other rows. Null is treated as an empty string.
    """

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return probability(F.col(text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns.

    Duplicate rows are kept or dropped together. Null ids and empty input are supported.
    """
    return with_small_batches(docs).where(toxicity_score(model) < threshold)


def _select_grams(
    examples: DataFrame, n_toxic: int, n_clean: int, max_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    if not (n_toxic and n_clean):
        return np.zeros(0, np.int64), np.zeros(0)
    counts = sum_by_key(
        examples, _count_grams, "gram long, toxic long, clean long", _MAX_BUFFERED_GRAMS
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    doc_frequency = (toxic + clean) / (n_toxic + n_clean)
    observed_and_expected = [
        (toxic, n_toxic * doc_frequency),
        (clean, n_clean * doc_frequency),
        (n_toxic - toxic, n_toxic * (1 - doc_frequency)),
        (n_clean - clean, n_clean * (1 - doc_frequency)),
    ]
    g_terms = (
        F.when(n > 0, 2 * n * F.ln(n / expected)).otherwise(0)
        for n, expected in observed_and_expected
    )
    log_ratio = F.ln((toxic + 1) / (n_toxic + 2)) - F.ln((clean + 1) / (n_clean + 2))
    scored = counts.withColumns(
        {"ratio": log_ratio, "evidence": reduce(operator.add, g_terms)}
    )
    ranked = scored.where(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "gram"
    )
    selected = ranked.limit(max_grams).toArrow().sort_by("gram")
    return selected["gram"].to_numpy(), selected["ratio"].to_numpy()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for examples in text_chunks(batches, _CHUNK_BYTES):
        grams, offsets = distinct_ngrams(examples["text"])
        toxic = examples["label"].to_numpy().astype(np.int64)[parent_indices(offsets)]
        yield pa.table({"gram": grams, "toxic": toxic, "clean": 1 - toxic})


def _features(
    texts: Texts, grams: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR indices, values and offsets (one row per window), plus each text's row offsets."""
    indices, offsets, text_offsets = window_ngrams(texts, grams, _WINDOW_CHARS // 2)
    return (
        indices,
        ratios[indices] / np.sqrt(1 + _WINDOW_CHARS / _LENGTH_SCALE),
        offsets,
        text_offsets,
    )


def _vectorise(
    grams: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in text_chunks(batches, _CHUNK_BYTES):
        indices, values, offsets, text_offsets = _features(
            examples["text"], grams, ratios
        )
        labels = examples["label"].to_numpy()[parent_indices(text_offsets)]
        score_order = np.lexsort(
            (-sum_by_item(values, offsets), parent_indices(text_offsets))
        )
        train_mask = labels == 0
        train_mask[score_order[text_offsets[:-1]]] = True
        sparse_vector = {
            "type": np.zeros(len(labels), np.int8),
            "size": np.full(len(labels), len(grams), np.int32),
            "indices": to_list_array(indices.astype(np.int32), offsets),
            "values": to_list_array(values, offsets),
        }
        features = pa.record_batch(sparse_vector).to_struct_array()
        yield pa.record_batch({"label": labels, "features": features}).filter(
            train_mask
        )
