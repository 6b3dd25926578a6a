import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscore.llm.key_table import VectorizedHashTable
from clickscore.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    random_text,
    with_clashing_columns,
    split_words,
)


def bits_with_context(text, depth):
    """Yield ``(context bytes, bit prefix within the byte, bit)`` for each bit of encoded text."""
    encoded = b"\n" * depth + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
    for i in range(depth, len(encoded)):
        bits = f"{encoded[i]:08b}"
        yield from ((encoded[i - depth : i], bits[:k], int(bits[k])) for k in range(8))


class ReferenceContextTree:
    """Reference implementation of context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)
        for text in texts:
            for context, prefix, bit in bits_with_context(text, depth):
                for start in range(depth + 1):
                    self.counts[context[start:], prefix][bit] += 1
        for node in sorted(self.counts, key=lambda node: -len(node[0])):
            self.weighted[node] = self.weigh(
                node, self.counts[node], self.children[node]
            )
            if node[0]:
                self.children[node[0][1:], node[1]] += self.weighted[node]

    def weigh(self, node, counts, children_logp):
        kt_logp = sum(math.lgamma(n + 0.5) for n in counts) - math.lgamma(
            sum(counts) + 1
        )
        kt_logp -= math.log(math.pi)
        if len(node[0]) == self.depth:
            return kt_logp
        return max(kt_logp, children_logp) + math.log(
            (1 + math.exp(-abs(kt_logp - children_logp))) / 2
        )

    def score(self, text):
        total = 0.0
        for context, prefix, bit in bits_with_context(text, self.depth):
            delta = 0.0
            for node in ((context[start:], prefix) for start in range(self.depth + 1)):
                counts = [
                    n + (bit == value) for value, n in enumerate(self.counts[node])
                ]
                weighted = self.weigh(node, counts, self.children[node] + delta)
                delta = weighted - self.weighted[node]
            total += delta
        return total / math.log(10)


def brute_force_scores(rows, depth):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    tree = ReferenceContextTree(train_texts, depth)
    return [
        (
            doc_id,
            doc_id is None or doc_id % 3 == 0,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            tree.score(text),
        )
        for doc_id, text in rows
    ]


def normalize_and_sort(rows):
    return sorted((row[0] or 0, int(row[1]), *row[2:7]) for row in rows)


@pytest.mark.parametrize("depth, broadcast_entries", [(5, 200), (2, 0), (0, 10_000)])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, depth, broadcast_entries
):
    rng = random.Random(depth)
    rows = [
        (n, random_text(rng, 25).title() + " " + "long" * 9) for n in range(1, 30)
    ] + EDGE_CASE_ROWS
    docs = with_clashing_columns(documents(spark, rows))
    is_train = F.expr("doc_id % 3 != 0")
    scored_df = score_documents(
        docs, is_train, depth, broadcast_entries=broadcast_entries
    )
    expected = normalize_and_sort(brute_force_scores(rows, depth))
    assert normalize_and_sort(scored_df.collect()) == [
        pytest.approx(row, rel=1e-7) for row in expected
    ]


def test_long_text_is_not_truncated_and_noise_has_higher_bits_per_byte(spark):
    rng = random.Random(0)
    noise = "".join(rng.choices("kalomineuströ ", k=3000))
    rows = [(1, random_text(rng, 800_000)), (2, random_text(rng, 500)), (3, noise)]
    scored_df = score_documents(documents(spark, rows), F.expr("doc_id = 1"), depth=2)
    long_row, fluent_row, noise_row = scored_df.orderBy("doc_id").collect()
    assert (long_row.n_tokens, long_row.n_bytes) == (
        800_001,
        len(rows[0][1].encode()) + 1,
    )
    assert fluent_row.bits_per_byte < 2 < 6 < noise_row.bits_per_byte


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    row = score_documents(
        documents(spark, [(1, "two words")]), F.lit(False), depth=1
    ).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_table_finds_only_inserted_keys(size):
    keys = np.append(np.random.default_rng(0).integers(1, 2**62, 2 * size), 0)
    indices = VectorizedHashTable(keys[:size]).places_of(keys)
    assert indices.tolist() == [min(i, size) for i in range(len(keys))]


def test_empty_input(spark):
    assert score_documents(documents(spark, []), F.lit(True), depth=1).count() == 0
