import random
import re
from collections import Counter

import numpy as np
import pytest

from clickscore.llm.monotone_trees import fit_boosted_trees
from clickscore.llm.quality import classify_quality, train_quality_model
from clickscore.llm.text_statistics import text_statistics
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_statistics(text):
    text, tokens = text or "", split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if split_words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        len(lines),
        len(set(tokens)),
        *(
            len(re.findall(pattern, text))
            for pattern in ("[A-Z]", "[0-9]", "!", "[.,]")
        ),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "A ", "é1 ", "\n", "\n", " ", "\r\n", "#<|>", "!", ".,"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(80)))) for n in range(300)]
    rows += [(300, random_text(rng, 500_000)), (301, "a a a a"), *EDGE_CASE_ROWS]
    stats_df = text_statistics(with_clashing_columns(documents(spark, rows)))
    assert bag(stats_df) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_for_non_monotonic_labels(direction):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        direction * (features[:, 0] - 0.5)
        + 0.4 * np.sin(15 * features[:, 0])
        + features[:, 1]
    )
    labels = (signal > 0.5).astype(int)
    grid = np.repeat(rng.random((50, 3)), 100, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 100), 50)

    def compute_probability_deltas(constraints):
        model = fit_boosted_trees(features, labels, constraints)
        assert ((model.probabilities(features) > 0.5) == labels).mean() > 0.8
        return direction * np.diff(model.probabilities(grid).reshape(50, 100))

    assert compute_probability_deltas([direction, 0, 0]).min() >= -1e-12
    assert compute_probability_deltas([0, 0, 0]).min() < -0.05


def test_classifier_rejects_held_out_low_quality_text_and_keeps_clean_text(spark):
    rng = random.Random(0)
    # Synthetic data: clean text and two kinds of corrupted text.
    transforms = [
        str,
        str,
        lambda t: t.replace(" ", "$$ "),
        lambda t: t.upper().replace(" ", "!! "),
    ]
    rows = [
        (n, transforms[n % 4](random_text(rng, rng.randrange(60, 400))))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 < 2)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (900, 1),
    ]
    stats_df = text_statistics(documents(spark, rows + EDGE_CASE_ROWS))
    model = train_quality_model(
        stats_df, create_small_dataframe(spark, labels, "doc_id long, quality int")
    )
    accepted_df = classify_quality(stats_df, model).where("kept")
    assert sorted(row.doc_id for row in accepted_df.collect()) == [
        n for n in range(400) if n % 4 < 2
    ]


def test_only_base_rules_apply_without_labels(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [make_distinct_words(49), make_distinct_words(50)]
    texts += ["x " * repeats + make_distinct_words(30) for repeats in (30, 31)]
    stats_df = text_statistics(documents(spark, enumerate(texts)))
    model = train_quality_model(
        stats_df, create_small_dataframe(spark, [], "doc_id long, quality int")
    )
    results = classify_quality(stats_df, model).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [False, True, True, False]
    assert all(row.kept != row.base_failed for row in results)
    assert (
        classify_quality(text_statistics(documents(spark, [])), model).collect() == []
    )
