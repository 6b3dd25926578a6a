import random
from collections import Counter, defaultdict

import pytest

from clickscore.llm.mixing import Mixture, cyclic_weights
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, bag, with_clashing_columns, split_words


def make_docs_with_source(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return sizes, capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["a", "a", "B", "é", "😀", "￮", "", None, None]
    rows = [(n, "w " * rng.randrange(1, 200), rng.choice(sources)) for n in range(800)]
    rows += [(850, "the same row", "repeated")] * 900 + [(851, None, "silent")]
    return (
        rows + [(852, "w " * 30_000, "a")] + [(*row, "hot") for row in EDGE_CASE_ROWS]
    )


def make_mixture(docs, **options):
    return Mixture(
        docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2, **options
    )


@pytest.fixture(scope="module")
def mixture(spark, corpus):
    return make_mixture(
        with_clashing_columns(make_docs_with_source(spark, corpus)), node_rows=8
    )


def test_each_source_is_within_half_a_document_of_target(corpus, mixture):
    sizes, targets = reference_targets(corpus)
    by_source = defaultdict(list)
    for row in mixture.plan().collect():
        by_source[row.source].append(row)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        assert row.taken == row.copies * row.size <= 2 * row.size
    for source, rows in by_source.items():
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in corpus
    )
    assert bag(mixture.plan().select("doc_id", "size", "source")) == expected


def test_mixed_documents_match_sampling_plan(spark, corpus, mixture):
    planned_copies = Counter()
    for row in mixture.plan().collect():
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mixture.documents()
    assert (
        mixed_df.dtypes
        == with_clashing_columns(make_docs_with_source(spark, corpus)).dtypes
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == +planned_copies
    )


def test_plan_is_deterministic_across_row_order_and_partitioning(
    spark, corpus, mixture
):
    reordered_mixture = make_mixture(
        make_docs_with_source(spark, corpus[::-1]).repartition(7), node_rows=8
    )
    assert bag(reordered_mixture.plan()) == bag(mixture.plan())


def test_sampling_is_not_biased_by_document_length(spark):
    docs = make_docs_with_source(
        spark, [(n, "w " * (20 if n % 2 else 1), "s") for n in range(6000)]
    )
    weights = create_small_dataframe(
        spark, [("s", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan = Mixture(docs, weights, budget=0.3, seed=1, node_rows=20).plan()
    for _, mean in plan.groupBy("size").avg("copies").collect():
        assert mean == pytest.approx(0.3, abs=0.03)


def test_weights_cycle_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [*(f"s{n:03}" for n in range(100)), None]
    weights = cyclic_weights(
        make_docs_with_source(spark, [(0, "", source) for source in sources[::-1]]),
        (3, 1, 2),
    )
    assert dict(weights.collect()) == {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)
    }


def test_empty_input(spark):
    empty_mixture = make_mixture(make_docs_with_source(spark, []))
    assert empty_mixture.plan().count() == empty_mixture.documents().count() == 0
