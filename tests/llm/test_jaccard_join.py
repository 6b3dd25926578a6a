import random
from collections import Counter
from itertools import combinations

import pytest

from clickscore.llm import jaccard_join
from clickscore.llm.components import connected_components
from clickscore.llm.jaccard_join import JaccardJoin, SimilarityConfig
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    ascii_lower,
    null_last,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, width):
    tokens = split_words(ascii_lower(text))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(rows, similarity):
    """Return the connected components as sets of row indices."""
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    components = {i: frozenset([i]) for i in range(len(rows))}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.threshold
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def expected_component_rows(rows, similarity=SimilarityConfig()):
    return Counter(
        (rows[i][0], len(shingles(rows[i][1], similarity.width)), min_id)
        for members in brute_force_components(rows, similarity)
        for min_id in [min((rows[i][0] for i in members), key=null_last)]
        for i in members
    )


def make_near_duplicate_corpus(seed):
    """Generate document clusters with transitive matches and pairs above and below the threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.choice([3, 8, 30, 60, 120])) for _ in range(12)]
    for _ in range(230):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = random_text(
                rng, rng.randint(1, 2)
            ).split()
        texts.append(
            rng.choice([" ", "\n", "  "]).join(words).replace("k", rng.choice("kK"))
        )
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def drifting(spark):
    rows = make_near_duplicate_corpus(0)
    docs = with_clashing_columns(documents(spark, rows))
    return rows, docs, JaccardJoin(docs, block_bytes=9000)


def test_components_match_brute_force(drifting):
    rows, _, join = drifting
    assert bag(join.components()) == expected_component_rows(rows)


def test_keeps_one_complete_row_per_component(drifting):
    rows, docs, join = drifting
    deduped_df = join.representatives()
    assert deduped_df.dtypes == docs.dtypes
    components = brute_force_components(rows, SimilarityConfig())
    min_ids = Counter(
        min((rows[i][0] for i in members), key=null_last) for members in components
    )
    deduped_rows = deduped_df.collect()
    assert Counter(row.doc_id for row in deduped_rows) == min_ids
    assert all(
        (row.doc_id, row.text) in rows and row["row_no"] == "row_no"
        for row in deduped_rows
    )


def test_finds_all_edges_between_distinct_shingle_sets(drifting):
    rows, _, join = drifting
    rows_by_id_desc = sorted(rows, key=lambda row: null_last(row[0]), reverse=True)
    min_ids = {shingles(text, 5): doc_id for doc_id, text in rows_by_id_desc}
    expected = Counter(
        (*sorted([min_ids[a], min_ids[b]]), len(a & b), len(a | b))
        for a, b in combinations(min_ids, 2)
        if meets_jaccard_threshold(a, b, 0.75)
    )
    assert bag(join.links()) == expected


def test_custom_similarity_with_skewed_shingles_across_tiles_and_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_FIRST_REACH", 1)
    monkeypatch.setattr(jaccard_join, "_TILE_GROUPS", 4)
    rows = make_near_duplicate_corpus(1)
    similarity = SimilarityConfig(width=2, threshold=0.875)
    components_df = JaccardJoin(documents(spark, rows), similarity).components()
    assert bag(components_df) == expected_component_rows(rows, similarity)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = random_text(random.Random(2), 100_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, long_text),
        (6, "another start " + long_text[100_000:]),
        (7, long_text[:200_000]),
    ]
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert bag(components_df) == expected_component_rows(rows)
    assert sorted(row.component_id for row in components_df.collect()) == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
    ]


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
    ]
    roots = connected_components(create_small_dataframe(spark, edges, "a long, b long"))
    expected = {n: 0 for n in range(1, 100)} | {n: 400 for n in [*range(401, 450), 500]}
    assert bag(roots) == Counter(expected.items())
