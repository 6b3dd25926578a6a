import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickscore.llm.character_grams import (
    NGRAM_SIZES,
    MAX_WORD_PREFIX,
    distinct_ngrams,
    window_ngrams,
)
from clickscore.llm.labels import sample_per_class
from clickscore.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic placeholder words used instead of real insults.
INSULTS = ["grobnak", "Zulthor", "snivvet", "blörgh"]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)

    def make_text(is_toxic):
        words = random_text(rng, rng.randrange(20, 300)).split() + rng.choices(
            INSULTS, k=3 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    return [(n, make_text(n % 7 == 0)) for n in range(600)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 7 == 0)) for n in range(400)] + [
        (None, 1),
        (900, 0),
        (5, None),
        (6, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, corpus + EDGE_CASE_ROWS))
    return train_toxicity(docs_df, make_labels_df(spark, labels))


def plain_grams(text):
    padded_words = [
        f" {word} "
        for word in re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    ]
    ngrams = {
        w[i : i + n]
        for w in padded_words
        for n in NGRAM_SIZES
        for i in range(len(w) - n + 1)
    }
    return ngrams | {
        w[:n] for w in padded_words for n in range(NGRAM_SIZES[0], MAX_WORD_PREFIX + 1)
    }


@given(
    st.lists(
        st.none() | st.text("aaaabbbBé😀 .\n", max_size=60), min_size=2, max_size=2
    )
)
@settings(deadline=None)
def test_hashed_ngrams_match_reference(texts):
    ngrams, offsets = distinct_ngrams(pa.array(texts, pa.string()))
    first_ngrams, second_ngrams = map(plain_grams, texts)
    assert offsets.tolist() == [
        0,
        len(first_ngrams),
        len(first_ngrams) + len(second_ngrams),
    ]
    assert len(set(ngrams)) == len(first_ngrams | second_ngrams)


def test_extracts_all_ngrams_from_very_long_text():
    rng = random.Random(0)
    text = " ".join(f"{rng.getrandbits(48):x}" for _ in range(20_000))
    assert len(distinct_ngrams(pa.array([text]))[0]) == len(plain_grams(text))


@given(
    st.lists(st.none() | st.text("aabBé😀 .", max_size=60), max_size=3),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_union_of_window_ngrams_equals_document_ngrams(texts, stride):
    texts = pa.array(texts, pa.string())
    ngrams, offsets = distinct_ngrams(texts)
    vocabulary = np.unique(ngrams)
    vocab_indices, window_offsets, doc_offsets = window_ngrams(
        texts, vocabulary, stride
    )
    actual = np.split(vocabulary[vocab_indices], window_offsets[doc_offsets])
    assert list(map(set, actual)) == list(map(set, np.split(ngrams, offsets)))


def test_classifies_held_out_documents_correctly(spark, corpus, model):
    scored_df = documents(spark, corpus[400:]).select(
        "doc_id", toxicity_score(model).alias("score")
    )
    assert all(
        (score >= 0.5) == (doc_id % 7 == 0) for doc_id, score in scored_df.collect()
    )


def test_scoring_does_not_truncate_very_long_text(spark, model):
    padding = " " * 2_000_000
    docs_df = documents(spark, [(1, padding + "x" * 7), (2, padding + INSULTS[0])])
    clean_row, toxic_row = (
        docs_df.orderBy("doc_id").select(toxicity_score(model)).collect()
    )
    assert clean_row[0] < toxic_row[0]


def test_drops_fully_or_partially_toxic_long_texts(spark, corpus, model):
    toxic_passage = corpus[406][1]
    clean_text = random_text(random.Random(1), 170_000)
    texts = [
        clean_text,
        clean_text[:100_000],
        f"{toxic_passage} " * (1_000_000 // len(toxic_passage) + 1),
    ]
    texts += [
        f"{clean_text[:i]} {toxic_passage} {clean_text[i:100_000]}"
        for i in (0, 3900, 51_000, 100_000)
    ]
    filtered_df = drop_toxic(documents(spark, list(enumerate(texts))), model)
    assert bag(filtered_df.select("doc_id")) == {(0,): 1, (1,): 1}


def test_edge_case_rows_are_scored_and_preserved(spark, corpus, model):
    docs_df = with_clashing_columns(documents(spark, [corpus[0], *EDGE_CASE_ROWS]))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(filtered_df.select("doc_id", "text")) == bag(
        documents(spark, EDGE_CASE_ROWS)
    )
    null_score, empty_score = model.probabilities(pa.array([None, ""]))
    assert 0 < null_score == empty_score < 0.5


@pytest.mark.parametrize(
    "labels, n_kept", [([], 2), ([(1, 0), (2, 0)], 2), ([(1, 1), (2, 1)], 0)]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, n_kept):
    docs_df = documents(spark, [(1, "first text"), (2, "second text")])
    constant_model = train_toxicity(docs_df, make_labels_df(spark, labels))
    assert drop_toxic(docs_df, constant_model).count() == n_kept
    assert drop_toxic(documents(spark, []), constant_model).count() == 0


def test_sample_per_class_caps_class_size_and_skips_invalid_labels(spark, corpus):
    labels = [(n, 0) for n in range(100)] + [
        (200, 1),
        (201, 1),
        (201, 0),
        (202, 7),
        (5000, 1),
    ]
    sample_df = sample_per_class(
        documents(spark, corpus), make_labels_df(spark, labels), "toxic", 10
    )
    assert bag(sample_df.groupBy("label").count()) == {(0, 10): 1, (1, 1): 1}
