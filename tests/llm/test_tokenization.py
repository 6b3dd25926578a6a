import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickscore.llm.tokenization import DEFAULT_MODEL, decode, encode, load_vocabulary
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    with_clashing_columns,
)

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def small_model(model_type, scores):
    """Build a model with synthetic pieces, keeping the published model's settings and byte pieces."""
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    model.trainer_spec.model_type = model_type
    del model.pieces[259:]
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model


def assert_encodes_like_sentencepiece(spark, rows, model_file):
    reference_tokenizer = SentencePieceProcessor(model_file=str(model_file))
    docs_df = with_clashing_columns(documents(spark, rows))
    encoded = encode(docs_df, load_vocabulary(str(model_file))).collect()
    expected = Counter(
        (doc_id, tuple(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded) == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded)


def test_token_ids_match_sentencepiece(spark, vocabulary):
    rng = random.Random(0)
    parts = [*vocabulary.ids, *[" ", "  ", "\n", "\r\n", "😀", "\U0010fffd"] * 900]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(800)]
    texts += [" " * n + "x" + "=" * n for n in range(40)] + [
        random_text(rng, 400_000),
        "ab" * 30_000,
    ]
    assert_encodes_like_sentencepiece(
        spark, list(enumerate(texts)) + EDGE_CASE_ROWS, MODEL_FILE
    )


@pytest.mark.parametrize("seed", range(3))
def test_bpe_merges_with_tied_and_unordered_scores(spark, tmp_path, seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(piece) for size in (2, 3, 4) for piece in product("ab▁", repeat=size)
    ]
    scores = {
        piece: -rng.randrange(8)
        for piece in ["a", "▁", *rng.sample(multichar_pieces, 70)]
    }
    (tmp_path / "model").write_bytes(
        small_model(TrainerSpec.BPE, scores).SerializeToString()
    )
    texts = ["".join(rng.choices("ab ", k=rng.randrange(40))) for _ in range(500)]
    assert_encodes_like_sentencepiece(spark, list(enumerate(texts)), tmp_path / "model")


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(0)
    multichar_pieces = [
        "".join(piece) for size in (2, 3) for piece in product("abcdef▁", repeat=size)
    ]
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in [*"abcde▁", *rng.sample(multichar_pieces, 200)]
    }
    (tmp_path / "model").write_bytes(
        small_model(TrainerSpec.UNIGRAM, scores).SerializeToString()
    )
    # Letters are unique within each text, so segmentation scores never tie.
    texts = ["".join(rng.sample("abcdefé", rng.randrange(8))) for _ in range(500)]
    assert_encodes_like_sentencepiece(spark, list(enumerate(texts)), tmp_path / "model")


def test_decode_restores_original_text(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, "  the mark▁itself ▁survives ")]
    decoded_df = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    assert bag(decoded_df.select("doc_id", "text")) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, 99_999],
        [word_id, None],
    ]
    decoded = decode(
        create_small_dataframe(spark, zip(id_lists), "ids array<int>"), vocabulary
    ).collect()
    assert [row.text for row in decoded] == [
        None,
        "",
        "the the",
        "the�",
        "the ⁇ ",
        "the ⁇ ",
    ]


def test_load_vocabulary_rejects_lossy_model(tmp_path):
    model = small_model(TrainerSpec.BPE, {"a": 0})
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_vocabulary(str(tmp_path / "model"))


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
