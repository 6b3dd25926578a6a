"""SentencePiece encoding and decoding of documents.

Each task pre-tokenizes its texts into words that keep their leading space. It segments only the
distinct words, sorted so that they share prefixes, then assembles each text's ids from the results.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickscore.llm.arrays import (
    Texts,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    text_chunks,
)
from clickscore.llm.piece_lattice import PieceLattice
from clickscore.llm.tables import with_small_batches

DEFAULT_MODEL = "piece_bpe_32k.model"

# Approximate amount of input text whose words share one trie.
_TRIE_BYTES = 16 * 1024**2
_WORDS_PER_BATCH = 20_000
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model with its whitespace marker (U+2581) replaced by a plain space."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    by_merges: bool
    leading_blank: bool


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    It must be a lossless unigram or BPE model: with byte fallback, and without normalisation
    or user-defined symbols.
    """
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(model_path.read_bytes())
    types = model.SentencePiece
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(f"{model_path} is not a lossless unigram or BPE model")

    scores = {}
    ids = {}
    byte_ids = [0] * 256
    surfaces = []
    unknown_id = 0
    for piece_id, piece in enumerate(model.pieces):
        surface = b""
        if piece.type == types.NORMAL:
            text = piece.piece.replace(_SPACE_MARKER, " ")
            scores[text], ids[text], surface = piece.score, piece_id, text.encode()
        elif piece.type == types.BYTE:
            surface = bytes([int(piece.piece.strip("<>"), 16)])
            byte_ids[surface[0]] = piece_id
        elif piece.type == types.UNKNOWN:
            unknown_id = piece_id
            surface = trainer.unk_surface.encode()
        surfaces.append(surface)
    is_bpe = trainer.model_type == TrainerSpec.BPE
    add_dummy_prefix = normaliser.add_dummy_prefix
    return Vocabulary(
        scores, ids, byte_ids, surfaces, unknown_id, is_bpe, add_dummy_prefix
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. The ids match SentencePiece's,
    except that U+2581 is encoded with byte fallback rather than treated as a space. Null and empty
    texts have no tokens. Texts are never truncated, and duplicate rows and null ``doc_id`` values
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return with_small_batches(texts).mapInArrow(
        partial(_encode_batches, vocabulary), schema
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it exists.

    Null ``ids`` give null text. Control ids decode to an empty string, out-of-vocabulary ids decode
    to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pc.if_else(
            ids.is_valid(), _Decoder(vocabulary).spell(ids).cast(pa.binary()), None
        )

    return tokens.withColumn(
        "text", F.make_valid_utf8(decode_ids("ids").cast("string"))
    )


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = decoder = None
    for chunks in _group_chunks(text_chunks(batches)):
        encoder = encoder or _Encoder(vocabulary)
        decoder = decoder or _Decoder(vocabulary)
        for rows, ids in zip(chunks, encoder.encode([rows["text"] for rows in chunks])):
            original = rows["text"].fill_null(b"").cast(pa.large_binary())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "round_trip": pc.equal(decoder.spell(ids), original),
                }
            )


def _group_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group = []
    for chunk in chunks:
        group.append(chunk)
        if sum(rows.nbytes for rows in group) >= _TRIE_BYTES:
            yield group
            group = []
    if group:
        yield group


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lattice = PieceLattice(vocabulary.scores, vocabulary.by_merges)
        # Split words between any two bytes that are never adjacent in a piece or UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        data, offsets = flatten_bytes(pa.array(list(vocabulary.ids)))
        non_start_idx = np.delete(np.arange(len(data)), offsets[:-1])
        self._joined[data[non_start_idx - 1], data[non_start_idx]] = True

    def encode(self, chunks: list[Texts]) -> Iterator[pa.ListArray]:
        """Yield each chunk's token ids, encoding each distinct word once across all chunks."""
        words, text_offsets = zip(*map(self._marked_words, chunks))
        dict_array = pa.concat_arrays(words).dictionary_encode()
        order = pc.sort_indices(dict_array.dictionary).to_numpy()
        word_ids = self._encode_words(dict_array.dictionary.take(order)).take(
            np.argsort(order)
        )
        for chunk_start, offsets in zip(
            lengths_to_offsets(list(map(len, words))), text_offsets
        ):
            ids = word_ids.take(dict_array.indices.slice(chunk_start, offsets[-1]))
            yield to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _marked_words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        if self._vocabulary.leading_blank:
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[offsets[:-1][is_nonempty]] = True
        bounds = run_offsets(is_word_start)
        return to_binary_array(data, bounds).cast(pa.binary()), np.searchsorted(
            bounds, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)
            paths = self._lattice.segment(
                word.decode(errors="surrogateescape") for word in batch
            )
            encoded.append(pa.array(map(self._ids_of, paths), pa.list_(pa.int32())))
        return pa.concat_arrays(encoded)

    def _ids_of(self, pieces: list[str]) -> list[int]:
        ids = list(map(self._vocabulary.ids.get, pieces))
        if None not in ids:
            return ids
        parts = (
            self._in_bytes(piece) if id_ is None else [id_]
            for piece, id_ in zip(pieces, ids)
        )
        return list(chain.from_iterable(parts))

    def _in_bytes(self, character: str) -> list[int]:
        return [
            self._vocabulary.byte_ids[b]
            for b in character.encode(errors="surrogateescape")
        ]


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())

    def spell(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        pieces = self._surfaces.take(
            np.where(in_vocab, flat_ids, self._vocabulary.unknown_id)
        )
        data, piece_offsets = flatten_bytes(pieces)
        bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        texts = to_binary_array(data, piece_offsets[bounds])
        if not self._vocabulary.leading_blank:
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
