"""Find which hashed keys in each block of a corpus occur more than once corpus-wide.

Joining one row per shingle or fingerprint with its count would shuffle many times the corpus size.
Instead, documents are stored in blocks of a few megabytes. Each block sends its distinct keys,
packed in arrays, to hash buckets for counting and receives only the repeated ones. A hot key thus
costs at most one entry per block, and no task holds more than one block or bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscore.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    is_run_start,
    sum_by_item,
    text_chunks,
)
from clickscore.llm.tables import write_scratch_table

BUCKET_KEYS = 1_500_000

# A key is the top bits of a hash: a bucket number plus 32 low bits. Only those 32 are sent per key.
_SENT_BITS = 32
_PACKED_KEY_SCHEMA = (
    "bucket int, block_no long, low_bits array<int>, counts array<long>"
)

# Maps a block's texts to 64-bit hashes, one per occurrence.
TextHasher = Callable[[Texts], np.ndarray]


@dataclass(frozen=True)
class RepeatedKeys:
    """The repeated keys of one block, with their corpus-wide counts.

    About one key in 3,000 has a hash collision, so counts can be too high but never too low.
    """

    shift: int
    keys: np.ndarray
    counts: np.ndarray

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return _hashes_to_keys(hashes, self.shift)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        indices = pc.index_in(keys, value_set=pa.array(self.keys)).fill_null(
            len(self.keys)
        )
        return np.append(self.counts, 1)[indices.to_numpy()]


class TextBlocks:
    """Rows with a ``text`` column, materialised with a unique ``row_no`` and their ``block_no``."""

    def __init__(self, rows: DataFrame, block_bytes: int = CHUNK_BYTES):
        numbered_df = rows.withColumn("row_no", F.monotonically_increasing_id())
        schema = StructType([*numbered_df.schema]).add("block_no", "long")
        blocks_df = numbered_df.mapInArrow(partial(_assign_blocks, block_bytes), schema)
        self._table = write_scratch_table(blocks_df, "blocks")
        self.rows = self._table.read()
        self.n_bytes = self.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def discard(self) -> None:
        self._table.discard()

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Apply ``func`` to each block, in row order, and its cogrouped rows from ``other_df``."""

        def apply_to_sorted_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(block.sort_by("row_no"), other_rows)

        cogrouped = self.rows.groupBy("block_no").cogroup(other_df.groupBy("block_no"))
        return cogrouped.applyInArrow(apply_to_sorted_block, schema)

    def map_with_counts(
        self,
        hasher: TextHasher,
        bytes_per_hash: float,
        func: Callable[[pa.Table, RepeatedKeys], pa.Table],
        schema,
    ) -> DataFrame:
        """Count hashes across all blocks, then apply ``func`` to each block and its repeated keys."""
        bucket_bits = math.ceil(
            self.n_bytes / bytes_per_hash / BUCKET_KEYS
        ).bit_length()
        shift = 64 - _SENT_BITS - max(bucket_bits, 6)

        def apply_with_repeated_keys(block: pa.Table, key_counts: pa.Table) -> pa.Table:
            low_bits, offsets = flatten_lists(key_counts["low_bits"])
            buckets = np.repeat(
                key_counts["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            keys = buckets << _SENT_BITS | low_bits.view(np.uint32)
            return func(
                block, RepeatedKeys(shift, keys, flatten_lists(key_counts["counts"])[0])
            )

        texts_df = self.rows.select("block_no", "text")
        keys_df = texts_df.mapInArrow(
            partial(_pack_keys, hasher, shift), _PACKED_KEY_SCHEMA
        )
        repeated_keys_df = keys_df.groupBy("bucket").applyInArrow(
            _count_bucket, _PACKED_KEY_SCHEMA
        )
        return self.map_with(repeated_keys_df, apply_with_repeated_keys, schema)


def _hashes_to_keys(hashes: np.ndarray, shift: int) -> np.ndarray:
    return (hashes >> np.uint64(shift)).view(np.int64)


def _assign_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_chunks(batches, block_bytes):
        yield block.append_column("block_no", pa.repeat(block["row_no"][0], len(block)))


def _pack_keys(
    hasher: TextHasher, shift: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = run_offsets(is_run_start(batch["block_no"].to_numpy())).tolist()
        for chunk in (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:])
        ):
            keys, counts = np.unique(
                _hashes_to_keys(hasher(chunk["text"]), shift), return_counts=True
            )
            buckets = (keys >> _SENT_BITS).astype(np.int32)
            offsets = run_offsets(is_run_start(buckets))
            yield pa.record_batch(
                {
                    "bucket": buckets[offsets[:-1]],
                    "block_no": pa.repeat(chunk["block_no"][0], len(offsets) - 1),
                    "low_bits": to_list_array(keys.astype(np.int32), offsets),
                    "counts": to_list_array(counts, offsets),
                }
            )


def _count_bucket(packed_keys: pa.Table) -> pa.Table:
    low_bits, offsets = flatten_lists(packed_keys["low_bits"])
    key_ids = pa.array(low_bits).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_ids, flatten_lists(packed_keys["counts"])[0]).astype(
        np.int64
    )[key_ids]
    is_repeated = totals > 1
    num_repeated = sum_by_item(is_repeated, offsets)
    columns = {
        "bucket": packed_keys["bucket"],
        "block_no": packed_keys["block_no"],
        "low_bits": to_list_array(
            low_bits[is_repeated], lengths_to_offsets(num_repeated)
        ),
        "counts": to_list_array(totals[is_repeated], lengths_to_offsets(num_repeated)),
    }
    return pa.table(columns).filter(num_repeated > 0)
