"""Serialize many small records into one compressed payload to avoid per-row shuffle overhead.

These functions run on executors. Records are structured arrays; writer and reader share the dtype.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIZE_BYTES = 8


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records, transposing them into byte planes first for a much better ratio."""
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T.flatten()
    return len(planes).to_bytes(_SIZE_BYTES) + pa.compress(planes, "zstd", asbytes=True)


def deserialize_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(
        payload[_SIZE_BYTES:], int.from_bytes(payload[:_SIZE_BYTES]), "zstd"
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows; only the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: batch_size - num_rows])
            batch = batch[len(buffer[-1]) :]
            num_rows = num_rows + len(buffer[-1])
            if num_rows == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def slice_key_runs(keys: np.ndarray, max_length: int | None = None) -> list[slice]:
    """Return a slice per run of equal keys, also splitting at every multiple of ``max_length``."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    if max_length:
        is_start[::max_length] = True
    boundaries = [*np.flatnonzero(is_start).tolist(), len(keys)]
    return list(map(slice, boundaries, boundaries[1:]))
