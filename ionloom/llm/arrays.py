"""Vectorised helpers on ragged NumPy and Arrow arrays, for use inside tasks.

A ragged array is a flat array of values with `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the SplitMix64 finaliser)."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all `keys` stay the same."""
    is_border = np.ones(len(keys[0]) + 1, bool)
    is_border[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_border)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into index ranges that weigh at most `limit` plus their last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where each window of `width` hashes has its first minimum, judged by the upper 32 bits."""
    low_bits = np.uint64(0xFFFFFFFF)
    ranked = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    return (ranked & low_bits).view(np.int64)


def uint64_view(data: np.ndarray) -> np.ndarray:
    """A view that reads the little-endian 64-bit word at any byte position; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def binary_to_ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. A null is an empty row."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a binary column that shares its memory."""
    borders = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, borders, pa.py_buffer(values)]
    )


def list_to_ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers. A null is an empty row."""
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def ragged_to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about `limit` bytes of `column`. Rows stay whole."""
    for batch in batches:
        if batch.num_rows:
            for first, end in chunk_ranges(
                np.diff(binary_to_ragged(batch[column])[1]), limit
            ):
                yield batch.slice(first, end - first)


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Gather consecutive items until their sizes add up to `limit`."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by `keys` so that no group is divided, and give the offsets of their groups.

    The caller must have bounded the size of a group.
    """
    unfinished = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        unfinished = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if unfinished is not None:
        yield unfinished, np.array([0, unfinished.num_rows])
