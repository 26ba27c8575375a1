"""Executor-side helpers for limiting Arrow batch sizes and converting between ragged arrays and NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds `limit` by at most the size of their last item."""
    start_offsets = np.cumsum(sizes) - sizes
    return pairwise([*find_run_starts(start_offsets // limit).tolist(), len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice has about `limit_bytes` in its `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, limit_bytes):
            yield batch.slice(start, stop - start)
        # Workers are reused, and Arrow's allocator would otherwise retain memory that NumPy needs next.
        pa.default_memory_pool().release_unused()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using a faster plain sort if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if (total_bits := int(keys.max(initial=0)).bit_length() + index_bits) > 63:
        return np.argsort(keys, kind="stable")
    dtype = np.int32 if total_bits < 32 else np.int64
    packed = np.left_shift(keys, index_bits, dtype=dtype, casting="unsafe")
    packed |= np.arange(len(keys), dtype=dtype)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.astype(np.int64, copy=False)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices that map each input hash to them."""
    order = stable_argsort(
        (hashes >> np.uint64(len(hashes).bit_length() + 1)).view(np.int64)
    )
    sorted_hashes = hashes.take(order)
    # Sorting by the leading bits is almost always enough; otherwise fall back to a full sort.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    starts = find_run_starts(sorted_hashes)
    ranks = np.zeros_like(order)
    inverse = np.empty_like(order)
    ranks[starts[1:]] = 1
    inverse[order] = np.cumsum(ranks, out=ranks)
    return sorted_hashes.take(starts), inverse


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary column from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans two batches. Yields each batch with its group offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(batch[key].to_numpy(zero_copy_only=False))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        pending = batch.slice(starts[-1]) if len(starts) else None
    if pending is not None:
        yield pending, np.array([0, len(pending)])
