"""Helpers for the NumPy and Arrow code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`; an oversized item gets its own."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        cutoff = cumulative_weights[start] - weights[start] + max_weight
        stop = max(
            int(np.searchsorted(cumulative_weights, cutoff, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about `max_bytes`, keeping memory usage independent of the batch size."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_int32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run between offsets into a binary value of little-endian 32-bit integers."""
    buffers = [(offsets * 4).astype(np.int32), np.ascontiguousarray(values, "<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in `concat_bytes(values)`, plus the final end offset."""
    return lengths_to_offsets(pc.binary_length(values).to_numpy())


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def lookup_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in `values`, or -1 if absent. Neither array may have duplicates."""
    # Build the hash table from the keys, which are usually the smaller side.
    matches = pc.index_in(values, value_set=keys)
    indices = np.full(len(keys), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and their row indices."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    return words.filter(is_nonempty).dictionary_encode(), row_indices
