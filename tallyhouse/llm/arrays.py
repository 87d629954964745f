"""NumPy views of Arrow batches, shared by executor-side code.

Variable-length rows are stored as one flat array plus `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given spans, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than `np.unique` on mostly distinct integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean Arrow array to NumPy. The input must not contain nulls."""
    return values.to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    return as_numpy(lists.flatten()), lengths_to_offsets(
        as_numpy(pc.list_value_length(lists).fill_null(0))
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The input must not contain nulls."""
    offsets = lengths_to_offsets(as_numpy(pc.binary_length(texts)))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64, texts.offset + 1)[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def pack_binary_rows(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's numbers into one binary value, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices bounded by `max_size` and `max_rows`. An oversized row gets its own slice, unsplit."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Apply `iter_slices` to text byte lengths, so that working memory is independent of Spark's batch size."""
    return iter_slices(
        as_numpy(pc.binary_length(texts).fill_null(0)), max_bytes, max_rows
    )


class DictionaryEncodedParts(NamedTuple):
    """Texts split into words or lines, with each part encoded as an index into a vocabulary of distinct parts."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def _encode_non_blank_parts(lists: pa.Array) -> DictionaryEncodedParts:
    encoded = lists.flatten().dictionary_encode()
    codes = as_numpy(encoded.indices).astype(np.int64)
    offsets = lengths_to_offsets(as_numpy(pc.list_value_length(lists)))
    is_blank = (
        as_numpy(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary))) == 0
    )
    blank_indices = np.flatnonzero(is_blank[codes])
    return DictionaryEncodedParts(
        np.delete(codes, blank_indices),
        offsets - np.searchsorted(blank_indices, offsets),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> DictionaryEncodedParts:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    return _encode_non_blank_parts(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lines(texts: pa.Array) -> DictionaryEncodedParts:
    """Split texts into lines, dropping blank lines."""
    return _encode_non_blank_parts(pc.split_pattern(texts.fill_null(""), "\n"))
