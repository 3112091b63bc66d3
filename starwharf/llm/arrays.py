"""Helpers for ragged arrays (stored as flat values plus offsets) and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices(lengths) -> np.ndarray:
    """Return the group index of each value: lengths 2, 0, 1 give 0, 0, 2."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_group(lengths) -> np.ndarray:
    """Return the position of each value within its group: lengths 2, 0, 1 give 0, 1, 0."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts, lengths) + step * positions_in_group(lengths)


def run_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the value and length of each run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    return run_lengths(np.sort(values))[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, chunk_counts, step=8)
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    chunk_hashes = mix64(
        (uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * _GOLDEN_RATIO_64
    )
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. The result is indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists become empty and null elements NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each group of values into one binary value, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array."""
    packed = packed.cast(pa.large_binary())
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, value_buffer = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(value_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
