"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 hash in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the element offsets into that view."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = array.buffers()
    offset_dtype = (
        np.int64 if array.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from the bytes of `values` between consecutive offsets. Inverse of `get_binary_buffers`."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
