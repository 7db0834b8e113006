"""NumPy helpers for ragged arrays, stored flat with item i at data[bounds[i]:bounds[i + 1]]."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_POSITION_BYTES = 4


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to bounds (cumulative offsets starting at zero)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and item index of each `width`-element sliding window within an item."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and bounds of a string or binary column, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(elements: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array of each item's raw bytes (each element's if `bounds` is None)."""
    bounds = np.arange(len(elements) + 1) if bounds is None else bounds
    offsets = (bounds * elements.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(elements.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_column(elements: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), elements)


def pack_positions(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each item's ascending positions into a binary value that compresses well in a shuffle.

    Positions are delta-encoded and split into byte planes, from the least significant bytes to the
    most significant, which are mostly zero.
    """
    deltas = np.diff(positions, prepend=0).astype("<i4")
    item_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[item_starts] = positions[item_starts]
    data = np.empty(deltas.nbytes, np.uint8)
    for byte, plane in enumerate(_byte_planes(bounds)):
        data[plane] = deltas.view(np.uint8)[byte::_POSITION_BYTES]
    return binary_column(data, _POSITION_BYTES * bounds)


def unpack_positions(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_positions` back into positions and bounds."""
    data, bounds = flat_bytes(values)
    bounds = bounds // _POSITION_BYTES
    deltas = (
        np.stack([data[plane] for plane in _byte_planes(bounds)], axis=1)
        .view("<i4")
        .ravel()
    )
    prefix_sums = sizes_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _byte_planes(bounds: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(bounds)
    lsb_idx = concat_ranges(_POSITION_BYTES * bounds[:-1], sizes)
    stride = np.repeat(sizes, sizes)
    return (lsb_idx + byte * stride for byte in range(_POSITION_BYTES))


class RollingHash:
    """Rabin-Karp rolling hash: each window is a polynomial in an odd `base`, modulo 2**64.

    Hashes are computed from differences of prefix sums, so the cost is independent of the window
    width. The high bits of each hash are the best mixed.
    """

    def __init__(self, base: int) -> None:
        self._base = base
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash every sliding window of `width` values."""
        size = len(values)
        if size < width:
            return np.empty(0, np.uint64)
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, self._base, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(self._base, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self._inverses[:size], out=prefix_sums[1:])
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self._powers[width - 1 : size]
        hashes *= np.uint64(self._base)
        return hashes
