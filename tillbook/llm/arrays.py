"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary array, whose elements Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    array: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets passed to `pack`. Null elements are treated as empty."""
    if len(array) == 0:
        return np.empty(0, dtype), lengths_to_offsets([])
    array = array.cast(pa.large_binary()).fill_null(b"")
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def iter_slices(array: pa.Array) -> Iterator[slice]:
    """Split an array into slices of about `SLICE_BYTES` to limit working memory. Elements are never split."""
    starts = lengths_to_offsets(pc.binary_length(array).fill_null(0).to_numpy())[:-1]
    offsets = find_run_offsets(starts // SLICE_BYTES).tolist()
    return map(slice, offsets, offsets[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into smaller batches by the byte size of `column`, using `iter_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )
