"""Executor-side conversions between Arrow columns, flat NumPy arrays and compressed blobs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a block as soon as the size of ``column`` reaches ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(byte_lengths(batch[column]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def duplicate_mask(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows equal to an adjacent row, given the output of ``run_start_mask``."""
    return ~(is_start & np.roll(is_start, -1))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, which must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with its indices, both in ascending order."""
    # NumPy sorts keys of up to 16 bits in linear time.
    fits_uint16 = len(keys) and int(keys.max()) - int(keys.min()) < 1 << 16
    order = np.argsort(
        (keys - keys.min()).astype(np.uint16) if fits_uint16 else keys, kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def from_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary column without nulls to a flat array and row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets."""
    buffers = [None, pa.py_buffer(offsets * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_and_concat(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather binary ``values`` at ``indices`` and concatenate them between consecutive offsets."""
    flat, value_offsets = from_binary(values.take(indices))
    return to_binary(flat, value_offsets[offsets])


def pack(*arrays: np.ndarray, level: int = 1) -> bytes:
    """Serialize integer arrays into one blob, to shuffle millions of small values as one row.

    Data is compressed by byte plane, so unused high bytes take almost no space.
    """
    compressor = zstandard.ZstdCompressor(level=level).compressobj()
    parts = [np.array([len(array) for array in arrays], "<u4").tobytes()]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts.append(compressor.compress(plane.tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(blob: bytes, *dtypes) -> list[np.ndarray]:
    """Deserialize a blob written by ``pack``. ``dtypes`` must match the original arrays."""
    lengths = np.frombuffer(blob, "<u4", len(dtypes))
    planes = (
        zstandard.ZstdDecompressor().decompressobj().decompress(blob[lengths.nbytes :])
    )
    arrays, start = [], 0
    for length, dtype in zip(lengths.tolist(), dtypes):
        array = np.empty(length, dtype)
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(planes, np.uint8, length, start)
            start += length
        arrays.append(array)
    return arrays
