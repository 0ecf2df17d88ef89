"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is stored as flat ``values`` plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def duplicate_run_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true for each element in a run longer than one."""
    lengths = np.diff(offsets)
    return np.repeat(lengths > 1, lengths)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row of a ragged array."""
    values = values.copy()
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def chunk_rows(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_elements`` elements in total. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column so Spark can transfer it without per-element serialization."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    ).cast(pa.binary())


def unpack_binary(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Slice a text column on row boundaries to keep intermediate arrays small regardless of Spark's batch size."""
    return (
        texts[row_slice] for row_slice in chunk_rows(unpack_binary(texts)[1], max_bytes)
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice record batches by the byte size of their ``text`` column, as in ``iter_text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_rows(unpack_binary(batch["text"])[1], max_bytes)
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches sorted by ``key`` into (key value, batch iterator) pairs. Suited to a few large groups."""
    group_slices = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(
            run_offsets(batch[key].to_numpy()).tolist()
        )
    )
    return itertools.groupby(
        group_slices, lambda group_slice: group_slice[key][0].as_py()
    )


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rechunk batches sorted by ``key`` so no group spans multiple batches. Suited to many small groups."""
    pending = []
    for batch in batches:
        last_group_start = int(run_offsets(batch[key].to_numpy())[:-1].max(initial=0))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
