"""NumPy helpers for working on a whole batch of rows at once inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values in which every bit affects all others."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For each member of some consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbouring rows that agree in all keys."""
    edges = np.zeros(len(keys[0]) + 1, bool)
    edges[[0, -1]] = True
    for key in keys:
        edges[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(edges)


def reduce_groups(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Each group's rows combined by the operation. An empty group gives 0."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[1:] > offsets[:-1]
    result[filled] = operation.reduceat(values, offsets[:-1][filled], axis=0)
    return result


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most the limit. A larger item gets a slice to itself."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by numeric keys so that no group is split. Groups must be of bounded size."""
    unfinished = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*unfinished, batch])
            last_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
            unfinished = [batch.slice(last_start)]
            if last_start:
                yield batch.slice(0, last_start)
    yield from unfinished


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches to ``size`` rows each. The last takes in the remainder, so that no small one is left over."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= 2 * size:
            joined, rows = pa.concat_batches(waiting), size + rows % size
            yield from (
                joined.slice(start, size)
                for start in range(0, joined.num_rows - rows, size)
            )
            waiting = [joined[-rows:]]
    if rows:
        yield pa.concat_batches(waiting)


def encode_binary_rows(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.Array:
    """The bytes of each row of a matrix, or of each group of a flat array, as one binary value."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_binary_rows(rows: pa.Array, dtype: type) -> np.ndarray:
    """The matrix whose rows are the given binary values, which must be equally long."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)
