"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Text is vectorized in chunks of this size to keep temporary arrays small.
MAX_CHUNK_BYTES = 1 << 18
_ROWS_PER_BATCH = 4096

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * np.uint64(_HASH_BASE) + right)


class SpanHasher:
    """Hashes any span of a sequence in constant time; equal spans get equal hashes."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(len(symbols), _HASH_BASE_INVERSE, np.uint64).cumprod()
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers * symbols, out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class HashIndex:
    """Looks up hashes in sorted, distinct ``keys``. A low-bit prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (16 << len(keys).bit_length()) - 1
        self._used = np.zeros(self._mask + 1, bool)
        self._used[keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their indices in ``keys``."""
        candidates = np.flatnonzero(self._used[hashes.view(np.int64) & self._mask])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Faster than ``np.unique``'s hashing for large integers."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def chunk_by_size(
    items: Iterable, size: Callable = len, max_size: int = MAX_CHUNK_BYTES
) -> Iterator[list]:
    """Yield chunks with a total size of at most ``max_size``. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size(item) + 1
        if chunk and chunk_size + item_size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns), strict=True)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples of Python values to Arrow record batches."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows, strict=True))), schema=schema
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables so that no key is split across tables."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
