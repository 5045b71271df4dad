"""Bounded memoization caches keyed by short strings."""

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa

from chopcast.llm import arrays
from chopcast.llm.text import to_utf8_bytes

MAX_CACHE_ENTRIES = 400_000
MAX_KEY_LENGTH = 64


class MemoCache(dict):
    """A dict that computes values on a cache miss, so a hit costs only a plain lookup.

    The cache is cleared when full. Keys longer than ``MAX_KEY_LENGTH`` are never cached.
    """

    def __init__(self, compute: Callable, capacity: int = MAX_CACHE_ENTRIES) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


class DirectMappedCache:
    """A cache of short byte keys and values, stored in flat arrays to avoid per-entry objects.

    Each key hashes to a single slot and evicts any existing entry there. Lookups compare the full
    key, so hash collisions cannot return a wrong value.
    """

    KEY_BYTES = 16
    VALUE_BYTES = 24

    def __init__(self, compute: Callable[[bytes], bytes], n_slots: int) -> None:
        self._compute = compute
        self._keys = np.zeros((n_slots, self.KEY_BYTES // 8), np.uint64)
        self._values = np.zeros((n_slots, self.VALUE_BYTES + 1), np.uint8)

    def look_up(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing it on a cache miss. Keys must be non-empty."""
        packed_keys, key_fits = _pad_strings(keys, self.KEY_BYTES)
        packed_keys = packed_keys.view(np.uint64)
        hashes = arrays.splitmix64(
            arrays.splitmix64(packed_keys[:, 0]) + packed_keys[:, 1]
        )
        slots = (hashes % len(self._keys)).astype(np.intp)
        is_hit = key_fits & (self._keys[slots] == packed_keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_values = _unpad_strings(self._values[slots[hits]])

        missing_keys = keys.cast(pa.large_binary()).take(misses).tolist()
        computed_values = pa.array(
            list(map(self._compute, missing_keys)), pa.large_binary()
        )
        packed_values, value_fits = _pad_strings(computed_values, self.VALUE_BYTES + 1)
        cacheable = np.flatnonzero(value_fits & key_fits[misses])
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots], self._values[write_slots] = (
            packed_keys[misses[cacheable[first_idx]]],
            packed_values[cacheable[first_idx]],
        )
        input_order = np.concatenate([hits, misses]).argsort(kind="stable")
        return pa.concat_arrays([cached_values, computed_values]).take(input_order)


def _pad_strings(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each string as a zero-padded row of ``width`` bytes, with its length in the last byte.

    Returns the rows and a mask of the strings that fit.
    """
    data, bounds = to_utf8_bytes(strings)
    fits = np.diff(bounds) < width
    lengths = np.diff(bounds) * fits
    rows = np.zeros((len(strings), width), np.uint8)
    rows[np.arange(width) < lengths[:, None]] = data[
        arrays.concat_ranges(bounds[:-1], lengths)
    ]
    rows[:, -1] = lengths
    return rows, fits


def _unpad_strings(rows: np.ndarray) -> pa.Array:
    data_mask = np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]
    return arrays.binary_array(rows[data_mask], arrays.sizes_to_offsets(rows[:, -1]))
