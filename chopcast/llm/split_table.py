"""Lookup tables of any size for Python UDFs: broadcast a size-limited head and join the tail."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.llm import arrays
from chopcast.sources.tables import stage_sequentially

# With one key and two value columns, the head takes 24 MB. The Bloom filter takes 8 MB.
HEAD_ROWS = 1 << 20
_BLOOM_FILTER_SLOTS = 1 << 20

_TAIL_SHARES = 3


@dataclass(frozen=True)
class _CompressedArray:
    """Wrapper that compresses ``array`` when pickled and unpickles as a plain NumPy array."""

    array: np.ndarray

    def __reduce__(self) -> tuple:
        data = pa.compress(self.array.tobytes(), "zstd", asbytes=True)
        return _decompress, (
            data,
            self.array.nbytes,
            self.array.dtype,
            self.array.shape,
        )


def _decompress(
    data: bytes, size: int, dtype: np.dtype, shape: tuple[int, ...]
) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data, size, "zstd", asbytes=True), dtype
    ).reshape(shape)


@dataclass(frozen=True)
class TableHead:
    """The most frequent keys and their values, plus a Bloom filter of the tail's keys.

    ``values`` ends with an extra row of zeros, which missing keys (index -1) resolve to.
    """

    keys: np.ndarray
    values: np.ndarray
    tail_filter: np.ndarray | None

    def __reduce__(self) -> tuple:
        """Compress when pickling, since the driver and every executor store broadcasts on disk."""
        fields = (self.keys, self.values, self.tail_filter)
        return TableHead, tuple(
            None if arr is None else _CompressedArray(arr) for arr in fields
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row index (-1 if missing) and whether it may be in the tail.

        The tail check can give false positives, but never false negatives.
        """
        row_indices = self._index.get_indexer(keys)
        maybe_in_tail = np.zeros(len(keys), bool)
        if self.tail_filter is not None:
            missing = np.flatnonzero(row_indices < 0)
            slots, bits = _hash_to_bloom_bits(keys[missing])
            maybe_in_tail[missing] = self.tail_filter[slots] & bits == bits
        return row_indices, maybe_in_tail


@dataclass(frozen=True)
class SplitTable:
    """A lookup table split into a broadcast ``head`` and a disjoint ``tail`` (None if empty)."""

    head: Broadcast
    tail: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, value_cols: Sequence[str], head_rows: int) -> Self:
        """Split a materialized table with a unique ``key`` into head and tail by ``count``."""
        cutoff = 0
        for count, n_rows in sorted(
            df.groupBy("count").count().collect(), reverse=True
        ):
            head_rows -= n_rows
            if head_rows < 0:
                cutoff = count + 1
                break
        head = df.where(F.col("count") >= cutoff).select("key", *value_cols).toArrow()
        # Sorted keys compress better.
        head = head.sort_by("key")
        tail = (
            df.where(F.col("count") < cutoff).select("key", *value_cols)
            if cutoff
            else None
        )
        table_head = TableHead(
            head["key"].to_numpy(),
            np.column_stack(
                [np.append(head[name].to_numpy(), 0) for name in value_cols]
            ),
            None if tail is None else _build_bloom_filter(tail),
        )
        return cls(df.sparkSession.sparkContext.broadcast(table_head), tail)

    def join_tail(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the tail rows matching the keys in each row's ``wanted`` array, with ``id_col``.

        Frequent keys are in the head, which limits skew. If duplicates make a rare key hot, Spark
        can split the skewed partitions of this sort-merge join.
        """
        keys_df = df.select(id_col, F.explode("wanted").alias("key"))
        return keys_df.join(self.tail.hint("merge"), "key")

    def sum_tail(self, df: DataFrame, id_col: str) -> DataFrame:
        """Sum the values from ``join_tail`` per ``id_col``. ``df`` should be materialized.

        Keys are joined one hash bucket at a time, so only that bucket's shuffle files are on disk.
        """
        sums = [F.sum(name).alias(name) for name in self.tail.columns if name != "key"]
        joined = self.join_tail(df, id_col)
        bucket = F.pmod(F.xxhash64("key"), _TAIL_SHARES)
        parts = (
            joined.where(bucket == n).groupBy(id_col).agg(*sums)
            for n in range(_TAIL_SHARES)
        )
        return stage_sequentially(parts).groupBy(id_col).agg(*sums)


def _hash_to_bloom_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter slot and the mask of its three bits in that slot."""
    hashes = arrays.splitmix64(keys.view(np.uint64)).view(np.int64)
    bits = (
        1 << (hashes >> 58 & 63) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
    )
    return hashes & (_BLOOM_FILTER_SLOTS - 1), bits


def _hash_batches_to_bloom_bits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, bits = _hash_to_bloom_bits(batch["key"].to_numpy())
        yield pa.record_batch({"slot": slots, "bits": bits})


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    bits_df = df.select("key").mapInArrow(
        _hash_batches_to_bloom_bits, "slot bigint, bits bigint"
    )
    merged = bits_df.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_SLOTS, np.int64)
    bloom_filter[merged["slot"].to_numpy()] = merged["bits"].to_numpy()
    return bloom_filter
