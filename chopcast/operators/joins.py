"""Skew-aware joins between a large fact table and a lookup table with unique join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame and its JSON-serialized size in bytes, which is 0 only if empty."""

    rows: DataFrame
    n_bytes: int


def measure(df: DataFrame) -> SizedDataFrame:
    cached_df = materialize(df)
    return SizedDataFrame(
        cached_df,
        cached_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0,
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` without shuffling all rows of a hot key to one task.

    The lookup is broadcast if its measured size is at most ``broadcast_bytes``. Otherwise only its
    rows for the ``hot_keys`` most frequent keys are broadcast. The remaining keys use a sort-merge
    join, and none of them can account for more than ``1 / hot_keys`` of the fact rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    lookup, n_bytes = lookup if isinstance(lookup, SizedDataFrame) else measure(lookup)
    if n_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), keys, how)

    key_counts = facts.groupBy(keys).count().where("count > 1")
    hot_keys_df = materialize(
        key_counts.orderBy(F.desc("count")).limit(hot_keys).select(keys)
    )
    if hot_keys_df.isEmpty():
        return facts.join(lookup.hint("merge"), keys, how)
    broadcast_keys = F.broadcast(hot_keys_df)
    hot_lookup = F.broadcast(lookup.join(broadcast_keys, keys, "left_semi"))
    broadcast_joined = facts.join(broadcast_keys, keys, "left_semi").join(
        hot_lookup, keys, how
    )
    shuffle_joined = facts.join(broadcast_keys, keys, "left_anti").join(
        lookup.hint("merge"), keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)
