"""Row numbers, ranks and running totals that scale to groups of any size.

A regular window sorts each group in a single task. These operators range-partition the data
instead, compute within each partition, and add an offset from the preceding partitions.
Group keys must not be null. Avoid heavily tied sort keys, as ties cannot span partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chopcast.operators.joins import lookup_join
from chopcast.session import materialize

_RANGE_ID_COLUMN = "_range"

# ``monotonically_increasing_id`` stores the row offset within a partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> NumberedRows:
    """Assign consecutive zero-based row numbers in the given order, using a single shuffle."""
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
        .withColumn(name, F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK))
    )
    partition_sizes = dict(partitioned_df.groupBy(_RANGE_ID_COLUMN).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    position = F.col(name) + F.get(F.lit(offsets), _RANGE_ID_COLUMN)
    return NumberedRows(
        partitioned_df.withColumn(name, position).drop(_RANGE_ID_COLUMN), offsets[-1]
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )
    partition_keys = [*keys, _RANGE_ID_COLUMN]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *partition_keys, F.sum("_subtotal").over(preceding_window).alias("_carried")
        )
        .where(F.col("_carried").isNotNull())
    )
    cumulative_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value).over(cumulative_window) + F.coalesce("_carried", F.lit(0))
    joined_df = partitioned_df.join(F.broadcast(offsets_df), partition_keys, "left")
    return joined_df.select(*df.columns, total.alias(name))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Assign consecutive ranks from 1 within each group, or globally if ``keys`` is empty."""
    if keys:
        return running_total(df, keys, order, F.lit(1), name)
    return number_rows(df, order, name).rows.withColumn(name, F.col(name) + 1)


def rank_with_ties(
    df: DataFrame, value_col: str, row_key: str, name: str = "rank"
) -> DataFrame:
    """Rank by ``value_col`` descending, like SQL ``RANK``. Null values get a null rank."""
    non_null_df = df.select(value_col, row_key).where(F.col(value_col).isNotNull())
    ranked_df = rank_rows(non_null_df, [F.desc(value_col), row_key], name=name)
    return lookup_join(
        df,
        ranked_df.groupBy(value_col).agg(F.min(name).alias(name)),
        [value_col],
        "left",
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order.

    Spark applies the limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )
