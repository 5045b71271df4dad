"""Distributed training of multiple boosted tree models in shared passes over the data.

Rows are binned once, to one byte per feature, and cached in blocks across the cluster. A single job
computes the histograms for the next level of every fit's current tree. The driver then selects the
splits from the merged histograms, whose size is independent of the row count.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Row, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.models.trees import (
    BLOCK_ROWS,
    BinnedBlock,
    TreeLevel,
    Progress,
    TreeParams,
    TreeBuilder,
    Tree,
    compute_bin_edges,
)
from chopcast.schemas import LABEL
from chopcast.session import materialize
from chopcast.shipping import ship_package

# Sample size for estimating the bin edges. The edges are then applied to all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

_BLOCK_SCHEMA = "bins binary, labels binary, lots binary"
_TREES_PER_CHECKPOINT = 50

# Above this many tasks, histograms are first merged on the executors with treeReduce.
_MAX_DIRECT_REDUCE_TASKS = 64

FittedTrees = list[tuple[Tree, np.ndarray]]
HistogramsByFit = dict[int, np.ndarray]
# One block's training state for each fit that uses it.
_ProgressByFit = dict[int, Progress]


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """Binned training data, stored as one DataFrame row per block, and each feature's bin edges."""

    blocks: DataFrame
    edges: list[np.ndarray]
    size: int
    fill_one_task: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_cols: Sequence[Column],
        size: int,
        rows_per_task: int,
    ) -> Self:
        aliased_cols = [
            column.alias(f"value_{i}") for i, column in enumerate(feature_cols)
        ]
        hashed_df = df.select(
            F.xxhash64("*").alias("lot"), F.col(LABEL).cast("tinyint"), *aliased_cols
        )
        sample = hashed_df.where(
            F.col("lot") / 2.0**64 + 0.5 <= BIN_EDGE_SAMPLE_ROWS / size
        ).toArrow()
        edges = [compute_bin_edges(column.to_numpy()) for column in sample.columns[2:]]
        ship_package(df.sparkSession)
        blocks_df = hashed_df.mapInArrow(partial(_bin_rows, edges), _BLOCK_SCHEMA)
        return cls(materialize(blocks_df), edges, size, size <= rows_per_task)


class FitSpec(NamedTuple):
    rows: BinnedRows
    rules: TreeParams

    @property
    def work(self) -> float:
        """The estimated number of rows processed across all passes of this fit."""
        return (
            self.rows.size
            * self.rules.row_share
            * self.rules.n_trees
            * self.rules.depth
        )


def grow_trees(fits: Sequence[FitSpec]) -> list[FittedTrees]:
    """Train all fits and return each one's trees with their per-feature gains.

    A fit that is small enough for one task needs no histogram merging, so that task trains all its
    trees without round trips to the driver. Both paths produce identical trees.
    """
    small_fits = {
        fit_id: fit for fit_id, fit in enumerate(fits) if fit.rows.fill_one_task
    }
    trees_by_fit = _grow_in_single_tasks(small_fits) if small_fits else {}
    # Group fits by tree count; otherwise the tasks of the shorter fits would soon be idle.
    fits_by_n_trees: dict[int, dict[int, FitSpec]] = {}
    for fit_id, fit in enumerate(fits):
        if fit_id not in small_fits:
            fits_by_n_trees.setdefault(fit.rules.n_trees, {})[fit_id] = fit
    for fit_group in fits_by_n_trees.values():
        trees_by_fit |= _grow_distributed(fit_group)
    return [trees_by_fit[fit_id] for fit_id in range(len(fits))]


def _grow_distributed(fits: Mapping[int, FitSpec]) -> dict[int, FittedTrees]:
    blocks_df = _get_distinct_blocks(fits)
    num_tasks = blocks_df.sparkSession.sparkContext.defaultParallelism
    # Range partitioning limits each task to a few fits, so it has few histograms to send.
    state_rdd = blocks_df.repartitionByRange(
        num_tasks, "fits", F.xxhash64("lots")
    ).rdd.map(_init_progress)
    cached_rdds: list[RDD] = [state_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)]

    def aggregate_histograms(levels: Mapping[int, TreeLevel]) -> HistogramsByFit:
        partials = cached_rdds[-1].mapPartitions(
            lambda held: [_compute_histograms(levels, held)]
        )
        histograms = (
            partials.reduce(_merge_histograms)
            if num_tasks <= _MAX_DIRECT_REDUCE_TASKS
            else partials.treeReduce(_merge_histograms)
        )
        while len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return histograms

    def update_margins(trees: Mapping[int, Tree], iteration: int) -> None:
        updated_rdd = cached_rdds[-1].map(partial(_add_trees, trees))
        cached_rdds.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if iteration % _TREES_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()

    try:
        return _boost(
            {fit_id: fit.rules for fit_id, fit in fits.items()},
            aggregate_histograms,
            update_margins,
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_in_single_tasks(fits: Mapping[int, FitSpec]) -> dict[int, FittedTrees]:
    params_by_fit = {fit_id: fit.rules for fit_id, fit in fits.items()}

    def train_partition(rows: Iterable[Row]) -> Iterable[tuple[int, FittedTrees]]:
        states = list(map(_init_progress, rows))

        def update_margins(trees: Mapping[int, Tree], _: int) -> None:
            states[:] = [_add_trees(trees, state) for state in states]

        local_params = {
            fit_id: params_by_fit[fit_id] for state in states for fit_id in state
        }
        return _boost(
            local_params,
            lambda levels: _compute_histograms(levels, states),
            update_margins,
        ).items()

    # Schedule the longest fits first to avoid stragglers.
    fit_order = F.lit(sorted(fits, key=lambda fit_id: -fits[fit_id].work))
    partition_id = (F.array_position(fit_order, F.col("fit")) - 1).cast("int")
    blocks_df = _get_distinct_blocks(fits).withColumn("fit", F.explode("fits"))
    blocks_df = blocks_df.repartitionById(len(fits), partition_id).withColumn(
        "fits", F.array("fit")
    )
    return blocks_df.rdd.mapPartitions(train_partition).collectAsMap()


def _boost(
    params_by_fit: Mapping[int, TreeParams],
    aggregate_histograms: Callable,
    update_margins: Callable,
) -> dict[int, FittedTrees]:
    """Train the fits in lockstep, with one histogram pass per level and one update per tree."""
    trees_by_fit, iteration = {fit_id: [] for fit_id in params_by_fit}, 0
    while params_by_fit := {
        fit_id: params
        for fit_id, params in params_by_fit.items()
        if iteration < params.n_trees
    }:
        if iteration:
            update_margins(
                {fit_id: trees_by_fit[fit_id][-1][0] for fit_id in params_by_fit},
                iteration,
            )
        builders = {
            fit_id: TreeBuilder(params, iteration)
            for fit_id, params in params_by_fit.items()
        }
        while levels := {
            fit_id: builder.level
            for fit_id, builder in builders.items()
            if builder.level
        }:
            for fit_id, histograms in aggregate_histograms(levels).items():
                builders[fit_id].grow(histograms)
        for fit_id, builder in builders.items():
            trees_by_fit[fit_id].append((builder.tree, builder.gains))
        iteration += 1
    return trees_by_fit


def _get_distinct_blocks(fits: Mapping[int, FitSpec]) -> DataFrame:
    """Return each block once, with a ``fits`` column listing the IDs of the fits that use it."""
    fit_ids_by_dataset: dict[BinnedRows, list[int]] = {}
    for fit_id, fit in fits.items():
        fit_ids_by_dataset.setdefault(fit.rows, []).append(fit_id)
    dfs = [
        dataset.blocks.withColumn("fits", F.lit(fit_ids))
        for dataset, fit_ids in fit_ids_by_dataset.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def _bin_rows(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        row_hashes, labels, *values = (column.to_numpy() for column in batch.columns)
        bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
        arrays = {
            "bins": bins,
            "labels": labels.astype(np.uint8),
            "lots": row_hashes.astype(np.uint32),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > BLOCK_ROWS:
            yield buffer[:BLOCK_ROWS]
            buffer = buffer[BLOCK_ROWS:]
    if buffer is not None:
        yield buffer


def _init_progress(row: Row) -> _ProgressByFit:
    labels = np.frombuffer(row.labels, np.uint8)
    row_hashes = np.frombuffer(row.lots, np.uint32)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(row_hashes))
    block = BinnedBlock(bins, labels, row_hashes)
    return {fit_id: Progress(block) for fit_id in row.fits}


def _add_trees(trees: Mapping[int, Tree], held: _ProgressByFit) -> _ProgressByFit:
    return {
        fit_id: progress.after(trees[fit_id])
        for fit_id, progress in held.items()
        if fit_id in trees
    }


def _compute_histograms(
    levels: Mapping[int, TreeLevel], held: Iterable[_ProgressByFit]
) -> HistogramsByFit:
    block_histograms = (
        {
            fit_id: levels[fit_id].tally(state[fit_id])
            for fit_id in state.keys() & levels.keys()
        }
        for state in held
    )
    return reduce(_merge_histograms, block_histograms, {})


def _merge_histograms(total: HistogramsByFit, more: HistogramsByFit) -> HistogramsByFit:
    return total | {
        fit_id: total[fit_id] + hist if fit_id in total else hist
        for fit_id, hist in more.items()
    }
