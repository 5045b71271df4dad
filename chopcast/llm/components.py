"""Distributed connected components for graphs that do not fit on a single machine.

Each iteration runs two steps that preserve connectivity and point nodes to smaller node IDs, as in
the star algorithm of Kiveris et al. (2014). Tasks first contract each batch of edges into stars,
then pointer jumping redirects every edge to its grandparent. Each batch emits at most one edge per
node, and high-degree nodes are only used as keys in partial aggregations or skew-safe joins.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.llm.arrays import rebatch_by_key
from chopcast.operators.joins import lookup_join, measure
from chopcast.shipping import ship_package
from chopcast.sources.tables import stage_table

EDGE_SCHEMA = "node bigint, parent bigint"


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return minimal ``EDGE_SCHEMA`` edges linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    pairs = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    has_parent = root < np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable through ``edges``.

    The edges should come from ``build_star_edges``. Root nodes are omitted from the result. Each
    iteration is written to a table, so losing an executor costs at most one iteration.
    Checkpointing is not enough: it retains the planner's size estimate, whose digit count doubles
    with each iteration's join.
    """
    ship_package(edges.sparkSession)
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        forest = stage_table(sorted_edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unconverged = measure(_find_unconverged_nodes(forest))
        if unconverged.n_bytes == 0:
            return forest.distinct().toDF("node", "component")
        with_grandparents = lookup_join(forest, unconverged, ["parent"], "left")
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Map nodes with multiple parents, or both a parent and a child, to their smallest parent."""
    endpoints = forest.unionByName(forest.select(F.col("parent").alias("node")), True)
    has_child = F.count("parent") < F.count("*")
    is_unconverged = has_child | (F.min("parent") < F.max("parent"))
    return (
        endpoints.groupBy("node")
        .agg(F.when(is_unconverged, F.min("parent")).alias("smallest"))
        .where(F.col("smallest").isNotNull())
        .toDF("parent", "grandparent")
    )
