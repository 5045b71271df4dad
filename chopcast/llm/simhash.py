"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys.

Fingerprints are deduplicated before the search. The distinct fingerprints are self-joined on their
fuzzy keys by sorting, every candidate pair is verified by its exact Hamming distance, and each task
emits only the edges needed to connect its matches. Oversized buckets are split on more selective
keys, without losing any match.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chopcast.errors import InvalidInputError
from chopcast.llm import arrays, golay
from chopcast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from chopcast.llm.documents import (
    NULL_ID_SENTINEL,
    document_key,
    temp_column_name,
    sanitized_text,
)
from chopcast.llm.text import Words, map_slices
from chopcast.operators.joins import lookup_join, measure
from chopcast.session import materialize
from chopcast.shipping import ship_package

SEED = 42

_KEY_SCHEMA = "key bigint, fingerprint bigint, free bigint"


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints match within ``max_distance`` bits. ``bucket_rows`` only affects performance."""

    shingle_words: int = 3
    max_distance: int = 3
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise InvalidInputError(
                f"max_distance must be from 0 to {golay.MAX_DISTANCE}"
            )
        if self.shingle_words < 1 or self.bucket_rows < 2**golay.MAX_DISTANCE:
            raise InvalidInputError(
                "A shingle needs a word, and a bucket room for eight rows"
            )

    def fingerprint(self) -> Column:
        """Return a ``bigint`` column with the bits set in over half of the shingles' XXH64 hashes.

        A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. A text with fewer
        words is a single shingle, and a text without words has the fingerprint 0.
        """
        return map_slices(
            partial(_compute_fingerprints, size=self.shingle_words),
            "bigint",
            sanitized_text(),
        )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own;
    it is null only if no document in the component has an id. Null and empty texts are matched like
    any others. Rows are matched on text only, never because they share an id.
    """
    min_id = F.when(
        F.col("leader.id") < NULL_ID_SENTINEL, F.col("leader.id")
    ).otherwise(F.col("doc_id"))
    return _with_group_representatives(docs, config).select(
        "doc_id", "fingerprint", min_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest ``doc_id`` and all columns.

    Null ids sort last. Ties are broken by a hash of the text, then arbitrarily.
    """
    key_col = temp_column_name()
    is_representative_col = temp_column_name()
    duplicate_keys = materialize(
        _with_group_representatives(docs, config)
        .groupBy("document", (F.col("document") == F.col("leader")).alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
        .select(
            F.col("document").alias(key_col),
            F.col("leads").alias(is_representative_col),
        )
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select(key_col), [key_col], "left_anti"
    )
    tied_representative_keys = duplicate_keys.where(
        F.col(is_representative_col)
    ).select(key_col)
    if tied_representative_keys.count():
        tied_docs = lookup_join(
            keyed_docs, tied_representative_keys, [key_col], "left_semi"
        )
        deduplicated = deduplicated.union(tied_docs.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _with_group_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and representative key (``leader``)."""
    fingerprint = config.fingerprint().alias("fingerprint")
    fingerprinted = materialize(
        docs.select("doc_id", document_key().alias("document"), fingerprint)
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("copies")
        )
    )
    components = cluster_fingerprints(distinct_fingerprints, config).toDF(
        "fingerprint", "component"
    )
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = (
        members.groupBy("component")
        .agg(F.min("first").alias("leader"), F.sum("copies").alias("size"))
        .where("size > 1")
    )
    representative_lookup = lookup_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    joined = lookup_join(fingerprinted, representative_lookup, ["fingerprint"], "left")
    return joined.withColumn("leader", F.coalesce("leader", "document"))


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``connected_components`` of a table with one row per ``fingerprint``."""
    ship_package(fingerprints.sparkSession)
    # The table is small, but key generation expands it fifty-fold, so partition it like a large one.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    keys = _split_oversized_buckets(
        repartitioned.mapInArrow(_generate_keys, _KEY_SCHEMA), config.bucket_rows
    )
    sorted_keys = keys.drop("free").repartition("key").sortWithinPartitions("key")
    return connected_components(
        sorted_keys.mapInArrow(
            partial(_verify_candidate_pairs, config.max_distance), EDGE_SCHEMA
        )
    )


def _split_oversized_buckets(keys: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Refine keys until no bucket exceeds ``max_bucket_rows``. Each round constrains more bits."""
    finalized_dfs = []
    while True:
        hot_keys = measure(
            keys.groupBy("key").count().where(F.col("count") > max_bucket_rows)
        )
        if hot_keys.n_bytes == 0:
            return reduce(DataFrame.unionByName, finalized_dfs, keys)
        finalized_dfs.append(lookup_join(keys, hot_keys, ["key"], "left_anti"))
        hot_key_rows = lookup_join(keys, hot_keys, ["key"], "left_semi")
        keys = materialize(hot_key_rows.mapInArrow(_refine_keys, _KEY_SCHEMA))


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _to_batch(keys: golay.FuzzyKeys) -> pa.RecordBatch:
    return pa.record_batch(
        {name: values.view(np.int64) for name, values in keys._asdict().items()}
    )


def _generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _to_batch(golay.generate_fuzzy_keys(_to_uint64(batch["fingerprint"])))


def _refine_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = golay.FuzzyKeys(
            *(_to_uint64(batch[name]) for name in golay.FuzzyKeys._fields)
        )
        yield _to_batch(golay.refine_keys(keys))


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join key-sorted rows and yield edges that connect the pairs within ``max_distance``."""
    for batch in arrays.rebatch_by_key(batches, "key"):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        n_following = np.searchsorted(keys, keys, "right") - np.arange(1, len(keys) + 1)
        edges, active = [], np.flatnonzero(n_following)
        for offset in count(1):
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
            ]
            edges.append((fingerprints[matches], fingerprints[matches + offset]))
            active = active[n_following[active] > offset]
            if len(active) == 0:
                break
        yield build_star_edges(*map(np.concatenate, zip(*edges)))


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = Words.of(texts)
    # Copy the words into a buffer with one space after each, so every shingle is a contiguous slice.
    starts = arrays.sizes_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(starts[-1], bool)
    is_word_byte[starts[1:] - 1] = False
    buffer = np.full(starts[-1], ord(" "), np.uint8)
    buffer[is_word_byte] = words.data[words.in_word]
    normalized = buffer.tobytes().lower()

    widths = np.minimum(words.counts, size)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        starts[first_words].tolist(),
        (starts[first_words + widths.repeat(n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
        np.uint64,
    )

    offsets = arrays.sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = arrays.reduce_rows(np.add, hashes >> bit & 1, offsets)
        fingerprints[2 * votes > n_shingles] |= 1 << bit
    return pa.array(fingerprints.view(np.int64))
