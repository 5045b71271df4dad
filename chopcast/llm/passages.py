"""Cross-document passage deduplication using a sparse suffix array.

A window is a sequence of ``min_words`` consecutive words. Its anchor is its minimiser: the n-gram
of ``anchor_words`` words with the smallest hash. Identical windows have the same anchor at the same
offset, so only the suffixes at anchors need to be indexed, about one in eighteen.

1. Count the anchors and drop those that occur in only one document.
2. Sort the remaining suffixes, each truncated to the words its windows cover on either side.
3. Compare adjacent suffixes to extend the match at the anchor to the right, and do the same on the
   reversed prefixes to extend it to the left. A window is a duplicate if the two extensions reach
   both of its ends.

A bucket holds the suffixes of one anchor and is sorted in a single task only if it is small. A
skewed bucket (``is_crowded``) is first partitioned quicksort-style around its earliest suffix,
without co-locating its rows. Words are compared by 32-bit hashes and anchors by 64-bit hashes;
apart from hash collisions, the result is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.llm import arrays
from chopcast.llm.documents import (
    document_key,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from chopcast.llm.text import (
    SPANS_TYPE,
    WORD_PATTERN,
    Words,
    map_slices,
    slice_batches,
    to_utf8_bytes,
)
from chopcast.operators.joins import SizedDataFrame, lookup_join, measure
from chopcast.session import materialize
from chopcast.shipping import ship_package
from chopcast.sources.tables import stage_table

_HASH_BYTES = 4

_DOCUMENT_KEY_FIELD = "document struct<id: bigint, variant: bigint>"
_ANCHOR_SCHEMA = f"{_DOCUMENT_KEY_FIELD}, anchor bigint, place bigint"
_SUFFIX_SCHEMA = (
    f"{_DOCUMENT_KEY_FIELD}, bucket bigint, position bigint, stutter bigint, before binary, after binary, "
    "is_crowded boolean"
)
_REPEAT_SCHEMA = f"{_DOCUMENT_KEY_FIELD}, start bigint, end bigint"
_REMOVAL_SCHEMA = (
    f"struct<text: string, removed_words: bigint, removed_spans: {SPANS_TYPE}>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    ``min_words`` is the minimum passage length. The other two fields only affect performance.
    """

    min_words: int = 50
    anchor_words: int = 16
    bucket_suffixes: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.min_words:
            raise InvalidInputError(
                "anchor_words must be at least 1 and less than min_words"
            )

    @property
    def reach(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


def remove_repeated_passages(
    docs: DataFrame, search: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from each ``text`` every run of ``min_words`` words found in an earlier document.

    A passage is kept in the document with the smallest ``doc_id``, and repetition within a single
    document is ignored. Words must match exactly, but the whitespace between them may differ. Adds
    ``removed_words`` and ``removed_spans``, the latter as code point offsets into the original text.
    Whitespace following a span is removed with it, and a fully duplicated text becomes empty.

    All rows are returned, and texts without duplicates, including nulls, are unchanged. Documents
    with a null id sort last. Rows with the same id and text count as one document; rows with the
    same id but different texts are ordered by a hash of the text.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_removal_result(docs, search, result_col), F.col(result_col)
    ).drop(result_col)


def deduplicate_passages(
    docs: DataFrame, search: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove repeated passages without adding columns, dropping rows that lose all their words."""
    result_col = temp_column_name()
    text = F.col(result_col)["text"]
    keep_row = (F.col(result_col)["removed_words"] == 0) | text.rlike(WORD_PATTERN)
    return (
        _with_removal_result(docs, search, result_col)
        .where(keep_row)
        .withColumn("text", text)
        .drop(result_col)
    )


def _with_removal_result(
    docs: DataFrame, search: PassageDedupConfig, result_col: str
) -> DataFrame:
    """Add a ``_REMOVAL_SCHEMA`` struct column. Only texts with repeats are sent to the Python UDF."""
    key_col = temp_column_name()
    spans_col = temp_column_name()
    repeats_df = _find_repeated_spans(docs, search).toDF(key_col, spans_col)
    has_repeats = F.col(spans_col).isNotNull()
    result = map_slices(
        _remove_spans,
        _REMOVAL_SCHEMA,
        F.when(has_repeats, sanitized_text()).otherwise(""),
        F.col(spans_col),
    )
    text = F.when(has_repeats, F.col(result_col)["text"]).otherwise(F.col("text"))
    return (
        lookup_join(
            docs.withColumn(key_col, document_key()), repeats_df, [key_col], "left"
        )
        .withColumn(result_col, result)
        .withColumn(result_col, F.col(result_col).withField("text", text))
        .drop(key_col, spans_col)
    )


def _find_repeated_spans(docs: DataFrame, search: PassageDedupConfig) -> DataFrame:
    """Return each ``document`` that has repeated passages, with their ``spans`` as word offsets."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    candidates_df = lookup_join(
        texts, _find_shared_anchors(texts, search), ["document"]
    )
    pending_df = materialize(
        candidates_df.mapInArrow(partial(_extract_suffixes, search), _SUFFIX_SCHEMA)
    )

    small_bucket_dfs, repeat_dfs = [], []
    while (pivots := _select_pivots(pending_df.where("is_crowded"), search)).n_bytes:
        partitioned_df = stage_table(
            _partition_by_pivot(
                lookup_join(pending_df, pivots, ["bucket"], "left"), search
            )
        )
        repeat_dfs.append(
            partitioned_df.where(F.isnotnull("repeat")).select("document", "repeat.*")
        )
        suffixes_df = partitioned_df.select("document", "position", "suffix.*")
        small_bucket_dfs.append(suffixes_df.where("NOT is_crowded"))
        pending_df = suffixes_df.where("is_crowded")

    suffixes_df = reduce(DataFrame.unionByName, small_bucket_dfs, pending_df)
    bucketed_df = suffixes_df.repartition("bucket").sortWithinPartitions("bucket")
    repeat_dfs.append(
        bucketed_df.mapInArrow(partial(_compare_buckets, search), _REPEAT_SCHEMA)
    )
    return _merge_spans(reduce(DataFrame.unionByName, repeat_dfs))


def _merge_spans(repeats_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Starts and ends can be sorted independently."""
    spans = F.collect_set(F.struct("start", "end"))
    sorted_endpoints = [
        F.sort_array(spans[field]).alias(field) for field in ("start", "end")
    ]
    starts = F.filter(
        "start", lambda start, i: ~(start <= F.get("end", i - 1)).eqNullSafe(True)
    )
    ends = F.filter(
        "end", lambda end, i: ~(F.get("start", i + 1) <= end).eqNullSafe(True)
    )
    merged_spans = F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    return (
        repeats_df.groupBy("document")
        .agg(*sorted_endpoints)
        .select("document", merged_spans)
    )


def _find_shared_anchors(texts: DataFrame, search: PassageDedupConfig) -> DataFrame:
    """Return, for each ``document``, the anchors that also occur in another document.

    Each entry of ``wanted`` is encoded as twice the anchor's index within the document, plus one if
    its bucket is skewed.
    """
    anchors_df = materialize(
        texts.mapInArrow(partial(_extract_anchors, search), _ANCHOR_SCHEMA)
    )
    doc_hash = F.xxhash64("document")
    is_skewed = F.count("*") > search.bucket_suffixes
    shared_df = stage_table(
        anchors_df.groupBy("anchor")
        .agg(
            is_skewed.alias("is_crowded"),
            (F.min(doc_hash) < F.max(doc_hash)).alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    encoded_anchors = F.collect_set(
        (2 * F.col("place") + F.col("is_crowded").cast("int")).cast("int")
    )
    # Both sides are materialized and reshuffled, so AQE skew-join handling can split a hot anchor.
    joined_df = anchors_df.join(shared_df.hint("merge"), "anchor")
    return joined_df.groupBy("document").agg(encoded_anchors.alias("wanted"))


def _select_pivots(
    suffixes_df: DataFrame, search: PassageDedupConfig
) -> SizedDataFrame:
    """Select a pivot suffix from each skewed bucket's earliest document, breaking ties by hash."""
    tiebreaker = F.xxhash64("position").alias("lot")
    pivot = F.min(F.struct("document", tiebreaker, "before", "after")).alias("pivot")
    bucket_stats_df = suffixes_df.groupBy("bucket").agg(
        pivot, F.count("*").alias("size")
    )
    return measure(
        bucket_stats_df.where(F.col("size") > search.bucket_suffixes).drop("size")
    )


def _partition_by_pivot(
    suffixes_df: DataFrame, search: PassageDedupConfig
) -> DataFrame:
    """Compare each suffix with its ``pivot``, if any. Output rows hold a ``repeat`` or a ``suffix``.

    Windows contained in the match equal the pivot's and need no further comparison. Any other
    window extends past the match on the right or, failing that, on the left, and can only equal
    windows that diverge from the pivot at the same position with the same word. This defines its
    sub-bucket. The words shared within a bucket grow with each iteration, so there are fewer
    iterations than words in a window.
    """
    reach = search.reach
    left_match = F.col("back")
    right_match = F.col("ahead")

    def word_count(side: str) -> Column:
        return (F.length(side) / _HASH_BYTES).cast("int")

    def take_words(side: str, n_words: Column) -> Column:
        return F.substring(side, 1, n_words * _HASH_BYTES)

    def match_length(side: str) -> Column:
        def matches_pivot(n_words: Column) -> Column:
            return take_words(side, n_words) == take_words(f"pivot.{side}", n_words)

        matching_lengths = F.filter(
            F.sequence(F.lit(0), word_count(side)), matches_pivot
        )
        return F.when(F.isnotnull("pivot"), F.size(matching_lengths) - 1)

    def skipped_window_count(n_words: Column) -> Column:
        return F.when(n_words == word_count("after"), F.col("stutter")).otherwise(0)

    def rebucket_suffix(
        side: str, n_matched: Column, n_before: Column, n_after: Column
    ) -> Column:
        """Trim and rebucket the suffix to the windows that diverge from the pivot on ``side``, if any."""
        suffix = F.struct(
            F.xxhash64("bucket", F.lit(side), take_words(side, n_matched + 1)).alias(
                "bucket"
            ),
            skipped_window_count(n_after).alias("stutter"),
            take_words("before", n_before).alias("before"),
            take_words("after", n_after).alias("after"),
            F.lit(True).alias("is_crowded"),
        )
        return emit_when(
            (n_matched < word_count(side)) & (n_before + n_after >= reach),
            suffix=suffix,
        )

    def emit_when(
        condition: Column, suffix: Column | None = None, span: Column | None = None
    ) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(suffix).alias("suffix"), F.lit(span).alias("repeat")),
        )

    unchanged_suffix = F.struct(
        "bucket", "stutter", "before", "after", F.lit(False).alias("is_crowded")
    )
    match_span = F.struct(
        (F.col("position") - left_match).alias("start"),
        (
            F.col("position")
            + search.anchor_words
            + right_match
            + skipped_window_count(right_match)
        ).alias("end"),
    )
    is_later_doc = F.col("document") > F.col("pivot.document")
    outputs = F.array(
        emit_when(F.isnull("pivot"), suffix=unchanged_suffix),
        emit_when(is_later_doc & (left_match + right_match >= reach), span=match_span),
        rebucket_suffix(
            "after",
            right_match,
            F.least(word_count("before"), reach - right_match - 1),
            word_count("after"),
        ),
        rebucket_suffix(
            "before",
            left_match,
            word_count("before"),
            F.least(right_match, reach - left_match - 1),
        ),
    )
    matched_df = suffixes_df.withColumns(
        {"back": match_length("before"), "ahead": match_length("after")}
    )
    return matched_df.select("document", "position", F.inline(F.array_compact(outputs)))


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


class _Anchors(NamedTuple):
    """The anchors of a batch of texts, with the first and last window of each anchor.

    ``bounds`` holds the per-text offsets. In a long run of one repeated word, each window equals
    the previous one. These windows are skipped and run-length encoded as the ``stutter`` count of
    the last retained window.
    """

    word_hashes: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    first: np.ndarray
    last: np.ndarray
    stutter: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, search: PassageDedupConfig) -> Self:
        encoded = words.strings.view(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.tolist()), "u8"
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        ngram_hashes = _sliding_window_reduce(
            lambda a, b: arrays.splitmix64(a) + b, word_hashes, search.anchor_words
        )
        # Pack the position into the low 32 bits so the minimum also gives the argmin, leftmost on ties.
        sort_keys = arrays.splitmix64(ngram_hashes) << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimisers = (
            _sliding_window_reduce(np.minimum, sort_keys, search.reach + 1) & 0xFFFFFFFF
        ).view("i8")

        n_windows = len(minimisers)
        in_single_text = (
            words.owners[:n_windows] == words.owners[search.min_words - 1 :]
        )
        is_repeated_word = ~(
            arrays.run_start_mask(word_hashes) | arrays.run_start_mask(words.owners)
        )
        is_new_window = ~_sliding_window_reduce(
            np.logical_and, is_repeated_word, search.min_words
        )
        skipped_counts = (
            np.diff(np.flatnonzero(is_new_window), append=n_windows)[
                in_single_text[is_new_window]
            ]
            - 1
        )
        windows = np.flatnonzero(is_new_window & in_single_text)

        is_first = arrays.run_start_mask(minimisers[windows])
        is_last = np.roll(is_first, -1)
        first_windows = windows[is_first]
        last_windows = windows[is_last]
        positions = minimisers[first_windows]
        bounds = np.searchsorted(positions, words.bounds)
        hashes = ngram_hashes[positions].view(np.int64)
        return cls(
            word_hashes,
            hashes,
            positions,
            first_windows,
            last_windows,
            skipped_counts[is_last],
            bounds,
        )


def _extract_anchors(
    search: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        anchors = _Anchors.of(Words.of(batch["text"]), search)
        row_idx = arrays.offsets_to_row_indices(anchors.bounds)
        local_idx = np.arange(len(row_idx)) - anchors.bounds[row_idx]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx),
                "anchor": anchors.hashes,
                "place": local_idx,
            }
        )


def _extract_suffixes(
    search: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shared anchor with the word hashes ``before`` (reversed) and ``after`` it."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        anchors = _Anchors.of(words, search)
        row_idx = batch["wanted"].value_parent_indices().to_numpy()
        local_idx, is_skewed = np.divmod(batch["wanted"].flatten().to_numpy(), 2)
        anchor_idx = anchors.bounds[row_idx] + local_idx
        positions = anchors.positions[anchor_idx]
        n_before = positions - anchors.first[anchor_idx]
        n_after = anchors.last[anchor_idx] + search.reach - positions
        # Reserve 0 for padding.
        hashes = np.maximum(anchors.word_hashes.astype(np.uint32), 1)
        before = hashes[-arrays.concat_ranges(1 - positions, n_before)]
        after = hashes[arrays.concat_ranges(positions + search.anchor_words, n_after)]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx),
                "bucket": anchors.hashes[anchor_idx],
                "position": positions - words.bounds[row_idx],
                "stutter": anchors.stutter[anchor_idx],
                "before": arrays.binary_array(
                    before, arrays.sizes_to_offsets(n_before)
                ).cast("binary"),
                "after": arrays.binary_array(
                    after, arrays.sizes_to_offsets(n_after)
                ).cast("binary"),
                "is_crowded": is_skewed.astype(bool),
            }
        )


class _AnchorContext:
    """The words on one side of each anchor, sorted by bucket and content, with their LCP array."""

    def __init__(
        self, buckets: np.ndarray, packed_hashes: pa.Array, reach: int
    ) -> None:
        data, bounds = to_utf8_bytes(packed_hashes)
        self.lengths = np.diff(bounds) // _HASH_BYTES
        sort_keys = np.zeros((len(buckets), 1 + reach), ">u4")
        sort_keys[:, 0] = buckets
        sort_keys[:, 1:][np.arange(reach) < self.lengths[:, None]] = data.view(
            np.uint32
        )
        self._order = np.argsort(
            sort_keys.view(f"S{_HASH_BYTES * (1 + reach)}").ravel()
        )
        sorted_keys = sort_keys[self._order]
        prefix_matches = np.logical_and.accumulate(
            sorted_keys[1:] == sorted_keys[:-1], axis=1
        )
        # Longest common prefix (LCP) with the previous row, in words; -1 at a bucket boundary.
        self._common = np.append(-1, prefix_matches.sum(axis=1) - 1)

    def intervals(self, depth: int) -> np.ndarray:
        """Return an interval id per suffix, shared by suffixes that match for ``depth`` words."""
        interval_ids = np.empty(len(self._order), np.int64)
        interval_ids[self._order] = np.cumsum(self._common < depth)
        return interval_ids


def _compare_buckets(
    search: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _find_bucket_repeats(batch, search)
        for batch in arrays.rebatch_by_key(batches, "bucket")
    )


def _find_bucket_repeats(
    batch: pa.RecordBatch, search: PassageDedupConfig
) -> pa.RecordBatch:
    """Find repeated spans in a batch of complete buckets, checking every window-anchor alignment."""
    n_rows, reach = len(batch), search.reach
    buckets = np.cumsum(arrays.run_start_mask(batch["bucket"].to_numpy()))
    left = _AnchorContext(buckets, batch["before"], reach)
    right = _AnchorContext(buckets, batch["after"], reach)
    doc_keys = np.column_stack(
        [field.to_numpy() for field in batch["document"].flatten()]
    )
    doc_ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()

    # All windows of a suffix overlap at its anchor, so its duplicate windows form a single span.
    max_before = np.full(n_rows, -1)
    max_after = np.full(n_rows, -1)
    for n_before, n_after in enumerate(range(reach, -1, -1)):
        candidates = np.flatnonzero(
            (left.lengths >= n_before) & (right.lengths >= n_after)
        )
        window_keys = (
            left.intervals(n_before)[candidates] * (n_rows + 1)
            + right.intervals(n_after)[candidates]
        )
        group_ids = np.unique(window_keys, return_inverse=True)[1]
        min_doc_ranks = np.full(len(candidates), n_rows)
        np.minimum.at(min_doc_ranks, group_ids, doc_ranks[candidates])
        duplicates = candidates[doc_ranks[candidates] > min_doc_ranks[group_ids]]
        max_before[duplicates] = n_before
        max_after[duplicates] = np.maximum(max_after[duplicates], n_after)

    positions = batch["position"].to_numpy()
    skipped_counts = batch["stutter"].to_numpy() * (max_after == right.lengths)
    ends = positions + search.anchor_words + max_after + skipped_counts
    spans = {
        "document": batch["document"],
        "start": positions - max_before,
        "end": ends,
    }
    return pa.record_batch(spans).filter(max_before >= 0)


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    base_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = _range_mask(starts, ends, len(words))

    run_starts, run_ends = arrays.find_true_runs(is_removed, words.bounds)
    next_word_starts = np.append(words.starts, len(words.data))[run_ends]
    text_ends = words.byte_bounds[words.owners[run_starts] + 1]
    keep_mask = ~_range_mask(
        words.starts[run_starts],
        np.minimum(next_word_starts, text_ends),
        len(words.data),
    )
    bounds = arrays.sizes_to_offsets(
        arrays.reduce_rows(np.add, keep_mask, words.byte_bounds)
    )
    return arrays.struct_array(
        text=arrays.binary_array(words.data[keep_mask], bounds),
        removed_words=arrays.reduce_rows(np.add, is_removed, words.bounds),
        removed_spans=words.spans(is_removed),
    )
