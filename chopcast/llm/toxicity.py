"""Toxicity scoring with two Kneser-Ney smoothed bigram language models: toxic and ordinary.

A text is scored on the difference between its two per-word log-likelihoods. Each model
interpolates discounted bigram counts with continuation counts (the number of distinct words that
precede a word). The lower-order distribution is factored as P(stem) * P(word | stem), so an unseen
form of a known insult still contributes to the score.

Two independently estimated models would differ by chance on every rare n-gram, and that noise
would outweigh the few informative words. Class-specific counts are therefore used only where they
differ significantly. Elsewhere both models use the counts pooled over the two classes, to which
they also back off. Significance is tested on counts that duplicate documents cannot inflate: a
word's continuation count, and a bigram's number of distinct contexts (pairs of surrounding words).
A bigram uses class-specific counts if the bigram, its last word or that word's stem is significant.

Model size grows with the training data, so the models are estimated and stored as tables. A
bounded head of frequent entries is broadcast to the tasks, and the tail is joined to the texts.
Words are identified by a 64-bit hash.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.llm import arrays
from chopcast.llm.documents import (
    document_key,
    get_labelled_texts,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from chopcast.llm.split_table import HEAD_ROWS, TableHead, SplitTable
from chopcast.llm.text import (
    CharacterClass,
    Words,
    count_preceding_code_points,
    to_code_points,
    kind_table,
    map_slices,
    slice_batches,
    to_utf8_bytes,
)
from chopcast.operators.joins import lookup_join
from chopcast.session import create_small_df
from chopcast.shipping import ship_package
from chopcast.sources.tables import stage_and_release, stage_sequentially, stage_table

THRESHOLD = 0.5
STEM_CHARACTERS = 5

CLASSES = ("ordinary", "toxic")
# Special tokens: BOUNDARY marks the start and end of a text, UNKNOWN a word with an unknown stem.
BOUNDARY, UNKNOWN = 0, 1
_FIRST_REGULAR_TOKEN_ID = 2

# Counting bigrams is the largest shuffle, so it runs on one shard of the tokens at a time.
_TOKEN_SHARES = 2

_CONTINUATION_COLUMNS = tuple(f"{name}_continuations" for name in CLASSES)
_HEAD_SUMS_SCHEMA = (
    "struct<size: bigint, ordinary: double, toxic: double, wanted: array<bigint>>"
)


@dataclass(frozen=True)
class ToxicityFitConfig:
    """Training parameters. All labelled documents are used unless ``max_labels`` is set.

    Stems, words and bigrams below ``min_count`` are pruned, and their probability mass goes to the
    next lower order. A stem or word is significant if it is ``min_ratio`` times as frequent in
    toxic texts and its likelihood-ratio statistic reaches ``min_surprise`` (p = 0.0001 by default).
    A bigram only has to reach that statistic, at any ratio.

    At most ``head_rows`` rows of a table are broadcast. This does not affect the scores.
    """

    max_labels: int | None = None
    discount: float = 0.75
    min_count: int = 3
    min_ratio: float = 10.0
    min_surprise: float = 15.1
    head_rows: int = HEAD_ROWS


@dataclass(frozen=True)
class Vocabulary:
    """Token ids: two special tokens, one per stem for its rare words, and one per frequent word."""

    tokens: DataFrame
    by_hash: SplitTable

    @classmethod
    def of(cls, examples: DataFrame, config: ToxicityFitConfig) -> Self:
        spark = examples.sparkSession
        total = F.sum("count").alias("count")
        stem = F.substring("word", 1, STEM_CHARACTERS)
        counts = examples.select("text").mapInArrow(
            _count_words, "word string, count bigint"
        )
        words = stage_and_release(counts.groupBy("word").agg(total))
        words = words.withColumn("is_stem", F.lit(False))
        stems = (
            words.groupBy(stem.alias("word"))
            .agg(total)
            .withColumn("is_stem", F.lit(True))
        )
        frequent = words.unionByName(stems).where(F.col("count") >= config.min_count)

        # Assign token ids round-robin across equally sized partitions.
        n_partitions = spark.sparkContext.defaultParallelism
        index = (
            F.monotonically_increasing_id() % 2**33 * n_partitions
            + F.spark_partition_id()
        )
        indexed = frequent.repartition(n_partitions).select(
            map_slices(
                _hash_vocabulary_entries, "bigint", F.col("word"), F.col("is_stem")
            ).alias("key"),
            (index + _FIRST_REGULAR_TOKEN_ID).cast("int").alias("token"),
            stem.alias("stem"),
            "count",
        )
        entries = stage_and_release(indexed)
        special_tokens = create_small_df(
            spark, [(BOUNDARY, "$"), (UNKNOWN, "?")], "token int, stem string"
        )
        tokens = entries.select("token", "stem").unionByName(special_tokens)
        return cls(tokens, SplitTable.of(entries, ["token"], config.head_rows))

    def with_tail(self, texts: DataFrame) -> DataFrame:
        """Add a ``tail`` column with the non-broadcast entries needed to encode each ``text``."""
        if self.by_hash.tail is None:
            return texts.withColumn(
                "tail", F.array().cast("array<struct<key:bigint,token:int>>")
            )
        keyed = texts.withColumn("digest", F.xxhash64("text"))
        tail_keys = map_slices(
            partial(_find_tail_candidates, self.by_hash.head),
            "array<bigint>",
            F.col("text"),
        )
        matches = self.by_hash.join_tail(
            keyed.select("digest", tail_keys.alias("wanted")), "digest"
        )
        tails = matches.groupBy("digest").agg(
            F.collect_set(F.struct("key", "token")).alias("tail")
        )
        return lookup_join(keyed, tails, ["digest"], "left").drop("digest")


@dataclass(frozen=True)
class KneserNey:
    """Both models: ``P(token | previous) = share[bigram] + backoff[previous] * lower[token]``.

    The two tables store these terms in one column per class, such as ``toxic_share``.
    """

    tokens: DataFrame
    bigrams: DataFrame

    @classmethod
    def estimate(
        cls, counts: "_Counts", toxic_bigrams: DataFrame, config: ToxicityFitConfig
    ) -> Self:
        lower_order = _estimate_lower_order(counts, config)
        significant_tokens = lower_order.where("own").select("token", "own")
        bigrams = lookup_join(counts.bigrams, significant_tokens, ["token"], "left")
        toxic_bigrams = toxic_bigrams.withColumn("phrase", F.lit(True))
        bigrams = lookup_join(
            bigrams.withColumn("key", _bigram_key()), toxic_bigrams, ["key"], "left"
        )
        is_significant = F.coalesce("own", "phrase", F.lit(False))
        bigrams = bigrams.select(
            F.col("previous").alias("context"),
            "token",
            *CLASSES,
            is_significant.alias("own"),
        )

        # Use the token totals, which also include the pruned bigrams that start with the token.
        sums = _aggregate_by_context(bigrams, config.discount).drop(
            "ordinary_total", "toxic_total"
        )
        contexts = lower_order.drop("own").withColumnRenamed("token", "context")
        contexts = stage_and_release(contexts.join(sums, "context", "left").fillna(0))
        backoffs = [_backoff_weight(name).alias(f"{name}_backoff") for name in CLASSES]
        return cls(
            contexts.select(
                F.col("context").alias("token"),
                _sum_over_classes("_total").alias("count"),
                *[f"{name}_lower" for name in CLASSES],
                *backoffs,
            ),
            bigrams.join(contexts, "context").select(
                F.col("context").alias("previous"),
                "token",
                _sum_over_classes().alias("count"),
                *[
                    _discounted_probability(name, config.discount).alias(
                        f"{name}_share"
                    )
                    for name in CLASSES
                ],
                *backoffs,
            ),
        )

    def weights(self) -> DataFrame:
        """Return each token's and bigram's contribution to the log-likelihoods, by ``key``.

        Every token in a text is also the context of another, so it contributes
        ``log(backoff * lower)``. A bigram contributes its gain over backing off. A token's key is
        the bitwise complement of its id.
        """

        def backoff_probability(name: str) -> Column:
            return F.col(f"{name}_backoff") * F.col(f"{name}_lower")

        token_weights = self.tokens.select(
            F.bitwise_not("token").cast("bigint").alias("key"),
            "count",
            *[F.log(backoff_probability(name)).alias(name) for name in CLASSES],
        )
        lower_order = self.tokens.select(
            "token", *[f"{name}_lower" for name in CLASSES]
        )
        bigram_weights = self.bigrams.join(lower_order, "token").select(
            _bigram_key().alias("key"),
            "count",
            *[
                F.log1p(F.col(f"{name}_share") / backoff_probability(name)).alias(name)
                for name in CLASSES
            ],
        )
        return token_weights.unionByName(bigram_weights)


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, with the prior log-odds of toxicity and the mean example length."""

    vocabulary: Vocabulary
    models: KneserNey
    weights: SplitTable
    prior: float
    mean_tokens: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add both per-token log-likelihoods, a ``score`` and a 0/1 ``predicted`` column.

        The score is the probability that a text of mean length is toxic, given this text's
        per-token log-likelihood ratio. Null texts and texts with no words score 0. ``docs`` is
        read more than once.
        """
        key_col = temp_column_name()
        rating_col = temp_column_name()
        ratings = self._ratings(docs).toDF(key_col, rating_col)
        joined = lookup_join(
            docs.withColumn(key_col, document_key()), ratings, [key_col], "left"
        )
        scored = with_struct_fields(joined, F.col(rating_col)).drop(key_col, rating_col)
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, without adding any columns."""
        key_col = temp_column_name()
        toxic = self._ratings(docs).where(F.col("rating.score") >= threshold)
        toxic = toxic.select(F.col("document").alias(key_col))
        return lookup_join(
            docs.withColumn(key_col, document_key()), toxic, [key_col], "left_anti"
        ).drop(key_col)

    def _ratings(self, docs: DataFrame) -> DataFrame:
        """Return a ``rating`` struct for each distinct ``document``."""
        ordinary, toxic = (F.col(name) / F.col("size") for name in CLASSES)
        log_odds = self.prior + self.mean_tokens * (toxic - ordinary)
        rating = F.struct(
            F.when(F.col("size") > 1, 1 / (1 + F.exp(-log_odds)))
            .otherwise(0.0)
            .alias("score"),
            ordinary.alias("ordinary_log_likelihood"),
            toxic.alias("toxic_log_likelihood"),
        )
        deduplicated = self._log_likelihoods(docs).dropDuplicates(["document"])
        return deduplicated.select("document", rating.alias("rating"))

    def _log_likelihoods(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            document_key().alias("document"), sanitized_text().alias("text")
        )
        kernel = partial(
            _sum_head_weights, self.vocabulary.by_hash.head, self.weights.head
        )
        sums = map_slices(kernel, _HEAD_SUMS_SCHEMA, F.col("text"), F.col("tail"))
        head_sums = with_struct_fields(self.vocabulary.with_tail(texts), sums).drop(
            "text", "tail"
        )
        if self.weights.tail is None:
            return head_sums.drop("wanted")
        head_sums = stage_and_release(
            head_sums.withColumn("row", F.monotonically_increasing_id())
        )
        renames = {name: f"{name}_rest" for name in CLASSES}
        tail_sums = self.weights.sum_tail(head_sums, "row").withColumnsRenamed(renames)
        totals = [
            (F.col(name) + F.zeroifnull(f"{name}_rest")).alias(name) for name in CLASSES
        ]
        return head_sums.join(tail_sums, "row", "left").select(
            "document", "size", *totals
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: ToxicityFitConfig = ToxicityFitConfig(),
) -> ToxicityModel:
    """Train on the documents labelled in the ``label_col`` of ``labels``, where 1 means toxic.

    Words and bigrams are counted across the cluster, with map-side pre-aggregation. With a single
    class or no labels the two models are identical, and every text with a word scores roughly the
    fraction of toxic examples; with no labels that is below 0.5.
    """
    ship_package(docs.sparkSession)
    examples = get_labelled_texts(docs, labels, label_col, config.max_labels)
    vocabulary = Vocabulary.of(examples, config)
    examples = vocabulary.with_tail(examples)
    counts = _Counts.of(examples, vocabulary, config.min_count)
    models = KneserNey.estimate(
        counts, _find_toxic_bigrams(examples, vocabulary, counts, config), config
    )
    weights = stage_and_release(models.weights())
    n_ordinary, n_toxic = counts.n_texts
    return ToxicityModel(
        vocabulary,
        models,
        SplitTable.of(weights, CLASSES, config.head_rows),
        prior=log((n_toxic + 0.5) / (n_ordinary + 1)),
        mean_tokens=counts.n_tokens / max(n_ordinary + n_toxic, 1),
    )


def _words(texts: pa.Array) -> Words:
    """Tokenize the texts into lowercase runs of letters and digits."""
    lowered = pc.utf8_lower(texts)
    in_word = kind_table()[to_code_points(lowered)[0]] <= CharacterClass.DIGIT
    return Words.of(
        lowered, in_word[count_preceding_code_points(to_utf8_bytes(lowered)[0])[1:] - 1]
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, counts = _words(batch["text"]).strings.value_counts().flatten()
        yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})


def _hash_strings(words: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(words)
    positions = arrays.concat_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    byte_hashes = arrays.splitmix64(
        arrays.splitmix64((positions << 8 | data).view(np.uint64))
    )
    return arrays.reduce_rows(np.add, byte_hashes, offsets).view(np.int64)


def _hash_words_and_stems(words: pa.Array) -> np.ndarray:
    """Return a (word hash, stem hash) row per word. They differ even if the word is its stem."""
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS)
    return np.column_stack([_hash_strings(words), ~_hash_strings(stems)])


def _hash_vocabulary_entries(words: pa.Array, is_stem: pa.Array) -> pa.Array:
    word_hashes, stem_hashes = _hash_words_and_stems(words).T
    return pa.array(
        np.where(is_stem.to_numpy(zero_copy_only=False), stem_hashes, word_hashes)
    )


def _find_tail_candidates(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's word and stem hashes that may be in the vocabulary's tail."""
    words = _words(texts)
    encoded = words.strings.dictionary_encode()
    hashes = _hash_words_and_stems(encoded.dictionary).ravel()
    in_tail = vocabulary.value.find(hashes)[1].reshape(-1, 2)
    indices = encoded.indices.to_numpy()
    positions, hash_kinds = np.nonzero(in_tail[indices])
    packed_pairs = np.unique(
        words.owners[positions] << 32 | 2 * indices[positions] + hash_kinds
    )
    offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1))
    return arrays.list_array(hashes[packed_pairs & 0xFFFFFFFF], offsets)


def _encode(
    head: TableHead, texts: pa.Array, tails: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``BOUNDARY`` after each text, and their offsets."""
    words, tail = _words(texts), tails.flatten()
    encoded = words.strings.dictionary_encode()
    hashes = _hash_words_and_stems(encoded.dictionary).ravel()
    tail_ids = (
        tail.field("token").take(pc.index_in(hashes, tail.field("key"))).fill_null(0)
    )
    matched_ids = head.values[head.find(hashes)[0], 0] + tail_ids.to_numpy()
    word_ids, stem_ids = matched_ids.reshape(-1, 2).T
    tokens = np.select(
        [word_ids > 0, stem_ids > 0], [word_ids, stem_ids], UNKNOWN
    ).astype(np.int64)
    tokens = tokens[encoded.indices.to_numpy()]
    return np.insert(tokens, words.bounds[1:], BOUNDARY), arrays.sizes_to_offsets(
        words.counts + 1
    )


def _bigram_keys(tokens: np.ndarray) -> np.ndarray:
    return np.roll(tokens, 1) << 32 | tokens


def _bigram_key() -> Column:
    return F.shiftleft(F.col("previous").cast("bigint"), 32) + F.col("token")


def _sum_head_weights(
    vocabulary: Broadcast, weights: Broadcast, texts: pa.Array, tails: pa.Array
) -> pa.Array:
    """Sum each text's broadcast weights, and list the keys to look up in the tail as ``wanted``."""
    tokens, offsets = _encode(vocabulary.value, texts, tails)
    keys = np.column_stack([~tokens, _bigram_keys(tokens)]).ravel()
    head_indices, in_tail = weights.value.find(keys)
    ordinary, toxic = np.add.reduceat(
        weights.value.values.take(head_indices, axis=0), 2 * offsets[:-1]
    ).T
    positions = np.flatnonzero(in_tail)
    tail_keys = arrays.list_array(
        keys[positions], np.searchsorted(positions, 2 * offsets)
    )
    return arrays.struct_array(
        size=np.diff(offsets), ordinary=ordinary, toxic=toxic, wanted=tail_keys
    )


def _count_bigrams(
    vocabulary: Broadcast, share: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets = _encode(vocabulary.value, batch["text"], batch["tail"])
        labels = batch["label"].to_numpy().repeat(np.diff(offsets)).astype(np.uint64)
        bigrams = _bigram_keys(tokens).view(np.uint64)
        in_shard = tokens % _TOKEN_SHARES == share
        keys, counts = np.unique((bigrams << 1 | labels)[in_shard], return_counts=True)
        bigrams = (keys >> 1).view(np.int64)
        toxic = counts * (keys & 1).view(np.int64)
        yield pa.record_batch(
            {"bigram": bigrams, "ordinary": counts - toxic, "toxic": toxic}
        )


@dataclass(frozen=True)
class _Counts:
    """Per-class counts of the frequent ``bigrams`` and of all ``tokens``, with corpus totals.

    ``tokens`` also holds each token's stem and continuation counts, which include rare bigrams.
    """

    bigrams: DataFrame
    tokens: DataFrame
    n_texts: Sequence[int]
    n_continuations: Sequence[int]
    n_tokens: int

    @classmethod
    def of(cls, examples: DataFrame, vocabulary: Vocabulary, min_count: int) -> Self:
        # Collapse the rare bigrams that end in the same token into one row with a null previous.
        previous = F.when(
            _sum_over_classes() >= min_count, F.shiftright("bigram", 32)
        ).cast("int")
        token = (F.col("bigram") % 2**32).cast("int")
        continuations = [
            F.count_if(F.col(name) > 0).alias(f"{name}_continuations")
            for name in CLASSES
        ]
        schema = "bigram bigint, ordinary bigint, toxic bigint"
        bigram_counts = stage_sequentially(
            examples.mapInArrow(
                partial(_count_bigrams, vocabulary.by_hash.head, shard), schema
            )
            .groupBy("bigram")
            .agg(*_sum_columns(CLASSES))
            .groupBy(previous.alias("previous"), token.alias("token"))
            .agg(*_sum_columns(CLASSES), *continuations)
            for shard in range(_TOKEN_SHARES)
        )
        token_counts = bigram_counts.groupBy("token").agg(
            *_sum_columns(CLASSES + _CONTINUATION_COLUMNS)
        )
        tokens = stage_table(
            vocabulary.tokens.join(token_counts, "token", "left").fillna(0)
        )
        text_counts = [
            F.sum(F.when(F.col("token") == BOUNDARY, F.col(name))) for name in CLASSES
        ]
        totals = tokens.agg(
            *text_counts,
            *_sum_columns(_CONTINUATION_COLUMNS),
            F.sum(_sum_over_classes()),
        ).first()
        bigrams = bigram_counts.where("previous IS NOT NULL").select(
            "previous", "token", *CLASSES
        )
        return cls(bigrams, tokens, totals[:2], totals[2:4], totals[4])


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sum_over_classes(suffix: str = "") -> Column:
    return F.col(f"ordinary{suffix}") + F.col(f"toxic{suffix}")


def _at_least_one(count: Column | str) -> Column:
    return F.greatest(count, F.lit(1.0))


def _is_significantly_toxic(
    totals: Sequence[Column | int], min_ratio: float, min_statistic: float
) -> Column:
    """Test if a row is more frequent in the toxic class, using Dunning's likelihood-ratio test."""
    totals = [F.lit(total) for total in totals]
    counts = [F.col(name) for name in CLASSES]
    sizes = [_at_least_one(total) for total in totals]
    pooled_rate = _at_least_one(_sum_over_classes()) / (sizes[0] + sizes[1])
    statistic = 2 * sum(
        n * F.log(_at_least_one(n) / (pooled_rate * size))
        for n, size in zip(counts, sizes)
    )
    ordinary_rate, toxic_rate = (n / size for n, size in zip(counts, sizes))
    return (
        (F.least(*totals) > 0)
        & (statistic >= min_statistic)
        & (toxic_rate >= min_ratio * ordinary_rate)
    )


def _extract_bigram_contexts(
    vocabulary: Broadcast, candidates: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets = _encode(vocabulary.value, batch["text"], batch["tail"])
        labels = batch["label"].to_numpy().repeat(np.diff(offsets))
        keys = _bigram_keys(tokens)
        before = np.where(np.roll(tokens, 1) == BOUNDARY, BOUNDARY, np.roll(tokens, 2))
        after = np.where(tokens == BOUNDARY, BOUNDARY, np.roll(tokens, -1))
        head_indices, in_tail = candidates.value.find(keys)
        contexts = pa.record_batch(
            {"key": keys, "setting": before << 32 | after, "label": labels}
        )
        yield contexts.filter((head_indices >= 0) | in_tail)


def _find_toxic_bigrams(
    examples: DataFrame,
    vocabulary: Vocabulary,
    counts: _Counts,
    config: ToxicityFitConfig,
) -> DataFrame:
    """Return the ``key`` of each bigram that is significantly toxic as a phrase.

    In toxic texts, its second word must follow its first significantly more often, and it must
    occur in significantly more distinct contexts. The latter excludes phrases that come from a
    single, heavily duplicated text.
    """
    totals = [F.col(name).alias(f"{name}_total") for name in CLASSES]
    first_words = counts.tokens.select(F.col("token").alias("previous"), *totals)
    is_significant = _is_significantly_toxic(
        [F.col(f"{name}_total") for name in CLASSES], 1, config.min_surprise
    )
    candidates = stage_and_release(
        counts.bigrams.where("toxic > 0")
        .join(first_words, "previous")
        .where(is_significant)
        .select(_bigram_key().alias("key"), _sum_over_classes().alias("count"))
    )
    head = SplitTable.of(candidates, ["count"], config.head_rows).head
    kernel = partial(_extract_bigram_contexts, vocabulary.by_hash.head, head)
    return (
        examples.mapInArrow(kernel, "key bigint, setting bigint, label int")
        .distinct()
        .groupBy("key")
        .agg(
            *[
                F.count_if(F.col("label") == label).alias(name)
                for label, name in enumerate(CLASSES)
            ]
        )
        .where(_is_significantly_toxic(counts.n_continuations, 1, config.min_surprise))
        .join(candidates, "key", "left_semi")
        .select("key")
    )


def _estimate_lower_order(counts: _Counts, config: ToxicityFitConfig) -> DataFrame:
    """Return each token's per-class ``lower`` and ``total``.

    ``own`` is true if the token or its stem is significantly toxic.
    """
    is_significant = _is_significantly_toxic(
        counts.n_continuations, config.min_ratio, config.min_surprise
    )
    words = counts.tokens.select(
        "token",
        F.col("stem").alias("context"),
        *[F.col(name).alias(f"{name}_occurrences") for name in CLASSES],
        *[F.col(f"{name}_continuations").alias(name) for name in CLASSES],
    ).withColumn("own", is_significant)
    stem_totals = stage_table(_aggregate_by_context(words, config.discount))
    stems = stem_totals.select(
        F.col("context").alias("stem"),
        F.lit(0).alias("context"),
        *[F.col(f"{name}_total").alias(name) for name in CLASSES],
    ).withColumn("own", is_significant)
    global_totals = F.broadcast(
        _aggregate_by_context(stems, config.discount).drop("context")
    )
    stem_probs = stems.crossJoin(global_totals).select(
        F.col("stem").alias("context"),
        F.col("own").alias("own_stem"),
        *[
            _smoothed_probability(name, config.discount).alias(f"{name}_stem")
            for name in CLASSES
        ],
    )
    lower_order = {
        name: F.col(f"{name}_stem") * _smoothed_probability(name, config.discount)
        for name in CLASSES
    }
    return stage_and_release(
        words.join(stem_totals.join(stem_probs, "context"), "context").select(
            "token",
            (F.col("own") | F.col("own_stem")).alias("own"),
            *[F.col(f"{name}_occurrences").alias(f"{name}_total") for name in CLASSES],
            *[lower_order[name].alias(f"{name}_lower") for name in CLASSES],
        )
    )


def _apply_discount(count: Column, discount: float) -> Column:
    return F.greatest(count - discount, F.lit(0.0))


def _aggregate_by_context(df: DataFrame, discount: float) -> DataFrame:
    """Sum the raw counts and the discounted (``*_kept``) counts for each ``context``."""
    is_significant = F.col("own").cast("int")
    pooled = _apply_discount(_sum_over_classes(), discount)
    terms = {
        "size": F.lit(1),
        "all_kept": pooled,
        "shared_kept": (1 - is_significant) * pooled,
    }
    for name in CLASSES:
        terms[f"{name}_total"] = F.col(name)
        terms[f"{name}_own"] = is_significant * F.col(name)
        terms[f"{name}_kept"] = is_significant * _apply_discount(F.col(name), discount)
    return df.groupBy("context").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )


def _probability_per_shared_count(class_name: str) -> Column:
    remaining_mass = 1 - F.col(f"{class_name}_own") / _at_least_one(
        f"{class_name}_total"
    )
    return remaining_mass / _at_least_one(
        _sum_over_classes("_total") - _sum_over_classes("_own")
    )


def _discounted_probability(class_name: str, discount: float) -> Column:
    """Return a row's discounted probability given its context, for one class.

    Rows flagged ``own`` use class-specific counts. The others split the class's remaining
    probability mass in proportion to the pooled counts.
    """
    class_prob = _apply_discount(F.col(class_name), discount) / _at_least_one(
        f"{class_name}_total"
    )
    pooled_prob = _apply_discount(
        _sum_over_classes(), discount
    ) * _probability_per_shared_count(class_name)
    return F.when(F.col("own"), class_prob).otherwise(pooled_prob)


def _backoff_weight(class_name: str) -> Column:
    """Return the probability mass that discounting leaves in a context, for one class."""
    class_mass = F.col(f"{class_name}_kept") / _at_least_one(f"{class_name}_total")
    return (
        1
        - class_mass
        - F.col("shared_kept") * _probability_per_shared_count(class_name)
    )


def _smoothed_probability(class_name: str, discount: float) -> Column:
    """Return a row's class probability given its context, backing off to pooled, then uniform."""
    total = _at_least_one(_sum_over_classes("_total"))
    uniform_prob = (1 - F.col("all_kept") / total) / F.col("size")
    pooled_prob = _apply_discount(_sum_over_classes(), discount) / total + uniform_prob
    return (
        _discounted_probability(class_name, discount)
        + _backoff_weight(class_name) * pooled_prob
    )
