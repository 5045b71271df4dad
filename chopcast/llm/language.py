"""Language identification for multilingual documents (based on Lui et al., 2014).

Each language is modelled as a distribution over hashed character n-grams. A text is split into
short segments, each assumed to be monolingual, and expectation-maximisation (EM) estimates the
language proportions that maximise the likelihood of the segments. Languages are then selected
greedily in descending order of proportion, while each improves the log-likelihood by more than a
penalty.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.llm import arrays
from chopcast.llm.documents import sanitized_text, with_struct_fields
from chopcast.llm.text import (
    CharacterClass,
    to_code_points,
    kind_table,
    map_slices,
    plan_slices,
)
from chopcast.shipping import ship_package

UNDETERMINED = "und"

# The model stores MAX_NGRAM_ORDER * NUM_BUCKETS values per language: 1 MB regardless of corpus size.
MAX_LANGUAGES = 256
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS

SEGMENT_CHARACTERS = 32
EM_ROUNDS = 8

# Smoothing weight of the all-language background distribution in each language's distribution.
_BACKGROUND_WEIGHT = 0.01
_HASH_FACTOR = 0x9E3779B1

_PREDICTION_SCHEMA = """struct<
    lang_pred: string, score: double, languages: array<struct<lang: string, proportion: double>>
>"""


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with ``log_likelihoods`` indexed by language, order and hash bucket.

    An additional language is selected only if it improves the log-likelihood by more than
    ``penalty`` times the logarithm of the text length.
    """

    languages: Sequence[str]
    log_likelihoods: np.ndarray
    penalty: float = 2.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add each text's detected ``languages`` and their proportions, in descending order.

        ``lang_pred`` is the top language, with ties broken by name. ``score`` is its mean posterior
        over the text's segments under a uniform prior, so it is low for mixed or ambiguous texts.
        Null texts, texts without letters, and all texts under a model with no languages get
        ``und``, 0 and an empty list. Does not trigger a shuffle.
        """
        return with_struct_fields(
            docs, map_slices(self._identify, _PREDICTION_SCHEMA, sanitized_text())
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        code_points, bounds, has_letter = _normalize_texts(texts)
        is_identifiable = has_letter & bool(self.languages)
        labels = pa.array(self.languages or [UNDETERMINED])
        segments = self._segments(code_points, bounds)
        proportions = (
            segments.select(self.penalty * np.log(np.diff(bounds) + 1))
            * is_identifiable[:, None]
        )

        ranking = np.argsort(-proportions, axis=1, kind="stable")
        sorted_proportions = np.take_along_axis(proportions, ranking, axis=1)
        scores = segments.step(np.ones_like(proportions))[
            np.arange(len(texts)), ranking[:, 0]
        ]
        is_selected = sorted_proportions > 0
        mixture = arrays.struct_array(
            lang=labels.take(ranking[is_selected]),
            proportion=sorted_proportions[is_selected],
        )
        return arrays.struct_array(
            lang_pred=pc.if_else(
                is_identifiable, labels.take(ranking[:, 0]), UNDETERMINED
            ),
            score=np.where(is_identifiable, scores.clip(0, 1), 0.0),
            languages=arrays.list_array(
                mixture, arrays.sizes_to_offsets(is_selected.sum(axis=1))
            ),
        )

    def _segments(self, code_points: np.ndarray, bounds: np.ndarray) -> "Segments":
        """Split each text into equal-length segments and score them under every language."""
        text_lengths = np.diff(bounds)
        segment_counts = np.maximum(text_lengths // SEGMENT_CHARACTERS, 1)
        segment_bounds = arrays.sizes_to_offsets(segment_counts)
        text_idx = arrays.offsets_to_row_indices(segment_bounds)
        segment_idx = np.arange(len(text_idx)) - segment_bounds[text_idx]
        starts = (
            bounds[text_idx]
            + segment_idx * text_lengths[text_idx] // segment_counts[text_idx]
        )
        log_scores = np.zeros((len(starts), max(len(self.languages), 1)))
        for order, buckets in enumerate(_hash_ngrams(code_points, bounds)):
            for language_idx, log_probs in enumerate(self.log_likelihoods[:, order]):
                log_scores[:, language_idx] += np.add.reduceat(
                    log_probs.take(buckets), starts
                )
        # Average over n-gram orders, since each character was counted once per order.
        log_ratios = (
            log_scores - log_scores.max(axis=1, keepdims=True)
        ) / MAX_NGRAM_ORDER
        return Segments(np.exp(log_ratios.clip(min=-100)), segment_bounds)


@dataclass(frozen=True)
class Segments:
    """Per-language segment ``likelihoods``, grouped into documents by the offsets in ``bounds``."""

    likelihoods: np.ndarray
    bounds: np.ndarray

    def step(self, proportions: np.ndarray) -> np.ndarray:
        """Run one EM iteration and return the mean segment posteriors for each document."""
        joint = self._joint(proportions)
        posteriors = joint / np.einsum("sl->s", joint)[:, None]
        return (
            np.add.reduceat(posteriors, self.bounds[:-1])
            / np.diff(self.bounds)[:, None]
        )

    def estimate(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's fitted proportions and log-likelihood over its allowed languages."""
        proportions = language_mask.astype(float)
        for _ in range(EM_ROUNDS if language_mask.sum() > len(language_mask) else 0):
            proportions = self.step(proportions)
        log_marginals = np.log(self._joint(proportions).sum(axis=1))
        return proportions, np.add.reduceat(log_marginals, self.bounds[:-1])

    def select(self, penalties: np.ndarray) -> np.ndarray:
        """Greedily select each document's languages and return proportions, 0 if not selected."""
        segment_counts = np.diff(self.bounds)
        n_languages = self.likelihoods.shape[1]
        initial_proportions, _ = self.estimate(
            np.ones((len(segment_counts), n_languages), bool)
        )
        ranks = np.argsort(
            np.argsort(-initial_proportions, axis=1, kind="stable"), axis=1
        )
        best_proportions, best_loglik = self.estimate(ranks == 0)
        is_active = np.ones(len(segment_counts), bool)
        for top_k in range(2, n_languages + 1):
            active_segments = Segments(
                self.likelihoods[is_active.repeat(segment_counts)],
                arrays.sizes_to_offsets(segment_counts[is_active]),
            )
            proportions, loglik = active_segments.estimate(ranks[is_active] < top_k)
            improved = loglik - penalties[is_active] > best_loglik[is_active]
            is_active[is_active] = improved
            best_proportions[is_active], best_loglik[is_active] = (
                proportions[improved],
                loglik[improved],
            )
            if not is_active.any():
                break
        return best_proportions

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * proportions.repeat(np.diff(self.bounds), axis=0)


def fit_language_model(docs: DataFrame, label_column: str = "lang") -> LanguageModel:
    """Fit a model from the n-gram counts of all documents with a non-null ``label_column``.

    Counts are pre-aggregated within each task, so a skewed language distribution is safe.
    """
    training_df = docs.select(
        F.col(label_column).cast("string").alias("lang"), sanitized_text().alias("text")
    )
    training_df = training_df.where(F.col("lang").isNotNull())
    label_rows = (
        training_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_rows) > MAX_LANGUAGES:
        raise InvalidInputError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    languages = sorted(row.lang for row in label_rows)

    ship_package(docs.sparkSession)
    partial_counts = training_df.mapInArrow(
        _count_ngrams, "lang string, cell bigint, count bigint"
    )
    labels, cell_idx, totals = (
        partial_counts.groupBy("lang", "cell").sum("count").toArrow().columns
    )
    language_idx = pc.index_in(labels, pa.array(languages, pa.string()))
    counts = np.zeros((len(languages), MAX_NGRAM_ORDER * NUM_BUCKETS), np.float32)
    counts[language_idx.to_numpy(), cell_idx.to_numpy()] = totals.to_numpy()

    counts = counts.reshape(len(languages), MAX_NGRAM_ORDER, NUM_BUCKETS)
    probs = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    background = (probs.sum(axis=0) + 1 / NUM_BUCKETS) / (len(languages) + 1)
    return LanguageModel(
        languages,
        np.log((1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background),
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces.

    Returns the code points, the text offsets, and a mask of the texts that contain a letter.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    code_points, bounds = to_code_points(padded)
    char_classes = kind_table()[code_points]
    in_word = char_classes <= CharacterClass.MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    normalized = np.where(in_word, code_points, ord(" "))[keep_mask]
    has_letter = np.logical_or.reduceat(
        char_classes <= CharacterClass.OTHER_LETTER, bounds[:-1]
    )
    return (
        normalized,
        arrays.sizes_to_offsets(np.add.reduceat(keep_mask, bounds[:-1])),
        has_letter,
    )


def _hash_ngrams(code_points: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram ending at each character."""
    hashes = np.zeros_like(code_points)
    for _ in range(MAX_NGRAM_ORDER):
        hashes = np.roll(hashes, 1)
        hashes[bounds[:-1]] = 0
        hashes = (hashes + code_points) * _HASH_FACTOR
        yield (hashes >> 32 - BUCKET_BITS).astype(np.intp)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros((MAX_NGRAM_ORDER, NUM_BUCKETS), np.int64)
            for row_slice in plan_slices(texts):
                code_points, bounds, _ = _normalize_texts(texts[row_slice])
                for order, buckets in enumerate(_hash_ngrams(code_points, bounds)):
                    counts[order] += np.bincount(buckets, minlength=NUM_BUCKETS)
            cell_idx = np.flatnonzero(counts)
            labels = pa.repeat(language, len(cell_idx))
            yield pa.record_batch(
                {"lang": labels, "cell": cell_idx, "count": counts.flat[cell_idx]}
            )
