"""Quality rules for repetition within a text, measured with a word-level suffix array.

In the suffix array, all occurrences of a repeated phrase form one longest common prefix (LCP)
interval. The deepest interval containing a suffix gives the longest repeat that starts there,
which cannot be extended to the right. It is maximal if the repeat that starts one word earlier
does not contain it. The rules limit both the coverage of these maximal repeats and the length of
the longest one, so they detect repeats of every length at once.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.llm.arrays import reduce_rows, run_start_mask, struct_array
from chopcast.llm.documents import sanitized_text, with_struct_fields
from chopcast.llm.text import SPANS_TYPE, WHITE_SPACE, Words, map_slices

# Base rules: the minimum word count, and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_WINDOW_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = f"""struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_repeat_words: bigint,
    n_maximal_repeats: bigint, longest_repeat: bigint, covered_fraction: double,
    repeat_spans: {SPANS_TYPE}
>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats shorter than ``min_repeat_words`` are ignored; coverage counts word characters."""

    min_repeat_words: int = 4
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 100


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics for each full text and a ``kept`` flag. Requires no shuffle.

    * ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and markup characters.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by 5-grams that occur more than once.
    * ``n_maximal_repeats``, ``repeat_spans``, ``covered_fraction``: the occurrences of maximal
      repeats, including first and overlapping ones; their union in code points; and its coverage.
    * ``longest_repeat``: the length in words of the longest phrase that occurs more than once.
    * ``base_failed``: too few words, or too many of them in repeated 5-grams.

    A text is kept if it passes the base rules and exceeds none of ``limits``. Null and empty texts
    get 0 for every metric and fail the minimum length rule.
    """
    kernel = partial(
        _compute_repetition_metrics, min_repeat_words=limits.min_repeat_words
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_repeat_words
    )
    return with_struct_fields(
        docs, map_slices(kernel, _METRICS_SCHEMA, sanitized_text())
    ).withColumns(
        {
            "n_dup_lines": _count_duplicate_lines(F.coalesce("text", F.lit(""))),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def _compute_repetition_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    words = Words.of(texts)
    sum_per_text = partial(reduce_rows, np.add, bounds=words.bounds)
    # Symbols are disjoint across texts, so one suffix array covers the whole batch.
    suffix_array, lcp = build_suffix_array(words.symbols)
    repeat_lengths = np.empty(len(words), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    is_maximal = np.diff(repeat_lengths, prepend=0) >= 0
    positions = np.arange(len(words))

    def coverage_mask(min_words: int) -> np.ndarray:
        ends = np.where(
            is_maximal & (repeat_lengths >= min_words), positions + repeat_lengths, 0
        )
        return np.maximum.accumulate(ends) > positions

    is_covered = coverage_mask(min_repeat_words)
    word_chars = sum_per_text(words.lengths)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[words.data]
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), words.byte_bounds)
        ),
        n_repeat_words=sum_per_text(coverage_mask(WINDOW_WORDS)),
        n_maximal_repeats=sum_per_text(
            is_maximal & (repeat_lengths >= min_repeat_words)
        ),
        longest_repeat=reduce_rows(np.maximum, repeat_lengths, words.bounds),
        covered_fraction=sum_per_text(words.lengths * is_covered)
        / np.maximum(word_chars, 1),
        repeat_spans=words.spans(is_covered),
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array, which has a 0 at both ends.

    Uses prefix doubling (Manber and Myers, 1993): round ``r`` ranks the still-tied suffixes by
    their first ``2**r`` symbols. The ranks of all rounds then give the LCPs by binary lifting.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.zeros(size + 1, np.int64)
    ranks_by_round = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start, tied + 1, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * (size + 1)
            + rank[suffix_array[tied] + 2 ** len(ranks_by_round)]
        )
        ranks_by_round.append(rank.astype(np.int32))

    match_indices = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[match_indices - 1]
    right = suffix_array[match_indices]
    match_lengths = np.zeros(len(match_indices), np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_round))):
        match_lengths += (
            ranks[left + match_lengths] == ranks[right + match_lengths]
        ) * 2**power
    lcp = np.zeros(size + 1, np.int64)
    lcp[match_indices] = match_lengths
    return suffix_array, lcp
