import random
from collections import Counter
from itertools import count, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chopcast.llm.repetition import apply_repetition_rules, build_suffix_array
from tests.llm import support
from tests.llm.support import make_docs, generate_text, split_words


def find_words_in_repeated_windows(words, size):
    windows = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    window_counts = Counter(windows)
    starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    return [
        words[n]
        for n in sorted({start + offset for start in starts for offset in range(size)})
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(tuple(symbols[start:]) for start in range(len(symbols)))
    assert [tuple(symbols[start:]) for start in suffix_array] == suffixes
    assert lcp[1:-1].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["a ", "bé ", "c|<\n", "\n", " \r\n", "$$\t"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 90, 3)] * 2
    docs = make_docs(spark, [*enumerate(texts), *support.make_edge_case_rows(100)])
    rows = apply_repetition_rules(support.with_conflicting_columns(docs)).collect()
    assert len(rows) == docs.count()
    support.assert_other_columns_preserved(rows)
    for row in rows:
        text, words = row.text or "", split_words(row.text)
        lines = [line for line in text.split("\n") if split_words(line)]
        covered_words = find_words_in_repeated_windows(words, 4)
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(map(text.count, "#*$%&|<>"))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(find_words_in_repeated_windows(words, 5))
        longest_repeat = next(
            size
            for size in count()
            if not find_words_in_repeated_windows(words, size + 1)
        )
        assert row.longest_repeat == longest_repeat
        assert row.covered_fraction * row.word_chars == pytest.approx(
            len("".join(covered_words))
        )
        assert (
            split_words(" ".join(text[start:end] for start, end in row.repeat_spans))
            == covered_words
        )
        assert row.base_failed == (
            len(words) < 10 or 5 * row.n_repeat_words > len(words)
        )
        assert row.kept == (not row.base_failed and row.covered_fraction <= 0.2)


def test_repetition_thresholds_reject_documents_that_pass_base_rules(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 101)
    texts = [
        generate_text(rng, 300_000),
        passage + generate_text(rng, 2000) + passage,
        " ".join(f"buy these fine things {number}" for number in range(50)),
    ]
    result = apply_repetition_rules(make_docs(spark, enumerate(texts)))
    clean, long_repeat, many_repeats = result.drop("text").orderBy("doc_id").collect()
    assert clean.kept and clean.n_words == 300_000
    assert (long_repeat.longest_repeat, long_repeat.base_failed) == (101, False)
    assert (many_repeats.n_maximal_repeats, many_repeats.base_failed) == (50, False)
    assert not long_repeat.kept and not many_repeats.kept


def test_empty_input_returns_no_rows(spark):
    assert apply_repetition_rules(make_docs(spark, [])).select("kept").collect() == []
