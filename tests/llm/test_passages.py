import random
import re

import pytest

from chopcast.errors import InvalidInputError
from chopcast.llm.passages import (
    PassageDedupConfig,
    deduplicate_passages,
    remove_repeated_passages,
)
from chopcast.llm.text import WORD_PATTERN
from tests.llm import support
from tests.llm.support import make_docs, generate_text, split_words


def deduplicate_passages_brute_force(texts, size):
    """Remove word windows seen in earlier texts and return (text, removed words) pairs."""
    seen, results = set(), []
    for text in texts:
        words = split_words(text)
        windows = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        repeat_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(size)
        }
        seen.update(windows)
        starts = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
            len(text)
        ]
        retained_parts = [
            text[starts[n] : starts[n + 1]]
            for n in range(len(words))
            if n not in removed_indices
        ]
        results.append(
            (
                text[: starts[0]] + "".join(retained_parts),
                [words[n] for n in sorted(removed_indices)],
            )
        )
    return results


def generate_overlapping_texts(rng, n_texts, size):
    """Generate texts mixing random words with slices of shared passages, single-word runs and short cycles."""
    sources = [support.generate_words(rng, 3 * size, "south") for _ in range(3)]
    sources += [["la"] * 3 * size, ["tic", "tac"] * 2 * size]
    texts = []
    for _ in range(n_texts):
        words = []
        for source in rng.choices(sources, k=rng.randint(0, 3)):
            start = rng.randrange(2 * size)
            words += rng.choices("abc", k=rng.randint(0, size // 2))
            words += source[start : start + rng.randint(size - 2, 2 * size)]
        texts.append(
            "".join(rng.choice([" ", " ", "\n", "\t "]) + word for word in words)
        )
    return texts


@pytest.mark.parametrize(
    "search",
    [PassageDedupConfig(), PassageDedupConfig(9, 2, bucket_suffixes=4)],
    ids=["whole", "crowded"],
)
@pytest.mark.usefixtures("scattered")
def test_removed_passages_match_brute_force(spark, search):
    texts = generate_overlapping_texts(random.Random(4), 120, search.min_words)
    result = remove_repeated_passages(make_docs(spark, enumerate(texts, -5)), search)
    actual = [
        (
            row.text,
            [
                word
                for start, end in row.removed_spans
                for word in split_words(text[start:end])
            ],
        )
        for row, text in zip(sorted(result.collect()), texts, strict=True)
        if row.removed_words == len(split_words(text)) - len(split_words(row.text))
    ]
    assert actual == deduplicate_passages_brute_force(texts, search.min_words)


def test_handles_edge_case_rows_and_very_long_texts(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 50)
    unique_text = generate_text(rng, 60)
    long_text = generate_text(rng, 250_000, "east")
    too_short = " ".join(split_words(passage)[:49])
    unchanged_rows = [
        (1, passage),
        (1, passage),
        (2, unique_text + unique_text),
        (3, too_short),
        *support.make_edge_case_rows(10),
    ]
    changed_rows = [
        (None, f"start {passage}end"),
        (4, long_text + passage),
        (5, f"\n{passage}"),
    ]
    docs = support.with_conflicting_columns(
        make_docs(spark, unchanged_rows + changed_rows)
    )

    result = deduplicate_passages(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    support.assert_other_columns_preserved(rows)
    expected = [*unchanged_rows, (None, "start end"), (4, long_text)]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    result = remove_repeated_passages(make_docs(spark, []))
    assert result.columns == ["doc_id", "text", "removed_words", "removed_spans"]
    assert result.collect() == []


def test_rejects_anchor_longer_than_min_words():
    with pytest.raises(InvalidInputError):
        PassageDedupConfig(min_words=10)
