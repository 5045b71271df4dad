"""Helpers for building small test corpora. All text, including spam and insults, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.llm.text import WORD_PATTERN
from chopcast.session import create_small_df

SYLLABLES = {
    "north": "sk ra vin dal st or ul bj en fj ok ty".split(),
    "south": "ma ñe lo ci ón ta que ri za bo lla du".split(),
    "east": "ка ро ви щи ну ля ст ем жо ты пе да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12 34 !? 5",
    "nul\x00byte no\xa0break wide \x1f unit\x85next",
    "ÄÖ İstanbul ΟΔΟΣ é ́x ǅ ß",
    "汉字没有空格 😀👍🏽 𝔘𝔫𝔦",
    "x" * 70_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document",
    "key",
    "count",
    "label",
    "score",
    "fingerprint",
    "ids",
    "start",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_words(
    rng: random.Random, n_words: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        map(str.__add__, generate_words(rng, n_words, language), separators)
    ).capitalize()


def make_docs(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition DataFrame of documents from ``(doc_id, text)`` pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[3], (first_id + 3, "the same id again"), (None, "no id at all")]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_other_columns_preserved(rows: Sequence, *overwritten_cols: str) -> None:
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    } == {"mine"}
