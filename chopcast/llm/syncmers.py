"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer is a run of ``k`` tokens. It is a closed syncmer if, of its inner runs of ``s`` tokens, the
one with the smallest hash lies at its start or its end. The choice depends on nothing outside the
k-mer, so a passage has the same anchors wherever it stands and whatever is edited around it.
About 2 in ``k - s + 1`` k-mers are chosen, and at least one of any ``k - s`` in a row.

Everything here is an expression on one row: no shuffle, and work in proportion to the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.llm.documents import sanitized_text
from chopcast.llm.text import WORD_PATTERN

# Tokens for scripts that put no spaces between words.
CHARACTER_PATTERN = r"(?s)."


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class SyncmerConfig:
    """How anchors are chosen. Tokens are the matches of ``token_pattern``."""

    k: int = 8
    s: int = 2
    token_pattern: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise InvalidInputError(
                "The inner length s must be at least 1 and less than k"
            )

    def anchors(self, text: Column) -> Column:
        """The closed syncmers in order, each with its token ``position`` and its 64-bit ``hash``.

        An edge that ties for the smallest hash counts. A text that is too short to have a syncmer,
        also a null or empty one, gets a single anchor at 0 for all its tokens together.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.token_pattern), 0
        )
        return _bind_once(_bind_once(tokens, self._inner_hashes), self._choose)

    def _inner_hashes(self, tokens: Column) -> Column:
        def from_here(token: Column, place: Column) -> Column:
            return F.xxhash64(
                token, *[F.get(tokens, place + step) for step in range(1, self.s)]
            )

        return F.transform(tokens, from_here)

    def _choose(self, inner: Column) -> Column:
        last = self.k - self.s

        def anchor(position: Column, *content: Column) -> Column:
            return F.struct(
                position.alias("position"), F.xxhash64(*content).alias("hash")
            )

        def is_closed(start: Column) -> Column:
            hashes = [F.get(inner, start + step) for step in range(last + 1)]
            return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

        def anchor_at(start: Column) -> Column:
            tiles = [*range(0, last, self.s), last]
            return anchor(start, *[F.get(inner, start + step) for step in tiles])

        def or_whole_text(found: Column) -> Column:
            return F.when(F.size(found) > 0, found).otherwise(
                F.array(anchor(F.lit(0), inner))
            )

        starts = F.when(
            F.size(inner) >= self.k, F.sequence(F.lit(0), F.size(inner) - self.k)
        )
        return _bind_once(
            F.transform(F.filter(starts, is_closed), anchor_at), or_whole_text
        )


def fingerprint(anchors: Column) -> Column:
    """The anchors as text: the upper 32 bits of each hash in hexadecimal, separated by spaces."""
    digits = F.transform(
        anchors, lambda anchor: F.hex(F.shiftrightunsigned(anchor["hash"], 32))
    )
    return F.array_join(digits, " ")


def with_fingerprints(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add each text's ``anchors`` and ``fingerprint``. Texts with equal tokens get equal ones."""
    anchored = docs.withColumn("anchors", syncmers.anchors(sanitized_text()))
    return anchored.withColumn("fingerprint", fingerprint(F.col("anchors")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two fingerprints, which estimates that of the texts' k-mers."""

    def jaccard(both: Column) -> Column:
        return F.size(F.array_intersect(both[0], both[1])) / F.size(
            F.array_union(both[0], both[1])
        )

    return _bind_once(F.array(F.split(left, " "), F.split(right, " ")), jaccard)


def match_anchors(left: Column, right: Column) -> Column:
    """Where two texts agree: the ``left`` and ``right`` position of each anchor that both have.

    The matches come in the order of the left text, and those of one shared passage have the same
    difference of positions. An anchor that repeats is matched once, from its last place on the
    left to its first on the right.
    """

    def tagged(anchors: Column, side: int) -> Column:
        def tag(anchor: Column) -> Column:
            fields = {
                "hash": anchor["hash"],
                "side": F.lit(side),
                "position": anchor["position"],
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        return F.transform(anchors, tag)

    def neighbours(merged: Column) -> Column:
        def with_next(this: Column, place: Column) -> Column:
            that = F.get(merged, place + 1)
            pair = F.struct(
                this["position"].alias("left"), that["position"].alias("right")
            )
            return F.when(
                (this["hash"] == that["hash"]) & (this["side"] < that["side"]), pair
            )

        return F.sort_array(F.array_compact(F.transform(merged, with_next)))

    return _bind_once(
        F.sort_array(F.concat(tagged(left, 0), tagged(right, 1))), neighbours
    )
