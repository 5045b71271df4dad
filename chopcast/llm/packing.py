"""Sequence packing with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built only from the histogram of chunk lengths, so its size depends on the
sequence capacity rather than the corpus size. The plan is a list of patterns, each a combination of
chunk lengths and the number of sequences that use it. Chunks are ranked by length and assigned to
slots by rank.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.llm.documents import temp_column_name, with_struct_fields
from chopcast.llm.tokens import ID_BYTES, pack_ids, token_ids
from chopcast.operators.ordering import number_rows
from chopcast.session import new_scratch_dir, create_small_df
from chopcast.sources.tables import overwrite_table

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``size`` tokens.

    ``parts`` holds (chunk length, chunks per sequence) pairs.
    """

    size: int
    parts: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, n_chunks: int, n_sequences: int) -> "Pattern":
        """Return a pattern for ``n_sequences`` sequences, each extended by ``n_chunks`` chunks."""
        parts = dict(self.parts)
        parts[length] = parts.get(length, 0) + n_chunks
        return Pattern(self.size + length * n_chunks, tuple(parts.items()), n_sequences)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Each chunk has its ``doc_id``, the document's token count ``doc_tokens``, its ``start`` and
    ``length`` within the document, and its ``ids`` as little-endian 32-bit integers. A null or empty
    text yields one chunk containing only the EOS token. Every row is treated as a document,
    including duplicates and rows with a null id.
    """
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    first_byte = (start * ID_BYTES + 1).cast("int")
    return (
        docs.select("doc_id", token_ids(tokenizer_path, eos_id).alias("ids"))
        .withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("bigint"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
        )
        .select(
            "doc_id",
            "doc_tokens",
            "start",
            F.least(doc_tokens - start, F.lit(capacity)).alias("length"),
            F.substring("ids", first_byte, capacity * ID_BYTES).alias("ids"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks of equal length are ranked by ``doc_id`` and ``start``, with ties broken arbitrarily.
    Only these narrow columns are sorted, using range partitioning, so skewed lengths are safe.
    """
    spark = chunks.sparkSession
    row_id_col = temp_column_name()
    position_col = temp_column_name()
    keyed_df = chunks.withColumn(row_id_col, F.monotonically_increasing_id())
    staged_df = overwrite_table(keyed_df, new_scratch_dir(spark))

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InvalidInputError(f"Every piece must have a length from 1 to {capacity}")
    slots_df = create_small_df(
        spark, _generate_slots(plan_packing_patterns(histogram, capacity)), _SLOT_SCHEMA
    )

    sort_keys_df = staged_df.select(row_id_col, "length", "doc_id", "start")
    ranked_df = number_rows(
        sort_keys_df, ["length", "doc_id", "start", row_id_col], "rank"
    ).rows
    position = F.struct(
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )
    positions_df = (
        ranked_df.join(F.broadcast(slots_df), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .select(row_id_col, position.alias(position_col))
    )
    return with_struct_fields(
        staged_df.join(positions_df, row_id_col), F.col(position_col)
    ).drop(row_id_col, position_col)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and chunk metadata.

    The metadata is in ``pieces``. A sequence is padded to ``capacity`` unless its length is a power
    of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(pack_ids([pad_id])),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            padded_ids.alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunks in descending length order, each to the shortest sequence if it has room.

    All sequences of a pattern are extended in bulk. Each length splits at most one pattern and
    creates at most two new ones, so there are at most three patterns per distinct length.
    """
    empty_pattern = Pattern(0, (), 0)
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].size + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.count)
            heapq.heappush(patterns, shortest.plus(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_remaining -= n_assigned
        # No existing sequence has room for this length, so fill each new one before starting the next.
        n_full_sequences, remainder = divmod(n_remaining, capacity // length)
        if n_full_sequences:
            heapq.heappush(
                patterns,
                empty_pattern.plus(length, capacity // length, n_full_sequences),
            )
        if remainder:
            heapq.heappush(patterns, empty_pattern.plus(length, remainder, 1))
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each chunk length in each pattern."""
    slots_by_length = defaultdict(list)
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.parts:
            slots_by_length[length].append(
                (per_sequence * pattern.count, per_sequence, sequence_id, offset)
            )
            offset += length * per_sequence
        sequence_id += pattern.count

    rank = 0
    for length in sorted(slots_by_length):
        for n_chunks, *placement in slots_by_length[length]:
            yield length, rank, rank + n_chunks - 1, *placement
            rank += n_chunks
