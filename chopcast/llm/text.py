"""Batches of whole texts, seen as flat arrays of bytes, characters or words."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chopcast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    list_array,
    offsets_to_row_indices,
    struct_array,
    find_true_runs,
)
from chopcast.shipping import ship_package

# Words are the runs between ASCII white space.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Working arrays are many times larger than their text, so batches are taken in slices.
SLICE_SIZE = 1 << 20


def plan_slices(rows: pa.Array) -> list[slice]:
    """Cut texts or lists into slices of ``SLICE_SIZE`` elements, plus the rest of the last row."""
    sizes = (
        pc.list_value_length(rows)
        if pa.types.is_list(rows.type)
        else pc.binary_length(rows)
    )
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // SLICE_SIZE)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(rows)])
    ]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text``."""
    for batch in batches:
        yield from (batch[part] for part in plan_slices(batch["text"]))
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system, or a reused worker stays as large as it ever was."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``kernel`` to Arrow arrays of the columns, in slices sized by the first of them."""
    ship_package(SparkSession.active())
    declared = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(declared)

    def in_slices(*arrays: pa.Array) -> pa.Array:
        release_memory()
        parts = (
            kernel(*(array[part] for array in arrays))
            for part in plan_slices(arrays[0])
        )
        result = pa.concat_arrays([part.cast(arrow_type) for part in parts])
        release_memory()
        return result

    # The marker keeps the optimizer from running the kernel a second time for a filter.
    return F.arrow_udf(in_slices, declared).asNondeterministic()(*columns)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def count_preceding_code_points(data: np.ndarray) -> np.ndarray:
    """For each offset into UTF-8 bytes, the number of code points that begin before it."""
    return sizes_to_offsets(data & 0xC0 != 0x80)


class CharacterClass(IntEnum):
    """Classes of characters. The letters come first, then the other parts of a word."""

    CAPITAL = 0
    OTHER_LETTER = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    LINE_END = 5
    PUNCTUATION = 6
    SYMBOL = 7


# Unicode files these under punctuation, but running prose hardly uses them.
_MARKUP_CHARACTERS = "#%&*/@\\_{}"


@cache
def kind_table() -> np.ndarray:
    """The ``Kind`` of every code point."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )
    major = categories.astype("U1")
    table = np.full(len(categories), CharacterClass.SYMBOL, np.uint8)
    table[major == "L"] = CharacterClass.OTHER_LETTER
    table[categories == "Lu"] = CharacterClass.CAPITAL
    table[major == "M"] = CharacterClass.MARK
    table[major == "N"] = CharacterClass.DIGIT
    table[major == "P"] = CharacterClass.PUNCTUATION
    table[list(_MARKUP_CHARACTERS.encode())] = CharacterClass.SYMBOL
    table[major == "Z"] = CharacterClass.SPACE
    table[list(WHITE_SPACE.encode())] = CharacterClass.SPACE
    table[ord("\n")] = CharacterClass.LINE_END
    return table


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all the texts, and their bounds."""
    wide = str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """Words, by their ``starts`` and ``ends`` in ``data``, cut into texts by ``bounds``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, in_word: np.ndarray | None = None) -> Self:
        """Split at ASCII white space, or at the bytes where ``in_word`` is false."""
        data, byte_bounds = to_utf8_bytes(texts)
        if in_word is None:
            in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = find_true_runs(in_word, byte_bounds)
        return cls(
            data,
            byte_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        packed = binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        return packed.view(pa.large_string())

    @cached_property
    def lengths(self) -> np.ndarray:
        """The code points in each word."""
        return pc.utf8_length(self.strings).to_numpy()

    @cached_property
    def symbols(self) -> np.ndarray:
        """A number for each word, which only the equal words of the same text share."""
        return self.owners << 32 | self.strings.dictionary_encode().indices.to_numpy()

    def spans(self, chosen: np.ndarray) -> pa.ListArray:
        """Each text's runs of chosen words, as ``start`` and exclusive ``end`` in code points."""
        first, beyond = find_true_runs(chosen, self.bounds)
        position = count_preceding_code_points(self.data)
        origin = position[self.byte_bounds[self.owners[first]]]
        spans = struct_array(
            start=position[self.starts[first]] - origin,
            end=position[self.ends[beyond - 1]] - origin,
        )
        return list_array(spans, np.searchsorted(first, self.bounds))


SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
