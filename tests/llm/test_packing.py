import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chopcast.errors import InvalidInputError
from chopcast.llm import packing
from chopcast.llm.queries import WORD_VOCABULARY, vocabulary_path
from chopcast.llm.tokens import TextEncoder, pack_ids
from chopcast.session import create_small_df
from tests.llm import support
from tests.llm.support import make_docs


def pack_sequentially(lengths, capacity):
    sizes = []
    for length in sorted(lengths, reverse=True):
        if sizes and min(sizes) + length <= capacity:
            sizes[sizes.index(min(sizes))] += length
        else:
            sizes.append(length)
    return sorted(sizes)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_patterns_match_sequential_packing(lengths):
    patterns = packing.plan_packing_patterns(Counter(lengths), 16)
    sequences = [
        [length for length, repeats in pattern.parts for _ in range(repeats)]
        for pattern in patterns
        for _ in range(pattern.count)
    ]
    assert sorted(map(sum, sequences)) == pack_sequentially(lengths, 16)
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert len(patterns) <= 3 * len(set(lengths))


def test_plan_for_trillions_of_chunks_has_few_patterns_and_high_utilization():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 4097)}
    patterns = packing.plan_packing_patterns(histogram, 4096)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) <= 3 * 4096
    assert total_tokens / (4096 * sum(pattern.count for pattern in patterns)) > 0.99


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(9)
    path = vocabulary_path(name)
    encoder = TextEncoder(Path(path).read_text())
    reference = Tokenizer.from_file(path)
    fragments = [
        *map(chr, range(256)),
        *" \n'" * 20,
        "'s",
        "'LL",
        "<|endoftext|>",
        "́",
        "Σ",
        "汉",
    ]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    for text in [
        *random_texts,
        *support.EDGE_CASE_TEXTS[1:],
        support.generate_text(rng, 500, "south"),
        "?'s ''t",
    ]:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_ids(expected)


@pytest.mark.usefixtures("scattered")
def test_sequences_contain_every_token_once_without_gaps(spark):
    rng = random.Random(10)
    path = vocabulary_path(WORD_VOCABULARY)
    texts = [support.generate_text(rng, rng.randint(1, 70)) for _ in range(150)] + [
        "a " * 99
    ] * 40
    rows = [*enumerate(texts), *support.make_edge_case_rows(1000)]
    docs = support.with_conflicting_columns(make_docs(spark, rows))
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(docs, path, capacity=100), capacity=100
    )
    sequences = sorted(
        packing.assemble_sequences(packed_df, capacity=100, pad_id=7).collect()
    )

    actual = defaultdict(list)
    for index, (sequence_id, n_tokens, ids, chunks) in enumerate(sequences):
        end = 0
        for offset, doc_id, start, length in chunks:
            assert offset == end
            end += length
            actual[doc_id].append((start, bytes(ids[4 * offset : 4 * end])))
        assert (sequence_id, n_tokens) == (index, end) and end <= 100
        assert ids[4 * end :] == pack_ids(
            [] if end.bit_count() == 1 else [7] * (100 - end)
        )
    assert sum(sequence.n_tokens for sequence in sequences) > 97 * len(sequences)

    reference = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] += [
            (n, pack_ids(ids[n : n + 100])) for n in range(0, len(ids), 100)
        ]
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[doc_id]) == sorted(expected[doc_id]) for doc_id in expected
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_docs(spark, []), vocabulary_path(WORD_VOCABULARY)
    )
    assert packing.assemble_sequences(packing.pack_chunks(chunks_df)).collect() == []


def test_rejects_chunk_longer_than_capacity(spark):
    chunks_df = create_small_df(
        spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"
    )
    with pytest.raises(InvalidInputError, match="from 1 to 8"):
        packing.pack_chunks(chunks_df, capacity=8)
