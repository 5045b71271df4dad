import random
from itertools import pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from chopcast.llm import sentence_pieces
from chopcast.llm.queries import PIECE_VOCABULARY, vocabulary_path
from chopcast.llm.sentence_pieces import SPACE, SentencePieceModel, StreamingEncoder
from chopcast.llm.tokens import pack_ids
from chopcast.session import create_small_df
from tests.llm import support
from tests.llm.support import make_docs
from tests.support import collect_column

# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PIECE_VOCABULARY)


def make_edge_case_texts():
    rng = random.Random(25)
    fragments = [
        *"abet =-.\n\r7é汉😀",
        " ",
        "  ",
        "the",
        "ing",
        "tion",
        "====",
        "<s>",
        "<0x41>",
        SPACE,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1000)
    ]
    repetitive_texts = [
        unit * size + "x"
        for unit in (" ", "=", "a", "ab")
        for size in (15, 16, 17, 33, 300)
    ]
    return [
        *random_texts,
        *repetitive_texts,
        *(support.generate_text(rng, 300, lang) for lang in support.SYLLABLES),
    ]


def test_bpe_ids_match_reference_tokenizer(path):
    encoder = StreamingEncoder(SentencePieceModel(Path(path).read_bytes()))
    reference = SentencePieceProcessor(model_file=path)
    for text in make_edge_case_texts():
        expected = pack_ids(reference.encode(text))
        assert encoder.encode(text) == expected
        assert b"".join(encoder.stream(iter(reference.normalize(text)))) == expected


def test_streaming_unigram_score_matches_full_viterbi_search(path):
    model = SentencePieceModel(Path(path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES)
    encoder = StreamingEncoder(model)
    id_to_piece = {n: piece for piece, n in model.ids.items()}
    for text in map(model.normalize, make_edge_case_texts()):
        text = "".join(character for character in text if character in model.ids)
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            starts = [
                n for n in range(max(end - 16, 0), end) if text[n:end] in model.scores
            ]
            best_scores.append(
                max(
                    best_scores[start] + model.scores[text[start:end]]
                    for start in starts
                )
            )
        actual_pieces = [
            id_to_piece[n]
            for n in memoryview(b"".join(encoder.stream([text]))).cast("I")
        ]
        assert "".join(actual_pieces) == text
        assert sum(model.scores[piece] for piece in actual_pieces) == best_scores[-1]


def test_stream_emits_ids_with_bounded_lookahead(path):
    model = SentencePieceModel(Path(path).read_bytes())
    text = "".join(support.generate_words(random.Random(26), 2000))
    char_iter = iter(text)
    piece_lengths = {token_id: len(piece) for piece, token_id in model.ids.items()}
    uncommitted_chars = len(text)
    for ids in StreamingEncoder(model).stream(char_iter):
        assert uncommitted_chars - char_iter.__length_hint__() <= 32
        uncommitted_chars -= sum(
            piece_lengths[token_id] for token_id in memoryview(ids).cast("I")
        )
    assert uncommitted_chars == 0


def test_encoder_does_not_rescore_window_for_each_character(path, monkeypatch):
    def step_score_spy(previous, piece):
        calls.append(piece)
        return original_step_score(previous, piece)

    model = SentencePieceModel(Path(path).read_bytes())
    calls, original_step_score = [], model.step_score
    monkeypatch.setattr(model, "step_score", step_score_spy)
    text = "international responsibilities notwithstanding"
    expected = pack_ids(SentencePieceProcessor(model_file=path).encode(text))
    assert StreamingEncoder(model).encode(text) == expected
    assert len(calls) < 4 * len(text)


def test_batch_encoding_preserves_text_boundaries(path):
    encoder = StreamingEncoder(SentencePieceModel(Path(path).read_bytes()))
    texts = ["", *make_edge_case_texts(), "", " ", ""]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    for _ in range(2):
        ids, offsets = encoder.encode_all(texts)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.encode("") == b""


def test_round_trip_handles_edge_case_rows_and_long_texts(spark, path):
    rows = [
        *support.make_edge_case_rows(0),
        (20, support.generate_text(random.Random(27), 200_000)),
        (21, SPACE),
    ]
    docs = support.with_conflicting_columns(make_docs(spark, rows))
    reference = SentencePieceProcessor(model_file=path)
    round_trip_rows = sentence_pieces.round_trip(docs, path).collect()
    two_step_rows = sentence_pieces.decode(
        sentence_pieces.encode(docs, path), path
    ).collect()
    support.assert_other_columns_preserved(round_trip_rows, "ids")
    assert [row[:-1] for row in round_trip_rows] == two_step_rows
    for row, (doc_id, text) in zip(round_trip_rows, rows, strict=True):
        assert row.ids == reference.encode(text or "")
        assert row.decoded == reference.decode(row.ids)
        assert row.lossless == (doc_id != 21)


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    id_lists = [None, [], [1, 264, 2], [264, None], [264, 10**6], [3 + 0xFF]]
    encoded_df = create_small_df(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded_df = sentence_pieces.decode(encoded_df, path)
    assert collect_column(decoded_df, "decoded", "n") == [
        "",
        "",
        "a",
        "a ⁇ ",
        "a ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert sentence_pieces.round_trip(make_docs(spark, []), path).collect() == []
