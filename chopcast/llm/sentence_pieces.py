"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search keeps the best path to each character boundary. A path survives while the text after its
end is still a prefix of some piece, so all survivors end within one piece length of the latest
character. Once their backpointers converge, later input cannot change the ids before that point,
so those ids are committed and the window advances.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model's scores only
encode merge order, so a transition is valid if applying the merges to the two pieces' text yields
exactly those two pieces, and the only valid path is the BPE encoding. In both cases the ids match
the ``sentencepiece`` library, which is used here only to load the model and normalize the text.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chopcast.llm.arrays import binary_array, sizes_to_offsets, list_array, struct_array
from chopcast.llm.documents import sanitized_text, with_struct_fields
from chopcast.llm.memo import MAX_KEY_LENGTH, MemoCache, DirectMappedCache
from chopcast.llm.text import map_slices, to_utf8_bytes
from chopcast.llm.tokens import ID_BYTES, pack_ids

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Caching this many words and their ids takes 53 MB per Python worker.
_WORD_CACHE_SIZE = 1_300_000
_PATH_CACHE_SIZE = 150_000

# For each boundary in a window, the score of the best path to it and the last piece of that path.
_Paths = tuple[tuple[float, str], ...]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each full text's token ``ids``, empty for a null or empty text. Requires no shuffle.

    The model file is read on the driver and serialized with the tasks, so executors do not need it.
    """
    kernel = partial(_encode, Path(model_path).read_bytes())
    return docs.withColumn("ids", map_slices(kernel, "array<int>", sanitized_text()))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list decodes to the empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    kernel = partial(_decode, Path(model_path).read_bytes())
    return encoded.withColumn("decoded", map_slices(kernel, "string", F.col("ids")))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, and add a ``lossless`` flag.

    The round trip is lossy if normalization changes the text, if the model lacks a character, or if
    the text itself contains the SentencePiece whitespace marker.
    """
    kernel = partial(_round_trip, Path(model_path).read_bytes())
    result_col = map_slices(
        kernel, "struct<ids: array<int>, decoded: string>", sanitized_text()
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return with_struct_fields(docs, result_col).withColumn("lossless", lossless)


class SentencePieceModel:
    """The vocabulary of a SentencePiece model file and the transition scores between its pieces."""

    def __init__(self, content: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=content)
        self.normalize = processor.normalize
        self.adds_space = processor.normalize("a").startswith(SPACE)
        self.unknown_id = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    self.ids[piece] = piece_id
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._is_unigram = _is_unigram(processor)
        self.unbeatable_score = math.inf if self._is_unigram else 0.0
        self._may_follow = MemoCache(self._survive_merging)

    def step_score(self, previous: str, piece: str) -> float:
        if self._is_unigram:
            return self.scores.get(piece, self._unknown_score)
        return 0.0 if self._may_follow[previous, piece] else -math.inf

    def ids_of(self, piece: str) -> list[int]:
        """Return the id of a piece, or byte fallback ids for an unknown character if available."""
        if piece in self.ids or not self.byte_ids:
            return [self.ids.get(piece, self.unknown_id)]
        return [self.byte_ids[byte] for byte in piece.encode()]

    def _survive_merging(self, pieces: tuple[str, str]) -> bool:
        """Check that BPE encodes two pieces' text as those same pieces. The first may be empty."""
        symbols = list("".join(pieces))
        get_score = self.scores.get
        no_merge = -math.inf
        scores = [
            get_score(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > no_merge:
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(scores):
                scores[index] = get_score(symbols[index] + symbols[index + 1], no_merge)
        return symbols == [piece for piece in pieces if piece]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing for n-best encoding, which no other model type supports."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class StreamingEncoder:
    """Encodes normalized text incrementally, buffering only the text since the last commit.

    The ids committed for a window depend only on its text, so windows and words are memoized.
    """

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model
        self._longest = max(map(len, model.ids))
        self._unfinished = {
            piece[:size] for piece in model.ids for size in range(len(piece))
        }
        self._by_word = all(_WORD_PATTERN.fullmatch(piece) for piece in model.ids)
        self._advance = MemoCache(partial(self._commit, is_last=False))
        self._finish = MemoCache(partial(self._commit, is_last=True))
        self._packed = MemoCache(lambda piece: pack_ids(model.ids_of(piece)))
        self._paths = MemoCache(self._best_paths, _PATH_CACHE_SIZE)
        self._words = DirectMappedCache(self._encode_word, _WORD_CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text."""
        return self.encode_all([text])[0].tobytes()

    def encode_all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets.

        If no piece spans two words, all paths converge at word boundaries, so each distinct word
        is encoded only once.
        """
        data, offsets = to_utf8_bytes(
            pa.array(list(map(self.model.normalize, texts)), pa.large_string())
        )
        is_split = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = binary_array(data, split_offsets).dictionary_encode()
        packed, word_offsets = to_utf8_bytes(
            self._words.look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view("<i4"),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_BYTES,
        )

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token ids as soon as they are final. Chunk boundaries may fall anywhere."""
        window, advance = "", self._advance
        for chunk in chunks:
            for character in chunk:
                window += character
                # Check long windows only as they double, to stay linear if paths converge slowly.
                if len(window) <= MAX_KEY_LENGTH or len(window).bit_count() == 1:
                    committed, window = advance[window]
                    if committed:
                        yield committed
        yield self._finish[window][0]

    def _encode_word(self, word: bytes) -> bytes:
        return b"".join(self.stream([word.decode()]))

    def _commit(self, window: str, is_last: bool) -> tuple[bytes, str]:
        """Return the packed ids shared by all surviving paths, and the remaining text."""
        paths = self._best_paths(window)
        candidate_ends = range(len(window) if is_last else 0, len(window) + 1)[
            -self._longest :
        ]
        survivors = {end for end in candidate_ends if window[end:] in self._unfinished}
        while len(survivors) > 1:
            furthest = max(survivors)
            survivors.remove(furthest)
            survivors.add(furthest - len(paths[furthest][1]))

        commit_offset = end = survivors.pop()
        ids = []
        while end:
            piece = paths[end][1]
            ids.append(self._packed[piece])
            end -= len(piece)
        return b"".join(ids[::-1]), window[commit_offset:]

    def _best_paths(self, window: str) -> _Paths:
        """Compute the best path to each boundary. Short windows extend their cached prefix."""
        is_short = 0 < len(window) <= MAX_KEY_LENGTH
        paths = list(self._paths[window[:-1]]) if is_short else [(0.0, "")]
        while len(paths) <= len(window):
            paths.append(self._best_step(window, paths))
        return tuple(paths)

    def _best_step(
        self, window: str, paths: Sequence[tuple[float, str]]
    ) -> tuple[float, str]:
        """Return the best score and piece for the next boundary; the longest piece wins ties."""
        model, end = self.model, len(paths)
        best_score = -math.inf
        best_piece = window[end - 1]
        for start in range(max(end - self._longest, 0), end):
            piece = window[start:end]
            if piece in model.ids or start == end - 1:
                score, previous = paths[start]
                score += model.step_score(previous, piece)
                if score > best_score:
                    best_score, best_piece = score, piece
                    if best_score == model.unbeatable_score:
                        break
        return best_score, best_piece


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets at which a run of ``SPACE`` begins."""
    first, second, third = SPACE.encode()
    is_space = np.zeros(len(data) + 1, bool)
    is_space[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_space[3:] &= ~is_space[:-3]
    return is_space


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> StreamingEncoder:
    """Return the worker's encoder, which is reused across tasks along with its caches."""
    return StreamingEncoder(SentencePieceModel(content))


def _encode(content: bytes, texts: pa.Array) -> pa.Array:
    encoder = _get_encoder(content)
    ids, offsets = encoder.encode_all(texts.tolist())
    # Collapse each run of unknown characters into a single id.
    follows_unknown = np.append(False, ids == encoder.model.unknown_id)
    follows_unknown[offsets] = False
    keep_mask = (ids != encoder.model.unknown_id) | ~follows_unknown[:-1]
    return list_array(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets])


def _decode(content: bytes, lists: pa.Array) -> pa.Array:
    model = _get_encoder(content).model
    ids = lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = to_utf8_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ]
    dummy_prefix = " " if model.adds_space else ""
    texts = (
        str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
    )
    return pa.array([text.removeprefix(dummy_prefix) for text in texts], pa.string())


def _round_trip(content: bytes, texts: pa.Array) -> pa.Array:
    ids = _encode(content, texts)
    return struct_array(ids=ids, decoded=_decode(content, ids))
