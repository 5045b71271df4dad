"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library.

IDs are packed as 4-byte little-endian integers, which is the format that training code reads.
"""

import json
import re
import struct
from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from chopcast.llm.arrays import binary_array
from chopcast.llm.documents import sanitized_text
from chopcast.llm.memo import MemoCache, DirectMappedCache
from chopcast.llm.text import Words, map_slices, to_utf8_bytes

ID_BYTES = 4

# Per Python worker, the word cache takes 53 MB and the word-part cache about 20 MB.
_WORD_CACHE_SIZE = 1_300_000
_PART_CACHE_SIZE = 170_000

# Visible Latin-1 characters are already NFC-normalized. Exclude "<", as it may start an added token.
_PLAIN_WORD_PATTERN = re.compile(r"[!-;=-~\xa1-\xff]+")

# Preprocessing config of lowercasing word-level BPE tokenizers, as it appears in their files. It
# drops whitespace and never merges across it, so a text can be encoded one word at a time.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_CACHEABLE_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def token_ids(tokenizer_path: str, end_id: int) -> Column:
    """Return the packed token IDs of each full text, without special tokens, plus ``end_id``.

    The file is read on the driver and serialized with the tasks, so executors do not need it.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return map_slices(partial(_encode, definition, end_id), "binary", sanitized_text())


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(definition: str, end_id: int, texts: pa.Array) -> pa.Array:
    return _get_encoder(definition).encode_all(texts, end_id)


class TextEncoder:
    """Tokenizer wrapper that caches token IDs per word when doing so gives identical results."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self._by_word = all(
            config[key] == expected for key, expected in _WORD_CACHEABLE_CONFIG.items()
        ) and all(regex.fullmatch(r"<\S+", token["content"]) for token in added_tokens)
        self._words = DirectMappedCache(self._encode_word, _WORD_CACHE_SIZE)
        self._known_parts = MemoCache(self._encode_word, _PART_CACHE_SIZE)
        self._parts = regex.compile(_PRETOKENIZER_PATTERN)
        self._byte_level = _ByteLevelTranslationTable(self._tokenizer)

    def encode(self, text: bytes) -> bytes:
        """Return the packed token IDs of a UTF-8 encoded text."""
        return self._encode_texts(pa.array([text], pa.large_binary()))[0].as_py()

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return the packed token IDs of each text, followed by ``end_id``."""
        data, offsets = to_utf8_bytes(self._encode_texts(texts))
        ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
        return binary_array(ids, offsets // ID_BYTES + np.arange(len(offsets)))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            decoded = texts.cast(pa.large_string()).tolist()
            return pa.array(list(map(self._by_library, decoded)), pa.large_binary())
        words = Words.of(texts)
        distinct = words.strings.dictionary_encode()
        data, offsets = to_utf8_bytes(
            self._words.look_up(distinct.dictionary).take(distinct.indices)
        )
        return binary_array(data, offsets[words.bounds])

    def _by_library(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode one word. Plain words skip library preprocessing, which costs more than BPE."""
        word = word_bytes.decode()
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._by_library(word)
        if not (word.isalpha() and word.islower()):
            parts = self._parts.findall(word.lower())
            if parts != [word]:
                return b"".join([self._known_parts[part.encode()] for part in parts])
        byte_level_word = word if word.isascii() else word.translate(self._byte_level)
        return pack_ids([token.id for token in self._model.tokenize(byte_level_word)])


class _ByteLevelTranslationTable(dict):
    """Lazily populated ``str.translate`` table from characters to their byte-level BPE symbols."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            chr(code_point)
        )[0][0]
        return self[code_point]


# Each worker reuses its encoder, including the word cache, across tasks.
_get_encoder = lru_cache(maxsize=1)(TextEncoder)
