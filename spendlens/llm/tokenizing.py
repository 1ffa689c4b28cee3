"""Encode batches of texts with a ``tokenizers`` definition, caching token IDs per word where possible."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendlens.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges

# The pipeline of a word-level tokenizer. No step operates across whitespace, and the split discards it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The pipeline maps these words character by character, and splits them only between letters and punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")

# Each cached word uses about 150 bytes in every Python worker.
WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 40


def is_word_level(definition: str) -> bool:
    """Return whether encoding a text is known to equal encoding each word and concatenating the IDs."""
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITS}
        and all(
            token.split() == [token] and not _PLAIN_WORD.fullmatch(token)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


class Encoder:
    """Encodes texts to the same IDs as ``tokenizers``, without special tokens, padding or truncation.

    If the tokenizer ``is_word_level``, the IDs of about ``remembered_words`` words are cached and only
    cache misses go through the library, which makes encoding several times faster.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = (
            _WordIdCache(self._tokenizer) if is_word_level(definition) else None
        )
        self._remembered_words = remembered_words

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token IDs for each text. Null text gives an empty list."""
        texts = texts.fill_null("")
        if self._words is None:
            return to_list_array(
                *_unpack_ids(
                    [
                        _encode_packed(self._tokenizer, text)
                        for text in texts.to_pylist()
                    ]
                )
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = _unpack_ids(
            [
                self._words[word]
                for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        # Evict the newest entries first, since words first seen later tend to be rarer.
        while len(self._words) > self._remembered_words:
            self._words.popitem()
        word_indices = dict_encoded.indices.to_numpy()
        sizes = np.diff(offsets)[word_indices]
        return to_list_array(
            ids[concat_ranges(offsets[word_indices], sizes)],
            sizes_to_offsets(sizes)[words.offsets.to_numpy()],
        )


class _WordIdCache(dict):
    """Lazily populated cache of packed token IDs per word. ``_PLAIN_WORD`` matches go directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            code_point: tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(chr(code_point))
            )[0][0]
            for code_point in range(256)
            if _PLAIN_WORD.fullmatch(chr(code_point))
        }

    def __missing__(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match or not word:
            ids = _encode_packed(self._tokenizer, word)
        elif word in (letters := plain_match[1].lower(), plain_match[2]):
            ids = _packed(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        else:
            ids = self[letters] + self[plain_match[2]]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _encode_packed(tokenizer: Tokenizer, text: str) -> bytes:
    return _packed(tokenizer.encode(text, add_special_tokens=False).ids)


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _unpack_ids(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(buffers), np.uint32), sizes_to_offsets(
        np.fromiter(map(len, buffers), np.int64) // 4
    )
