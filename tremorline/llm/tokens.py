"""Tokenization with a `tokenizers` vocabulary file, caching the token ids of distinct words."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tremorline.llm.batches import binary_array, lengths_to_offsets, utf8_bytes
from tremorline.llm.frames import share

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# These limit task memory and do not affect the token ids. A cached word takes about 150 bytes.
SLICE_BYTES = 2**20
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 4096


class TextEncoder:
    """Produces the same ids as tokenizing whole texts, without adding special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so
    texts are split there and token ids are cached per word. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_words = _encodes_words_independently(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        if not self._by_words:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate([self._ids(""), *encoded]), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = utf8_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Arrow's pool retains memory freed by earlier tasks; release it for the tokenizer to use.
        pa.default_memory_pool().release_unused()
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        """Return a text's token ids, or the concatenated ids of independently encoded pieces."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._known.get, words)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            ids = self._ids(list(map(bytes.decode, words[indices])))
            sizes = _word_lengths(words[indices])
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes)
            )
            encoded[indices] = binary_array(ids, offsets).to_numpy(zero_copy_only=False)
            cacheable = indices[sizes <= _MAX_CACHED_WORD_LENGTH]
            self._known.update(zip(words[cacheable], encoded[cacheable]))
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self._known) > _MAX_CACHED_WORDS:
            self._known.popitem()
        return pa.array(encoded, pa.large_binary())


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Broadcast:
    """Broadcast the tokenizer at `vocabulary_path` to the executors as a `TextEncoder`.

    Defaults to `DEFAULT_VOCABULARY` in the directory set by the TOKENIZER_DIR environment variable.
    """
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return share(spark, TextEncoder(path.read_text(encoding="utf-8")))


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[\s.,!]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _word_lengths(words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[2:]` of the bytes that are guaranteed to start a new token.

    These are a space or line feed after a visible character, punctuation after a letter, and
    a letter after a single line feed. Two-byte characters from U+00C0 up count as visible.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = is_visible[1:-1] | ((lead >= 0xC3) & (lead <= 0xDF))
    return (
        (after_visible & ((current == ord(" ")) | (current == ord("\n"))))
        | (
            is_letter[1:-1]
            & ((current == ord(".")) | (current == ord(",")) | (current == ord("!")))
        )
        | (is_visible[:-2] & (previous == ord("\n")) & is_letter[2:])
    )
