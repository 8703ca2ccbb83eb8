"""Batch tokenization with a word-level cache that avoids tokenizing the same word repeatedly."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coopwatch.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    is_alphanumeric,
    is_not_space,
    text_slices,
)

_MAX_CACHE_BYTES = 12 << 20
_BYTES_PER_CALL = 1 << 13


class WordCachingTokenizer:
    """Produces the same ids as the ``tokenizers`` library for a JSON ``definition``, without adding special tokens.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of its words' ids.
    Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_word = _is_byte_level(settings)
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in settings["added_tokens"]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
            return Ragged(
                np.concatenate(ids),
                lengths_to_bounds([len(sequence) for sequence in ids]),
            )
        content = Ragged.of_bytes(texts)
        is_split = _find_safe_split_points(content)
        if self._added_tokens:
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, self._added_tokens)
            ):
                is_split[content.bounds[row] + 1 : content.bounds[row + 1]] = False
        split_points = np.flatnonzero(is_split)
        words = Ragged(content.values, split_points).to_binary().dictionary_encode()
        cache_idx = self._places_of(words.dictionary)
        ids = self._ids.take(cache_idx).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(split_points, content.bounds)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), Ragged(
            np.empty(0, np.uint32), np.zeros(1, np.int64)
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        parts = [
            self._ids,
            *(
                self._tokenize(new_words[rows])
                for rows in text_slices(new_words, _BYTES_PER_CALL)
            ),
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged.concatenate(parts)
        return cache_idx

    def _tokenize(self, words: pa.Array) -> Ragged:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        word_bounds = lengths_to_bounds([len(word.encode()) for word in decoded])
        return Ragged(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), word_bounds)
        )


def _is_byte_level(settings: dict) -> bool:
    """Check whether the tokenizer uses the standard BPE pre-tokenizer regex and one byte per token character."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or settings["normalizer"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["content"].isascii() for token in settings["added_tokens"])
        and not any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
    )


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Return a mask of the positions where the BPE pre-tokenizer regex always splits, regardless of context.

    It always splits before whitespace that follows a visible ASCII character, before a space that precedes a visible
    character, and before ASCII punctuation that follows an ASCII letter or digit.
    """
    data = texts.values
    is_visible = data - np.uint8(0x21) < 0x7F - 0x21
    is_letter_or_digit = is_alphanumeric(data) & is_visible
    # No whitespace character starts with one of these bytes in UTF-8.
    starts_visible = is_visible | (data - np.uint8(0xC3) <= 0xE0 - 0xC3)
    starts_visible[texts.bounds[texts.bounds < len(data)]] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == 0x20) & starts_visible[1:]
    is_split[1:-1] |= is_visible[:-1] & ~is_not_space(data[1:])
    is_split[1:-1] |= is_letter_or_digit[:-1] & is_visible[1:] & ~is_letter_or_digit[1:]
    is_split[texts.bounds] = True
    return is_split
