"""Batched byte-level BPE tokenization with a cache, so each distinct word is encoded only once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flightlake.llm import arrays

TOKEN_TYPE = np.dtype("<u4")

_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CACHE_BYTES = 20 * 2**20
_WORDS_PER_CALL = 512
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*\Z")
_UNAMBIGUOUS_SENTENCE_END = re.compile(r"[\n。！？]\Z")


def _build_byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


_DELIMITER = _build_byte_class(rb"[\t-\r .,!?;:]")
_SPACE = _build_byte_class(rb"[\t-\r ]")
_ALPHANUMERIC = _build_byte_class(rb"[0-9A-Za-z]")
_VISIBLE = _build_byte_class(rb"[!-~]")
# Exclude the UTF-8 lead bytes C2, E1, E2 and E3, which can start non-ASCII whitespace.
_STARTS_VISIBLE = _build_byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    The byte-level pre-tokenizer always splits before a space and between a word and its punctuation, so the words
    between those split points can be encoded independently and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_unsafe_tokens = any(
            t.lstrip or t.rstrip or re.search(r"[^!-~]|[.,!?;:]", t.content)
            for t in added_tokens
        )
        if not is_supported or tokenizer.normalizer or has_unsafe_tokens:
            raise ValueError(
                "Expected a byte-level BPE tokenizer that neither normalises nor adds a space."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids = range(tokenizer.get_vocab_size())
        decoded_tokens = [tokenizer.decode([token_id]) for token_id in ids]
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(token_id)) for token_id in ids]
        )
        self._may_end = np.array(
            [_SENTENCE_END.search(text) is not None for text in decoded_tokens]
        )
        self._ends = np.array(
            [
                _UNAMBIGUOUS_SENTENCE_END.search(text) is not None
                for text in decoded_tokens
            ]
        )
        self._opens = np.array([text.startswith(" ") for text in decoded_tokens])
        self._known = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = arrays.strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_safe_split_points(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.strings_from_buffers(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        ids, id_offsets = arrays.strings_to_buffers(encoded.take(words.indices))
        return (
            ids.view(TOKEN_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_TYPE.itemsize,
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that end a sentence or a line."""
        is_end = self._ends[ids]
        candidates = np.flatnonzero(self._may_end[ids[:-1]])
        is_end[candidates[self._opens[ids[candidates + 1]]]] = True
        return is_end

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known = pa.concat_batches([self._known, *map(self._encode_new, batches)])
        encoded = self._known["ids"].take(cache_indices)
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) * 7 // 8)
        return encoded

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_TYPE)
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]),
            arrays.strings_to_buffers(words)[1],
        )
        return pa.record_batch(
            [
                words,
                arrays.strings_from_buffers(
                    ids.view(np.uint8), offsets * TOKEN_TYPE.itemsize
                ),
            ],
            _CACHE_SCHEMA,
        )


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> CachingTokenizer:
    """Return the tokenizer for a JSON definition. Each worker reuses it, and its word cache, across tasks."""
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(_DELIMITER[data[1:-1]]) + 1
    prev_bytes = data[positions - 1]
    delimiters = data[positions]
    next_bytes = data[positions + 1]
    ends_word = _ALPHANUMERIC[prev_bytes] | (_SPACE[delimiters] & _VISIBLE[prev_bytes])
    return positions[
        ends_word | ((delimiters == ord(" ")) & _STARTS_VISIBLE[next_bytes])
    ]
