"""Tokenize batches of texts, caching token ids per distinct word when that does not change the result."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from smeltery.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_group_start,
)

_MOST_REMEMBERED_WORDS = 750_000
_WORDS_PER_CALL = 2_000

# The last two UTF-8 bytes of each non-ASCII whitespace character, as a big-endian integer.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class BatchTokenizer:
    """Encode texts with the ``tokenizers`` JSON ``definition``, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and each
    distinct word is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_by_word = _works_by_word(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of binary ``texts``, and each text's start offset plus the final end."""
        data, offsets = flatten_bytes(texts)
        splits = (
            np.sort(np.concatenate([offsets, _word_ends(data)]), kind="stable")
            if self._works_by_word
            else offsets
        )
        splits = splits[is_group_start(splits)]
        words = to_binary_array(data, splits).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(splits, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MOST_REMEMBERED_WORDS:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_ids = [
            self._encode_words(self._words.slice(start, _WORDS_PER_CALL))
            for start in range(num_cached, len(self._words), _WORDS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where boundaries are recoverable, since call overhead dominates.

        Token byte lengths are then used to split the ids by word.
        """
        if self._works_by_word:
            data, offsets = flatten_bytes(words)
            ids = self._run_tokenizer(
                to_binary_array(data, offsets[~np.isin(offsets, _word_ends(data))])
            ).values
            token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
            # The lengths differ only for invalid UTF-8, or for a vocabulary that lacks some bytes.
            if token_offsets[-1] == len(data):
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets), ids
                )
        return self._run_tokenizer(words)

    def _run_tokenizer(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_numpy(False)]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _works_by_word(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", [])
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths, indexed by id. A byte-level vocabulary stores each byte as one character."""
    lengths = {idx: len(token) for token, idx in tokenizer.get_vocab().items()}
    lengths |= {
        idx: len(token.content.encode())
        for idx, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and line feeds that follow a non-whitespace character."""
    ends = np.flatnonzero(((data[2:] == 32) | (data[2:] == 10)) & (data[1:-1] > 32)) + 2
    is_multibyte_space = np.zeros(2**16, bool)
    is_multibyte_space[_WIDE_SPACE_ENDINGS] = True
    return ends[
        ~is_multibyte_space[data[ends - 2].astype(np.uint16) << 8 | data[ends - 1]]
    ]
