"""Executor-side batch tokenization with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmill.llm.arrays import flatten_binary_array, rows_in

_REMEMBERED_BYTES = 2**26
_WORDS_PER_CALL = 128
# A delimiter that rarely occurs in text. Its token id is used to split a batched encoding back into words.
_SEPARATOR = "\x01"
_EMPTY_WORD_CACHE = pa.record_batch(
    {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
)


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON ``definition`` and the EOS id appended to every document. No other special token is added.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges across it. Each task then
    encodes every distinct word only once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> TokenizerSpec:
        """Read the definition from a local file. Executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class TextEncoder:
    """Encodes texts as token ids, packed in the smallest little-endian unsigned integer type that fits every id."""

    def __init__(self, spec: TokenizerSpec) -> None:
        # Each task has a single core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2"
            if max(spec.end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._end = np.array([spec.end_id], self.id_type).tobytes()
        self._by_word = spec.by_word
        self._separator = self._ids(_SEPARATOR)
        self._remembered = _EMPTY_WORD_CACHE

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed token ids followed by the EOS id. ``texts`` must not contain nulls."""
        if not self._by_word:
            return [self._ids(text).tobytes() + self._end for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        data, offsets = flatten_binary_array(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        text_offsets = offsets[word_lists.offsets.to_numpy()].tolist()
        return [
            data[begin:end].tobytes() + self._end
            for begin, end in pairwise(text_offsets)
        ]

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        cache = (
            self._remembered
            if self._remembered.nbytes < _REMEMBERED_BYTES
            else _EMPTY_WORD_CACHE
        )
        ids = cache["ids"].take(rows_in(words, cache["word"]))
        new_words = words.filter(ids.is_null())
        encoded_batches = map(
            self._encode_words, batched(new_words.to_numpy(False), _WORDS_PER_CALL)
        )
        new_ids = pa.array(chain.from_iterable(encoded_batches), pa.binary())
        self._remembered = pa.concat_batches(
            [cache, pa.record_batch({"word": new_words, "ids": new_ids})]
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode all words in one call, which is twice as fast. Fall back to one each if the separator id is ambiguous."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        if (
            len(self._separator) == 1
            and len(sep_indices := np.flatnonzero(ids == self._separator))
            == len(words) - 1
        ):
            packed, itemsize = ids.tobytes(), ids.itemsize
            return [
                packed[sep_offset + itemsize : end]
                for sep_offset, end in pairwise(
                    [-itemsize, *(sep_indices * itemsize).tolist(), None]
                )
            ]
        return [self._ids(word).tobytes() for word in words]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )
