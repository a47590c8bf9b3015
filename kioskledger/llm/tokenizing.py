"""Tokenize batches of texts into token ids, packed as little-endian unsigned 32-bit integers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kioskledger.llm.arrays import (
    Words,
    from_byte_buffer,
    to_byte_buffer,
    hash_strings,
    group_offsets,
)

ID_BYTES = 4
REMEMBERED_WORDS = 2_000_000
_ENCODE_BATCH_SIZE = 256
_WORD_PUNCTUATION_PATTERN = (
    r'^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?)"#$%&*]*)$'
)
_PROBE_TEXT = ' Two  WORDS,\tthen\n\n(an Élan): "it\'s etc." ready?! '


@dataclass(frozen=True)
class Encoder:
    """A ``tokenizers`` tokenizer, serialized as JSON so that workers do not need the file.

    Setting ``by_word`` assumes that the tokenizer drops whitespace, is case-insensitive, and never
    merges letters with the following punctuation or word. Each worker then encodes a distinct word
    once instead of at every occurrence, which produces the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "Encoder":
        """Load a tokenizer, raising ``ValueError`` if ``by_word`` changes a probe text's ids."""
        encoder = cls(Path(path).read_text(encoding="utf-8"), by_word)
        probe = pa.array([_PROBE_TEXT])
        if encoder.encode(probe) != _encode(encoder.definition, probe):
            raise ValueError(
                f"{path} heeds white space or case, so it cannot be applied by word"
            )
        return encoder

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as one binary value, without adding special tokens."""
        if not self.by_word:
            return _encode(self.definition, texts)
        words = Words.of(texts)
        ids, offsets = to_byte_buffer(
            _get_word_encoder(self.definition)(words.vocabulary).take(words.ids)
        )
        return from_byte_buffer(ids, offsets[group_offsets(words.counts)])


class CachingEncoder:
    """Encodes arrays of distinct strings through a cache, which is cleared when over capacity."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int | None = None
    ):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self._hashes = hash_strings(pa.array([""]))
        self._rows = np.zeros(1, np.int32)
        self._ids = pa.array([b""])

    def __call__(self, strings: pa.Array) -> pa.Array:
        if len(self._ids) > (self._capacity or REMEMBERED_WORDS):
            self._forget()
        hashes = hash_strings(strings)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes.take(positions, mode="clip") != hashes

        rows = np.empty(len(order), np.int32)
        rows[order] = self._rows.take(positions, mode="clip")
        rows[order[is_miss]] = len(self._ids) + np.arange(is_miss.sum())
        encoded = self._encode(strings.take(order[is_miss]))
        self._hashes, self._rows, self._ids = (
            np.insert(self._hashes, positions[is_miss], hashes[is_miss]),
            np.insert(self._rows, positions[is_miss], rows[order[is_miss]]),
            pa.concat_arrays([self._ids, encoded]),
        )
        return self._ids.take(rows)


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> CachingEncoder:
    """Return a word encoder that is cached for the lifetime of the worker.

    Lowercased letters and trailing punctuation are also cached separately, because many new words
    differ from known ones only in case or punctuation.
    """
    part_encoder = CachingEncoder(partial(_encode, definition))

    def encode_words(words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(
            words, _WORD_PUNCTUATION_PATTERN
        ).flatten()
        parts = pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")
        ids = [
            part_encoder(p.dictionary).take(p.indices)
            for p in map(pc.dictionary_encode, parts)
        ]
        return pc.binary_join_element_wise(*ids, b"")

    return CachingEncoder(encode_words)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(definition: str, texts: pa.Array) -> pa.Array:
    tokenizer = _tokenizer(definition)
    chunks = [pa.array([], pa.binary())]
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = (
            texts.slice(start, _ENCODE_BATCH_SIZE)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        chunks.append(
            from_byte_buffer(ids, ID_BYTES * group_offsets(list(map(len, id_lists))))
        )
    return pa.concat_arrays(chunks)
