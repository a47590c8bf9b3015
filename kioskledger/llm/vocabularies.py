"""Tokenizers whose tokens decode to the exact bytes of a text, so their outputs can be aligned.

Both implementations prepend a space, add no special tokens, and treat special token strings as
plain text. They are serialized as their file contents, so workers do not need the files.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kioskledger.llm.arrays import from_byte_buffer, to_byte_buffer, group_offsets
from kioskledger.llm.tokenizing import CachingEncoder

REMEMBERED_WORDS = 1_000_000
_ENCODE_BATCH_SIZE = 1024
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of U+2581 and of every non-ASCII whitespace character.
_TWO_BYTE_SPACE = 0xC2
_THREE_BYTE_SPACES = (0xE1, 0xE2, 0xE3)
_PUNCTUATION_BYTES = list(b".,;:!?")
_PROBE_TEXT = "of the  U.S.A. , etc.\nAnd it 's\n\n in\u00a0 a 12 34 \u3000 New York "


@dataclass(frozen=True)
class Vocabulary(ABC):
    """Base class for tokenizers that map each token to a byte sequence.

    Setting ``by_word`` assumes that no token spans a word and the following space or punctuation.
    Each worker then encodes a distinct word once instead of at every occurrence, with the same ids.
    """

    definition: bytes
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "Vocabulary":
        """Load a tokenizer, validating ``by_word`` against its tokens and a probe text."""
        vocabulary = cls(Path(path).read_bytes(), by_word)
        if by_word and vocabulary._joins_words():
            raise ValueError(f"{path} joins words, so it cannot be applied by word")
        return vocabulary

    @lru_cache(maxsize=2)
    def spellings(self) -> pa.Array:
        """Return the bytes of every token, indexed by token id."""
        return pa.array(self._spell(), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as one binary value.

        The value is null unless the ids decode back to the text with a leading space.
        """
        prefixed = _prepend_space(texts)
        ids = self._word_by_word(prefixed) if self.by_word else self._whole(prefixed)
        flat_ids, counts = unpack_ids(ids, len(self.spellings()))
        decoded, offsets = to_byte_buffer(self.spellings().take(flat_ids))
        is_lossless = pc.equal(
            from_byte_buffer(decoded, offsets[group_offsets(counts)]), prefixed
        )
        return pc.if_else(is_lossless, ids, None)

    def _joins_words(self) -> bool:
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(b"   ", self.spellings(), b"")
        )
        probe = _prepend_space(pa.array([_PROBE_TEXT]))
        spans_boundary = len(_find_word_boundaries(data, offsets)) > len(offsets)
        return spans_boundary or self._word_by_word(probe) != self._whole(probe)

    def _word_by_word(self, prefixed: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(prefixed)
        boundaries = _find_word_boundaries(data, offsets)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._memory()(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    @lru_cache(maxsize=2)
    def _memory(self) -> CachingEncoder:
        return CachingEncoder(self._whole, REMEMBERED_WORDS)

    def _whole(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for batch in batched(
            texts.cast(pa.string()).to_numpy(False), _ENCODE_BATCH_SIZE
        ):
            id_lists = self._encode(list(batch))
            ids = np.fromiter(
                chain.from_iterable(id_lists), _id_dtype(len(self.spellings()))
            )
            chunks.append(
                from_byte_buffer(
                    ids, ids.itemsize * group_offsets(list(map(len, id_lists)))
                )
            )
        return pa.concat_arrays(chunks)

    @abstractmethod
    def _spell(self) -> list[bytes]:
        """Return the bytes of every token."""

    @abstractmethod
    def _encode(self, strings: list[str]) -> list[list[int]]:
        """Return the token ids of each string, encoded verbatim."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level ``tokenizers`` tokenizer, loaded from its JSON file."""

    @lru_cache(maxsize=2)
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _spell(self) -> list[bytes]:
        codepoint_to_byte = dict(
            enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), 0x100)
        )
        tokens = map(
            self._tokenizer().id_to_token, range(self._tokenizer().get_vocab_size())
        )
        return [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode(self, strings: list[str]) -> list[list[int]]:
        encodings = self._tokenizer().encode_batch_fast(
            strings, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model. Its dummy prefix serves as the leading space of each text."""

    @lru_cache(maxsize=2)
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def _spell(self) -> list[bytes]:
        processor = self._processor()

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace("\u2581", " ").encode()

        return list(map(decode_token, range(len(processor))))

    def _encode(self, strings: list[str]) -> list[list[int]]:
        """Encode strings. Those with no leading space get a newline prefix whose ids are dropped."""
        processor = self._processor()
        space_flags = [text[:1] == " " != text for text in strings]
        texts = [
            text[1:] if has_space else f"\n{text}"
            for text, has_space in zip(strings, space_flags)
        ]
        encoded = processor.encode(texts, num_threads=1)
        prefix_length = len(processor.encode("\n"))
        return [
            ids if has_space else ids[prefix_length:]
            for ids, has_space in zip(encoded, space_flags)
        ]


def unpack_ids(ids: pa.Array, vocabulary_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat array of token ids and the token count per text."""
    (data, offsets), dtype = to_byte_buffer(ids), _id_dtype(vocabulary_size)
    return data.view(dtype).astype(np.uint32), np.diff(offsets) // dtype.itemsize


def _id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus those of spaces, newlines and punctuation known to end a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    may_follow_whitespace = (
        (prev1 <= 0x20)
        | (prev2 == _TWO_BYTE_SPACE)
        | np.isin(prev3, _THREE_BYTE_SPACES)
    )
    is_boundary[spaces] = ~may_follow_whitespace
    punctuation = np.flatnonzero(np.isin(data, _PUNCTUATION_BYTES))
    is_boundary[punctuation] = np.isin(
        data.take(punctuation - 1), list(ascii_letters.encode())
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
