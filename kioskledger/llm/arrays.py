"""Vectorised helpers that Python workers apply to a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """The words of a batch, dictionary-encoded so that each distinct word is processed only once.

    ``ids`` holds each word's index into ``vocabulary``, concatenated in text order, and ``counts``
    holds the number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        offsets = group_offsets(word_lists.value_lengths().to_numpy())
        counts = np.diff(offsets - np.searchsorted(empty_indices, offsets))
        return cls(encoded.dictionary, np.delete(ids, empty_indices), counts)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Given consecutive group sizes, return each group's start offset and the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Given consecutive group sizes, return each element's group index."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Given consecutive group sizes, return each element's position within its group."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in order of appearance, and each row's key code."""
    codes, uniques = pd.factorize(keys)
    row_indices = np.empty(len(uniques), np.int64)
    row_indices[codes] = np.arange(len(keys))
    return row_indices, codes


def find(unique_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, or -1 if it is missing."""
    return pd.Index(unique_keys).get_indexer(keys)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(group_offsets(counts).astype(np.int32), values)


def to_struct_list(**fields: np.ndarray) -> pa.ListScalar:
    """Zip equal-length arrays into a single Spark ``array<struct>`` value."""
    rows = pa.record_batch(fields).to_struct_array()
    return to_list_array(rows, [len(rows)])[0]


def single_row_table(**values) -> pa.Table:
    """Build an Arrow table with a single row."""
    return pa.table({name: pa.repeat(value, 1) for name, value in values.items()})


def split_by_byte_size(texts: pa.Array, target_bytes: int) -> list[pa.Array]:
    """Split texts into consecutive slices, each one text plus up to about ``target_bytes`` more."""
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return [texts[start:end] for start, end in pairwise(boundaries)]


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit each one."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_byte_buffer` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    contents = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the word count of each text.

    Hashing eight bytes at a time is faster than :class:`Words` when the strings are not needed.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    boundaries = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def read_block(start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (64 - 8 * np.minimum(length, 8)).view(np.uint64)

    hashes = combine_hashes(read_block(starts, lengths), lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_counts)
    block_offsets = 8 * positions_in_group(extra_counts) + 8
    extra_blocks = read_block(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    )
    np.add.at(hashes, word_indices, combine_hashes(extra_blocks, -block_offsets))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix values into 64-bit hashes, using the constants and steps of SplitMix64."""
    mixed = (
        np.asarray(values).astype(np.uint64, copy=False).reshape(-1) + 1
    ) * 0x9E3779B97F4A7C15
    mixed = mixed + hashes
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
