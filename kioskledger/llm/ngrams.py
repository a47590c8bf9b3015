"""Represent n-grams as uint64 token matrices: one column per n-gram, last token in the last row.

``ngrams[:-1]`` gives the contexts of ``ngrams``, and ``ngrams[1:]`` gives their backoff n-grams.
Token 0 is padding, which lets n-grams of different lengths share a matrix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kioskledger.llm.arrays import (
    combine_hashes,
    to_list_array,
    group_offsets,
    group_indices,
    positions_in_group,
)

START, END, FIRST_WORD = 1, 2, 3


def extract_ngrams(
    tokens: np.ndarray, token_counts: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each token, including an ``END`` appended to each text.

    ``token_counts`` gives the number of tokens in each text. Texts are left-padded with ``START``.
    """
    ngrams = np.empty((order, len(tokens) + len(token_counts)), np.uint64)
    ngrams[-1] = np.insert(tokens, group_offsets(token_counts)[1:], END)
    text_starts = group_offsets(token_counts + 1)[:-1]
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, text_starts] = START
    return ngrams


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to 64 bits by summing its tokens, with a fixed odd multiplier per position."""
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for tokens, multiplier in zip(
        ngrams[::-1], combine_hashes(np.uint64(1), np.arange(len(ngrams))) | 1
    ):
        hashes += tokens * multiplier
    return hashes


def to_lists(ngrams: np.ndarray) -> pa.ListArray:
    """Convert equal-length n-grams to Arrow lists matching Spark's ``array<bigint>``."""
    return to_list_array(
        ngrams.T.ravel().view(np.int64), np.full(ngrams.shape[1], len(ngrams))
    )


def from_lists(lists: pa.ChunkedArray, order: int) -> np.ndarray:
    """Invert :func:`to_lists`, accepting n-grams of any length up to ``order``."""
    lengths = pc.list_value_length(lists).to_numpy()
    ngrams = np.zeros((order, len(lengths)), np.int64)
    columns = group_indices(lengths)
    ngrams[order - lengths[columns] + positions_in_group(lengths), columns] = (
        pc.list_flatten(lists)
    )
    return ngrams.view(np.uint64)
