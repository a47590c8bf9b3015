"""Align two tokenizations of each text by byte offset and count token co-occurrences.

This allows labels or probabilities to be transferred from a model with tokenizer A to one with B.
A *group* is the span between two consecutive token boundaries shared by both tokenizers. A *link*
is a pair of an A token and a B token that overlap by at least one byte.

    corpus = tokenize_with_both(docs, vocab_a, vocab_b)
    counts = count_links(corpus)
    counts.pairs("a_id", "b_id")
    with_alignment(corpus, counts)
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from kioskledger.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    group_offsets,
    split_by_byte_size,
)
from kioskledger.llm.pair_counts import (
    CountedWave,
    PairCounts,
    PairCountConfig,
    count_pairs,
    encode_pair_keys,
)
from kioskledger.llm.runtime import (
    apply_text_udf,
    stored,
    unique_column_name,
    with_struct_fields,
)
from kioskledger.llm.vocabularies import Vocabulary, unpack_ids

SHAPE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
SUPPORT_COLUMNS = ("n_best", "count_sum")
_DELIMITERS = (",", "|", ";", "")
_ENCODED_AT_ONCE, _ALIGNED_AT_ONCE = 2**21, 2**17


@dataclass(frozen=True)
class Alignment:
    """Concatenated tokens for a batch of texts: ids, end byte offsets and per-text token counts."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    @cached_property
    def _closing(self) -> np.ndarray:
        """Bit flags for the token boundary that ends each link: 1 for A, 2 for B, 3 for both."""
        flags = np.zeros(self.a_ends.max(initial=0) + 1, np.uint8)
        flags[self.a_ends] = 1
        flags[self.b_ends] |= 2
        return flags.compress(flags > 0)

    @cached_property
    def _a_before(self) -> np.ndarray:
        return group_offsets(self._closing & 1)

    @cached_property
    def _b_before(self) -> np.ndarray:
        return group_offsets(self._closing >> 1)

    @cached_property
    def _text_bounds(self) -> np.ndarray:
        return np.searchsorted(self._a_before, group_offsets(self.n_a))

    def links(self) -> np.ndarray:
        """Return the id pair of every link, in order, encoded with :func:`encode_pair_keys`."""
        return encode_pair_keys(
            self.a.take(self._a_before[:-1]), self.b.take(self._b_before[:-1])
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values within each text."""
        return np.diff(group_offsets(values)[self._text_bounds])

    def shape(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""
        counts = (
            self.n_a,
            self.n_b,
            self.per_text(self._closing == 3),
            np.diff(self._text_bounds),
        )
        return dict(zip(SHAPE_COLUMNS, counts))

    def groups(self) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        group_ends = np.flatnonzero(self._closing == 3) + 1
        a_group_ends = self._a_before.take(group_ends)
        b_group_ends = self._b_before.take(group_ends)
        a_codes, b_codes = (ids * len(_DELIMITERS) for ids in (self.a, self.b))
        a_codes[a_group_ends - 1] += _DELIMITERS.index("|")
        b_codes[b_group_ends - 1] += _DELIMITERS.index(";")
        b_codes[np.cumsum(self.n_b[self.n_b > 0]) - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")

        sizes = np.diff(
            np.column_stack([a_group_ends, b_group_ends]), axis=0, prepend=0
        )
        is_a = np.tile([True, False], len(sizes)).repeat(sizes.ravel())
        codes = np.empty(len(is_a), np.uint32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        buffer, offsets = to_byte_buffer(
            _delimited_ids(int(codes.max(initial=0)).bit_length()).take(codes)
        )
        return from_byte_buffer(
            buffer, offsets[group_offsets(self.n_a + self.n_b)]
        ).view(pa.string())


@lru_cache(maxsize=2)
def _delimited_ids(bits: int) -> pa.Array:
    """Build a lookup table of decimal id strings, with one entry per id and trailing delimiter."""
    return pa.array(
        [
            f"{n // len(_DELIMITERS)}{_DELIMITERS[n % len(_DELIMITERS)]}"
            for n in range(2**bits)
        ]
    )


@dataclass(frozen=True)
class Aligner:
    """Aligns tokenizations using only the byte length of each token in vocabularies A and B."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray

    def align(self, a_ids: pa.Array, b_ids: pa.Array) -> Alignment:
        """Align the two tokenizations of a batch of texts."""
        a, n_a = unpack_ids(a_ids, len(self.a_lengths))
        b, n_b = unpack_ids(b_ids, len(self.b_lengths))
        end_offsets = self.a_lengths.take(a).cumsum(), self.b_lengths.take(b).cumsum()
        return Alignment(a, b, *end_offsets, n_a, n_b)

    def links(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the links for a batch of :class:`TokenizedCorpus` rows."""
        alignments = self._in_portions(batch["a_ids"], batch["b_ids"])
        return np.concatenate([alignment.links() for alignment in alignments])

    def of_rows(self, compute: Callable[[Alignment], dict], return_type: str) -> Column:
        """Build a struct column by applying ``compute`` to the rows' alignments in an Arrow UDF."""

        def alignment_udf(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
            results = map(
                pa.record_batch, map(compute, self._in_portions(a_ids, b_ids))
            )
            return pa.concat_arrays([result.to_struct_array() for result in results])

        return arrow_udf(alignment_udf, return_type)("a_ids", "b_ids")

    def _in_portions(self, a_ids: pa.Array, b_ids: pa.Array) -> Iterator[Alignment]:
        """Align in chunks, since an alignment uses about 40 times the memory of its ids."""
        for chunk in split_by_byte_size(a_ids, _ALIGNED_AT_ONCE):
            yield self.align(
                chunk, b_ids.slice(chunk.offset - a_ids.offset, len(chunk))
            )


@dataclass(frozen=True)
class TokenizedCorpus:
    """Materialized ``rows`` with binary ``a_ids`` and ``b_ids``, decoded by :func:`unpack_ids`."""

    rows: DataFrame
    aligner: Aligner


def tokenize_with_both(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> TokenizedCorpus:
    """Replace each full text with its token ids from both tokenizers and materialize the result.

    A text gets no tokens if it is null or empty, or if either tokenizer alters its bytes. All rows,
    including duplicates and null ids, and all other columns are preserved. A task needs about
    70 bytes of memory per byte of its longest text.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encodings = {"a_ids": vocab_a.encode(texts), "b_ids": vocab_b.encode(texts)}
        is_valid = pc.and_(
            pc.and_(*map(pc.is_valid, encodings.values())), pc.not_equal(texts, "")
        )
        ids = {
            name: pc.if_else(is_valid, encoding, b"")
            for name, encoding in encodings.items()
        }
        return pa.record_batch(ids).to_struct_array()

    def encode_in_chunks(texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            map(encode, split_by_byte_size(texts, _ENCODED_AT_ONCE))
        )
        # The word cache reallocates as it grows, and the memory pool would retain every old buffer.
        pa.default_memory_pool().release_unused()
        return encoded

    ids_struct = apply_text_udf(
        docs.sparkSession, encode_in_chunks, "struct<a_ids: binary, b_ids: binary>"
    )
    tokenized_df = stored(
        with_struct_fields(docs, ids_struct, ["a_ids", "b_ids"]).drop("text")
    )
    lengths = (
        pc.binary_length(vocab.spellings()).to_numpy().astype(np.int64)
        for vocab in (vocab_a, vocab_b)
    )
    return TokenizedCorpus(tokenized_df, Aligner(*lengths))


def count_links(
    corpus: TokenizedCorpus, config: PairCountConfig = PairCountConfig()
) -> PairCounts:
    """Count the links for each (A id, B id) pair across all rows, including duplicate rows."""
    return count_pairs(
        corpus.rows.select("a_ids", "b_ids"), corpus.aligner.links, config
    )


def with_alignment(corpus: TokenizedCorpus, counts: PairCounts) -> DataFrame:
    """Recompute each row's alignment and look up its link counts, without a shuffle.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count a text's tokens, groups and links, and
    ``groups`` holds the serialized groups; texts without tokens get zeros and an empty string.
    ``count_sum`` is the sum of the links' counts, and ``n_best`` is the number of links with the
    highest count for their B id, including ties. The counts may come from another corpus: pairs
    missing from it have count 0 and do not contribute to ``n_best``.
    """
    df = corpus.rows.withColumns(dict.fromkeys(SUPPORT_COLUMNS, lit(0)))
    aligner = corpus.aligner
    for wave_index, wave in enumerate(counts.waves):
        df = _add_support(stored(df) if wave_index else df, aligner, counts.load(wave))

    def summarize(alignment: Alignment) -> dict[str, np.ndarray | pa.Array]:
        return alignment.shape() | {"groups": alignment.groups()}

    return_type = f"struct<{', '.join(f'{name}: bigint' for name in SHAPE_COLUMNS)}, groups: string>"
    return with_struct_fields(
        df, aligner.of_rows(summarize, return_type), [*SHAPE_COLUMNS, "groups"]
    )


def _add_support(df: DataFrame, aligner: Aligner, wave: CountedWave) -> DataFrame:
    broadcast_wave = df.sparkSession.sparkContext.broadcast(wave)

    def look_up_support(alignment: Alignment) -> dict[str, np.ndarray]:
        counted_wave = broadcast_wave.value
        links = pa.array(alignment.links()).dictionary_encode()
        slots = counted_wave.wave.slots(links.dictionary.to_numpy()).take(
            links.indices.to_numpy()
        )
        sums = [
            alignment.per_text(table.take(slots))
            for table in (counted_wave.best, counted_wave.counts)
        ]
        return dict(zip(SUPPORT_COLUMNS, sums))

    support_col = unique_column_name(df, "found")
    sums = {name: col(name) + col(support_col)[name] for name in SUPPORT_COLUMNS}
    support = aligner.of_rows(
        look_up_support, "struct<n_best: bigint, count_sum: bigint>"
    )
    return df.withColumn(support_col, support).withColumns(sums).drop(support_col)
