"""Shuffle narrow integer rows as compressed pages, at about a quarter of Spark's bytes per row.

Rows are stored as a uint64 matrix of shape (num_fields, num_rows). A page is a compressed block of
rows with the same destination shard, which Spark shuffles as a single record.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from struct import Struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, PandasCogroupedOps

from kioskledger.llm.arrays import group_offsets
from kioskledger.llm.runtime import map_batches

PAGE_SCHEMA = "shard int, topic int, page binary"
_ARROW_PAGE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "topic": pa.int32(), "page": pa.binary()}
)
_HEADER = Struct("<BI")
# Byte width of each successive varint digit. The top bit of a digit is the continuation flag.
_DIGIT_BYTES = (1, 1, 1, 6)


@dataclass(frozen=True)
class PageShuffler:
    """Routes rows to their destination shards. A page's ``topic`` identifies its row type.

    Each batch is split into at most ``fan_out`` pages (maximum 256), so pages stay full regardless
    of the shard count. With more shards than that, each page covers a range of shards and is split
    again after a shuffle.
    """

    shards: int
    fan_out: int = 256

    def send(
        self, topic: int, shard_ids: np.ndarray, rows: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Partition rows into pages by destination shard, as input for :meth:`deliver`."""
        return _partition_into_pages(topic, shard_ids, rows, self._widest_range())

    def deliver(self, pages_df: DataFrame) -> DataFrame:
        """Repartition pages until each targets a single shard, ready to be grouped by ``shard``."""
        range_width = self._widest_range()
        while range_width > 1:
            range_width //= self.fan_out
            pages_df = _repartition_pages(pages_df, range_width)
        return pages_df

    def _widest_range(self) -> int:
        range_width = 1
        while range_width * self.fan_out < self.shards:
            range_width *= self.fan_out
        return range_width


def cogroup_by_shard(df: DataFrame, pages_df: DataFrame) -> PandasCogroupedOps:
    """Cogroup a DataFrame with delivered pages on ``shard``."""
    # Re-alias the columns to avoid ambiguous references when the pages derive from the same DataFrame.
    aliased_df = df.select(*[df[name].alias(name) for name in df.columns])
    return aliased_df.groupBy("shard").cogroup(pages_df.groupBy("shard"))


def pages_to_table(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Combine record batches of pages into one Arrow table."""
    return pa.Table.from_batches(
        [batch.cast(_ARROW_PAGE_SCHEMA) for batch in batches], _ARROW_PAGE_SCHEMA
    )


def read_topic_rows(pages: pa.Table, topic: int, num_fields: int) -> np.ndarray:
    """Decode the delivered pages for ``topic`` into a (num_fields, num_rows) matrix."""
    topic_pages = pages["page"].filter(pages["topic"].to_numpy() == topic)
    return (
        unpack_pages(*topic_pages.to_pylist())
        if len(topic_pages)
        else np.empty((num_fields, 0), np.uint64)
    )


def _partition_into_pages(
    topic: int, shard_ids: np.ndarray, rows: Sequence[np.ndarray], range_width: int
) -> pa.RecordBatch:
    """Build one page per shard range, prepending the shard id to each row if ``range_width`` > 1."""
    range_ids, rows = (
        (shard_ids // range_width, [shard_ids, *rows])
        if range_width > 1
        else (shard_ids, rows)
    )
    min_range_id = int(range_ids.min()) if len(range_ids) else 0
    range_ids = (range_ids - min_range_id).astype(np.uint8)
    # Scattering to a few hundred sequential outputs is more cache-friendly than a random gather.
    positions = np.empty(len(range_ids), np.int64)
    sorted_rows = np.empty((len(rows), len(range_ids)), np.uint64)
    positions[np.argsort(range_ids, kind="stable")] = np.arange(len(range_ids))
    for target, values in zip(sorted_rows, rows):
        target[positions] = values
    row_counts = np.bincount(range_ids)
    nonempty_ranges = np.flatnonzero(row_counts)
    pages = _pack_pages(sorted_rows, group_offsets(row_counts[nonempty_ranges]))
    return pa.record_batch(
        [
            (nonempty_ranges + min_range_id) * range_width,
            [topic] * len(nonempty_ranges),
            pages,
        ],
        schema=_ARROW_PAGE_SCHEMA,
    )


def _repartition_pages(pages_df: DataFrame, range_width: int) -> DataFrame:
    def split_pages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for (_, topic), group in groupby(
            batch.to_pylist(), itemgetter("shard", "topic")
        ):
            shard_ids, *rows = unpack_pages(*map(itemgetter("page"), group))
            yield _partition_into_pages(topic, shard_ids, rows, range_width)

    # The rebalance hint spreads each shard range over as many tasks as its byte size requires.
    partition_cols = ["shard", "topic"]
    return map_batches(
        pages_df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols
        ),
        split_pages,
        PAGE_SCHEMA,
    )


@cache
def _compressor() -> zstandard.ZstdCompressor:
    # Entropy coding provides nearly all of the compression, so keep match finding cheap.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=8)
    return zstandard.ZstdCompressor(compression_params=params)


_decompressor = cache(zstandard.ZstdDecompressor)


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Varint-encode rows into a single page, compressed by byte plane.

    The last field is XOR-delta encoded against the previous row, so it can hold a long id cheaply.
    """
    return _pack_pages(rows, np.array([0, len(rows[0])]))[0]


def _pack_pages(rows: Sequence[np.ndarray], page_offsets: np.ndarray) -> list[bytes]:
    """Encode one page for the rows between each pair of consecutive offsets."""
    last_field, planes = rows[-1].astype(np.uint64, copy=False), []
    deltas = last_field ^ np.roll(last_field, 1)
    page_starts = page_offsets[page_offsets < len(last_field)]
    deltas[page_starts] = last_field[page_starts]
    for values in (*rows[:-1], deltas):
        values, offsets = values.astype(np.uint64, copy=False), page_offsets
        for width in _DIGIT_BYTES:
            payload_bits = 8 * width - 1
            has_more = values >= 1 << payload_bits
            digit_planes = [
                (values >> 8 * i if i else values).astype(np.uint8)
                for i in range(width)
            ]
            digit_planes[-1] |= has_more.view(np.uint8) << 7
            planes += [
                (plane.data, offsets.tolist()) for plane in digit_planes if len(plane)
            ]
            continued_idx = np.flatnonzero(has_more)
            values, offsets = values.take(
                continued_idx
            ) >> payload_bits, np.searchsorted(continued_idx, offsets)

    def compress_page(page_idx: int) -> bytes:
        stream = _compressor().compressobj()
        parts = [
            _HEADER.pack(len(rows), page_offsets[page_idx + 1] - page_offsets[page_idx])
        ]
        for plane, offsets in planes:
            parts.append(
                stream.compress(plane[offsets[page_idx] : offsets[page_idx + 1]])
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    return list(map(compress_page, range(len(page_offsets) - 1)))


def unpack_pages(*pages: bytes) -> np.ndarray:
    """Decode one or more pages of the same row type into a (num_fields, num_rows) matrix."""
    (num_fields, *_), row_counts = zip(*map(_HEADER.unpack_from, pages))
    streams = [_decompress(page[_HEADER.size :]) for page in pages]

    def read_varints(counts: np.ndarray, widths: Sequence[int]) -> np.ndarray:
        *low_planes, high_plane = (
            np.frombuffer(b"".join(map(BytesIO.read, streams, counts)), np.uint8)
            for _ in range(widths[0])
        )
        result = (high_plane & 0x7F).astype(np.uint64)
        continued_idx = np.flatnonzero(high_plane > 0x7F)
        if len(continued_idx):
            continued_counts = np.diff(
                np.searchsorted(continued_idx, group_offsets(counts))
            )
            result[continued_idx] |= read_varints(continued_counts, widths[1:]) << 7
        for plane in reversed(low_planes):
            result = result << 8 | plane
        return result

    rows = np.empty((num_fields, sum(row_counts)), np.uint64)
    for field in rows:
        field[:] = read_varints(row_counts, _DIGIT_BYTES)
    for deltas in np.split(rows[-1], np.cumsum(row_counts)):
        np.bitwise_xor.accumulate(deltas, out=deltas)
    return rows


def _decompress(content: bytes) -> BytesIO:
    return BytesIO(_decompressor().decompressobj().decompress(content))
