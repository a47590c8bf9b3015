"""Pack documents into fixed-length sequences by concatenating and chunking their tokens."""

import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from kioskledger.llm.arrays import group_offsets
from kioskledger.llm.runtime import prepare_workers, stored, valid_utf8_text
from kioskledger.llm.tokenizing import ID_BYTES, Encoder
from kioskledger.operators.ordering import long_array_literal


def build_token_stream(docs: DataFrame, encoder: Encoder, eos_id: int) -> DataFrame:
    """Return each row's ``doc_id``, ``ids``, ``doc_tokens`` and ``position`` in a contiguous stream.

    ``eos_id`` is appended to every text, so a null or empty text yields only that token. Rows with
    duplicate or null ids are separate documents, distinguished by position. Other columns are
    ignored. The stream preserves the input's partition and row order.

    The first pass tokenizes, computes token offsets within each partition and materializes the
    result, so that a task retry cannot change the offsets later. The second pass adds the token
    count of all preceding partitions. Only one total per partition is collected to the driver.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task gets one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batch_offset = 0
        for batch in batches:
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), _token_id_to_bytes(eos_id), b""
            )
            token_counts = pc.binary_length(ids).to_numpy().astype("int64") // ID_BYTES
            offsets = batch_offset + group_offsets(token_counts)
            batch_offset = offsets[-1]
            columns = {"ids": ids, "doc_tokens": token_counts, "position": offsets[:-1]}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    prepare_workers(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )
    tokenized = texts.mapInArrow(
        tokenize, "doc_id long, ids binary, doc_tokens long, position long"
    )
    materialized = stored(tokenized.withColumn("part", spark_partition_id()))

    partition_totals = dict(materialized.groupBy("part").sum("doc_tokens").collect())
    partition_sizes = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0))
    )
    partition_offset = get(
        long_array_literal(list(accumulate(partition_sizes, initial=0))), col("part")
    )
    return materialized.withColumn("position", partition_offset + col("position")).drop(
        "part"
    )


def split_token_stream(stream: DataFrame, length: int) -> DataFrame:
    """Split the output of :func:`build_token_stream` every ``length`` tokens.

    Returns one row per document chunk, with its tokens in ``ids`` and their count in the
    ``length`` column. A chunk begins at ``start`` in its document, and at ``offset`` in sequence
    ``sequence_id``. Only the last sequence can be short.
    """
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = sequence(
        _integer_divide(doc_start, length), _integer_divide(doc_end - 1, length)
    )
    sequence_start = col("sequence_id") * length
    chunk_start = greatest(doc_start, sequence_start)
    offset_in_doc = chunk_start - doc_start
    chunk_size = least(doc_end, sequence_start + length) - chunk_start
    ids = substring(
        "ids",
        (ID_BYTES * offset_in_doc + 1).cast("int"),
        (ID_BYTES * chunk_size).cast("int"),
    )
    return stream.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "position",
        "doc_tokens",
        offset_in_doc.alias("start"),
        chunk_size.alias("length"),
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and chunk ``boundaries``."""
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_chunks = sort_array(collect_list(struct(boundary, "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            rpad(ids, ID_BYTES * length, lit(_token_id_to_bytes(pad_id))).alias("ids"),
            col("pieces.boundary").alias("boundaries"),
        )
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
