"""Build an inverted index from trigrams to documents, and query it for candidate documents.

A posting is a bitmap over a ``block`` of 64 consecutive ids. Even a trigram that occurs in every
document is therefore stored as many small rows, and intersection is a bitwise AND. Rows with the
same id share a bit, and null ids map to id 0, which can only add false positives.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    shiftright,
    substring,
    when,
)

from kioskledger.llm.columns import text_or_empty
from kioskledger.llm.trigram_queries import AllOf, Query, trigrams_of


def document_block() -> Column:
    """Return the index of the bitmap block that contains this row's ``doc_id``."""
    return shiftright(_document_position(), 6)


def document_bit() -> Column:
    """Return a bitmask with only this row's bit set."""
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        _document_position().bitwiseAND(63).cast("int"),
    )


def _document_position() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(0))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``documents``) for byte trigrams of lowercased text.

    Persist the index to answer later queries without reading the texts. If it is queried directly,
    Spark pushes the trigram filter below the aggregation, so only the query's postings are built
    and shuffled.
    """
    texts = docs.select(
        document_block().alias("block"),
        document_bit().alias("bit"),
        lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    trigram = substring("bytes", col("start"), 3).alias("trigram")
    occurrences = texts.withColumn("start", explode(starts)).select(
        trigram, "block", "bit"
    )
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("documents"))


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one candidate bitmap column per query.

    Every query must require at least one trigram.
    """
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            posting = when(col("trigram") == query, col("documents"))
            return bit_or(posting.otherwise(0))
        return reduce(
            _bitwise_and if isinstance(query, AllOf) else _bitwise_or,
            map(build_bitmap, query.parts),
        )

    postings = index.withColumn("trigram", col("trigram").cast("string"))
    bitmaps = [build_bitmap(query).alias(name) for name, query in queries.items()]
    blocks = (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(*bitmaps)
    )
    return blocks.filter(reduce(_bitwise_or, map(col, queries)) != 0)


def _bitwise_and(one: Column, other: Column) -> Column:
    return one.bitwiseAND(other)


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
