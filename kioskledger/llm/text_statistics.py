"""Per-document text statistics used by the quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kioskledger.llm.columns import WORD_PATTERN, let, text_or_empty, words
from kioskledger.llm.runtime import unique_column_name

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
SYMBOL_PATTERN = r"[#*$%&|<>]"


def with_text_statistics(docs: DataFrame, window: int = 3) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` for each text. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the ``SYMBOL_PATTERN`` matches.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any n-gram of ``window`` words that is repeated within the text.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    all_words = col(words_col)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = [
        size(all_words),
        length(concat_ws("", all_words)),
        regexp_count(text, lit(SYMBOL_PATTERN)),
        let(lines, _count_duplicates),
        let(
            all_words,
            lambda word_array: _count_words_in_repeated_ngrams(word_array, window),
        ),
    ]
    columns = {
        name: count.cast("bigint") for name, count in zip(STATISTIC_COLUMNS, counts)
    }
    return docs.withColumn(words_col, words(text)).withColumns(columns).drop(words_col)


def is_too_short_or_repetitive(
    min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    """Return whether a row's ``STATISTIC_COLUMNS`` show too few words or too much repetition."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_ngrams(all_words: Column, window: int) -> Column:
    starts = sequence(lit(0), size(all_words) - window)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*[get(all_words, start + offset) for offset in range(window)])

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = get(sorted_ngrams, index - 1)
            following = get(sorted_ngrams, index + 1)
            return (ngram["digest"] == previous["digest"]) | (
                ngram["digest"] == following["digest"]
            )

        repeat_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            repeat_starts,
            lambda start: array(*[start + offset for offset in range(window)]),
        )
        return size(array_distinct(flatten(positions)))

    def count_repeat_words(digests: Column) -> Column:
        ngrams = transform(
            digests, lambda d, i: struct(d.alias("digest"), i.alias("start"))
        )
        return when(
            _count_duplicates(digests) > 0, let(sort_array(ngrams), count_covered_words)
        ).otherwise(0)

    return when(
        size(all_words) > window, let(transform(starts, hash_ngram), count_repeat_words)
    ).otherwise(0)
