"""Score prose quality with an additive model over surface text features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kioskledger.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from kioskledger.llm.arrays import (
    Words,
    combine_hashes,
    to_list_array,
    group_offsets,
    group_indices,
)
from kioskledger.llm.labelled import labelled_sample
from kioskledger.llm.runtime import apply_text_udf

FEATURES = (
    "words",
    "words_per_line",
    "word_length",
    "plain_words",
    "short_words",
    "long_words",
    "upper_case_words",
    "capitalised_words",
    "words_with_digits",
    "words_with_symbols",
    "sentence_ends",
    "exclamations",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
)
_PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡،。"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    settings: Boosting = Boosting(),
) -> AdditiveModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``; 1 is good). See :func:`labelled_sample`.

    Executors extract ``FEATURES`` from at most ``per_class`` full texts per class, so the texts
    themselves are never collected to the driver. With no labels, every text scores 0.5.
    """

    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    features_col = apply_text_udf(
        docs.sparkSession, build_feature_vectors, "array<double>"
    )
    sample_df = labelled_sample(docs, labels, per_class).withColumn(
        "features", features_col
    )
    training_data = sample_df.drop("text").toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        features,
        training_data["label"].to_numpy(),
        training_data["weight"].to_numpy(),
        settings,
    )


def with_quality(
    docs: DataFrame, model: AdditiveModel, name: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality, in one pass without a shuffle.

    Only the text column is read, so ids may be duplicated or null. Null or empty texts are scored
    normally, with all features set to 0.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return docs.withColumn(
        name, apply_text_udf(docs.sparkSession, score_texts, "double")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All but the first three are fractions in [0, 1].

    No feature depends on a word list, so they generalise across whitespace-delimited languages.
    """
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    word_ids = words.ids
    text_ids = group_indices(words.counts)
    text_offsets = group_offsets(words.counts)
    raw_vocab = words.vocabulary
    trimmed_vocab = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    word_lengths = pc.utf8_length(trimmed_vocab)

    def divide_by_word_count(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False).take(word_ids)
        return divide_by_word_count(np.diff(group_offsets(values)[text_offsets]))

    adjacent_repeat_text_ids = text_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = combine_hashes(
        combine_hashes(combine_hashes(np.uint64(0), word_ids[:-2]), word_ids[1:-1]),
        word_ids[2:],
    )
    duplicate_line_counts = _count_duplicates(
        lines.ids, group_indices(lines.counts), len(texts)
    )
    columns = {
        "words": np.log1p(words.counts),
        "words_per_line": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "word_length": mean_per_text(word_lengths),
        "plain_words": mean_per_text(pc.utf8_is_alpha(trimmed_vocab)),
        "short_words": mean_per_text(
            pc.and_(pc.utf8_is_alpha(trimmed_vocab), pc.less_equal(word_lengths, 3))
        ),
        "long_words": mean_per_text(pc.greater(word_lengths, 20)),
        "upper_case_words": mean_per_text(
            pc.and_(pc.utf8_is_upper(trimmed_vocab), pc.greater(word_lengths, 1))
        ),
        "capitalised_words": mean_per_text(pc.utf8_is_title(trimmed_vocab)),
        "words_with_digits": mean_per_text(
            pc.match_substring_regex(trimmed_vocab, r"\pN")
        ),
        "words_with_symbols": mean_per_text(
            pc.match_substring_regex(trimmed_vocab, r"[^\pL\pM\pN'’.-]")
        ),
        "sentence_ends": mean_per_text(pc.ends_with(raw_vocab, ".")),
        "exclamations": mean_per_text(pc.ends_with(raw_vocab, "!")),
        "repeated_words": divide_by_word_count(
            _count_duplicates(word_ids, text_ids, len(texts))
        ),
        "stuttered_words": divide_by_word_count(
            np.bincount(adjacent_repeat_text_ids, minlength=len(texts))
        ),
        "repeated_triples": divide_by_word_count(
            _count_duplicates(
                trigram_hashes[in_same_text], text_ids[2:][in_same_text], len(texts)
            )
        ),
        "repeated_lines": duplicate_line_counts / np.maximum(lines.counts, 1),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _count_duplicates(
    values: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count duplicate values within each text, excluding first occurrences."""
    text_id_bits = num_texts.bit_length()
    sorted_keys = np.sort((values.astype(np.int64) << text_id_bits) | text_ids)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.bincount(duplicate_keys & (2**text_id_bits - 1), minlength=num_texts)
