"""Score toxicity by the likelihood ratio between a toxic and a non-toxic language model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from kioskledger.llm.arrays import (
    Words,
    combine_hashes,
    hash_strings,
    group_offsets,
    sigmoid,
)
from kioskledger.llm.columns import seeded_random
from kioskledger.llm.kneser_ney import ClassModels, Smoothing, fit_class_models
from kioskledger.llm.labelled import labelled_sample, deduplicate_sample
from kioskledger.llm.runtime import apply_text_udf, stored
from kioskledger.operators.partitioning import repartition_for_explode

STEM_LENGTH = 4
CALIBRATION_FOLDS = 4
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¿¡…،。"


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a linear calibration from log-likelihood ratio to log-odds."""

    classes: ClassModels
    intercept: float
    slope: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        log_ratios = self.classes.mean_log_ratios(*stems_and_endings(texts))
        return sigmoid(self.intercept + self.slope * log_ratios)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 3_000,
    class_bytes: int = 8 * 2**20,
    settings: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``; 1 is toxic), as in :func:`labelled_sample`.

    Each class is limited to ``per_class`` full texts and ``class_bytes`` bytes, which bounds the
    model size. Texts are deduplicated. Scores on training data are overconfident, so calibration
    uses a held-out quarter of the sample, scored by a model trained on the rest. If there are no
    toxic labels, no text scores above 0.1.
    """
    deduplicated = deduplicate_sample(labelled_sample(docs, labels, per_class))
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(seeded_random(1, "text"))
    )
    candidates = deduplicated.filter(text_bytes <= class_bytes).withColumn(
        "fits", cumulative_bytes <= class_bytes
    )
    sample = stored(repartition_for_explode(candidates.filter("fits"), "text"))
    is_holdout = seeded_random(0, "text") % CALIBRATION_FOLDS == 0
    fold_models = fit_class_models(
        sample.filter(~is_holdout), stems_and_endings, settings
    )

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        return pa.array(fold_models.mean_log_ratios(*stems_and_endings(texts)))

    log_ratio = apply_text_udf(docs.sparkSession, compute_log_ratios, "double").alias(
        "ratio"
    )
    scored = (
        sample.filter(is_holdout)
        .select(log_ratio, "label", "weight")
        .toArrow()
        .sort_by("ratio")
    )
    coefficients = _fit_logistic_regression(
        *(column.to_numpy() for column in scored.columns)
    )
    return ToxicityModel(
        fit_class_models(sample, stems_and_endings, settings), *coefficients
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each full text, in one pass without a shuffle.

    Only the text is read, so ids may be duplicated or null. A null or empty text is scored as a
    single end-of-text token.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts))

    return docs.withColumn(
        name, apply_text_udf(docs.sparkSession, predict_probabilities, "double")
    )


def stems_and_endings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return the flattened token hashes and the token count per text.

    Each word is lowercased, trimmed of punctuation, and split into a fixed-length stem token and
    an optional suffix token, so that an unseen inflection still shares its stem's counts.
    """
    words = Words.of(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    stems = hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))
    suffixes = combine_hashes(
        hash_strings(pc.utf8_replace_slice(normalized, 0, STEM_LENGTH, "")), 0
    )
    token_mask = (
        pc.utf8_length(normalized).to_numpy()[:, None] > [0, STEM_LENGTH]
    ).take(words.ids, axis=0)
    tokens = np.column_stack([stems, suffixes]).take(words.ids, axis=0)[token_mask]
    return tokens, np.diff(
        group_offsets(token_mask.ravel())[2 * group_offsets(words.counts)]
    )


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray, iterations: int = 100
) -> tuple[float, float]:
    """Fit intercept and slope by damped Newton steps. A weak prior always keeps both finite."""
    design = np.column_stack([np.ones(len(values)), values])
    prior = np.array([np.log(0.1), 0.0])
    precision = np.diag([0.1, 1e-4])
    coefficients = prior.copy()
    for _ in range(iterations):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (labels - predicted)) - precision @ (
            coefficients - prior
        )
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + precision
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / (1 + np.sqrt(step @ gradient / (weights.sum() + 1)))
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
