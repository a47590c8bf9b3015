import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kioskledger.llm.additive_model import Boosting, fit_additive_model
from kioskledger.llm.kneser_ney import Smoothing, fit_class_models
from kioskledger.llm.labelled import labelled_sample
from kioskledger.llm.ngrams import START, extract_ngrams
from kioskledger.llm.quality import (
    FEATURES,
    fit_quality_model,
    extract_text_features,
    with_quality,
)
from kioskledger.llm.toxicity import (
    fit_toxicity_model,
    stems_and_endings,
    with_toxicity,
)
from tests.llm.corpora import (
    collect_by_id,
    make_doc,
    documents,
    make_labels_df,
    make_numbered_docs,
    run_on_edge_cases,
    prose,
    split_words,
)
from tests.support import make_df_from_columns

# Synthetic words used as placeholders for insults.
INSULTS = ["Wrogg", "wroggish", "wroggler!", "snurk", "snurking"]


def make_low_quality_text(seed):
    """Generate text with one of four synthetic quality defects, selected by the seed."""
    words = split_words(prose(seed))
    return [
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 4),
        " ".join(word for word in words[:8] for _ in range(12)),
    ][seed % 4]


def make_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = split_words(prose(seed))
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_sample_is_capped_per_class_and_reweighted(spark):
    docs = documents(
        spark, [*make_numbered_docs("b" * 300), make_doc(0, "a"), make_doc(None, "c")]
    )
    valid_labels = [(n, int(n < 5)) for n in range(205)]
    labels = make_labels_df(
        spark, [*valid_labels, (0, 0), (250, None), (251, 7), (None, 1), (999, 1)]
    )
    sample = collect_by_id(labelled_sample(docs, labels, per_class=20))
    sample_counts = Counter((row["label"], row["weight"]) for row in sample.values())
    assert sample_counts == {(1, 1): 5, (0, 10): 20}
    assert sample[0]["text"] == "a"


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        settings = Boosting(pairs=pairs)
        model = fit_additive_model(features[::2], labels[::2], np.ones(2_000), settings)
        return model, np.mean((model.probability(features[1::2]) > 0.5) == labels[1::2])

    (_, main_effects_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert main_effects_accuracy < 0.6 < 0.93 < pairwise_accuracy
    assert model.terms[-1].features == (1, 3)


def test_main_effects_fit_nonlinearity_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, size=(20_000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - features[:, 1] - 1))
    labels = (rng.random(20_000) < true_probs).astype(int)
    model = fit_additive_model(features, labels, np.ones(20_000), Boosting(cycles=100))
    assert np.abs(model.probability(features) - true_probs).mean() < 0.03


def test_boosted_tables_match_stumps_from_exhaustive_split_search():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 2))
    weights = rng.uniform(1, 3, 300)
    labels = (rng.normal(size=300) < features[:, 0] - features[:, 1] ** 2).astype(int)
    settings = Boosting(bins=16, pairs=0, cycles=5, tree_depth=1, learning_rate=0.5)
    model = fit_additive_model(features, labels, weights, settings)

    def fit_stump(leaf_ids):
        predicted = 1 / (1 + np.exp(-log_odds))
        gradients = np.bincount(leaf_ids, weights * (labels - predicted))
        leaf_values = gradients / (
            np.bincount(leaf_ids, weights * predicted * (1 - predicted)) + 1
        )
        return leaf_values @ gradients, leaf_values[leaf_ids]

    log_odds = np.full(300, model.intercept)
    for values, edges in [*zip(features.T, model.edges)] * settings.cycles:
        _, step = max(
            (fit_stump((values > edge).astype(int)) for edge in edges),
            key=lambda s: s[0],
        )
        log_odds += settings.learning_rate * step
    assert model.probability(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_quality_scores_match_row_by_row_table_lookups(spark):
    docs = documents(
        spark,
        make_numbered_docs(
            make_low_quality_text(n) if n % 5 == 0 else prose(n, n) for n in range(100)
        ),
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(70)])
    )
    for row in with_quality(docs, model).collect():
        bins = list(
            map(
                bisect_left, model.edges, extract_text_features(pa.array([row.text]))[0]
            )
        )
        contributions = [
            t.table[tuple(bins[f] // t.coarseness for f in t.features)]
            for t in model.terms
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(contributions)))
        )


def test_text_features_are_independent_of_batch():
    texts = [
        "",
        "go go go go\ngo go go go\n\nWAIT! 42% Done.",
        prose(0),
        "go",
        make_low_quality_text(2),
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    counts = dict(zip(FEATURES, batch_features[1] * 11))
    names = [
        "repeated_words",
        "stuttered_words",
        "repeated_triples",
        "upper_case_words",
    ]
    assert [counts[name] for name in names] == pytest.approx([7, 7, 5, 1])
    assert not batch_features[0].any()


def test_quality_model_classifies_held_out_texts_using_full_text(spark):
    texts = [
        make_low_quality_text(n) if n % 5 == 0 else prose(n, 10 + n) for n in range(400)
    ]
    docs = documents(
        spark,
        make_numbered_docs(
            [*texts, f"{prose(0, 2_000)} {make_low_quality_text(1) * 400}"]
        ),
    )
    labels = make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(0, 400, 3)])
    scores = collect_by_id(with_quality(docs, fit_quality_model(docs, labels)))
    assert {n for n, row in scores.items() if row["score"] < 0.3} == set(
        range(0, 401, 5)
    )


def grams_of(text, order):
    return list(
        zip(*extract_ngrams(*stems_and_endings(pa.array([text])), order).tolist())
    )


def kneser_ney_counts(texts, order):
    """Return document frequencies for highest-order n-grams and continuation counts for the rest."""
    counts = order_counts = Counter(
        gram for text in texts for gram in set(grams_of(text, order))
    )
    for _ in range(order - 1):
        order_counts = Counter(gram[1:] for gram in order_counts)
        counts = counts + order_counts
    return counts


def build_interpolated_model(counts_and_discounts, vocab_size):
    by_context = defaultdict(dict)
    for gram, values in counts_and_discounts.items():
        by_context[gram[:-1]][gram] = values

    def probability(gram):
        if not gram:
            return 1 / (vocab_size + 1)
        successors = by_context[gram[:-1]] or {None: (0, 1)}
        discounted_total, backoff_mass = map(sum, zip(*successors.values()))
        return (successors.get(gram, [0])[0] + backoff_mass * probability(gram[1:])) / (
            discounted_total + backoff_mass
        )

    return probability


def reference_kneser_ney_model(texts, order, vocab_size):
    counts = kneser_ney_counts(texts, order)
    return build_interpolated_model(
        {gram: (count - 0.75, 0.75) for gram, count in counts.items()}, vocab_size
    )


def reference_blended_model(texts_by_class, label, settings, vocab_size):
    orders = range(1, settings.order + 1)
    class_priors = [
        len(texts) / sum(map(len, texts_by_class)) for texts in texts_by_class
    ]
    doc_freqs_by_class = [
        Counter(
            gram for text in texts for n in orders for gram in set(grams_of(text, n))
        )
        for texts in texts_by_class
    ]

    def likelihood_ratio(gram):
        counts = [doc_freqs[gram] for doc_freqs in doc_freqs_by_class]
        return math.prod(
            (n / sum(counts) / class_prior) ** n
            for n, class_prior in zip(counts, class_priors)
        )

    class_counts = kneser_ney_counts(texts_by_class[label], settings.order)
    blended = {}
    for gram, pooled_count in kneser_ney_counts(
        sum(texts_by_class, []), settings.order
    ).items():
        odds = (
            settings.prior
            / (1 - settings.prior)
            * max(map(likelihood_ratio, (gram, gram[-1:])))
        )
        class_estimate = (
            np.array([class_counts[gram] - 0.75, 0.75])
            * (class_counts[gram] > 0)
            / class_priors[label]
        )
        blended[gram] = (odds * class_estimate + [pooled_count - 0.75, 0.75]) / (
            odds + 1
        )
    return build_interpolated_model(blended, vocab_size)


def fit_test_models(spark, texts_by_class, settings=Smoothing()):
    labels = [label for label, texts in enumerate(texts_by_class) for _ in texts]
    sample = make_df_from_columns(spark, text=sum(texts_by_class, []), label=labels)
    return fit_class_models(sample, stems_and_endings, settings)


@pytest.mark.parametrize("prior", [0, 1])
def test_extreme_priors_match_pooled_or_per_class_kneser_ney(spark, prior):
    texts_by_class = [
        [prose(n, 30) for n in range(8)],
        ["", *[prose(n, 30) for n in range(8, 12)]],
    ]
    models = fit_test_models(spark, texts_by_class, Smoothing(order=3, prior=prior))
    grams = grams_of(f"{texts_by_class[1][1]} unheard {prose(99, 30)}", 3)
    actual = models.probabilities(np.array(grams, np.uint64).T)
    for label, texts in enumerate(texts_by_class):
        expected = reference_kneser_ney_model(
            texts if prior else sum(texts_by_class, []), 3, models.vocabulary
        )
        assert actual[:, label] == pytest.approx(list(map(expected, grams)), rel=1e-5)


def test_default_models_keep_all_ngrams_and_are_sensitive_to_rare_words(spark):
    toxic_texts = [
        f"{prose(n)} {'wrogg ' * (n < 10)}{'snurk' * (n == 0)}" for n in range(100)
    ]
    texts_by_class = [
        [f"{prose(n)} {'blint' * (n == 100)}" for n in range(100, 200)],
        toxic_texts,
    ]
    models = fit_test_models(spark, texts_by_class)
    counts = kneser_ney_counts(sum(texts_by_class, []), 2)
    assert len(models.grams.keys) == len(counts)

    grams = grams_of(f"{toxic_texts[0]} unheard {prose(999)}", 2)
    actual = models.probabilities(np.array(grams, np.uint64).T)
    for label in (0, 1):
        expected = reference_blended_model(
            texts_by_class, label, Smoothing(), models.vocabulary
        )
        assert actual[:, label] == pytest.approx(list(map(expected, grams)), rel=1e-5)

    tokens = [
        grams_of("unheard", 1)[0][0],
        *[gram[0] for gram in counts if len(gram) == 1],
    ]
    for context in [START, *[token for _, token in grams_of("ba wrogg snurk", 2)[:-1]]]:
        bigrams = np.array([(context, token) for token in tokens], np.uint64).T
        assert models.probabilities(bigrams).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )

    texts = pa.array(
        [f"unheard {word} unheard" for word in ("blint", "snurk", "wrogg")]
    )
    other_class_ratio, singleton_ratio, repeated_ratio = models.mean_log_ratios(
        *stems_and_endings(texts)
    )
    assert other_class_ratio < singleton_ratio < 0.1 < repeated_ratio


def test_class_bytes_limits_toxicity_sample_and_model_size(spark):
    docs = documents(
        spark,
        make_numbered_docs([prose("long", 5_000), *[f"w{n:03}" for n in range(40)]]),
    )
    labels = make_labels_df(spark, [(n, n % 2) for n in range(41)])
    vocab_size_with_end_token = 2 * 5 + 1
    assert (
        fit_toxicity_model(docs, labels, class_bytes=20).classes.vocabulary
        == vocab_size_with_end_token
    )


def test_toxicity_model_classifies_held_out_texts_and_ranks_unseen_inflections_above_clean_text(
    spark,
):
    texts = [make_toxic_text(n) if n % 8 == 0 else prose(n) for n in range(600)]
    texts += [make_toxic_text(600, ["wrogged", "SNURKS"]), prose(601, 3_000)]
    texts += [f"{prose(601, 3_000)} {'snurk wrogg ba de ' * 40}"]
    docs = documents(spark, make_numbered_docs(texts))
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(400)])
    )
    scores = dict(with_toxicity(docs, model).select("doc_id", "score").collect())
    inflected_score = scores.pop(600)
    assert {n for n, score in scores.items() if score >= 0.3} == {
        *range(0, 600, 8),
        602,
    }
    assert inflected_score > max(score for score in scores.values() if score < 0.3)


@pytest.mark.parametrize(
    "fit, score, unlabelled",
    [
        (fit_quality_model, with_quality, 1 / 2),
        (fit_toxicity_model, with_toxicity, 1 / 11),
    ],
)
def test_scoring_handles_edge_case_rows_and_missing_labels(
    spark, fit, score, unlabelled
):
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(12)] + [(None, 1), (4, None)]
    )
    rows = run_on_edge_cases(spark, lambda docs: score(docs, fit(docs, labels)))
    scores = {(row["text"] or "", row["score"]) for row in rows}
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )

    docs = documents(spark, make_numbered_docs([prose(0)])).withColumnRenamed(
        "lang", "SCORE"
    )
    assert score(docs, fit(docs, labels.limit(0))).first().score == pytest.approx(
        unlabelled
    )
