"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kioskledger.llm.pii import (
    MODEL_KINDS,
    TrainingConfig,
    anonymise_text,
    fit_pii_model,
    with_pii_spans,
)
from kioskledger.llm.pii_examples import (
    ARROW_SPANS_TYPE,
    inject_pii,
    generate_synthetic_examples,
)
from kioskledger.llm.pii_patterns import find_pattern_spans
from kioskledger.llm.queries import personal_data_findings
from kioskledger.llm.skip_chain import (
    FactorGraph,
    Weights,
    log_likelihood_gradient,
    propagate_beliefs,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_docs,
    run_on_edge_cases,
    prose,
)
from tests.support import row_multiset, make_df_from_columns


def is_valid_card_number(digits):
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    ]
    return (
        12 < len(digits) < 20
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) < 256,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 < len(digits) < 16),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, make_numbered_docs(prose(seed, 60) for seed in range(2_000))
    )
    return fit_pii_model(generate_synthetic_examples(docs))


def without_skip_edges(model):
    weights = replace(model.weights, table=model.weights.table.copy())
    weights.of_edges[1:] = 0
    return replace(model, weights=weights)


def test_pattern_spans_match_reference():
    parts = [
        *"a@._-+ ()1٣😀",
        "0",
        "255",
        "256",
        ".1",
        ".7",
        "@b.c",
        "+1 ",
        "4111 1111",
        "1111",
    ]
    rng, kinds = random.Random(0), set()
    for _ in range(40_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert find_pattern_spans(text) == reference_spans(text), text
        kinds.update(kind for kind, _, _ in find_pattern_spans(text))
    assert kinds == set(REFERENCE_RULES)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "+1 ", "a.", "a@", "-"])
def test_patterns_run_in_linear_time_on_repetitive_input(unit):
    assert find_pattern_spans(unit * 300_000) == []


def small_model(skip_edges):
    rng = np.random.default_rng(1)
    weights = Weights.zeros(features=8, edge_kinds=2, labels=3)
    weights.table[:8] = rng.normal(size=(8, 3))
    weights.of_edges[:, 1:, 1:] = rng.normal(size=(2, 2, 2))
    chain_edges = np.array([0, 1, 3, 4]), np.array([1, 2, 4, 5])
    return (
        FactorGraph(
            rng.integers(8, size=(2, 6)), [chain_edges, tuple(np.array(skip_edges).T)]
        ),
        weights,
    )


def all_labellings(graph, weights):
    """Enumerate all label sequences and compute their exact probabilities."""
    labellings = np.array(list(product(range(3), repeat=6)))
    scores = sum(
        weights.table[row, labellings].sum(axis=1, dtype=float)
        for row in graph.features
    )
    for table, (left, right) in zip(weights.of_edges, graph.edges):
        scores += table[labellings[:, left], labellings[:, right]].sum(axis=1)
    return labellings, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize("skips, error", [([(0, 4)], 1e-5), ([(0, 3), (2, 5)], 0.01)])
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    skips, error
):
    graph, weights = small_model(skips)
    labellings, probabilities = all_labellings(graph, weights)
    exact_marginals = np.einsum("s,stl->tl", probabilities, np.eye(3)[labellings])
    assert propagate_beliefs(graph, weights, 1e-6).probabilities() == pytest.approx(
        exact_marginals, abs=error
    )


def test_log_likelihood_gradient_matches_finite_differences():
    graph, weights = small_model([(0, 4)])
    labellings, probabilities = all_labellings(graph, weights)
    gradient = log_likelihood_gradient(
        graph, labellings[400], weights, propagate_beliefs(graph, weights, 1e-6)
    )
    for index in zip(*np.nonzero(weights.table)):
        perturbed = replace(weights, table=weights.table.copy())
        perturbed.table[index] += 0.01
        delta = np.log(all_labellings(graph, perturbed)[1][400] / probabilities[400])
        assert gradient[index] == pytest.approx(delta / 0.01, abs=0.01)


def test_skip_edges_propagate_name_labels_to_distant_and_similar_mentions(model):
    def detect_names(model, prefix):
        parts = [f"{prefix} Okaforé", "ba Okaforé de", "fi OKAFORE go", "hu Lagunda ka"]
        text = " ".join(f"{part} {prose(part, 300)}" for part in parts)
        return [text[start:end] for _, start, end in model.find([text])[0]]

    assert detect_names(model, "ba Dr.") == ["Okaforé", "Okaforé", "OKAFORE"]
    assert detect_names(without_skip_edges(model), "ba Dr.") == ["Okaforé"]
    assert detect_names(model, "ba in") == []


def test_detects_held_out_pii_with_no_false_positives_on_clean_texts(model):
    clean_texts = [prose(f"held out {seed}") for seed in range(400)]
    texts, injected_spans = zip(
        *[inject_pii(text, random.Random(text)) for text in clean_texts]
    )
    expected = {
        (n, start, end)
        for n, spans in enumerate(injected_spans)
        for _, start, end in spans
    }

    def predict_spans(model):
        return {
            (n, a, b)
            for n, spans in enumerate(model.find(list(texts)))
            for _, a, b in spans
        }

    predicted = predict_spans(model)
    assert len(predicted & expected) > 0.8 * len(expected) and len(
        predicted & expected
    ) > 0.9 * len(predicted)
    assert len(predicted & expected) > 1.2 * len(
        predict_spans(without_skip_edges(model)) & expected
    )
    assert not any(model.find(clean_texts))
    assert model.find(list(texts[:60])) == [
        model.find([text])[0] for text in texts[:60]
    ]


def test_edge_cases_have_no_spans_and_long_texts_are_not_truncated(spark, model):
    rows = run_on_edge_cases(spark, lambda docs: with_pii_spans(docs, model))
    assert all(row["personal_data"] == [] for row in rows if row["doc_id"] != 5)

    prefix = f"😀 {prose('long', 40_000)}"
    docs = documents(
        spark,
        make_numbered_docs(
            [f"{prefix} signed by Vera Lindqvist de 1.2.3.4@example.com"]
        ),
    )
    spans_df = with_pii_spans(docs, model, "spans")
    assert spans_df.select(anonymise_text(col("text"), col("spans"))).first()[0] == (
        f"{prefix} signed by [PERSONAL] de [PERSONAL]"
    )


def test_synthetic_examples_are_bounded_and_independent_of_row_order(spark):
    docs = documents(
        spark,
        make_numbered_docs([None, "{x} }{", *[prose(n, 3 * n) for n in range(200)]]),
    )
    example_dfs = [
        generate_synthetic_examples(df, 50, 300).select("text")
        for df in (docs, docs.repartition(7))
    ]
    assert (
        row_multiset(example_dfs[0]) == row_multiset(example_dfs[1])
        and example_dfs[0].count() == 50
    )
    assert generate_synthetic_examples(docs.limit(0), 50).count() == 50


def test_model_learns_from_labelled_data_and_uses_only_patterns_without_it(spark):
    texts = [
        f"ba kunde Name{letter}x de ka Other{letter} go" for letter in "abcdefgh" * 20
    ]
    invalid_spans = [None, ("name", None, 3), ("pet", 0, 2), ("name", 30, 999)]
    spans = pa.array(
        [[("name", 9, 15), *invalid_spans]] * len(texts) + [None], ARROW_SPANS_TYPE
    )
    labelled_df = make_df_from_columns(spark, text=[*texts, None], spans=spans)
    fitted_model = fit_pii_model(labelled_df, TrainingConfig(rounds=2, lexicon_words=5))
    assert fitted_model.find(["ba kunde Unseen de ka Thing go"]) == [[("name", 9, 15)]]
    assert fit_pii_model(labelled_df.limit(0)).find(["Dr. Who a@b.c"]) == [
        [("email", 8, 13)]
    ]


def test_query_keeps_all_pattern_matches_and_adds_few_model_spans_on_sample_data(
    spark, sample_dir
):
    rows_by_id = collect_by_id(personal_data_findings(spark, sample_dir))
    num_flagged_by_model = 0
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"] or "")
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialised_spans.encode()).hexdigest()
        assert row["spans"].startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind) for kind in REFERENCE_RULES
        )
        num_flagged_by_model += any(kind in row["spans"] for kind in MODEL_KINDS)
    assert num_flagged_by_model < 0.01 * len(rows_by_id)
