from collections import Counter

import pytest

from kioskledger.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    build_mixed_corpus,
    allocate_budget,
    with_sampling_plan,
)
from tests.llm.corpora import make_doc, documents, run_on_edge_cases, prose, split_words
from tests.support import row_multiset, make_df_from_columns

SIZES = {"hot": 400, "large": 90, "medium": 30, "small": 2, None: 25}
ROWS = [
    make_doc(1_000 * source_index + n, prose(n, 5 + n * 7 % 40), source)
    for source_index, (source, count) in enumerate(SIZES.items())
    for n in range(count)
]


def reference_targets(sizes, weights, budget):
    caps, clamped = [budget.max_epochs * size for size in sizes], set()
    while True:
        remaining = budget.share * sum(sizes) - sum(caps[n] for n in clamped)
        scale = remaining / (
            sum(w for n, w in enumerate(weights) if n not in clamped) or 1
        )
        targets = [
            caps[n] if n in clamped else scale * w for n, w in enumerate(weights)
        ]
        over_cap = {n for n, target in enumerate(targets) if target > caps[n]}
        if not over_cap:
            return targets
        clamped |= over_cap


@pytest.mark.parametrize(
    "budget", [MixBudget(), MixBudget(2.5, 3), MixBudget(0.01, 1), MixBudget(9, 2)]
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark, budget):
    sizes = [0, 1, 40, 130, 400, 900, 2_000, 70]
    weights = [3.0, 9.0, 2.0, 1.0, 2.0, 1.0, 1.0, 0.0]
    allocation_df = allocate_budget(
        make_df_from_columns(spark, source_size=sizes, weight=weights), budget
    )
    assert [row.target for row in allocation_df.collect()] == pytest.approx(
        reference_targets(sizes, weights, budget)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a10", "a2", "\uffff", "😀", None]
    weights_df = assign_cyclic_weights(
        documents(spark, [make_doc(0, "", s) for s in sources * 2]), (1, 2, 3)
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1]))


def test_sample_sizes_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    docs = documents(spark, ROWS)
    weights_df = make_df_from_columns(
        spark, source=["hot", "large", "small", None], weight=[2, 3, 1, 1]
    )
    plan_df = with_sampling_plan(docs, weights_df)
    rows = plan_df.collect()
    for source in SIZES:
        source_rows = [row for row in rows if row.source == source]
        epochs = source_rows[0].target / sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)
    assert all(row.taken == row.copies * row.size for row in rows)
    assert {row.copies for row in rows if row.source == "small"} == {3}
    assert {row.copies for row in rows if row.source == "medium"} == {0}

    mixed_df = build_mixed_corpus(
        documents(spark, ROWS[::-1]).repartition(4), weights_df
    )
    assert mixed_df.columns == docs.columns
    sampled_ids = [row.doc_id for row in mixed_df.collect()]
    assert Counter(sampled_ids) == Counter({row.doc_id: row.copies for row in rows})
    assert sum(a == b for a, b in zip(sampled_ids, sampled_ids[1:])) < 5
    assert row_multiset(
        with_sampling_plan(docs, weights_df, MixBudget(seed=1))
    ) != row_multiset(plan_df)


def test_plan_sizes_edge_cases_and_samples_duplicate_rows_together(spark):
    rows = run_on_edge_cases(
        spark,
        lambda docs: with_sampling_plan(docs, assign_cyclic_weights(docs, (1, 2, 3))),
    )
    assert all(
        row["size"] == len(split_words(row["text"])) and row["copies"] <= 3
        for row in rows
    )
    assert len({row["copies"] for row in rows if row["doc_id"] == 9}) == 1
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
