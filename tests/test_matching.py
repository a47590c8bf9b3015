"""Test matching algorithms against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from kioskledger.analysis.deliveries import find_overlapping_exports
from kioskledger.analysis.linkage import site_machine_groups
from kioskledger.analysis.spelling import near_matches
from kioskledger.plans import ledgers_sql, registry
from tests.support import row_multiset, make_df_from_columns, make_df, log_row, run_sql


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(
                    current[-1] + 1,
                    previous[column + 1] + 1,
                    previous[column] + (a != b),
                )
            )
        previous = current
    return previous[-1]


def find_fuzzy_matches(queries, candidates):
    return {
        (query, candidate, distance)
        for query in queries
        for candidate in candidates
        if abs(len(query) - len(candidate)) <= 2
        if (distance := edit_distance(query, candidate)) <= 2
    }


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_finds_all_names_within_edit_distance_two(spark, crowd):
    rng, alphabet = random.Random(crowd), "aم😀 "
    stems = [
        "".join(rng.choices(alphabet, k=size)) for size in [*range(12), 15, 16, 17, 70]
    ]
    candidates = {add_typos(rng, stem, alphabet) for stem in stems for _ in range(6)}
    queries = {
        add_typos(rng, name, alphabet) for name in sorted(candidates) for _ in range(2)
    }
    input_dfs = (
        make_df_from_columns(spark, name=sorted(names))
        for names in (queries, candidates)
    )
    assert row_multiset(near_matches(*input_dfs, crowd)) == dict.fromkeys(
        find_fuzzy_matches(queries, candidates), 1
    )


def test_distinguishes_names_with_long_common_suffix(spark):
    suffix = " by the rear gate" * 300
    candidates = make_df_from_columns(
        spark, name=[f"{n:03d}" * 3 + suffix for n in range(100)]
    )
    queries = make_df_from_columns(
        spark, name=[f"{n:03d}" * 3 + suffix + "!" for n in range(100)]
    )
    matches = near_matches(queries, candidates).collect()
    assert len(matches) == 100
    assert all(
        row.query == row.candidate + "!" and row.distance == 1 for row in matches
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "idle_dir"])
def test_suggestions_are_ranked_by_edit_distance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    logged = set(run_sql(data_dir, ledgers_sql.MACHINES)["location"].to_pylist())
    registered = set(run_sql(data_dir, ledgers_sql.FORM_SITES)["location"].to_pylist())
    expected = [
        (*match, rank)
        for location in logged - registered
        for rank, match in enumerate(
            sorted(
                find_fuzzy_matches([location], registered),
                key=lambda match: match[::-1],
            ),
            1,
        )
    ]
    assert row_multiset(
        registry.location_match_suggestions(spark, data_dir)
    ) == dict.fromkeys(expected, 1)


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    codes = random.Random(5).sample(range(1000, 9000), 300)
    chain_edges = [
        (code, f"site {n + offset}")
        for n, code in enumerate(codes)
        for offset in (0, 1)
    ]
    star_edges = [(code, "depot") for code in range(10, 200)]
    machine_code, location = zip(*chain_edges, *star_edges, (5, "10"))
    groups = site_machine_groups(
        make_df_from_columns(spark, machine_code=machine_code, location=location)
    )
    assert row_multiset(
        groups.select("group_code", "group_codes", "group_locations")
    ) == {
        (min(codes), 300, 301): 600,
        (10, 190, 1): 190,
        (5, 1, 1): 1,
    }


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_finds_all_export_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(6)
    exports = [
        {0, *(group_id * 100 + n for n in range(group_id) if rng.random() < 0.9)}
        for group_id in range(15)
        for _ in range(6)
    ]
    log = [
        log_row(export_id=export_id, doc_number=str(doc_number) if doc_number else None)
        for export_id, doc_numbers in enumerate(exports)
        for doc_number in [*doc_numbers, 0]
    ]
    expected = [
        (a, b, round(float(jaccard), 9))
        for (a, left), (b, right) in combinations(enumerate(exports), 2)
        if (jaccard := Fraction(len(left & right), len(left | right))) >= threshold
    ]
    actual = find_overlapping_exports(
        make_df(spark, "print_log", log), threshold, exports_per_task=4
    )
    assert row_multiset(actual) == dict.fromkeys(expected, 1)
