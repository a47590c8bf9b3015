"""Test that sketches meet their error bounds and audit sampling is unbiased and reproducible."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from kioskledger.analysis import sketches
from kioskledger.analysis.documents import sample_prints_for_audit
from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.plans import controls, ledgers_sql, usage
from tests.support import row_multiset, make_df, log_row, collect_records, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "idle_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def prints(folder):
    return run_sql(folder, ledgers_sql.COUNTED_PRINTS).to_pylist()


def assert_percentile(values, estimate, percentile, tolerance):
    values = sorted(values)
    assert estimate in values
    assert 100 * bisect_right(values, estimate) / len(values) >= percentile - tolerance
    assert 100 * bisect_left(values, estimate) / len(values) <= percentile + tolerance


def test_distinct_applicant_estimates_are_within_five_percent(spark, folder, prints):
    groups = defaultdict(list)
    for row in prints:
        location, month = row["location"], row["month"]
        groups["site_month", location, month].append(row["applicant"])
        groups["site", location, None].append(row["applicant"])
        groups["fleet_month", None, month].append(row["applicant"])
        groups["fleet", None, None].append(row["applicant"])
    estimates = usage.approx_distinct_applicants(spark, folder).collect()
    assert len(estimates) == len(groups)
    for scope, location, month, count, estimate in estimates:
        applicants = groups[scope, location, month]
        distinct_count = len(set(applicants) - {None})
        assert count == len(applicants)
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_earnings_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    for row in run_sql(folder, f"FROM ({ledgers_sql.LEDGER}) WHERE paid").to_pylist():
        groups[row["month"], row["day_status"]].append(row["earned"])
    estimates = usage.approx_earned_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(groups)
    for month, day_status, percentile, count, earned in estimates:
        assert count == len(groups[month, day_status])
        assert_percentile(groups[month, day_status], earned, percentile, 0.5)


def test_lag_percentile_rank_error_is_within_a_tenth_of_a_percent(
    spark, folder, prints
):
    groups = defaultdict(list)
    for row in prints:
        for location in (row["location"], None):
            groups[location].append(
                (row["received_at"] - row["issued_at"]) // timedelta(seconds=1)
            )
    estimates = usage.approx_arrival_lag(spark, folder).collect()
    assert len(estimates) == 4 * len(groups)
    for location, percentile, count, lag in estimates:
        assert count == len(groups[location])
        assert_percentile(groups[location], lag, percentile, 0.1)


def assert_frequent(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= total / 2000
        assert 0 <= estimate - exact_counts[name] <= total / 4000


def test_frequent_applicants_are_all_reported(spark, folder, prints):
    exact_counts = Counter(
        row["applicant"] for row in prints if row["applicant"] is not None
    )
    assert_frequent(
        dict(usage.frequent_applicants(spark, folder).collect()), exact_counts
    )


def test_frequent_applicants_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = col("id")
    applicant = when(row_id % 3 == 0, -1).when(row_id % 3000 < 5, -2).otherwise(row_id)
    prints_df = spark.range(300_000, numPartitions=5).select(
        applicant.cast("string").alias("applicant")
    )
    estimates = dict(sketches.frequent_applicants(prints_df).collect())
    assert_frequent(
        estimates, {"-1": 100_000, "-2": 300} | dict.fromkeys(range(199_700), 1)
    )


def test_audit_sample_draws_source_rows_without_replacement(spark, folder, prints):
    def get_stratum(row):
        return row["machine_code"], row["location"], row["month"]

    def get_row_key(row):
        return (
            *get_stratum(row),
            row["export_id"],
            row["row_no"],
            row["doc_type"],
            row["issued_at"],
        )

    sample = collect_records(controls.audit_sample(spark, folder))
    assert Counter(map(get_row_key, sample)) <= Counter(map(get_row_key, prints))
    assert Counter(
        (get_stratum(row), row["population"], row["draw_no"]) for row in sample
    ) == {
        (stratum, size, draw + 1): 1
        for stratum, size in Counter(map(get_stratum, prints)).items()
        for draw in range(min(size, 5))
    }


def test_audit_sample_is_unbiased_with_duplicates_and_deterministic_per_seed(spark):
    row_numbers = [0] * 10 + list(range(1, 11))
    rows = [
        log_row(code, row_no=row_no) for code in range(1000) for row_no in row_numbers
    ]

    def draw_sample(rows, seed):
        return sample_prints_for_audit(
            get_counted_prints(make_df(spark, "print_log", rows)), seed=seed
        )

    draw_counts = Counter(row.row_no for row in draw_sample(rows, seed=1).collect())
    assert draw_counts.pop(0) == pytest.approx(2500, abs=125)
    assert all(count == pytest.approx(250, abs=55) for count in draw_counts.values())
    assert (
        row_multiset(draw_sample(rows, seed=1))
        == row_multiset(draw_sample(rows[::-1], seed=1))
        != row_multiset(draw_sample(rows, seed=2))
    )
