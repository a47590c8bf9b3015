"""Test models against reference calculations, holdout data and injected anomalies."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import when

from kioskledger.models import cancellation, forecast, padding, segments
from kioskledger.operators.cleaning import get_print_attempts, get_counted_prints
from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import daily_ledger
from kioskledger.plans import ledgers_sql, usage
from kioskledger.plans.inputs import load_ledger
from kioskledger.sources.tables import build_rate_table
from tests.support import (
    CANCELLED,
    FORM_50,
    FORM_125,
    row_multiset,
    make_df_from_columns,
    make_df,
    log_row,
    collect_records,
    run_sql,
    make_default_contract,
)

START_TIME = datetime(2024, 1, 1, 8)


def machine_of(row):
    return row["machine_code"], row["location"]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pooled_fit_matches_row_level_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT *, 1e0 AS expected FROM ({ledgers_sql.LEDGER}) WHERE paid"
    rows = run_sql(data_dir, sql).to_pylist()
    for key in (machine_of, lambda row: row["day"]) * 10:
        for group in group_rows(rows, key).values():
            fitted, observed = (
                sum(row[name] for row in group) for name in ("expected", "prints")
            )
            for row in group:
                row["expected"] *= observed / fitted if fitted else 0

    def index_by_machine_day(rows):
        return {
            (*machine_of(row), row["day"], row["prints"]): row["expected"]
            for row in rows
        }

    actual = collect_records(usage.expected_prints_fit(spark, data_dir))
    assert index_by_machine_day(actual) == pytest.approx(
        index_by_machine_day(rows), rel=1e-9
    )


def test_forecast_outperforms_per_machine_mean_baseline(spark, sample_dir):
    ledger = run_sql(sample_dir, ledgers_sql.LEDGER).to_pylist()
    cutoff = max(row["day"] for row in ledger) - timedelta(days=14)
    training = group_rows((row for row in ledger if row["day"] <= cutoff), machine_of)
    holdout = {
        (*machine_of(row), row["day"]): row
        for row in ledger
        if row["day"] > cutoff
        and any(train_row["prints"] for train_row in training[machine_of(row)])
    }
    forecasts = collect_records(usage.earned_forecast(spark, sample_dir))
    assert len(forecasts) == len(holdout)

    model_errors, baseline_errors = [], []
    for row in forecasts:
        actual = holdout[*machine_of(row), row["day"]]
        predicted = row["forecast_earned"]
        assert row["earned"] == actual["earned"] and 0 <= predicted < math.inf
        assert row["forecast_payable"] == actual["paid"] * max(
            predicted, 400 * actual["guaranteed"]
        )
        mean = fmean(train_row["earned"] for train_row in training[machine_of(row)])
        model_errors.append(abs(predicted - float(actual["earned"])))
        baseline_errors.append(abs(mean - float(actual["earned"])))
    assert fmean(model_errors) < 0.8 * fmean(baseline_errors)

    metrics = forecast.evaluate_forecast(
        forecast.backtest_earnings(load_ledger(spark, sample_dir))
    )
    assert metrics.first()[1:] == pytest.approx(
        (fmean(model_errors), fmean(baseline_errors))
    )


def test_holdout_prints_do_not_leak_into_forecast(spark):
    def run_backtest(rows):
        ledger = daily_ledger(count_prints(make_df(spark, "print_log", rows)), contract)
        return row_multiset(forecast.backtest_earnings(ledger).drop("earned"))

    contract = make_default_contract(spark)
    rows = [
        log_row(at=START_TIME + timedelta(days=n))
        for n in range(40)
        for _ in range(n % 5 + 1)
    ]
    holdout_spike = [
        log_row(code, at=START_TIME + timedelta(days=26)) for code in (101, 202)
    ] * 50
    assert run_backtest(rows) == run_backtest(rows + holdout_spike)


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    prints = run_sql(sample_dir, ledgers_sql.COUNTED_PRINTS).to_pylist()
    counts = {
        machine: np.bincount([row["issued_at"].hour // 4 for row in rows], minlength=6)
        for machine, rows in group_rows(prints, machine_of).items()
        if len(rows) >= 50
    }

    def compute_centroid_distances(rows):
        profiles = np.array([counts[machine_of(row)] / row["prints"] for row in rows])
        return np.linalg.norm(profiles - profiles.mean(axis=0), axis=1)

    assignments = collect_records(usage.usage_segments(spark, sample_dir))
    rows_by_segment = group_rows(assignments, lambda row: row["segment"])
    assert len(assignments) == len(counts) and set(rows_by_segment) == {0, 1, 2, 3}
    for rows in rows_by_segment.values():
        assert [row["distance"] for row in rows] == pytest.approx(
            compute_centroid_distances(rows)
        )
    assert sum(row["distance"] ** 2 for row in assignments) <= 0.3 * sum(
        compute_centroid_distances(assignments) ** 2
    )


@pytest.mark.parametrize("copies", [[1], [3, 1], [500, 1, 1, 1]])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, copies):
    shares = [0.0, 1.0, 1e-9, 2e-9]
    profiles = [
        [s, 1 - s, 0.0, 0.0, 0.0, 0.0] for s, n in zip(shares, copies) for _ in range(n)
    ]
    assignments = segments.segment_machines(
        make_df_from_columns(spark, profile=profiles)
    )
    assert sorted(row_multiset(assignments.select("segment")).values()) == sorted(
        copies
    )


def test_cancellation_risk_meets_holdout_auc_threshold(spark, sample_dir):
    scored = usage.cancellation_risk(spark, sample_dir)
    holdout_sql = f"""
        SELECT machine_code, location, doc_type, hour(issued_at),
               count(*), count(*) FILTER (cancelled)
        FROM (SELECT * FROM ({ledgers_sql.ATTEMPTS}) QUALIFY day > max(day) OVER () - 14)
        GROUP BY ALL"""
    assert row_multiset(scored.drop("risk")) == row_multiset(
        run_sql(sample_dir, holdout_sql)
    )

    risk, attempts, cancelled = np.array(
        scored.select("risk", "attempts", "cancelled").collect()
    ).T
    concordance = (np.sign(risk[:, None] - risk) + 1) / 2
    auc = (
        cancelled
        @ concordance
        @ (attempts - cancelled)
        / (cancelled.sum() * (attempts - cancelled).sum())
    )
    assert 0 < risk.min() and risk.max() < 1 and auc >= 0.65
    assert cancellation.compute_auc(scored).first().auc == pytest.approx(auc)


@pytest.mark.parametrize("days", [5, 30])
def test_holdout_statuses_do_not_leak_into_risk_scores(spark, days):
    def compute_risk_scores(holdout_status):
        rows = [
            log_row(code, at=START_TIME - timedelta(days=days_ago), print_status=status)
            for days_ago in range(days)
            for code, training_status in ((1, CANCELLED), (2, "printed"))
            for status in [holdout_status if days_ago < 14 else training_status]
        ]
        scored = cancellation.backtest_risk(
            get_print_attempts(make_df(spark, "print_log", rows))
        )
        return dict(scored.select("machine_code", "risk").collect())

    risk_by_machine = compute_risk_scores(CANCELLED)
    assert risk_by_machine == compute_risk_scores("printed")
    assert 0 < risk_by_machine[2] <= risk_by_machine[1] < 1


def test_injected_anomalies_rank_highest_with_correct_main_signal(spark):
    rng = random.Random(8)
    anomalies = {
        "rush": lambda n: {"issued_at": START_TIME + timedelta(seconds=5 * n)},
        "repeat_documents": lambda n: {"doc_number": f"D{n % 10}"},
        "repeat_applicants": lambda n: {"applicant": f"friend {n % 3}"},
        "top_rate": lambda n: {"doc_type": FORM_125},
    }

    def make_normal_row(location, n):
        issued_at = START_TIME + timedelta(seconds=rng.randrange(10**6))
        doc_type = rng.choice([FORM_50, FORM_125])
        return log_row(
            1,
            location,
            issued_at,
            doc_type,
            doc_number=f"D{n}",
            applicant=f"person {n}",
        )

    rows = [
        make_normal_row(f"site {site}", n) for site in range(40) for n in range(150)
    ]
    rows += [
        make_normal_row(name, n) | override(n)
        for name, override in anomalies.items()
        for n in range(150)
    ]
    rows += [make_normal_row("tiny", n) | {"doc_type": FORM_125} for n in range(2)]
    rows += [make_normal_row("sent twice", n) for n in range(150)] * 2
    prints = get_counted_prints(make_df(spark, "print_log", rows))
    ranked = (
        padding.compute_padding_scores(prints, build_rate_table(spark))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, 47))
    assert {row.location: row.main_signal for row in ranked[:4]} == {
        name: name for name in anomalies
    }
    assert ranked[3].score > 4 * ranked[4].score


def create_uniform_fleet(spark, num_machines, prints_per_machine):
    """Generate prints with unique documents and applicants for machines with identical usage."""
    return spark.range(num_machines * prints_per_machine).selectExpr(
        f"id div {prints_per_machine} AS machine_code",
        "'site' AS location",
        f"if(id % {prints_per_machine} % 2 = 0, '{FORM_50}', '{FORM_125}') AS doc_type",
        f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id % {prints_per_machine})) AS issued_at",
        "concat('D', id) AS doc_number",
        "concat('person ', id) AS applicant",
    )


def test_high_volume_machines_without_duplicates_score_zero(spark):
    scores = padding.compute_padding_scores(
        create_uniform_fleet(spark, 8, 20_000), build_rate_table(spark)
    )
    signals = scores.select(
        "repeat_documents_share", "repeat_applicants_share", "score"
    )
    assert set(signals.collect()) == {(0, 0, 0)}


def test_anomalous_machine_ranks_first_in_low_volume_fleet(spark):
    fleet = create_uniform_fleet(spark, 40, 29)
    applicant_col = when(fleet.machine_code == 39, "friend").otherwise(fleet.applicant)
    scores = padding.compute_padding_scores(
        fleet.withColumn("applicant", applicant_col), build_rate_table(spark)
    )
    top_row = scores.filter("place = 1").first()
    assert (top_row.machine_code, top_row.main_signal) == (39, "repeat_applicants")


@pytest.mark.parametrize(
    "query",
    [
        usage.expected_prints_fit,
        usage.earned_forecast,
        usage.usage_segments,
        usage.cancellation_risk,
        usage.padded_activity_scores,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward_dir, idle_dir, query):
    values = [value for row in query(spark, awkward_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert query(spark, idle_dir).isEmpty()
