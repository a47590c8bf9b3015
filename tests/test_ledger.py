"""Test settlement rules against manually calculated ledgers."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import daily_ledger, wide_ledger
from kioskledger.operators.statements import fleet_total, build_machine_statements
from kioskledger.sources.tables import build_holiday_table
from kioskledger.terms import Contract
from tests.support import (
    CANCELLED,
    FORM_50,
    FORM_125,
    FORM_175,
    make_df,
    log_row,
    registry_row,
    make_default_contract,
)

# Machine code, location, day of January 2024, document type, status and print count. The 5th is
# a Friday and the 7th is a holiday.
PRINTS = [
    (101, "Alpha", 4, FORM_50, "printed", 10),
    (101, "Alpha", 4, FORM_125, "printed", 20),
    (101, "Alpha", 4, FORM_175, "printed", 16),
    (101, "Alpha", 5, FORM_50, "printed", 3),
    (101, "Alpha", 8, FORM_125, "printed", 40),
    (101, "Alpha", 8, FORM_125, CANCELLED, 5),
    (102, "Beta", 4, FORM_175, "printed", 50),
    (102, "Beta", 6, FORM_50, "printed", 1),
    (102, "Beta", 7, FORM_125, None, 2),
    (103, "Gamma", 4, FORM_175, "printed", 1),
    (104, "Delta", 6, FORM_50, "printed", 7),
    (105, "Idle", 9, FORM_50, CANCELLED, 1),
    (106, None, 10, FORM_50, "printed", 1),
    (9999, "Test", 3, FORM_50, "printed", 4),
]
SITES = [
    registry_row("Alpha", "1-12-2023", ""),
    registry_row("Beta", "6-1-2024", "7-1-2024"),
    registry_row(" Gamma", "1-2-2024", ""),
    registry_row("Delta", "", ""),
    registry_row("Idle", "1-12-2023", ""),
]
# Daily (earned, payable) amounts per machine for January 4-8.
EXPECTED_AMOUNTS = {
    101: [(410, 410), (15, 15), (0, 400), (0, 0), (400, 400)],
    102: [(500, 0), (0, 0), (5, 400), (20, 20), (0, 0)],
    103: [(10, 400), (0, 0), (0, 400), (0, 0), (0, 400)],
    104: [(0, 0), (0, 0), (35, 0), (0, 0), (0, 0)],
}


def aggregate_print_rows(spark, rows):
    return count_prints(make_df(spark, "print_log", rows))


def collect_amounts_by_machine(ledger):
    amounts = {}
    for row in sorted(ledger.collect(), key=lambda row: row.day):
        amounts.setdefault(row.machine_code, []).append((row.earned, row.payable))
    return amounts


@pytest.fixture(scope="module")
def tally(spark):
    rows = [
        log_row(
            code, location, f"2024-01-{day:02d} 12:00", doc_type, print_status=status
        )
        for code, location, day, doc_type, status, count in PRINTS
        for _ in range(count)
    ]
    return aggregate_print_rows(spark, rows)


@pytest.mark.parametrize("build", [daily_ledger, wide_ledger])
def test_daily_and_wide_ledgers_match_expected_amounts(spark, tally, build):
    assert (
        collect_amounts_by_machine(build(tally, make_default_contract(spark, SITES)))
        == EXPECTED_AMOUNTS
    )


def test_fleet_and_statement_totals_match_expected_amounts(spark, tally):
    ledger = daily_ledger(tally, make_default_contract(spark, SITES))
    total = fleet_total(ledger).first()
    assert (total.machines, total.ledger_rows, total.earned, total.payable) == (
        4,
        20,
        1395,
        2845,
    )
    assert (total.months, total.period_label) == (1, "Jan, 2024")
    total_lines = build_machine_statements(ledger).filter("is_total").collect()
    assert {(row.machine_code, row.line_no, row.payable) for row in total_lines} == {
        (101, 6, 1225),
        (102, 6, 420),
        (103, 6, 1200),
        (104, 6, 0),
    }


def test_custom_terms_override_daily_minimum_and_days_off(spark, tally):
    contract = make_default_contract(
        spark, SITES, daily_minimum=Decimal("20.50"), weekly_off=[5]
    )
    payable = [
        payable
        for _, payable in collect_amounts_by_machine(daily_ledger(tally, contract))[101]
    ]
    assert payable == [410, Decimal("20.50"), 0, 0, 400]


def test_explicit_period_overrides_inferred_period(spark, tally):
    period = date(2024, 1, 8), date(2024, 1, 9)
    ledger = daily_ledger(tally, make_default_contract(spark, SITES), period)
    assert collect_amounts_by_machine(ledger) == {101: [(400, 400), (0, 400)]}


def test_weekly_day_off_takes_precedence_over_holiday(spark, tally):
    defaults = make_default_contract(spark)
    contract = Contract(
        defaults.registry,
        defaults.rates,
        build_holiday_table(spark, [date(2024, 1, 5)]),
    )
    statuses = {
        row.day.day: row.day_status for row in daily_ledger(tally, contract).collect()
    }
    assert statuses == {
        4: "working",
        5: "weekly_off",
        6: "working",
        7: "working",
        8: "working",
    }


def test_machine_code_at_two_locations_gets_two_minimums_on_leap_day(spark):
    rows = [
        log_row(1, "Old", "2024-02-28 10:00"),
        log_row(1, "New", "2024-03-02 10:00"),
    ]
    ledger = daily_ledger(
        aggregate_print_rows(spark, rows), make_default_contract(spark)
    ).collect()
    assert [row.payable for row in ledger if row.day == date(2024, 2, 29)] == [400, 400]


@pytest.mark.parametrize("build", [daily_ledger, wide_ledger])
def test_unrated_doc_type_earns_zero_or_raises_when_configured(spark, build):
    unrated_counts = aggregate_print_rows(spark, [log_row(doc_type="passport")])
    assert collect_amounts_by_machine(
        build(unrated_counts, make_default_contract(spark))
    ) == {101: [(0, 400)]}
    with pytest.raises(Exception, match="no rate for document type passport"):
        build(
            unrated_counts, make_default_contract(spark, reject_unrated=True)
        ).collect()


def test_outlier_date_raises_when_max_period_is_exceeded(spark):
    counts = aggregate_print_rows(spark, [log_row(), log_row(at="1970-01-01 00:00")])
    with pytest.raises(SparkRuntimeException, match="1970-01-01 to 2024-01-04"):
        daily_ledger(
            counts, make_default_contract(spark, max_period_days=366)
        ).collect()


def test_duplicate_registry_records_do_not_duplicate_payments(spark, tally):
    assert (
        collect_amounts_by_machine(
            daily_ledger(tally, make_default_contract(spark, SITES * 2))
        )
        == EXPECTED_AMOUNTS
    )


def test_conflicting_registry_records_raise(spark, tally):
    contract = make_default_contract(spark, [*SITES, registry_row("Alpha", "5-1-2024")])
    with pytest.raises(Exception, match="more than one deployment for Alpha"):
        daily_ledger(tally, contract).collect()


def test_conflicting_rates_raise(spark, tally):
    defaults = make_default_contract(spark)
    rates = make_df(
        spark, "rate_card", [{"doc_type": FORM_50, "rate": Decimal(n)} for n in (5, 6)]
    )
    with pytest.raises(Exception, match="more than one rate"):
        daily_ledger(
            tally, Contract(defaults.registry, rates, defaults.holidays)
        ).collect()
