"""Queries for fleet cost breakdowns and what-if analysis of alternative contract terms."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.analysis import breakdowns, guarantee, proposals
from kioskledger.plans.inputs import load_ledger, load_log_and_contract, table


def payable_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's monthly pay into earned + top-up - forfeited, with monthly change."""
    return breakdowns.payable_breakdown(load_ledger(spark, data_dir))


def settlement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet amounts by month, day status and machine status, with all subtotals."""
    return breakdowns.settlement_cube(load_ledger(spark, data_dir))


def running_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's month-to-date payable and seven-day rolling mean earnings."""
    return breakdowns.running_payable(load_ledger(spark, data_dir))


def forfeited_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission forfeited on prints outside the deployment period, by reason."""
    return breakdowns.forfeited_earnings(load_ledger(spark, data_dir))


def rollout_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon new machines earn the minimum, by deployment month and week in service."""
    return breakdowns.rollout_cohorts(load_ledger(spark, data_dir))


def minimum_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's cost at daily minimums from 0 to 1000, in steps of 25."""
    return guarantee.minimum_cost_curve(load_ledger(spark, data_dir))


def affordable_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest daily minimum that would have reduced each month's cost by 10%."""
    return guarantee.max_affordable_minimum(load_ledger(spark, data_dir))


def top_subsidised_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten machines with the largest top-ups each month, as relocation candidates."""
    return guarantee.top_subsidised_machines(load_ledger(spark, data_dir))


def double_minimum_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a machine code or location is guaranteed the minimum more than once."""
    return guarantee.find_duplicate_guarantee_days(load_ledger(spark, data_dir))


def terms_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's totals under every proposed set of contract terms."""
    print_log, contract = load_log_and_contract(spark, data_dir)
    terms = table(spark, data_dir, "contract_terms")
    return proposals.compare_terms(
        print_log, contract.registry, contract.holidays, terms
    )


def fleet_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid working days when almost no machines printed: outages or unlisted holidays."""
    return guarantee.fleet_idle_days(load_ledger(spark, data_dir))
