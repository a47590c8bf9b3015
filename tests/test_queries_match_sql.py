"""Test that every query with an exact result matches its reference SQL."""

import pytest

from kioskledger.plans import (
    controls,
    controls_sql,
    costs,
    costs_sql,
    exports,
    exports_sql,
    ledgers,
    ledgers_sql,
    registry,
    registry_sql,
    streams,
    streams_sql,
    usage,
    usage_sql,
)
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (ledgers.clean_prints, ledgers_sql.CLEAN_PRINTS),
    (ledgers.cleaning_funnel, ledgers_sql.CLEANING_FUNNEL),
    (ledgers.priced_daily_counts, ledgers_sql.PRICED_DAILY_COUNTS),
    (ledgers.daily_earned, ledgers_sql.DAILY_EARNED),
    (ledgers.pivot_counts, ledgers_sql.PIVOT_COUNTS),
    (ledgers.business_calendar, ledgers_sql.BUSINESS_CALENDAR),
    (ledgers.narrow_ledger, ledgers_sql.NARROW_LEDGER),
    (ledgers.wide_ledger, ledgers_sql.WIDE_LEDGER),
    (ledgers.floored_ledger, ledgers_sql.FLOORED_LEDGER),
    (ledgers.contracted_fleet_ledger, ledgers_sql.CONTRACTED_FLEET_LEDGER),
    (ledgers.machine_totals, ledgers_sql.MACHINE_TOTALS),
    (ledgers.machine_statements, ledgers_sql.MACHINE_STATEMENTS),
    (ledgers.fleet_total, ledgers_sql.FLEET_TOTAL),
    (ledgers.month_close, ledgers_sql.MONTH_CLOSE),
    (ledgers.arabic_report_rows, ledgers_sql.ARABIC_REPORT_ROWS),
    (ledgers.ledger_csv_round_trip, ledgers_sql.NUMBERED_LEDGER),
    (exports.export_inventory, exports_sql.EXPORT_INVENTORY),
    (exports.ingest_exports, exports_sql.VALID_RECORDS),
    (exports.export_rejects, exports_sql.EXPORT_REJECTS),
    (exports.ledger_refresh, exports_sql.LEDGER_CHANGES),
    (exports.ledger_corrections, exports_sql.LEDGER_CORRECTIONS),
    (exports.export_withdrawal_impact, exports_sql.WITHDRAWAL_IMPACT),
    (exports.inbox_already_loaded, exports_sql.ALREADY_LOADED),
    (exports.recover_exports, exports_sql.RECOVERED_RECORDS),
    (exports.settlement_gate, exports_sql.INPUT_FAULTS),
    (exports.wide_report_from_files, exports_sql.INBOX_WIDE_LEDGER),
    (exports.statements_from_files, exports_sql.INBOX_STATEMENTS),
    (registry.read_registry, registry_sql.CURRENT_REGISTRY),
    (registry.registry_upsert, registry_sql.MERGED_REGISTRY),
    (registry.registry_history, registry_sql.REGISTRY_HISTORY),
    (registry.registry_draft, registry_sql.REGISTRY_DRAFT),
    (registry.registry_audit, registry_sql.REGISTRY_AUDIT),
    (registry.registry_drift, registry_sql.REGISTRY_DRIFT),
    (registry.unregistered_locations, registry_sql.UNREGISTERED_LOCATIONS),
    (registry.deployment_date_suggestions, registry_sql.DEPLOYMENT_DATE_SUGGESTIONS),
    (registry.registry_edit_impact, registry_sql.REGISTRY_EDIT_IMPACT),
    (registry.deployed_fleet_by_day, registry_sql.DEPLOYED_FLEET_BY_DAY),
    (registry.site_machine_groups, registry_sql.SITE_MACHINE_GROUPS),
    (costs.payable_breakdown, costs_sql.PAYABLE_BREAKDOWN),
    (costs.settlement_cube, costs_sql.SETTLEMENT_CUBE),
    (costs.running_payable, costs_sql.RUNNING_PAYABLE),
    (costs.forfeited_earnings, costs_sql.FORFEITED_EARNINGS),
    (costs.rollout_cohorts, costs_sql.ROLLOUT_COHORTS),
    (costs.minimum_cost_curve, costs_sql.MINIMUM_COST_CURVE),
    (costs.affordable_minimum, costs_sql.AFFORDABLE_MINIMUM),
    (costs.top_subsidised_machines, costs_sql.TOP_SUBSIDISED_MACHINES),
    (costs.double_minimum_days, costs_sql.DOUBLE_MINIMUM_DAYS),
    (costs.fleet_idle_days, costs_sql.FLEET_IDLE_DAYS),
    (costs.terms_comparison, costs_sql.TERMS_COMPARISON),
    (controls.ledger_reconciliation, controls_sql.LEDGER_RECONCILIATION),
    (controls.late_print_restatement, controls_sql.LATE_PRINT_RESTATEMENT),
    (controls.payment_reconciliation, controls_sql.PAYMENT_BALANCES),
    (controls.close_delay_curve, controls_sql.CLOSE_DELAY_CURVE),
    (controls.misspelling_restatement, controls_sql.MISSPELLING_RESTATEMENT),
    (controls.duplicate_overpayment, controls_sql.DUPLICATE_OVERPAYMENT),
    (controls.documents_printed_twice, controls_sql.DOCUMENTS_PRINTED_TWICE),
    (controls.duplicate_export_files, controls_sql.DUPLICATE_EXPORT_FILES),
    (controls.resent_exports, controls_sql.RESENT_EXPORTS),
    (controls.overlapping_exports, controls_sql.OVERLAPPING_EXPORTS),
    (controls.export_serial_gaps, controls_sql.SERIAL_GAPS),
    (usage.idle_streaks, usage_sql.IDLE_STREAKS),
    (usage.unusual_machine_days, usage_sql.UNUSUAL_MACHINE_DAYS),
    (usage.machine_stays, usage_sql.MACHINE_STAYS),
    (usage.hourly_load_profile, usage_sql.HOURLY_LOAD_PROFILE),
    (usage.cancel_reprints, usage_sql.CANCEL_REPRINTS),
    (streams.stream_ingest_exports, streams_sql.COUNTED_PRINTS_OF_INBOX),
    (streams.stream_unique_prints, controls_sql.UNIQUE_PRINTS),
    (streams.stream_undeployed_alerts, streams_sql.UNDEPLOYED_ALERTS),
    (streams.stream_daily_counts, streams_sql.LIVE_COUNTS),
    (streams.stream_ledger_upsert, streams_sql.LIVE_LEDGER),
    (streams.stream_minimum_reached, streams_sql.MINIMUM_REACHED),
    (streams.stream_registry_resettle, streams_sql.RESETTLED_TOTALS),
    (streams.stream_silent_machines, streams_sql.SILENCES),
    (streams.stream_busy_spells, streams_sql.BUSY_SPELLS),
    (streams.stream_cancellation_bursts, streams_sql.CANCELLATION_BURSTS),
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "idle_dir"])
@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, further_columns=False)
