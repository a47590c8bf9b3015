"""Queries over the raw export files in the inbox."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kioskledger.analysis.reloads import already_loaded
from kioskledger.jobs import recovery
from kioskledger.jobs.books import initialize_ledger
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.from_files import Options, run_report, run_statements
from kioskledger.jobs.gate import InputError, read_validation_report
from kioskledger.jobs.ingest import load_exports, publish_quarantine
from kioskledger.jobs.loaded_files import CORRECTION
from kioskledger.jobs.upkeep import correct_ledger, rebuild_ledger, refresh_ledger
from kioskledger.jobs.withdrawals import trace_exports
from kioskledger.operators.counts import daily_counts
from kioskledger.operators.statements import build_machine_statements
from kioskledger.plans.inputs import table, load_counts_and_contract
from kioskledger.sources import exports
from kioskledger.sources.inbox import read_inbox, restore_inbox, restore_registry_folder
from kioskledger.sources.tables import Tables
from kioskledger.storage.scratch import materialize, scratch_folder
from kioskledger.storage.store import Snapshot, publishing

INBOX_TABLES = ("export_files", "later_files")


def export_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inbox files with their state (read, ignored or unreadable) and any schema drift."""
    return exports.export_inventory(table(spark, data_dir, "export_files"))


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived inbox to a directory and load its valid records into a typed table."""
    work_dir = scratch_folder(spark, "ingest")
    restore_inbox(table(spark, data_dir, "export_files"), f"{work_dir}/inbox")
    snapshot = load_exports(
        read_inbox(spark, f"{work_dir}/inbox"), f"{work_dir}/output"
    )
    return snapshot.read("records").drop("load")


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable exports and invalid records, and list them with rejection reasons."""
    files = table(spark, data_dir, "export_files")
    snapshot = publish_quarantine(files, scratch_folder(spark, "quarantine"))
    return snapshot.read("quarantine").drop("raw")


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the ledger from the log, merge the inbox into it and return the changed rows."""
    print_counts, contract = load_counts_and_contract(spark, data_dir)
    output_dir = scratch_folder(spark, "refresh")
    with publishing(spark, output_dir) as draft:
        initialize_ledger(draft, materialize(daily_counts(print_counts)), contract)
    return refresh_ledger(
        table(spark, data_dir, "export_files"), contract, output_dir
    ).read("changes")


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from the log and inbox, apply correction files and return the changes."""
    return _run_ledger_correction(spark, data_dir).read("changes")


def export_withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's earnings in the corrected ledger and the impact of removing it."""
    initial_table, corrections_table = INBOX_TABLES
    source = (
        when(col("state") == CORRECTION, corrections_table)
        .otherwise(initial_table)
        .alias("source")
    )
    return (
        trace_exports(_run_ledger_correction(spark, data_dir))
        .select(source, "*")
        .drop("state")
    )


def _run_ledger_correction(spark: SparkSession, data_dir: str) -> Snapshot:
    print_counts, contract = load_counts_and_contract(spark, data_dir)
    initial_files, correction_files = (
        table(spark, data_dir, name) for name in INBOX_TABLES
    )
    output_dir = scratch_folder(spark, "corrections")
    rebuild_ledger(print_counts, initial_files, contract, output_dir)
    return correct_ledger(correction_files, contract, output_dir)


def inbox_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived records already in the log, which could be paid twice after a refresh."""
    inboxes = {name: table(spark, data_dir, name) for name in INBOX_TABLES}
    return already_loaded(inboxes, table(spark, data_dir, "print_log"))


def recover_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both archives and recover records with nonstandard headers or timestamp formats."""
    work_dir = scratch_folder(spark, "recovery")

    def recover_records(name: str) -> DataFrame:
        snapshot = recovery.recover_exports(
            table(spark, data_dir, name), f"{work_dir}/{name}"
        )
        return (
            snapshot.read("recovered")
            .select(lit(name).alias("source"), "*")
            .drop("path")
        )

    initial_df, later_df = run_concurrently(
        spark, *[partial(recover_records, name) for name in INBOX_TABLES]
    )
    return initial_df.union(later_df)


def settlement_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statement job in strict mode and return its fatal and non-fatal input findings."""

    def run_with_validation(
        spark: SparkSession,
        inbox_dir: str,
        registry_dir: str,
        output_dir: str,
        options: Options,
    ):
        with suppress(InputError):
            run_statements(
                spark,
                inbox_dir,
                registry_dir,
                output_dir,
                replace(options, strict=True),
            )
        return read_validation_report(spark, output_dir)

    return (
        _replay_job(run_with_validation, spark, data_dir).read("findings").drop("path")
    )


def wide_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the archived inbox and registry documents; return its wide ledger."""
    return _replay_job(run_report, spark, data_dir).read("wide_ledger").drop("month")


def statements_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statement job on the archived inbox and registry documents; return its statements."""
    return build_machine_statements(
        _replay_job(run_statements, spark, data_dir).read("ledger")
    )


def _replay_job(
    job: Callable[..., Snapshot], spark: SparkSession, data_dir: str
) -> Snapshot:
    tables = Tables(spark, data_dir)
    work_dir = scratch_folder(spark, "replay")
    run_concurrently(
        spark,
        lambda: restore_inbox(tables.read("export_files"), f"{work_dir}/inbox"),
        lambda: restore_registry_folder(
            tables.read("registry_files"), f"{work_dir}/registry"
        ),
    )
    options = Options(
        rates=tables.read("rate_card"), holidays=tables.read("public_holidays")
    )
    return job(
        spark,
        f"{work_dir}/inbox",
        f"{work_dir}/registry",
        f"{work_dir}/output",
        options,
    )
