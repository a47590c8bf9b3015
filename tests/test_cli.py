"""Test that the CLI dispatches to every job."""

import inspect
from pkgutil import resolve_name
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from kioskledger.cli import main
from kioskledger.plans.inputs import table
from kioskledger.schemas import TABLE_SCHEMAS, SchemaError
from kioskledger.sources.inbox import (
    WatchedInbox,
    restore_inbox,
    restore_registry_folder,
)
from kioskledger.storage.store import Snapshot

# Maps each command to its input directories and the job it runs.
COMMANDS = {
    "statements": ("inbox registry tables", "jobs.from_files.run_statements"),
    "keep": ("inbox registry tables", "jobs.from_files.keep_statements"),
    "close --months 2024-01": ("tables", "jobs.month_close.close_months"),
    "refresh": ("inbox tables", "jobs.upkeep.refresh_ledger"),
    "restate": ("tables", "jobs.upkeep.restate_ledger"),
    "reconcile": ("tables", "jobs.reconcile.reconcile_ledgers"),
    "ingest --workbooks --lenient": ("inbox", "jobs.ingest.load_exports"),
    "recover": ("inbox", "jobs.recovery.recover_exports"),
    "payments": ("tables", "jobs.payments.reconcile_payments"),
    "clean": ("tables", "jobs.ingest.publish_clean_prints"),
    "draft-registry": ("tables", "jobs.registry.publish_registry_draft"),
    "merge-registry": ("tables registry", "jobs.registry.merge_registry"),
    "registry-history": ("registry", "jobs.registry.publish_history"),
    "forecast": ("tables", "jobs.models.publish_forecast"),
    "segments": ("tables", "jobs.models.publish_segments"),
    "risk": ("tables", "jobs.models.publish_risk"),
    "stream-inbox --workbooks --files-per-batch 8": (
        "inbox",
        "streaming.intake.watch_inbox",
    ),
    "stream-unique": ("tables", "streaming.intake.pass_unique_prints"),
    "stream-undeployed": ("tables", "streaming.intake.alert_undeployed"),
    "stream-ledger": ("tables", "streaming.settlement.keep_ledger"),
    "stream-counts": ("tables", "streaming.settlement.keep_daily_counts"),
    "stream-minimum": ("tables", "streaming.settlement.signal_minimum_reached"),
    "stream-resettle": ("tables", "streaming.resettle.resettle_on_edits"),
    "stream-silences": ("tables", "streaming.activity.watch_silences"),
    "stream-spells": ("tables", "streaming.activity.keep_busy_spells"),
    "stream-bursts": ("tables", "streaming.activity.watch_cancellations"),
}

# Maps each job parameter name to the table it expects.
PARAMETERS = {
    "log": "print_log",
    "files": "export_files",
    "documents": "registry_files",
    "registry": "machine_registry",
    "initial": "machine_registry",
    "rates": "rate_card",
    "payments": "payments",
}


@pytest.fixture(scope="module")
def folders(spark, awkward_dir, tmp_path_factory):
    inbox_dir, registry_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("inbox", "registry")
    )
    restore_inbox(table(spark, awkward_dir, "export_files"), inbox_dir)
    restore_registry_folder(table(spark, awkward_dir, "registry_files"), registry_dir)
    return {"tables": awkward_dir, "inbox": inbox_dir, "registry": registry_dir}


@pytest.fixture
def run(spark, folders, output):
    def run_command(command, input_names):
        input_flags = [f"--{name}={folders[name]}" for name in input_names.split()]
        main([*command.split(), *input_flags, f"--output={output}"], spark)

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_command_passes_expected_tables_to_job(run, output, command):
    input_names, job = COMMANDS[command]
    signature = inspect.signature(resolve_name(f"kioskledger.{job}"))
    with patch(f"kioskledger.{job}") as mock_job:
        run(command, input_names)
    job_args = signature.bind(
        *mock_job.call_args.args, **mock_job.call_args.kwargs
    ).arguments
    watched_inboxes = {
        name: value
        for name, value in job_args.items()
        if isinstance(value, WatchedInbox)
    }
    job_args |= {name: inbox.look() for name, inbox in watched_inboxes.items()}
    input_dfs = {
        name: value for name, value in job_args.items() if isinstance(value, DataFrame)
    }
    sources = [
        *input_dfs.values(),
        *[inbox.ticks for inbox in watched_inboxes.values()],
    ]
    assert job_args["output"] == output
    assert any(df.isStreaming for df in sources) == command.startswith("stream")
    for name, df in input_dfs.items():
        assert set(TABLE_SCHEMAS[PARAMETERS[name]].names) <= set(df.columns)


@pytest.mark.parametrize(
    "command, reads, listed",
    [
        ("report", "inbox registry", "report"),
        ("query registry_audit", "tables", "registry_audit"),
        ("already-loaded", "inbox tables", "already_loaded"),
    ],
)
def test_command_prints_output_paths(run, output, capsys, command, reads, listed):
    run(command, reads)
    assert f"{listed}\tfile:{output}/versions/{listed}/" in capsys.readouterr().out


def test_flags_set_terms_and_period(spark, run, output):
    flags = "--period 2024-01-11 2024-01-12 --daily-minimum 9000.5 --weekly-off --category none"
    run(f"settle {flags}", "tables")
    ledger_rows = Snapshot(spark, output).read("ledger").collect()
    assert {(row.day.day, float(row.payable)) for row in ledger_rows} == {
        (11, 9000.5),
        (12, 9000.5),
    }


@pytest.mark.parametrize("command", ["query daily_earned", "stream-unique"])
def test_missing_print_status_column_raises_schema_error(
    spark, awkward_dir, tmp_path, output, command
):
    log_df = table(spark, awkward_dir, "print_log")
    log_df.drop("print_status").write.parquet(f"{tmp_path}/print_log.parquet")
    with pytest.raises(SchemaError, match="print_status"):
        main([*command.split(), f"--tables={tmp_path}", f"--output={output}"], spark)
