"""Run each streaming job over all available input and return a snapshot of its output table."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.plans.inputs import load_log_and_contract, table
from kioskledger.schemas import MACHINE_DAY_KEY
from kioskledger.sources.tables import Tables
from kioskledger.storage.scratch import scratch_folder
from kioskledger.streaming import activity, intake, resettle, settlement


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming export file once and return valid prints without personal data."""
    files_df = Tables(spark, data_dir).stream("export_files")
    return (
        intake.watch_inbox(files_df, _create_output_folder(spark))
        .read("prints")
        .drop("month")
    )


def stream_unique_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid prints, regardless of how late the duplicates arrive."""
    output = intake.pass_unique_prints(
        _read_log_stream(spark, data_dir), _create_output_folder(spark)
    )
    return output.read("prints").drop("week")


def stream_undeployed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each print from a site that is unregistered or not deployed that day."""
    registry_df = table(spark, data_dir, "machine_registry")
    return intake.alert_undeployed(
        _read_log_stream(spark, data_dir), registry_df, _create_output_folder(spark)
    ).read("alerts")


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running print counts and commission by machine, document type and day."""
    rates_df = table(spark, data_dir, "rate_card")
    output = settlement.keep_daily_counts(
        _read_log_stream(spark, data_dir), rates_df, _create_output_folder(spark)
    )
    return output.read("daily_counts").drop("rate", "week")


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily ledger rows as prints arrive."""
    contract = Tables(spark, data_dir).contract()
    ledger_df = settlement.keep_ledger(
        _read_log_stream(spark, data_dir), contract, _create_output_folder(spark)
    ).read("ledger")
    return ledger_df.select(
        *MACHINE_DAY_KEY, "earned", "day_status", "machine_status", "payable"
    )


def stream_minimum_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each machine's cumulative daily earnings reach the minimum."""
    rates_df = table(spark, data_dir, "rate_card")
    output = settlement.signal_minimum_reached(
        _read_log_stream(spark, data_dir), rates_df, _create_output_folder(spark)
    )
    return output.read("signals").drop("week")


def stream_registry_resettle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's total before and after applying the registry edits received so far."""
    documents_df = Tables(spark, data_dir).stream("registry_files")
    log_df, contract = load_log_and_contract(spark, data_dir)
    output = resettle.resettle_on_edits(
        documents_df, log_df, contract, _create_output_folder(spark)
    )
    return output.read("machine_totals")


def stream_silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect machine inactivity periods longer than three days, including ongoing ones."""
    return activity.watch_silences(
        _read_log_stream(spark, data_dir), _create_output_folder(spark)
    ).read("silences")


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's prints, starting a new session after a gap of over ten minutes."""
    return activity.get_activity_sessions(
        activity.keep_busy_spells(
            _read_log_stream(spark, data_dir), _create_output_folder(spark)
        )
    )


def stream_cancellation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 30-minute windows where a machine's high cancellation rate suggests a printer jam."""
    output = activity.watch_cancellations(
        _read_log_stream(spark, data_dir), _create_output_folder(spark)
    )
    return output.read("bursts").drop("day", "week")


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("print_log")


def _create_output_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
