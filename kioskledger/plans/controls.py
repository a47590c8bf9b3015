"""Payment control queries: reconciliation and checks for duplicate, missing and late rows."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.analysis import deliveries, documents, restatements
from kioskledger.jobs.payments import reconcile_payments
from kioskledger.jobs.reconcile import reconcile_ledgers
from kioskledger.plans.inputs import load_log_and_contract, load_prints, table
from kioskledger.storage.scratch import scratch_folder


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly control totals that reconcile the log with both ledgers."""
    output_dir = scratch_folder(spark, "reconciliation")
    return reconcile_ledgers(*load_log_and_contract(spark, data_dir), output_dir).read(
        "control_totals"
    )


def late_print_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's adjustment for prints that arrived after their month closed."""
    return restatements.late_print_restatement(*load_log_and_contract(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid and payable amounts per machine and month, and return the balances."""
    payments = table(spark, data_dir, "payments")
    output_dir = scratch_folder(spark, "payments")
    return reconcile_payments(
        payments, *load_log_and_contract(spark, data_dir), output_dir
    ).read("balances")


def close_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prints and commission missed at month close for grace periods of 0 to 30 days."""
    rates = table(spark, data_dir, "rate_card")
    return restatements.close_delay_curve(load_prints(spark, data_dir), rates)


def misspelling_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's adjustment for misspelt cancellation statuses and document types."""
    return restatements.misspelling_restatement(*load_log_and_contract(spark, data_dir))


def duplicate_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's overpayment from duplicate rows and re-sent exports."""
    return restatements.duplicate_overpayment(*load_log_and_contract(spark, data_dir))


def documents_printed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that earned commission more than once, across all machines."""
    rates = table(spark, data_dir, "rate_card")
    return documents.find_reprinted_documents(load_prints(spark, data_dir), rates)


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate files in the inbox so they can be removed before ingestion."""
    return deliveries.find_duplicate_export_files(
        table(spark, data_dir, "export_files")
    )


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that fully duplicate an earlier export."""
    return deliveries.find_resent_exports(table(spark, data_dir, "print_log"))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exports whose prints have a Jaccard similarity of at least 0.8."""
    return deliveries.find_overlapping_exports(table(spark, data_dir, "print_log"))


def export_serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in serial numbers, which indicate prints that were lost and never paid."""
    return deliveries.find_serial_gaps(table(spark, data_dir, "print_log"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five prints per machine and month."""
    return documents.sample_prints_for_audit(load_prints(spark, data_dir))
