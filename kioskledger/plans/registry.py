"""Queries that read, maintain and validate the machine registry."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.analysis import linkage, registry_checks, registry_edits
from kioskledger.jobs import registry as jobs
from kioskledger.operators.ledger import daily_ledger
from kioskledger.plans.inputs import load_prints, table, load_counts_and_contract
from kioskledger.sources.inbox import read_registry_folder, restore_registry_folder
from kioskledger.sources.registry_documents import (
    parse_documents,
    extract_registry_records,
)
from kioskledger.storage.scratch import scratch_folder
from kioskledger.terms import STANDING_TERMS


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived JSON documents to a folder, and read each site's latest record."""
    work_dir = scratch_folder(spark, "registry")
    restore_registry_folder(
        table(spark, data_dir, "registry_files"), f"{work_dir}/documents"
    )
    documents_df = read_registry_folder(spark, f"{work_dir}/documents")
    return jobs.publish_registry(documents_df, f"{work_dir}/output").read("registry")


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edited documents into the stored registry and report each site's merge action."""
    registry_df = table(spark, data_dir, "machine_registry")
    documents_df = table(spark, data_dir, "registry_files")
    output = jobs.merge_registry(
        registry_df, documents_df, scratch_folder(spark, "registry")
    )
    return output.read("registry").drop("saved_at", "version_id")


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry's change history with validity intervals (SCD Type 2)."""
    documents_df = table(spark, data_dir, "registry_files")
    return jobs.publish_history(documents_df, scratch_folder(spark, "history")).read(
        "history"
    )


def registry_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a draft JSON registry derived from the log, with dates left blank to fill in."""
    log_df = table(spark, data_dir, "print_log")
    return jobs.publish_registry_draft(log_df, scratch_folder(spark, "registry-draft"))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in registry records that would silently change a payment."""
    return registry_checks.audit_registry(table(spark, data_dir, "machine_registry"))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registry and log for unregistered sites, sites with no prints and code mismatches."""
    return registry_checks.registry_drift(*_load_prints_and_sites(spark, data_dir))


def unregistered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unregistered location's payable, as is and under its likely registry match."""
    return registry_checks.unregistered_locations(
        *load_counts_and_contract(spark, data_dir)
    )


def location_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered locations within an edit distance of two of each unregistered one."""
    return registry_checks.location_match_suggestions(
        *_load_prints_and_sites(spark, data_dir)
    )


def deployment_date_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for deployment and removal dates that conflict with print activity."""
    return registry_edits.deployment_date_suggestions(
        *_load_prints_and_sites(spark, data_dir)
    )


def registry_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved registry edits that changed payables for settled days, with the adjustments."""
    documents_df = parse_documents(table(spark, data_dir, "registry_files"))
    counts_df, contract = load_counts_and_contract(spark, data_dir)
    ledger_df = daily_ledger(counts_df, contract)
    return registry_edits.registry_edit_impact(
        ledger_df, extract_registry_records(documents_df), contract
    )


def deployed_fleet_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deployed sites and sites with prints for each day."""
    return registry_checks.deployed_fleet_by_day(
        *_load_prints_and_sites(spark, data_dir)
    )


def site_machine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of machines linked by moves, swaps or misspellings, for review."""
    return linkage.site_machine_groups(load_prints(spark, data_dir))


def _load_prints_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    registry_df = table(spark, data_dir, "machine_registry")
    return load_prints(spark, data_dir), registry_df, STANDING_TERMS.category
