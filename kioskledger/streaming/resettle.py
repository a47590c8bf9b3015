"""Recompute machine settlements, including past days, as registry edits arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from kioskledger.functions.money import money, totals
from kioskledger.jobs.registry import extract_readable_records
from kioskledger.operators.counts import aggregate_daily_earnings, count_prints
from kioskledger.operators.deployment import deployment_interval, filter_by_category
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.ledger import settle, with_machine_status, with_payable
from kioskledger.operators.registry import upsert_records
from kioskledger.operators.timelines import build_machine_timelines
from kioskledger.schemas import MACHINE_KEY, REGISTRY_KEY
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.streaming.runner import run_stream
from kioskledger.terms import Contract


def compute_resettled_totals(
    timelines: DataFrame, edits: DataFrame, contract: Contract
) -> DataFrame:
    """Return each machine's payable total before and after any edits to the contract's registry."""
    edited_deployments = edits.select(
        "location", "version_id", deployment_interval().alias("edited")
    )
    original = settle(timelines.join(edited_deployments, "location", "left"), contract)
    updated = original.withColumnRenamed("payable", "old_payable").withColumn(
        "deployment", coalesce("edited", "deployment")
    )
    resettled = with_payable(
        with_machine_status(updated), money(contract.terms.daily_minimum)
    )
    machine_totals = resettled.groupBy(*MACHINE_KEY, "version_id").agg(
        *totals("old_payable", "payable")
    )
    return machine_totals.withColumn(
        "adjustment", money(col("payable") - col("old_payable"))
    )


def resettle_on_edits(
    documents: DataFrame,
    log: DataFrame,
    contract: Contract,
    output: str,
    interval: str | None = None,
) -> Snapshot:
    """Update ``registry`` and ``machine_totals`` from a stream of registry documents.

    The log is read once and stored as timelines. Later batches resettle only the machines at
    locations with a newer registry record, and upsert only those sites and machines.
    """
    is_edited = col("action") != "kept"

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        records = extract_readable_records(txn, batch)
        if "registry" in txn:
            batch_keys = broadcast_if_small(records.select(*REGISTRY_KEY))
            existing = txn.read("registry").join(batch_keys, REGISTRY_KEY, "left_semi")
            merged = upsert_records(existing, records).filter(is_edited)
        else:
            merged = upsert_records(contract.registry, records)
        sites = txn.upsert("registry", merged, REGISTRY_KEY)
        edits = filter_by_category(sites, contract.terms.category).filter(is_edited)
        if "timelines" in txn:
            timelines = txn.read("timelines").join(edits, "location", "left_semi")
        else:
            daily_earnings = aggregate_daily_earnings(
                count_prints(log, contract.terms), contract
            )
            timelines = txn.replace(
                "timelines", build_machine_timelines(daily_earnings)
            )
        txn.upsert(
            "machine_totals",
            compute_resettled_totals(timelines, edits, contract),
            MACHINE_KEY,
        )

    return run_stream(documents, output, process_batch, interval)
