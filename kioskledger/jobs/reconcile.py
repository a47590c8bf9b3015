"""Reconcile the wide and daily ledgers against the print log and each other."""

from pyspark.sql import DataFrame

from kioskledger.analysis.reconciliation import (
    compare_ledgers,
    control_totals,
    log_counts,
)
from kioskledger.operators.ledger import daily_ledger, wide_ledger
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import Contract


def reconcile_ledgers(
    print_log: DataFrame, contract: Contract, output: str
) -> Snapshot:
    """Write monthly ``control_totals``, and write machine-days that differ to ``mismatches``."""
    counts = materialize(log_counts(print_log, contract.terms))
    counted_prints = counts.filter("counted")
    wide_df = wide_ledger(counted_prints, contract)
    daily_df = daily_ledger(counted_prints, contract)
    compared = materialize(compare_ledgers(wide_df, daily_df))
    with publishing(print_log.sparkSession, output) as txn:
        txn.replace("mismatches", compared.filter("mismatched").drop("mismatched"))
        txn.replace("control_totals", control_totals(counts, compared))
    return txn
