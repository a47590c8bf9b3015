"""Settle a period and publish the ledger, the summary and the statements."""

from datetime import date

from pyspark.sql import DataFrame

from kioskledger.jobs.books import initialize_ledger
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.findings import settlement_findings, store_warnings
from kioskledger.operators.cleaning import issued_between
from kioskledger.operators.counts import daily_counts, count_prints
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import Contract


def publish_ledger(
    print_log: DataFrame,
    contract: Contract,
    output: str,
    period: tuple[date, date] | None = None,
    with_statements: bool = False,
) -> Snapshot:
    """Settle a print log from scratch, overwriting existing output.

    ``period`` is the inclusive date range; it defaults to the range of the counted prints.
    """
    if period:
        print_log = print_log.filter(issued_between(*period))
    counts = materialize(daily_counts(count_prints(print_log, contract.terms)))
    with publishing(print_log.sparkSession, output, afresh=True) as txn:
        run_concurrently(
            txn.spark,
            lambda: initialize_ledger(txn, counts, contract, period, with_statements),
            lambda: store_warnings(txn, settlement_findings(counts, contract)),
        )
    return txn
