"""Publish the operator's outstanding and overpaid balances."""

import logging

from pyspark.sql import DataFrame

from kioskledger.analysis.payments import outstanding_totals, payment_balances
from kioskledger.analysis.restatements import late_print_restatement
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import Contract

logger = logging.getLogger(__name__)


def reconcile_payments(
    payments: DataFrame, print_log: DataFrame, contract: Contract, output: str
) -> Snapshot:
    """Write monthly ``balances`` per machine; log the totals and save them in the ``open`` note."""
    balances = payment_balances(late_print_restatement(print_log, contract), payments)
    with publishing(print_log.sparkSession, output) as txn:
        totals = outstanding_totals(txn.replace("balances", balances)).first()
        txn.notes["open"] = totals.asDict()
    logger.info(
        "%s is still due, and %s was overpaid", totals.still_due, totals.overpaid
    )
    return txn
