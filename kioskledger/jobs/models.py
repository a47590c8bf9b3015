"""Fit the fleet's models, and publish each model's output with its evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from kioskledger.models.cancellation import backtest_risk, compute_auc
from kioskledger.models.forecast import backtest_earnings, evaluate_forecast
from kioskledger.models.segments import (
    describe_segments,
    segment_machines,
    build_usage_profiles,
)
from kioskledger.operators.cleaning import get_print_attempts, get_counted_prints
from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import daily_ledger
from kioskledger.storage.store import Draft, Snapshot, publishing
from kioskledger.terms import STANDING_TERMS, Contract, Terms

logger = logging.getLogger(__name__)


def publish_forecast(print_log: DataFrame, contract: Contract, output: str) -> Snapshot:
    """Write the ``forecast`` for the last two weeks, and report its ``held_out_error``."""
    ledger = daily_ledger(count_prints(print_log, contract.terms), contract)
    with publishing(print_log.sparkSession, output) as txn:
        stored = txn.replace("forecast", backtest_earnings(ledger, contract.terms))
        _report(txn, "held_out_error", evaluate_forecast(stored))
    return txn


def publish_segments(
    print_log: DataFrame, output: str, terms: Terms = STANDING_TERMS
) -> Snapshot:
    """Write the machine ``segments``, and summarize each segment in ``segment_profiles``."""
    assignments = segment_machines(
        build_usage_profiles(get_counted_prints(print_log, terms))
    )
    with publishing(print_log.sparkSession, output) as txn:
        stored = txn.replace("segments", assignments)
        _report(txn, "segment_profiles", describe_segments(stored))
    return txn


def publish_risk(
    print_log: DataFrame, output: str, terms: Terms = STANDING_TERMS
) -> Snapshot:
    """Write cancellation ``risk`` for the last two weeks, and report its ``held_out_ranking``."""
    with publishing(print_log.sparkSession, output) as txn:
        stored = txn.replace(
            "risk", backtest_risk(get_print_attempts(print_log, terms))
        )
        _report(txn, "held_out_ranking", compute_auc(stored))
    return txn


def _report(txn: Draft, name: str, summary: DataFrame) -> None:
    """Collect a small summary DataFrame, save it in the output's notes, and log it."""
    txn.notes[name] = [row.asDict() for row in summary.collect()]
    logger.info("%s: %s", name, txn.notes[name])
