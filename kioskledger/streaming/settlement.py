"""Streaming jobs that maintain daily counts, the ledger and daily-minimum signals."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kioskledger.functions.money import total
from kioskledger.jobs.books import post
from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.operators.counts import (
    PRINT_COUNT_KEYS,
    daily_counts,
    sum_earnings,
    price_daily_counts,
    count_prints,
    with_rates,
)
from kioskledger.schemas import MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.streaming.runner import run_stream
from kioskledger.streaming.weekly import (
    update_machine_days,
    read_matching_rows,
    with_week,
)
from kioskledger.terms import STANDING_TERMS, Contract, Terms


def keep_daily_counts(
    log: DataFrame,
    rates: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Maintain print counts and commission per machine, document type and day in ``daily_counts``.

    Each micro-batch is added to the stored counts for the same keys, so the table is the only state.
    """

    def process_batch(txn: Draft, batch_counts: DataFrame) -> None:
        counts = with_week(daily_counts(batch_counts))
        if "daily_counts" in txn:
            counts = materialize(counts)
            stored = read_matching_rows(txn, "daily_counts", counts, PRINT_COUNT_KEYS)
            counts = daily_counts(counts.unionByName(stored.select(*counts.columns)))
        priced = with_week(price_daily_counts(counts, rates, terms))
        txn.upsert("daily_counts", priced, PRINT_COUNT_KEYS, "week")

    return run_stream(count_prints(log, terms), output, process_batch, interval)


def keep_ledger(
    log: DataFrame, contract: Contract, output: str, interval: str | None = None
) -> Snapshot:
    """Update ``ledger`` incrementally so it matches a full recompute after every micro-batch."""

    def process_batch(txn: Draft, batch_counts: DataFrame) -> None:
        post(txn, materialize(daily_counts(batch_counts)), contract, list_changes=False)

    return run_stream(
        count_prints(log, contract.terms), output, process_batch, interval
    )


def find_minimum_reached(amounts: DataFrame, minimum: Decimal) -> DataFrame:
    """Return the first timestamp per machine-day at which cumulative ``earned`` reaches ``minimum``.

    ``amounts`` is pre-aggregated by timestamp. Kiosks log whole seconds, so a batch adds at most
    86,400 rows to the busiest machine-day. Rows with the same timestamp are summed together.
    """
    running_total = F.sum("earned").over(
        Window.partitionBy(*MACHINE_DAY_KEY).orderBy("issued_at")
    )
    machine_days = (
        amounts.withColumn(
            "reached_at", when(running_total >= minimum, col("issued_at"))
        )
        .groupBy(*MACHINE_DAY_KEY)
        .agg(F.min("reached_at").alias("reached_at"), total("earned").alias("earned"))
    )
    return machine_days.filter(col("reached_at").isNotNull())


def signal_minimum_reached(
    log: DataFrame,
    rates: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Record in ``signals`` when each machine-day reached the minimum; late data can revise it."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        amounts = (
            with_rates(batch, rates, terms)
            .groupBy(*MACHINE_DAY_KEY, "issued_at")
            .agg(sum_earnings(lit(1)).alias("earned"))
        )
        update_machine_days(
            txn,
            amounts,
            lambda state_df: find_minimum_reached(state_df, terms.daily_minimum),
            memory="amounts",
            results="signals",
        )

    prints = get_counted_prints(log, terms).select(
        *MACHINE_DAY_KEY, "doc_type", "issued_at"
    )
    return run_stream(prints, output, process_batch, interval)
