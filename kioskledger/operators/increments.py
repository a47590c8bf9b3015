"""Compute incremental updates to a stored ledger and its totals when prints or contracts change."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kioskledger.functions.dates import date_range
from kioskledger.functions.money import money, total
from kioskledger.operators.ledger import classify_days, with_payable
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import Contract

# A ledger's first and last day, or (None, None) for an empty ledger.
Period = tuple[date, date] | tuple[None, None]

AMOUNT_COLUMNS = ["earned", "payable"]
CHANGE_COLUMNS = [
    *MACHINE_DAY_KEY,
    "action",
    "old_earned",
    "old_payable",
    *AMOUNT_COLUMNS,
]
TOTAL_COLUMNS = ["prints", *AMOUNT_COLUMNS]
_STATUS_COLUMNS = ["day_status", "machine_status"]


def is_in_period(period: Period) -> Column:
    """Return whether a row's ``day`` is within the period. Never null."""
    return col("day").between(*period) if all(period) else lit(False)


def with_stored_totals(
    machines: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each machine's ``stored`` totals as a struct, which is null for a new machine."""
    stored_totals = totals.select(*MACHINE_KEY, struct(*TOTAL_COLUMNS).alias("stored"))
    return machines.join(stored_totals, MACHINE_KEY, how)


def has_remaining_prints() -> Column:
    """Return whether a machine's ``stored`` print count plus its timeline deltas is positive."""
    stored_prints = coalesce("stored.prints", lit(0).cast("bigint"))
    return (
        coalesce(
            aggregate("timeline.prints", stored_prints, lambda acc, x: acc + x),
            stored_prints,
        )
        > 0
    )


def compute_ledger_changes(
    machines: DataFrame,
    stored_rows: DataFrame,
    contract: Contract,
    period: Period,
    stored_period: Period,
) -> DataFrame:
    """Compute the row-level changes to a stored ledger without a full recomputation.

    Only these rows are computed: the days whose prints change, every machine's days that enter or
    leave the period, and all days of a machine that is new, loses its last print or is restated.

    Args:
        machines: The affected machines, with their ``stored`` totals, a ``restated`` flag and a
            ``timeline`` of ``prints`` and ``earned`` deltas, which may be negative.
        stored_rows: Rows of the stored ledger; must include every stored row being recomputed.
        contract: The contract to apply. It may differ from the previous one only for restated
            machines.
        period: The period of the new ledger.
        stored_period: The period of the stored ledger.

    Returns:
        Ledger rows with their ``action``, ``old_earned``, ``old_payable``, ``prints`` delta and
        their machine's ``stored`` totals. A row is ``revised`` if an amount or a status changes;
        ``action`` is set only if an amount changes.
    """
    start, end, *old_bounds = (
        lit(day).cast("date") for day in (*period, *stored_period)
    )
    new_days, old_days = (
        coalesce(date_range(*b), array()) for b in ([start, end], old_bounds)
    )
    all_days = array_union(new_days, old_days)
    added_or_removed_days = array_except(all_days, array_intersect(new_days, old_days))
    needs_full_recompute = isnull("stored") | ~col("stays") | col("restated")
    context_cols = {
        "period_start": start,
        "period_end": end,
        "stays": has_remaining_prints(),
    }
    days_to_recompute = when(needs_full_recompute, all_days).otherwise(
        added_or_removed_days
    )
    machine_days = classify_days(
        machines.withColumns(context_cols), contract, days_to_recompute
    )

    old_cols = [
        col(name).alias(f"old_{name}") for name in (*AMOUNT_COLUMNS, *_STATUS_COLUMNS)
    ]
    # Force a sort-merge join: the stored ledger compresses so well that Spark would underestimate
    # its size and broadcast millions of rows.
    joined = machine_days.join(
        stored_rows.select(*MACHINE_DAY_KEY, *old_cols).hint("merge"),
        MACHINE_DAY_KEY,
        "left",
    )
    new_earned = money(col("earned") + coalesce("old_earned", lit(0)))
    daily_minimum = money(contract.terms.daily_minimum)
    settled = with_payable(joined.withColumn("earned", new_earned), daily_minimum)

    def any_changed(columns: list[str]) -> Column:
        return array(*columns) != array(*[f"old_{name}" for name in columns])

    in_new_ledger = col("stays") & col("day").between(
        col("period_start"), col("period_end")
    )
    in_old_ledger = isnotnull("old_earned")
    action = (
        when(in_new_ledger & ~in_old_ledger, "inserted")
        .when(~in_new_ledger & in_old_ledger, "deleted")
        .when(in_new_ledger & any_changed(AMOUNT_COLUMNS), "updated")
    )
    is_revised = action.isNotNull() | (in_new_ledger & any_changed(_STATUS_COLUMNS))
    amounts = {name: when(in_new_ledger, col(name)) for name in AMOUNT_COLUMNS}
    compared = settled.withColumns({"action": action, "revised": is_revised, **amounts})
    changes = compared.filter(col("revised") | (col("prints") != 0))
    return changes.select(
        *CHANGE_COLUMNS, *_STATUS_COLUMNS, "revised", "prints", "stored"
    )


def compute_updated_totals(changes: DataFrame) -> DataFrame:
    """Compute new totals for the machines in the output of :func:`compute_ledger_changes`.

    A machine removed from the ledger has 0 prints.
    """
    deltas = {
        "prints": F.sum("prints"),
        **{name: _amount_delta(name) for name in AMOUNT_COLUMNS},
    }
    totals = {
        name: coalesce(col("stored")[name], lit(0)) + deltas[name] for name in deltas
    }
    columns = [
        totals["prints"].alias("prints"),
        *[money(totals[name]).alias(name) for name in AMOUNT_COLUMNS],
    ]
    return changes.groupBy(*MACHINE_KEY, "stored").agg(*columns).drop("stored")


def compute_machine_adjustments(
    totals: DataFrame, changes: DataFrame, period: Period
) -> DataFrame:
    """Summarize a run's result for each machine in the old or new ledger.

    Each row has the machine's ``days``, ``earned`` and ``payable`` (0 if it was removed), its
    ``changed_days``, and the ``adjustment`` to its previous payable amount.
    """
    num_days = (period[1] - period[0]).days + 1 if all(period) else 0
    adjustments = changes.groupBy(*MACHINE_KEY).agg(
        count("*").alias("changed_days"), _amount_delta("payable").alias("adjustment")
    )
    joined = totals.withColumn("days", lit(num_days).cast("bigint")).join(
        adjustments, MACHINE_KEY, "full"
    )
    measures = ["days", *AMOUNT_COLUMNS, "changed_days", "adjustment"]
    return joined.select(*MACHINE_KEY, *measures).fillna(0, measures)


def as_inserts(ledger: DataFrame) -> DataFrame:
    """Convert every ledger row to an insert change record, for the initial load."""
    null_amount = money(lit(None))
    insert_cols = {
        "action": lit("inserted"),
        "old_earned": null_amount,
        "old_payable": null_amount,
    }
    return ledger.withColumns(insert_cols).select(*CHANGE_COLUMNS)


def _amount_delta(amount_col: str) -> Column:
    return money(total(amount_col) - total(f"old_{amount_col}"))
