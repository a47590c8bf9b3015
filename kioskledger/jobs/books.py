"""Persistent settlement state, shared by every job that creates or updates a ledger.

An output folder contains the following, all updated in one atomic commit:

- ``postings``, partitioned by month: the prints and commission from each file or the print log.
- ``ledger``, partitioned by month: the settlement of those prints.
- ``totals``: each machine's prints, earnings and amount payable.
- Metadata (``notes``): fleet-wide prints per day, which define the period, and the saved contract.
- The CSV statements, if they have ever been requested.

After :func:`post`, all of these match a full recomputation from the postings. The update is
incremental: it reads only affected months and machines, and writes only changed rows and files.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from kioskledger.functions.dates import month_of
from kioskledger.functions.money import totals
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.recorded_contract import (
    Clauses,
    serialize_contract,
    save_contract,
    find_restated_machines,
)
from kioskledger.jobs.statement_files import (
    issue_ledger,
    write_statement_csvs,
    write_summary_csv,
)
from kioskledger.operators.increments import (
    AMOUNT_COLUMNS,
    CHANGE_COLUMNS,
    Period,
    as_inserts,
    compute_updated_totals,
    is_in_period,
    has_remaining_prints,
    compute_ledger_changes,
    compute_machine_adjustments,
    with_stored_totals,
)
from kioskledger.operators.joins import semi_join_values
from kioskledger.operators.ledger import daily_ledger, select_storage_columns
from kioskledger.operators.postings import (
    net_postings,
    build_postings,
    reverse_postings,
)
from kioskledger.operators.timelines import build_machine_timelines
from kioskledger.schemas import FILE_KEY, MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize, materialize_and_measure
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.terms import Contract

logger = logging.getLogger(__name__)

_POSTING_KEY = [*FILE_KEY, "month"]


class _AffectedMachines(NamedTuple):
    """Materialized rows for machines that have a ``timeline`` of net entries or are ``restated``.

    ``in_full`` is true if any of them also changes on days without an entry.
    """

    machines: DataFrame
    in_full: bool


def has_ledger(snapshot: Snapshot) -> bool:
    """Whether an output folder holds a ledger that can be kept current."""
    return "prints_by_day" in snapshot.notes


def get_ledger_period(snapshot: Snapshot) -> Period:
    """Return the ledger's start and end dates from metadata, without scanning the table."""
    days = [*snapshot.notes["prints_by_day"], *snapshot.notes["fixed_days"]]
    return (
        (date.fromisoformat(min(days)), date.fromisoformat(max(days)))
        if days
        else (None, None)
    )


def read_last_adjustments(snapshot: Snapshot) -> DataFrame:
    """Return :func:`compute_machine_adjustments` for the batch run that produced a snapshot."""
    is_initial_load = "changes" not in snapshot
    changes = (
        as_inserts(snapshot.read("ledger"))
        if is_initial_load
        else snapshot.read("changes")
    )
    return compute_machine_adjustments(
        snapshot.read("totals"), changes, get_ledger_period(snapshot)
    )


def read_file_postings(
    snapshot: Snapshot, file_keys: DataFrame, period: tuple[date, date]
) -> DataFrame:
    """Read and materialize the postings of the given files.

    ``period`` must cover all of their postings, and ``file_keys`` should carry a join hint.
    """
    postings = snapshot.read("postings", _months_between(*period)).filter(
        is_in_period(period)
    )
    return materialize(postings.join(file_keys, FILE_KEY, "left_semi"))


def initialize_ledger(
    txn: Draft,
    counts: DataFrame,
    contract: Contract,
    period: tuple[date, date] | None = None,
    with_statements: bool = False,
) -> DataFrame:
    """Build the ledger from scratch from materialized daily counts, and return the stored table.

    If given, ``period`` must cover all the counts. It may grow later, but never shrinks.
    """
    txn.notes["fixed_days"] = [str(day) for day in period or ()]

    def write_totals(ledger: DataFrame) -> None:
        combined = ledger.unionByName(
            counts.select(*MACHINE_KEY, "prints"), allowMissingColumns=True
        )
        machine_totals = combined.groupBy(*MACHINE_KEY).agg(
            F.sum("prints").alias("prints"), *totals(*AMOUNT_COLUMNS)
        )
        txn.replace("totals", machine_totals)
        if with_statements:
            write_summary_csv(txn, get_ledger_period(txn))

    def write_ledger() -> DataFrame:
        rows = select_storage_columns(daily_ledger(counts, contract, period))
        return txn.replace("ledger", rows, "month")

    ledger, txn.notes["prints_by_day"], *_ = run_concurrently(
        txn.spark,
        write_ledger,
        lambda: _prints_by_day(counts),
        lambda: txn.replace("postings", build_postings(counts, contract), "month"),
        lambda: save_contract(txn, contract),
    )
    csv_steps = _full_csv_write_steps(txn) if with_statements else []
    run_concurrently(txn.spark, lambda: write_totals(ledger), *csv_steps)
    return ledger


def add_statements(txn: Draft) -> None:
    """Write the ledger's CSV files if it has no statements yet."""
    if "statements" not in txn:
        csv_steps = _full_csv_write_steps(txn)
        run_concurrently(
            txn.spark,
            lambda: write_summary_csv(txn, get_ledger_period(txn)),
            *csv_steps,
        )


def post(
    txn: Draft,
    counts: DataFrame,
    contract: Contract,
    retracted_postings: DataFrame | None = None,
    list_changes: bool = True,
) -> None:
    """Post materialized daily counts to the ledger, initializing it if needed.

    ``retracted_postings`` holds the stored postings of files that were removed or are replaced by
    ``counts``. If the contract differs from the saved one, all affected rows are restated, past
    days included. The ``changes`` table is written when ``list_changes`` is true.
    """

    def write_changes(changes: DataFrame) -> None:
        if list_changes:
            txn.replace(
                "changes", changes.filter(isnotnull("action")).select(*CHANGE_COLUMNS)
            )

    if not has_ledger(txn):
        if "ledger" in txn:
            raise ValueError(
                f"{txn.root} holds a ledger without books; settle it afresh first"
            )
        write_changes(as_inserts(initialize_ledger(txn, counts, contract)))
        return

    new_postings = build_postings(counts, contract)
    stored_period = get_ledger_period(txn)
    entries, print_deltas = new_postings, counts.select("day", "prints")
    if retracted_postings is not None:
        entries = entries.unionByName(reverse_postings(retracted_postings))
        print_deltas = print_deltas.union(
            reverse_postings(retracted_postings).select("day", "prints")
        )
    affected, deltas_by_day, clauses, _ = run_concurrently(
        txn.spark,
        lambda: _find_affected_machines(txn, entries),
        lambda: _prints_by_day(print_deltas),
        lambda: serialize_contract(contract),
        lambda: _store_postings(
            txn, new_postings, retracted_postings, of_files="path" in counts.columns
        ),
    )
    if clauses != txn.notes["contract"]:
        affected = _update_contract(txn, entries, contract, clauses)

    txn.notes["prints_by_day"] = dict(
        Counter(txn.notes["prints_by_day"]) + Counter(deltas_by_day)
    )
    changes, metrics = materialize_and_measure(
        _compute_ledger_changes(txn, affected, deltas_by_day, contract, stored_period),
        rows=count("*"),
        months=collect_set(when(col("revised"), month_of("day")).cast("string")),
    )

    def apply_if_changed() -> None:
        if metrics["rows"]:
            _apply_changes(
                txn, changes, metrics["months"], get_ledger_period(txn) != stored_period
            )

    run_concurrently(txn.spark, apply_if_changed, lambda: write_changes(changes))


def _full_csv_write_steps(txn: Draft) -> list[Callable[[], None]]:
    months = txn.partitions("ledger")
    return [lambda: write_statement_csvs(txn), lambda: issue_ledger(txn, months)]


def _store_postings(
    txn: Draft,
    new_postings: DataFrame,
    retracted_postings: DataFrame | None,
    of_files: bool,
) -> None:
    """Upsert postings that come from files, or append those that come from the print log."""
    if of_files:
        deleted_keys = (
            None
            if retracted_postings is None
            else retracted_postings.select(*_POSTING_KEY).distinct()
        )
        txn.upsert("postings", new_postings, _POSTING_KEY, "month", deleted_keys)
    else:
        txn.append("postings", new_postings, "month")


def _reprice(txn: Draft, contract: Contract) -> DataFrame:
    old_postings = txn.read("postings")
    new_postings = txn.replace(
        "postings", build_postings(old_postings, contract), "month"
    )
    return new_postings.unionByName(reverse_postings(old_postings))


def _prints_by_day(counts: DataFrame) -> dict[str, int]:
    """Sum prints per day. The result is safe to collect, as it has only one row per day."""
    return dict(
        counts.groupBy(col("day").cast("string")).agg(F.sum("prints")).collect()
    )


def _distinct_months(days: Iterable[date | str]) -> set[str]:
    return {f"{str(day)[:7]}-01" for day in days}


def _months_between(start: date, end: date) -> set[str]:
    """Return the months in an inclusive date range. A 28-day step cannot skip a month."""
    ordinals = range(start.toordinal(), end.toordinal(), 28)
    return _distinct_months([*map(date.fromordinal, ordinals), end])


def _find_affected_machines(
    txn: Draft, entries: DataFrame, restated: DataFrame | None = None
) -> _AffectedMachines:
    timelines = build_machine_timelines(net_postings(entries)).select(
        *MACHINE_KEY, "timeline"
    )
    if restated is None:
        machines = timelines.withColumn("restated", lit(False))
    else:
        machines = timelines.join(
            restated.withColumn("restated", lit(True)), MACHINE_KEY, "full"
        )
    machines, metrics = materialize_and_measure(
        with_stored_totals(machines, txn.read("totals")),
        in_full=count_if(col("restated") | ~has_remaining_prints()),
    )
    return _AffectedMachines(machines, metrics["in_full"] > 0)


def _update_contract(
    txn: Draft, entries: DataFrame, contract: Contract, clauses: Clauses
) -> _AffectedMachines:
    """Save a new contract, and return the machines affected by it or by the entries."""
    logger.warning(
        "the contract has changed, so the ledger is restated under the new one"
    )
    restated = find_restated_machines(
        txn, txn.read("totals").select(*MACHINE_KEY), contract, clauses
    )
    if clauses["rates"] != txn.notes["contract"]["rates"]:
        entries = entries.unionByName(_reprice(txn, contract))
    save_contract(txn, contract)
    return _find_affected_machines(txn, entries, restated)


def _compute_ledger_changes(
    txn: Draft,
    affected: _AffectedMachines,
    posted_days: Iterable[str],
    contract: Contract,
    stored_period: Period,
) -> DataFrame:
    """Run :func:`compute_ledger_changes` for the new period, reading only the relevant rows."""
    machines = affected.machines
    period = get_ledger_period(txn)
    if affected.in_full:
        rows = txn.read("ledger")
    else:
        days = [date.fromisoformat(day) for day in posted_days]
        rows = txn.read("ledger", _distinct_months(days)).filter(col("day").isin(days))
    rows = semi_join_values(rows, machines.select("machine_code")).filter(
        is_in_period(period)
    )

    if period != stored_period:
        machines = with_stored_totals(
            machines.drop("stored"), txn.read("totals"), "full"
        )
        truncated_month_rows = txn.read(
            "ledger", _truncated_months(stored_period, period)
        )
        rows = rows.union(truncated_month_rows.filter(~is_in_period(period)))
    return compute_ledger_changes(machines, rows, contract, period, stored_period)


def _truncated_months(stored_period: Period, period: Period) -> set[str] | None:
    """Return the stored months that lose days, or None (all months) if either period is empty."""
    (old_start, old_end), (start, end) = stored_period, period
    if not (old_start and start):
        return None
    spans = [
        (first, last)
        for first, last in [(old_start, start), (end, old_end)]
        if first < last
    ]
    return {month for span in spans for month in _months_between(*span)}


def _apply_changes(
    txn: Draft, changes: DataFrame, months: list[str], period_changed: bool
) -> None:
    """Upsert the changed ledger rows and totals, then rewrite the affected CSV files."""
    revised = changes.filter("revised")
    machine_totals = compute_updated_totals(changes)
    rows = select_storage_columns(revised)
    has_row = isnotnull("earned")
    has_prints = col("prints") > 0
    deleted_keys = rows.filter(~has_row).select(*MACHINE_DAY_KEY, "month")
    deleted_machines = machine_totals.filter(~has_prints).select(*MACHINE_KEY)
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(
            "ledger", rows.filter(has_row), MACHINE_DAY_KEY, "month", deleted_keys
        ),
        lambda: txn.upsert(
            "totals",
            machine_totals.filter(has_prints),
            MACHINE_KEY,
            withdrawn=deleted_machines,
        ),
    )
    if months and "statements" in txn:
        period = get_ledger_period(txn)
        all_months = _months_between(*period) if all(period) else set()
        run_concurrently(
            txn.spark,
            lambda: write_statement_csvs(txn, None if period_changed else revised),
            lambda: issue_ledger(
                txn, all_months & {*months}, kept=all_months - {*months}
            ),
            lambda: write_summary_csv(txn, period),
        )
