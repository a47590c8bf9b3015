"""Keep a stored settlement in sync with its exports, regardless of which job created it.

The three jobs differ only in which files they include:

- :func:`refresh_ledger` appends new files and never retracts one.
- :func:`correct_ledger` loads later versions, each replacing all earlier files with the same path.
- :func:`mirror_inbox` syncs the whole inbox, retracting files that were overwritten or deleted.

Each records the ledger's ``changes``. If no contract is given, the saved one is used. The first
``lenient`` run reprocesses the loaded exports, settling the records it recovers and releasing them
from quarantine; later runs on that folder are also lenient. All writes are committed atomically,
so an interrupted run is safe to retry.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kioskledger.jobs.books import (
    has_ledger,
    initialize_ledger,
    post,
    read_file_postings,
)
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.findings import (
    export_findings,
    settlement_findings,
    store_warnings,
)
from kioskledger.jobs.ingest import QUARANTINE_COLUMNS, IngestResult, count_exports
from kioskledger.jobs.loaded_files import (
    CORRECTION,
    FILE_VERSION_COLUMNS,
    LOADED,
    SUPERSEDED,
    UNREADABLE,
    IncrementalLoadPlan,
    changed_file_findings,
    compare_with_loaded,
    is_loaded_state,
    read_previous_loads,
    filter_listed_files,
    with_load_metadata,
)
from kioskledger.jobs.recorded_contract import load_saved_contract
from kioskledger.operators.counts import PRINT_COUNT_KEYS, daily_counts
from kioskledger.operators.joins import (
    broadcast_if_small,
    estimate_memory_bytes,
    build_lookup,
)
from kioskledger.schemas import FILE_KEY
from kioskledger.sources.exports import REJECT_KEY
from kioskledger.storage.scratch import materialize, materialize_and_measure
from kioskledger.storage.store import Draft, Snapshot, publishing
from kioskledger.terms import Contract

# A file's load record before and after the run. ``leaves`` is true if its earlier data is retracted.
_FILE_TRANSITION_COLUMNS = [*FILE_KEY, "before", "after", "leaves"]


def rebuild_ledger(
    log_counts: DataFrame, files: DataFrame, contract: Contract, output: str
) -> Snapshot:
    """Rebuild the ledger from a log's print counts and an inbox, overwriting the output folder.

    The prints in ``log_counts`` are never retracted. Every export is included, even if paths repeat.
    """
    with publishing(files.sparkSession, output, afresh=True) as txn:
        load_plan = IncrementalLoadPlan(txn, files)
        (counts, rejects, outcomes), daily_log_counts = run_concurrently(
            txn.spark,
            lambda: count_exports(load_plan.files, contract.terms),
            lambda: materialize(daily_counts(log_counts)),
        )
        counts = counts.unionByName(daily_log_counts, allowMissingColumns=True)
        findings = export_findings(outcomes), settlement_findings(counts, contract)
        run_concurrently(
            txn.spark,
            lambda: initialize_ledger(txn, counts, contract),
            lambda: txn.replace("quarantine", rejects),
            lambda: load_plan.record(outcomes),
            lambda: store_warnings(txn, *findings),
        )
    return txn


def refresh_ledger(
    files: DataFrame, contract: Contract | None, output: str, lenient: bool = False
) -> Snapshot:
    """Incrementally settle new exports, without opening those already loaded.

    A changed file is reloaded if it previously yielded no records; otherwise it is only reported.
    ``warnings`` covers the exports of this run.
    """
    with publishing(files.sparkSession, output) as txn:
        update = _LedgerUpdate(txn, files, contract, lenient)
        is_pending = isnull("before") | col("changed") | update.is_recoverable()
        pending = materialize(compare_with_loaded(files, txn).filter(is_pending))
        is_settled = is_loaded_state(col("before.state")) & (col("before.taken") > 0)
        is_conflict = col("changed") & is_settled
        findings = changed_file_findings(pending.filter(is_conflict))
        update.take(
            pending.filter(~is_conflict),
            _build_file_transitions,
            lambda result: update.warn(result, findings),
        )
    return txn


def correct_ledger(
    files: DataFrame, contract: Contract | None, output: str, lenient: bool = False
) -> Snapshot:
    """Apply the latest readable export for each path in ``files`` as a correction.

    A correction, even an empty one, replaces the path's existing data unless that data came from a
    later correction. Deliveries can therefore arrive in any order and over any number of runs.
    """
    with publishing(files.sparkSession, output) as txn:
        update = _LedgerUpdate(txn, files, contract, lenient)
        is_modified = col("changed") | (col("modified_at") != col("before.modified_at"))
        is_new_delivery = (
            isnull("before") | is_modified | (col("before.state") == LOADED)
        )
        compared = compare_with_loaded(files, txn, by_content=True).withColumn(
            "arrived", is_new_delivery
        )
        pending = materialize(compared.filter(col("arrived") | update.is_recoverable()))
        previous_loads = read_previous_loads(txn)
        update.take(
            pending,
            lambda read: _latest_per_path(
                _build_file_transitions(read), previous_loads
            ),
            update.warn,
        )
    return txn


def mirror_inbox(
    files: DataFrame, contract: Contract | None, output: str, lenient: bool = False
) -> Snapshot:
    """Sync the ledger so that it reflects exactly the exports currently in the inbox.

    Files are compared by content, so overwrites are detected regardless of modification time. If
    the new content is unreadable (e.g. a partial upload), the previous version stays active.
    ``warnings`` covers all settled data, so rerunning on an unchanged inbox leaves it unchanged.
    """
    with publishing(files.sparkSession, output) as txn:
        sync_inbox_to_draft(txn, files, contract, lenient)
    return txn


def sync_inbox_to_draft(
    txn: Draft,
    files: DataFrame,
    contract: Contract | None,
    lenient: bool,
    *extra_findings: DataFrame,
) -> IngestResult:
    """Run :func:`mirror_inbox` in an open transaction, adding ``extra_findings`` to its warnings.

    Returns the cumulative result for all exports and any log.
    """
    update = _LedgerUpdate(txn, files, contract, lenient)
    is_new_or_superseded = isnull("before") | (col("before.state") == SUPERSEDED)
    compared = compare_with_loaded(files, txn, by_content=True)
    pending = materialize(
        compared.filter(is_new_or_superseded | col("changed") | update.is_recoverable())
    )
    deleted_files = read_previous_loads(txn).join(files, FILE_KEY, "left_anti")
    retractions = deleted_files.withColumn("leaves", lit(True))
    update.take(
        pending,
        lambda read: _build_file_transitions(read).unionByName(
            retractions, allowMissingColumns=True
        ),
    )

    readers = [
        partial(txn.read, name) for name in ("postings", "quarantine", "loaded_files")
    ]
    result = IngestResult(*run_concurrently(txn.spark, *readers))
    update.warn(result, *extra_findings)
    return result


def restate_ledger(contract: Contract, output: str) -> Snapshot:
    """Apply an edited registry, calendar, rate card or minimum, without reading any exports."""
    with publishing(contract.registry.sparkSession, output) as txn:
        if not has_ledger(txn):
            raise ValueError(f"{output} holds no ledger to restate")
        counts = txn.read("postings").select(*PRINT_COUNT_KEYS, "prints")
        run_concurrently(
            txn.spark,
            lambda: post(txn, counts.limit(0), contract),
            lambda: store_warnings(txn, settlement_findings(counts, contract)),
        )
    return txn


class _LedgerUpdate:
    """Applies one run's pending files to the tables of a transaction."""

    def __init__(
        self, txn: Draft, files: DataFrame, contract: Contract | None, lenient: bool
    ):
        if "loaded_files" in txn and not has_ledger(txn):
            raise ValueError(
                f"{txn.root} holds exports that were loaded without being settled"
            )
        self._draft, self._files = txn, files
        self._contract = contract or load_saved_contract(txn)
        self._lenient = txn.notes["lenient"] = lenient or txn.notes.get(
            "lenient", False
        )

    def is_recoverable(self) -> Column:
        """Return whether a file is active but was parsed under stricter rules than this run's."""
        return (
            is_loaded_state(col("before.state"))
            & ~col("before.lenient")
            & self._lenient
        )

    def warn(self, result: IngestResult, *extra_findings: DataFrame) -> None:
        """Store the findings of an ingest result and any ``extra_findings`` as ``warnings``."""
        findings = export_findings(result.outcomes), settlement_findings(
            result.counts, self._contract
        )
        store_warnings(self._draft, *extra_findings, *findings)

    def take(
        self,
        pending: DataFrame,
        build_transitions: Callable[[DataFrame], DataFrame],
        on_ingest: Callable[[IngestResult], None] = lambda _: None,
    ) -> None:
        """Ingest the files in a materialized listing, then build and apply file transitions.

        The transitions may also cover files outside ``pending``. ``on_ingest`` runs concurrently
        with the table writes.
        """
        txn, contract = self._draft, self._contract
        files = (
            filter_listed_files(self._files, pending)
            if "loaded_files" in txn
            else self._files
        )
        counts, rejects, outcomes = count_exports(files, contract.terms, self._lenient)
        transitions = build_transitions(
            with_load_metadata(pending, outcomes, self._lenient)
        ).select(*_FILE_TRANSITION_COLUMNS)
        retracted_load = when(col("leaves"), col("before"))
        is_superseded = col("after.state") == SUPERSEDED
        transitions, metrics = materialize_and_measure(
            transitions,
            superseded=count_if(is_superseded),
            undone=count(retracted_load),
            first=F.min(retracted_load["first_day"]),
            last=F.max(retracted_load["last_day"]),
            key_bytes=estimate_memory_bytes(transitions.select(*FILE_KEY)),
        )
        retracted_keys, superseded_keys = (
            broadcast_if_small(
                transitions.filter(condition).select(*FILE_KEY),
                size=metrics["key_bytes"],
            )
            for condition in ("leaves", is_superseded)
        )
        if metrics["superseded"]:
            counts, rejects = (
                df.join(superseded_keys, FILE_KEY, "left_anti")
                for df in (counts, rejects)
            )

        def post_counts() -> None:
            date_range = metrics["first"], metrics["last"]
            retracted_postings = (
                read_file_postings(txn, retracted_keys, date_range)
                if all(date_range)
                else None
            )
            post(txn, counts, contract, retracted_postings)

        def update_quarantine() -> None:
            quarantined = rejects.select(*QUARANTINE_COLUMNS)
            released = None
            if metrics["undone"]:
                existing_keys = txn.read("quarantine").select(*REJECT_KEY)
                released = existing_keys.join(
                    broadcast_if_small(retracted_keys), FILE_KEY, "left_semi"
                )
            txn.upsert("quarantine", quarantined, REJECT_KEY, withdrawn=released)

        load_records = transitions.filter(isnotnull("after")).select(
            *FILE_KEY, "after.*"
        )
        deleted_keys = transitions.filter(isnull("after")).select(*FILE_KEY)
        run_concurrently(
            txn.spark,
            post_counts,
            update_quarantine,
            lambda: txn.upsert(
                "loaded_files", load_records, FILE_KEY, withdrawn=deleted_keys
            ),
            lambda: on_ingest(IngestResult(counts, rejects, outcomes)),
        )


def _build_file_transitions(read: DataFrame) -> DataFrame:
    """Build the transition for each file that was read.

    A readable file replaces its previous version. An unreadable one only has its metadata updated.
    """
    before, after = col("before"), col("after")
    is_readable = after["state"] != UNREADABLE
    was_loaded = is_loaded_state(before["state"])
    refreshed_before = before
    for name in (*FILE_VERSION_COLUMNS, "unreadable"):
        refreshed_before = refreshed_before.withField(name, after[name])
    merged = when(is_readable, after.withField("state", before["state"])).otherwise(
        refreshed_before
    )
    return read.withColumns(
        {"after": when(was_loaded, merged).otherwise(after), "leaves": is_readable}
    )


def _latest_per_path(transitions: DataFrame, previous_loads: DataFrame) -> DataFrame:
    """Keep each path's latest correction, old or new. If new, retract the path's other files."""
    other_versions = previous_loads.join(transitions, "path", "left_semi").join(
        transitions, FILE_KEY, "left_anti"
    )
    default_flags = dict.fromkeys(("arrived", "leaves"), lit(False))
    unchanged = other_versions.withColumns({"after": col("before"), **default_flags})
    candidates = transitions.unionByName(unchanged, allowMissingColumns=True)

    is_new = col("arrived") & col("leaves")
    state = col("after.state")
    version = struct("after.modified_at", "file_id", is_new.alias("is_new"))
    version = when(is_new | (state == CORRECTION), version)
    is_latest = version.eqNullSafe(col("latest")) & version.isNotNull()
    is_superseded = ~is_latest & (is_new | col("latest.is_new").eqNullSafe(True))
    new_state = when(is_latest, CORRECTION).when(
        is_superseded & (state != UNREADABLE), SUPERSEDED
    )
    latest = build_lookup(candidates, ["path"], F.max(version).alias("latest"))
    return candidates.join(latest, "path").withColumns(
        {
            "after": col("after").withField("state", new_state.otherwise(state)),
            "leaves": col("leaves") | is_superseded,
        }
    )
