"""Track the exports loaded into an output folder, so that each is paid for exactly once.

The ``loaded_files`` table has one row per processed export: the file key, its version columns,
its ``state``, whether parsing was ``lenient``, and the load outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import DataType

from kioskledger.jobs.findings import findings
from kioskledger.operators.joins import broadcast_if_small, null_safe_anti_join
from kioskledger.schemas import FILE_KEY
from kioskledger.sources.exports import is_export
from kioskledger.sources.sheets import compute_content_digests, is_file_listing
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot, empty_frame

# A file is counted if it was loaded normally or is the current correction for its path.
LOADED = "loaded"
CORRECTION = "correction"
SUPERSEDED = "superseded"
UNREADABLE = "unreadable"
FILE_VERSION_COLUMNS = ["modified_at", "length", "digest"]
_LOAD_COLUMN_TYPES = {
    "modified_at": "timestamp_ntz",
    "length": "bigint",
    "digest": "bigint",
    "state": "string",
    "lenient": "boolean",
    "taken": "bigint",
    "first_day": "date",
    "last_day": "date",
    "records": "bigint",
    "rejected": "bigint",
    "lacking": "string",
    "unreadable": "boolean",
}


def is_loaded_state(state: Column) -> Column:
    """Return whether a file in this state has its records in the output. Never null."""
    return state.isin(LOADED, CORRECTION).eqNullSafe(True)


def read_previous_loads(snapshot: Snapshot) -> DataFrame:
    """Return each tracked file's key, with its load metadata in a ``before`` struct."""
    if "loaded_files" in snapshot:
        return snapshot.read("loaded_files").select(
            *FILE_KEY, struct(*_LOAD_COLUMN_TYPES).alias("before")
        )
    fields_ddl = ", ".join(map(" ".join, _LOAD_COLUMN_TYPES.items()))
    schema = DataType.fromDDL(
        f"file_id bigint, path string, before struct<{fields_ddl}>"
    )
    return empty_frame(snapshot.spark, schema)


def compare_with_loaded(
    files: DataFrame, snapshot: Snapshot, by_content: bool = False
) -> DataFrame:
    """Return each export's key, file metadata, previous load (``before``) and ``changed`` flag.

    File listings are compared by modification time and length, without opening any file, unless
    ``by_content`` is set. Files stored in a table are always compared by content digest.
    """
    exports = files.filter(is_export(col("path")))
    length = col("length") if "length" in files.columns else lit(None).cast("bigint")
    listing = exports.select(*FILE_KEY, "modified_at", length.alias("length"))
    version_cols = ["modified_at", "length"]
    if "loaded_files" in snapshot and (by_content or "length" not in files.columns):
        listing, version_cols = listing.join(
            compute_content_digests(exports), FILE_KEY
        ), ["digest"]
    is_changed = struct(*version_cols) != struct(
        *[f"before.{name}" for name in version_cols]
    )
    compared = listing.join(read_previous_loads(snapshot), FILE_KEY, "left")
    return compared.withColumn("changed", isnotnull("before") & is_changed)


def filter_listed_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Filter to the files in a materialized listing, without opening others in the folder."""
    if not is_file_listing(files):
        # This predicate is pushed down to the scan, skipping most files from earlier runs.
        files = files.filter(
            col("modified_at") >= listing.agg(F.min("modified_at")).scalar()
        )
    return files.join(
        broadcast_if_small(listing.select(*FILE_KEY)), FILE_KEY, "left_semi"
    )


def with_load_metadata(
    listing: DataFrame, outcomes: DataFrame, lenient: bool
) -> DataFrame:
    """Add an ``after`` struct with the load metadata to record for each processed file."""
    joined = listing.join(
        outcomes.withColumnRenamed("digest", "read_digest"), FILE_KEY, "left"
    )
    metadata_cols = {
        "digest": col("read_digest"),
        "state": when(col("unreadable"), UNREADABLE).otherwise(LOADED),
        "lenient": lit(lenient),
        "taken": coalesce("taken", lit(0)),
    }
    return joined.withColumns(metadata_cols).withColumn(
        "after", struct(*_LOAD_COLUMN_TYPES)
    )


def changed_file_findings(listing: DataFrame) -> DataFrame:
    """Return warnings for exports that changed after loading and will not be reloaded."""
    return findings(
        listing, "changed_export", "path", "file_id", "modified_at", "length"
    )


class IncrementalLoadPlan:
    """Select the input exports that an append-only job needs to read.

    A changed file is reloaded only if none of its records were accepted, and its old rejects are
    removed from quarantine. Otherwise reloading would double-count, so it is only reported. A
    ``lenient`` run also retries files from which a strict run accepted no records.

    Attributes:
        files: The exports to read, restricted to the oldest ``limit`` files if a limit is set.
        listing: Their keys and version columns, without file content.
        findings: Warnings for exports that changed after they were loaded.
    """

    def __init__(
        self,
        txn: Draft,
        files: DataFrame,
        lenient: bool = False,
        limit: int | None = None,
    ):
        if "postings" in txn:
            raise ValueError(
                f"{txn.root} holds a ledger, which would not be paid these exports"
            )
        self._draft, self._lenient = txn, lenient
        self.files = files
        self.listing = compare_with_loaded(files, txn)
        changed_files = self.listing.limit(0)
        if "loaded_files" in txn or limit:
            is_new = isnull("before")
            none_accepted = col("before.taken").eqNullSafe(0)
            should_retry = none_accepted & lenient & ~col("before.lenient")
            candidates = materialize(
                self.listing.filter(is_new | col("changed") | should_retry)
            )
            should_load = is_new | none_accepted
            self.listing = candidates.filter(should_load)
            changed_files = candidates.filter(~should_load)
            if limit:
                self.listing = self.listing.orderBy("modified_at", *FILE_KEY).limit(
                    limit
                )
            self.files = filter_listed_files(files, self.listing)
            self._release_rejects(self.listing.filter(~is_new))
        self.findings = changed_file_findings(changed_files)

    def record(self, outcomes: DataFrame) -> None:
        """Upsert the selected files and their load outcomes into ``loaded_files``."""
        loads = with_load_metadata(self.listing, outcomes, self._lenient).select(
            *FILE_KEY, "after.*"
        )
        self._draft.upsert("loaded_files", loads, FILE_KEY)

    def _release_rejects(self, retried_files: DataFrame) -> None:
        if not retried_files.isEmpty():
            remaining_rejects = null_safe_anti_join(
                self._draft.read("quarantine"), retried_files.select(*FILE_KEY)
            )
            self._draft.replace("quarantine", remaining_rejects)
