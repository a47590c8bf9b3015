"""Versioned job output with atomic commits across tables and reports.

Spark writes plain Parquet, CSV and text to new folders under ``versions/``. A run commits by adding
a small JSON manifest to ``commits/`` that lists the live folders. A run that fails before the
commit leaves the previous output untouched. Nothing is ever overwritten or deleted, so past
payments remain auditable.

Upserts are merge-on-read: changes are written as small *revisions*, which override older rows with
the same key at read time, until enough accumulate to trigger compaction.
"""

import json
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from kioskledger.operators.joins import estimate_memory_bytes, null_safe_anti_join
from kioskledger.storage.folders import Folder
from kioskledger.storage.settings import unsorted_writes

# Tiered compaction: merge a partition's folders once this many accumulate at the same merge level.
MERGED_AT_ONCE = 32
# Check a partition every N revisions, and compact it if they hold at least this share of its rows.
WEIGHED_EVERY, FOLDED_AT_SHARE = 4, 0.2
# Suffix of the index table that lists each live ``folder`` of a partially replaced file output.
INDEX = "_index"

# Flags in a folder's kind: "r" if it holds revisions, plus one "m" per merge level.
_REVISIONS, _MERGED = "r", "m"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(commits: Folder) -> int:
    """Binary search for the latest version; a long-running stream has too many commits to list."""
    upper_bound = 1
    while _commit_name(upper_bound) in commits:
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: _commit_name(n) not in commits
    )


class Snapshot:
    """A read-only view of the output as of one commit.

    Attributes:
        root: The output folder.
        version: The commit number, starting at 1; 0 if there are no commits.
        notes: Metadata that the job committed with its tables, such as its progress.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root
        self._commits = Folder(spark, f"{root}/commits")
        self._data = f"{self._commits.uri.removesuffix('/commits')}/versions"
        self.version = (
            _find_latest_version(self._commits) if version is None else version
        )
        text = (
            self._commits.read_text(_commit_name(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(text)
        self._outputs: dict[str, dict] = manifest.get("outputs", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        # Folders are immutable, so reuse their DataFrames to avoid listing files again.
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._outputs

    def __iter__(self) -> Iterator[str]:
        return iter(self._outputs)

    def folders(self, name: str) -> list[str]:
        """Return the folders that hold an output's current files."""
        folders = self._outputs[name]["folders"]
        if name + INDEX in self:
            folders = sorted(
                row.folder for row in self.read(name + INDEX).toLocalIterator()
            )
        return [f"{self._data}/{name}/{folder}" for folder in folders]

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition values as sorted strings."""
        return sorted({_parse_partition_value(folder) for folder in self._live(name)})

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        folders = self._live(name, partitions)
        if (name, *folders) not in self._opened:
            self._opened[name, *folders] = self._open(name, folders)
        return self._opened[name, *folders]

    def _open(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        keys = self._outputs[name].get("keys")
        if not keys:
            return self._scan(name, folders, schema)

        revisions = [
            folder for folder in folders if _REVISIONS in self._kind(name, folder)
        ]
        rows = self._scan_with_marks(name, [f for f in folders if f not in revisions])
        if revisions:
            changes = self._scan_with_marks(name, revisions)
            revision_rank = rank().over(
                Window.partitionBy(*keys).orderBy(desc("_revision"))
            )
            latest = changes.withColumn("_revision", revision_rank).filter(
                col("_revision") == 1
            )
            key_bytes = self._key_bytes(name, revisions)
            rows = null_safe_anti_join(
                rows, changes.select(*keys), key_bytes
            ).unionByName(latest)
        return rows.filter("_withdrawn IS NULL").drop("_revision", "_withdrawn")

    def _key_bytes(self, name: str, revisions: Sequence[str]) -> float:
        """Return an upper bound on the revision keys' memory size, from write-time estimates."""
        sizes = self._outputs[name].get("key_bytes", {})
        return sum(
            {f.partition("/")[0]: sizes.get(f, math.inf) for f in revisions}.values()
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._outputs[name]["schema"])

    def _kind(self, name: str, folder: str) -> str:
        return self._outputs[name].get("kinds", {}).get(folder, "")

    def _scan_with_marks(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = (
            self._schema(name).add("_revision", "long").add("_withdrawn", "boolean")
        )
        return self._scan(name, folders, schema)

    def _live(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        folders = self._outputs.get(name, {}).get("folders", [])
        return [
            f
            for f in folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]

    def _scan(self, name: str, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        base_path = f"{self._data}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        rows = reader.parquet(*[f"{base_path}/{folder}" for folder in folders])
        return rows.selectExpr(*[f"`{column}`" for column in schema.names])


class Draft(Snapshot):
    """The next version of an output. Its writes are visible only to itself until it commits."""

    def clear(self) -> None:
        """Drop all previous outputs and metadata from this version."""
        self._outputs, self.notes = {}, {}

    def new_folder(self, name: str) -> str:
        """Return a new folder path for a sink to write to, replacing the named output."""
        folder = self._unused_name()
        self._outputs[name] = {"folders": [folder]}
        self._outputs.pop(name + INDEX, None)
        return f"{self._data}/{name}/{folder}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Replace a table, or only the given partitions, and return the written rows."""
        added = self._write(name, rows, partition_by)
        return self._adopt(
            name, added, rows, partition_by, self._live(name, partitions)
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table and return the written rows."""
        return self.replace(name, rows, partition_by, partitions=[])

    def append_divided(
        self,
        rows: DataFrame,
        partition_by: str,
        table_columns: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Append to both tables in ``table_columns`` in one write, and return the written rows.

        Rows with a non-null ``partition_by`` value go to the first table. The rest, expected to be
        few, go to the second.
        """
        main_table, side_table = table_columns
        added = self._write(main_table, rows, partition_by)
        moved = []
        for folder in [
            folder
            for folder in added
            if _parse_partition_value(folder) == _DEFAULT_PARTITION
        ]:
            added.remove(folder)
            moved.append(self._unused_name())
            Folder(self.spark, self._data).move(
                f"{main_table}/{folder}", f"{side_table}/{moved[-1]}"
            )
        self._adopt(
            main_table, added, rows.select(*table_columns[main_table]), partition_by
        )
        self._adopt(side_table, moved, rows.select(*table_columns[side_table]), None)
        return self._scan(main_table, added, rows.schema).union(
            self._scan(side_table, moved, rows.schema)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return the written rows.

        Existing rows for keys in ``withdrawn`` are deleted even if nothing replaces them. A key
        must not move between partitions. Only the new rows and tombstones are written, unless they
        trigger compaction of their partition.
        """
        existing_partitions = self.partitions(name)
        revision = self._outputs.get(name, {}).get("revision", 0) + 1
        changes = rows.withColumn("_withdrawn", lit(None).cast("boolean"))
        if withdrawn is not None:
            tombstones = withdrawn.withColumn("_withdrawn", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned = changes.withColumn("_revision", lit(revision).cast("long"))
        observation = Observation()
        observed = versioned.observe(
            observation, estimate_memory_bytes(changes.select(*keys)).alias("keys")
        )
        added = self._write(name, observed, partition_by)

        self._adopt(name, added, rows, partition_by)
        self._outputs[name] |= {"keys": list(keys), "revision": revision}
        if revisions := [
            folder
            for folder in added
            if _parse_partition_value(folder) in existing_partitions
        ]:
            self._describe(name, revisions, _REVISIONS, observation.get["keys"])
        self.compact(
            name,
            [
                p
                for p in map(_parse_partition_value, added)
                if self._is_overgrown(name, p)
            ],
        )
        written = self._scan_with_marks(name, added)
        return written.filter(col("_withdrawn").isNull()).select(*rows.columns)

    def compact(self, name: str, partitions: Collection[str] | None = None) -> None:
        """Rewrite each partition that spans multiple writes, applying its revisions."""
        partition_by = self._outputs[name].get("partition_by")
        write_counts = Counter(
            map(_parse_partition_value, self._live(name, partitions))
        )
        fragmented = [
            partition for partition, count in write_counts.items() if count > 1
        ]
        if fragmented:
            rows = self.read(name, fragmented).hint(
                "rebalance", *filter(None, [partition_by])
            )
            self.replace(name, rows, partition_by, fragmented)

    def commit(self) -> None:
        """Commit the transaction. Fails if another run has committed since it was opened."""
        self._merge_small_folders()
        manifest = {"outputs": self._outputs, "notes": self.notes}
        self._commits.create_text(
            _commit_name(self.version + 1), json.dumps(manifest, default=str)
        )
        self.version += 1

    def _is_overgrown(self, name: str, partition: str) -> bool:
        folders = self._live(name, [partition])
        revisions = [
            folder for folder in folders if _REVISIONS in self._kind(name, folder)
        ]
        if not revisions or len(revisions) % WEIGHED_EVERY:
            return False
        revised_count, total_count = (
            self._scan_with_marks(name, f).count() for f in (revisions, folders)
        )
        return revised_count >= FOLDED_AT_SHARE * total_count

    def _merge_small_folders(self) -> None:
        """Merge by tier, keeping folder count and write amplification logarithmic in the writes."""
        folders_by_tier = defaultdict(list)
        for name in self:
            for folder in self._live(name):
                folders_by_tier[
                    name, _parse_partition_value(folder), self._kind(name, folder)
                ].append(folder)
        for (name, _, kind), folders in folders_by_tier.items():
            if len(folders) >= MERGED_AT_ONCE:
                partition_by = self._outputs[name]["partition_by"]
                schema_df = self.read(name, partitions=[])
                merged = self._scan_with_marks(name, folders).hint("rebalance")
                added = self._write(name, merged, partition_by)
                key_bytes = self._key_bytes(name, folders)
                self._adopt(name, added, schema_df, partition_by, superseded=folders)
                self._describe(name, added, kind + _MERGED, key_bytes)

    def _unused_name(self) -> str:
        return f"write=v{self.version + 1}-{uuid4().hex[:12]}"

    def _describe(
        self, name: str, folders: list[str], kind: str, key_bytes: float
    ) -> None:
        self._outputs[name]["kinds"] |= dict.fromkeys(folders, kind)
        if key_bytes < math.inf:
            self._outputs[name]["key_bytes"] |= dict.fromkeys(folders, key_bytes)

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> list[str]:
        folder = self._unused_name()
        path = f"{self._data}/{name}/{folder}"
        if not partition_by:
            rows.write.parquet(path)
            return [folder]
        with unsorted_writes(rows.sparkSession):
            rows.write.parquet(path, partitionBy=partition_by)
        return [
            f"{folder}/{entry}"
            for entry in Folder(self.spark, path).names()
            if "=" in entry
        ]

    def _adopt(
        self,
        name: str,
        added: list[str],
        schema_df: DataFrame,
        partition_by: str | None,
        superseded: Collection[str] = (),
    ) -> DataFrame:
        metadata = self._outputs.get(name, {})
        folders = {*self._live(name), *added} - {*superseded}
        self._outputs[name] = metadata | {
            "schema": schema_df.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": sorted(folders),
            "kinds": {
                f: kind for f, kind in metadata.get("kinds", {}).items() if f in folders
            },
            "key_bytes": {
                f: n for f, n in metadata.get("key_bytes", {}).items() if f in folders
            },
        }
        return self._scan(name, added, schema_df.schema)


@contextmanager
def publishing(spark: SparkSession, root: str, afresh: bool = False) -> Iterator[Draft]:
    """Open a transaction on an output folder, and commit it if the block exits without an error.

    The transaction starts from the latest snapshot, or from an empty state if ``afresh`` is set.
    """
    txn = Draft(spark, root)
    if afresh:
        txn.clear()
    yield txn
    txn.commit()
