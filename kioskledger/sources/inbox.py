"""Read folders of export files and registry documents, and restore them from archive tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    current_timezone,
    format_string,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_timestamp_ntz,
    translate,
    try_validate_utf8,
    when,
    xxhash64,
)

from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.schemas import FILE_KEY
from kioskledger.sources.exports import is_export
from kioskledger.storage.files import file_content, list_files, write_files
from kioskledger.storage.folders import Folder
from kioskledger.storage.scratch import materialize

# Sidecar table that maps each file in a restored inbox to its archived export.
_ORIGINS_FILE = "origins.parquet"
_ORIGIN_SCHEMA = "name string, origin struct<file_id: bigint, path: string, modified_at: timestamp_ntz>"
_SAVED_AT_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
_VERSION_NAME_PATTERN = r"\A(\d{8}T\d{6}(?:\.\d{1,6})?)_(-?\d+)\.json\z"


class WatchedInbox(NamedTuple):
    """A polling source: ``ticks`` emits a micro-batch per trigger and ``look`` lists the inbox."""

    ticks: DataFrame
    look: Callable[[], DataFrame]
    files_per_batch: int | None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "WatchedInbox":
        """Return a copy that applies ``func`` to the files found by each poll."""
        return self._replace(look=lambda: func(self.look()))


def _parse_or_hash_id(digits: Column, path: Column) -> Column:
    """Parse the numeric ID from a file name, falling back to a hash of the name."""
    parsed_id = digits.try_cast("bigint")
    return when(parsed_id.cast("string") == digits, parsed_id).otherwise(xxhash64(path))


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read an inbox's top-level files with the ``export_files`` columns, a length and a URI.

    The folder is listed once, eagerly and non-recursively, into a materialized manifest. A file is
    opened only by the task that needs its ``content``. A file named ``1234.xls`` uses that number
    as its ``file_id``; other names are hashed. Files written by :func:`restore_inbox` retain their
    original IDs, paths and modification times.
    """
    listing = list_files(spark, folder).withColumnRenamed("path", "name")
    file_id = _parse_or_hash_id(
        regexp_extract("name", r"\A(-?\d+)\.xls\z", 1), col("name")
    )
    origin = struct(file_id.alias("file_id"), col("name").alias("path"), "modified_at")
    if _ORIGINS_FILE in Folder(spark, folder):
        origins = spark.read.schema(_ORIGIN_SCHEMA).parquet(f"{folder}/{_ORIGINS_FILE}")
        listing = listing.join(origins, "name", "left")
        origin = coalesce("origin", origin)
    manifest = listing.withColumn("origin", origin).select("origin.*", "length", "uri")
    return materialize(repartition_for_explode(manifest, *FILE_KEY)).withColumn(
        "content", file_content()
    )


def stream_inbox(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> WatchedInbox:
    """Watch an inbox for new files. Files must be moved into the folder atomically."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return WatchedInbox(ticks, lambda: read_inbox(spark, folder), files_per_batch)


def read_registry_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's ``*.json`` documents, or a single file, as ``registry_files`` rows.

    A file named ``20240302T114818_17.json`` is version 17, saved at that timestamp. Other
    files use their modification time. ``body`` is null if the file is not valid UTF-8.
    """
    timestamp_text, version_text = (
        regexp_extract("path", _VERSION_NAME_PATTERN, group) for group in (1, 2)
    )
    filename_timestamp = to_timestamp_ntz(
        nullif(timestamp_text, lit("")), lit(_SAVED_AT_FORMAT)
    )
    local_modified_at = convert_timezone(lit("UTC"), current_timezone(), "modified_at")
    documents = list_files(spark, path)
    if not Folder(spark, path).is_file():
        documents = documents.filter(col("path").rlike(r"(?s)\A[^.].*\.json\z"))
    return repartition_for_explode(documents, "path").select(
        _parse_or_hash_id(version_text, col("path")).alias("version_id"),
        coalesce(filename_timestamp, local_modified_at).alias("saved_at"),
        try_validate_utf8(file_content().cast("string")).alias("body"),
        "path",
    )


def restore_inbox(export_files: DataFrame, folder: str) -> int:
    """Restore archived exports to an inbox folder so that a run can be replayed.

    Archived paths may be duplicated or exceed file system length limits, so files are named by ID
    and a sidecar table stores their original paths and modification times.
    """
    file_name = format_string("%d-%016x.xls", "file_id", xxhash64("path"))
    exports = export_files.filter(is_export(col("path")))
    file_count = write_files(exports.select(file_name.alias("path"), "content"), folder)
    origins = exports.select(
        file_name.alias("name"), struct(*FILE_KEY, "modified_at").alias("origin")
    )
    origins.write.parquet(f"{folder}/{_ORIGINS_FILE}")
    return file_count


def restore_registry_folder(registry_files: DataFrame, folder: str) -> int:
    """Restore archived registry documents to files named by timestamp and version."""
    timestamp_text = translate(col("saved_at").cast("string"), " -:", "T")
    file_name = format_string("%s_%d.json", timestamp_text, "version_id")
    documents = registry_files.select(
        file_name.alias("path"), col("body").alias("content")
    )
    return write_files(documents, folder)
