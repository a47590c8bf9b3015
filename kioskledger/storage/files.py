"""Read whole files into DataFrame rows, and write rows to individually named files.

Spark's built-in readers list subfolders recursively on the driver, skip empty files and names that
start with an underscore, and fail on names containing a colon. Here, one task lists a single
folder and other tasks read the listed files.
"""

import os
import re
import sys
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit

from kioskledger.storage.folders import Folder
from kioskledger.storage.settings import default_setting

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 4 * 2**20
_PROBE_BYTES = 2**16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "length": pa.int64()}
)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_reachable(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow, which this module uses for I/O, can open the folder's file system."""
    try:
        _resolve_uri(Folder(spark, folder).uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a folder's files non-recursively, or a single file, without opening them.

    The columns are ``path`` (the file name), ``modified_at`` (in UTC), ``length`` and ``uri``.
    """
    source = Folder(spark, path)
    (filesystem, root), is_file = _resolve_uri(source.uri), source.is_file()

    def list_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            [filesystem.get_file_info(root)]
            if is_file
            else _list_entries(filesystem, root)
        )
        rows = (
            (entry.base_name, entry.mtime, entry.size)
            for entry in entries
            if entry.is_file
        )
        return (
            pa.record_batch([*zip(*chunk)], schema=_LISTING_SCHEMA)
            for chunk in batched(rows, 10_000)
        )

    schema = "path string, modified_at timestamp_ntz, length bigint"
    uri = concat(lit(f"{dirname(source.uri) if is_file else source.uri}/"), "path")
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_batches, schema)
        .withColumn("uri", uri)
    )


def _list_entries(filesystem: fs.FileSystem, root: str) -> Iterator[fs.FileInfo]:
    if isinstance(filesystem, fs.LocalFileSystem):
        return (filesystem.get_file_info(entry.path) for entry in os.scandir(root))
    return iter(filesystem.get_file_info(fs.FileSelector(root)))


def file_content(start: Column | int = 0, end: Column | str = "length") -> Column:
    """Return a column with a listed file's bytes, or only the lines that start in a byte range.

    Files are read only for rows that evaluate this expression. The job fails if a file's length has
    changed since it was listed, because its byte ranges would no longer line up.
    """

    @arrow_udf("binary")
    def read(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        fs_cache = {}
        for columns in batches:
            buffer, buffered_bytes = [], 0
            for uri, *range_args in zip(*(column.to_pylist() for column in columns)):
                if buffered_bytes > _BUFFER_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                folder, _, name = uri.rpartition("/")
                filesystem, root = fs_cache.get(folder) or fs_cache.setdefault(
                    folder, _resolve_uri(folder)
                )
                buffer.append(
                    _read_line_range(filesystem, f"{root}/{name}", *range_args)
                )
                buffered_bytes += len(buffer[-1])
            yield pa.array(buffer, pa.binary())

    return read("uri", "length", lit(start), end)


def _read_line_range(
    filesystem: fs.FileSystem, path: str, length: int, start: int, end: int
) -> bytes:
    def find_line_start(min_offset: int, limit: int) -> int:
        for offset in range(min_offset - 1, limit - 1, _PROBE_BYTES):
            if match := re.search(rb"[\r\n]", file.read_at(_PROBE_BYTES, offset)):
                return offset + match.end()
        return limit

    with filesystem.open_input_file(path) as file:
        if file.size() != length:
            raise OSError(f"{path} has changed since it was listed; run the job again")
        end = min(end, length)
        read_start = find_line_start(start, end) if start else 0
        return (
            file.read_at(find_line_start(end, length) - read_start, read_start)
            if read_start < end
            else b""
        )


def write_files(files: DataFrame, folder: str, header: bytes = b"") -> int:
    """Write each row's ``content`` to its ``path`` in an empty folder, and return the file count.

    Consecutive rows with the same path in a partition are streamed as chunks of one file, without
    buffering the whole file. A row may instead name a ``parts`` folder, whose files are
    concatenated in name order. Executors write to a temporary file and then rename it, so a failed
    or retried task leaves no partial file at the final path. Every file starts with ``header``.
    """
    filesystem, root = _resolve_uri(Folder(files.sparkSession, folder).uri)
    filesystem.create_dir(root)
    if filesystem.get_file_info(fs.FileSelector(root)):
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = 0
        for file_count, (path, chunks) in enumerate(
            groupby(_pieces(batches), itemgetter(0)), 1
        ):
            if ".." in path.split("/"):
                raise ValueError(f"{path!r} leads out of the output folder")
            target = f"{root}/{path}"
            temp_path = f"{dirname(target)}/.{uuid4().hex}.tmp"
            filesystem.create_dir(dirname(target))
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(header)
                for _, content in chunks:
                    file.write(content)
            filesystem.move(temp_path, target)
        yield pa.record_batch({"saved": [file_count]})

    parts = col("parts") if "parts" in files.columns else lit(None).cast("string")
    output_df = files.select(
        "path", col("content").cast("binary"), parts.alias("parts")
    )
    # Cap the batch size: a worker holds a few copies of a batch, which could be thousands of files.
    with default_setting(files.sparkSession, _BATCH_BYTES_SETTING, _BUFFER_BYTES):
        counts_per_task = output_df.mapInArrow(
            write_partition, "saved bigint"
        ).collect()
    return sum(file_count for (file_count,) in counts_per_task)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(path, chunk)`` pairs, concatenating a batch's consecutive rows that share a path."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        offsets = [0, *runs.run_ends.to_pylist()]
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["content"]), b""
        )
        for path, content, run_start in zip(runs.values.to_pylist(), contents, offsets):
            parts = batch["parts"][run_start].as_py()
            for chunk in _read_parts(parts) if parts else [content.as_buffer()]:
                yield path, chunk


def _read_parts(parts: str) -> Iterator[pa.Buffer]:
    filesystem, root = _resolve_uri(parts)
    part_paths = [
        part.path
        for part in _list_entries(filesystem, root)
        if not part.base_name.startswith(".")
    ]
    for path in sorted(part_paths):
        with filesystem.open_input_stream(path, compression=None) as part:
            while chunk := part.read_buffer(_BUFFER_BYTES):
                yield chunk
