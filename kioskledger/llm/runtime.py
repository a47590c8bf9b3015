"""Spark runtime helpers for the operators: Python worker setup, lookups and materialization."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from kioskledger.llm.columns import text_or_empty
from kioskledger.storage.folders import Folder
from kioskledger.storage.scratch import scratch_folder

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and limit Arrow batches by bytes rather than rows.

    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    name = f"kioskledger-{spark.sparkContext.applicationId}.zip"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create(name, _build_library_archive())
        spark.sparkContext.addPyFile(f"{folder.uri}/{name}")


@cache
def _build_library_archive() -> bytes:
    def add_sources(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        add_sources(files("kioskledger"), "kioskledger")
    return buffer.getvalue()


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced, as Arrow requires."""
    return make_valid_utf8(text_or_empty())


def apply_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply ``compute`` to batches of full texts as an Arrow UDF with return type ``kind``."""
    prepare_workers(spark)

    def text_udf(texts: pa.Array) -> pa.Array:
        return compute(texts)

    return arrow_udf(text_udf, kind)(valid_utf8_text())


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each Arrow record batch to zero or more output batches on Python workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each enclosed write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to shared scratch storage so it survives executor loss."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'corpus')}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Like :func:`stored`, but bucket by ``key`` so large rows can be joined without a shuffle."""
    spark = df.sparkSession
    name = f"corpus_{uuid4().hex}"
    options = {
        "path": f"{scratch_folder(spark, 'corpus')}/rows",
        # Keep row groups small, or multi-megabyte rows would be buffered and read 100 at a time.
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 2**18,
    }
    with releasing_shuffles(spark):
        df.write.bucketBy(num_buckets, key).saveAsTable(name, "parquet", **options)
    # Bucketing metadata requires a catalog entry. The DataFrame and its files survive the drop.
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as columns, evaluating the struct only once."""
    name = unique_column_name(df, "fields")
    return (
        df.withColumn(name, struct)
        .withColumns({f: col(name)[f] for f in fields})
        .drop(name)
    )


def with_lookup(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the columns from ``build_columns(match)``.

    ``match`` is the matching lookup row as a struct, or null if there is none. The join is
    null-safe, and column names in ``lookup_df`` never collide with those in ``docs``.
    """
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "match")
    matches_df = lookup_df.select(F.struct("*").alias(match_col))
    join_condition = col(key_col).eqNullSafe(col(match_col)["key"])
    joined_df = docs.withColumn(key_col, key).join(matches_df, join_condition, "left")
    return joined_df.withColumns(dict(build_columns(col(match_col)))).drop(
        key_col, match_col
    )
