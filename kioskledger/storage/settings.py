"""Temporary Spark config defaults for writes, since the session may be created externally."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

OPEN_FILES = 32

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless the session already sets it.

    The setting is reference-counted: concurrent blocks share it until the last one exits.
    """
    key = spark, name
    with _lock:
        is_managed = key in _ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _ref_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _ref_counts[key] -= 1
                if not _ref_counts[key]:
                    del _ref_counts[key]
                    spark.conf.unset(name)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so that tasks skip the sort before a partitioned write.

    A task that sees more than ``OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES
    )
