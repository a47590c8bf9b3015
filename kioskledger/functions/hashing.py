"""Fingerprints of rows, and of unordered collections of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns that is sensitive to null positions."""
    return xxhash64(lit(seed), *[isnull(name) for name in columns], *columns)


def row_fingerprint(*columns: str) -> Column:
    """Compute a 128-bit hash of the given columns, wide enough for trillions of distinct rows."""
    return struct(
        row_hash(*columns, seed=1).alias("high"),
        row_hash(*reversed(columns), seed=2).alias("low"),
    )


def bag_fingerprint(fingerprint: Column) -> Column:
    """Aggregate row fingerprints into a checksum that matches for equal multisets of rows.

    Summing is order-independent and allows partial aggregation before the shuffle. Using
    16-bit chunks avoids overflow for up to 2**47 rows per group.
    """
    chunks = [
        shiftrightunsigned(fingerprint[half], shift).bitwiseAND(0xFFFF)
        for half in ("high", "low")
        for shift in range(0, 64, 16)
    ]
    return array(*[F.sum(chunk) for chunk in chunks])
