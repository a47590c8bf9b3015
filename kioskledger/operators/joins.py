"""Join helpers that guard against duplicated or dropped rows and out-of-memory errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    first,
    lit,
    octet_length,
    raise_error,
    struct,
    to_json,
    when,
)

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_IN_FILTER_VALUES = 100


def build_lookup(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by the join keys into a lookup table that can be joined to skewed data.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain ``groupBy`` on the join keys would put an aggregate between the shuffle and
    the join; grouping by a struct of the keys avoids that.
    """
    grouped = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def deduplicate_lookup(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Deduplicate a lookup table by key, failing the job if a key has conflicting values."""
    error_message = concat_ws(
        " ", lit(f"more than one {value_col} for"), *map(first, keys)
    )
    unique_value = when(F.min(value_col).eqNullSafe(F.max(value_col)), F.min(value_col))
    return build_lookup(
        df, keys, unique_value.otherwise(raise_error(error_message)).alias(value_col)
    )


def estimate_memory_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating a DataFrame's in-memory size when broadcast.

    Spark estimates from file sizes, but keys or ledger rows can be 100 times larger in memory.
    Nested values are measured by their JSON length, which is of the same order of magnitude.
    """
    var_length_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    nested_cols = [to_json(name) for name, dtype in df.dtypes if "<" in dtype]
    lengths = [
        coalesce(octet_length(col), lit(0)) for col in var_length_cols + nested_cols
    ]
    return coalesce(F.sum(sum(lengths, lit(8 * len(df.columns)))), lit(0))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, size: float | None = None
) -> DataFrame:
    """Hint a broadcast join for a small materialized DataFrame, otherwise a sort-merge join.

    Runs a job to estimate the size unless ``size`` is given, as computed by
    :func:`estimate_memory_bytes` when the DataFrame was materialized.
    """
    if size is None:
        (size,) = df.agg(estimate_memory_bytes(df)).first()
    return df.hint("broadcast" if size <= max_bytes else "merge")


def semi_join_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``values``, a materialized single-column DataFrame.

    A small set of values becomes an IN filter, so a Parquet scan can skip non-matching row groups.
    """
    (join_key,), head_rows = values.columns, values.take(MAX_IN_FILTER_VALUES + 1)
    if len(head_rows) <= MAX_IN_FILTER_VALUES:
        return df.filter(F.col(join_key).isin([value for (value,) in head_rows]))
    return df.join(broadcast_if_small(values), join_key, "left_semi").select(
        *df.columns
    )


def null_safe_anti_join(
    df: DataFrame, keys: DataFrame, size: float | None = None
) -> DataFrame:
    """Anti-join ``df`` on all columns of the materialized ``keys``, using null-safe equality."""
    renamed_keys = keys.toDF(*[f"other_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in keys.columns
    ]
    return df.join(
        broadcast_if_small(renamed_keys, size=size), join_conditions, "left_anti"
    )
