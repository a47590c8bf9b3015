"""Detect inbox records that already exist in the print log, to prevent duplicate payments."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, to_date, xxhash64

from kioskledger.functions.hashing import row_fingerprint
from kioskledger.operators.cleaning import is_counted
from kioskledger.operators.joins import broadcast_if_small, build_lookup
from kioskledger.schemas import MACHINE_KEY, PRINT_DEDUP_KEY, PRINT_KEYS
from kioskledger.sources.exports import RECORD_KEY, decode_exports
from kioskledger.storage.scratch import materialize, materialize_as_table
from kioskledger.terms import STANDING_TERMS, Terms


def already_loaded(
    inboxes: Mapping[str, DataFrame],
    log: DataFrame,
    terms: Terms = STANDING_TERMS,
    lenient: bool = False,
) -> DataFrame:
    """Return valid records in the named inboxes that match log rows on machine, document and time.

    Matching is null-safe and includes cancelled, test and incomplete rows. ``counted_twice`` flags
    the records that would be paid a second time. No records are loaded into the log.

    An inbox overlaps only a small part of the log, so the log is first filtered to the same
    machines and days. The join key is a 128-bit fingerprint, so document numbers are not stored.
    """
    output_columns = ["source", *RECORD_KEY, "path", *PRINT_KEYS]
    derived_columns = {
        "print": row_fingerprint(*PRINT_DEDUP_KEY),
        "machine_day": xxhash64(*MACHINE_KEY, to_date("issued_at")),
        "counted": is_counted(terms),
    }
    decoded = [
        decode_exports(files, lenient).withColumn("source", lit(name))
        for name, files in inboxes.items()
    ]
    valid_records = reduce(lambda acc, df: acc.union(df), decoded).filter(
        isnull("reason")
    )
    records = materialize_as_table(
        valid_records.withColumns(derived_columns).select(
            *output_columns, *derived_columns
        )
    )

    issued_at = col("issued_at")
    min_ts, max_ts = (
        records.agg(agg_fn(issued_at)).scalar() for agg_fn in (F.min, F.max)
    )
    log_in_range = log.filter(
        issued_at.isNull() | ((issued_at >= min_ts) & (issued_at <= max_ts))
    ).withColumns(derived_columns)
    inbox_machine_days = broadcast_if_small(
        materialize(records.select("machine_day").distinct())
    )
    log_lookup = build_lookup(
        log_in_range.join(inbox_machine_days, "machine_day", "left_semi"),
        ["print"],
        count("*").alias("log_rows"),
        F.min("export_id").alias("first_export_id"),
        bool_or("counted").alias("paid"),
    )
    counted_twice = (col("counted") & col("paid")).alias("counted_twice")
    return records.join(log_lookup, "print").select(
        *output_columns, "log_rows", "first_export_id", counted_twice
    )
