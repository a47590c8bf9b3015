"""Reconcile the raw log, the wide ledger and the narrow ledger before payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date, when

from kioskledger.functions.dates import month_of
from kioskledger.functions.labels import form_token
from kioskledger.functions.money import totals
from kioskledger.operators.cleaning import is_counted
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import STANDING_TERMS, Terms


def log_counts(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Count all log rows by machine, document type, day and the ``counted`` flag."""
    return log.groupBy(
        *MACHINE_KEY,
        "doc_type",
        to_date("issued_at").alias("day"),
        is_counted(terms).alias("counted"),
    ).agg(count("*").alias("prints"))


def compare_ledgers(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Outer join the ledgers by machine-day and flag missing or unequal rows as ``mismatched``."""
    amount_cols = ["earned", "payable"]
    left = wide.select(
        *MACHINE_DAY_KEY, "n_total", *[col(c).alias(f"wide_{c}") for c in amount_cols]
    )
    right = narrow.select(
        *MACHINE_DAY_KEY, *[col(c).alias(f"narrow_{c}") for c in amount_cols]
    )
    same_earned, same_payable = (
        col(f"wide_{c}") == col(f"narrow_{c}") for c in amount_cols
    )
    mismatched = coalesce(~(same_earned & same_payable), lit(True))
    return left.join(right, MACHINE_DAY_KEY, "full").withColumn(
        "mismatched", mismatched
    )


def control_totals(counts: DataFrame, comparison: DataFrame) -> DataFrame:
    """Total :func:`log_counts` and :func:`compare_ledgers` by month and flag whether they agree."""
    counted_prints = when(col("counted"), col("prints")).otherwise(0)
    other_prints = when(form_token(col("doc_type")).isNull(), counted_prints).otherwise(
        0
    )
    log_totals = counts.groupBy(month_of("day").alias("month")).agg(
        F.sum("prints").alias("raw_rows"),
        F.sum(counted_prints).alias("counted_prints"),
        F.sum(other_prints).alias("other_prints"),
    )
    ledger_totals = comparison.groupBy(month_of("day").alias("month")).agg(
        F.sum("n_total").alias("ledger_prints"),
        count("narrow_payable").alias("ledger_rows"),
        *totals("wide_payable", "narrow_payable"),
        count_if("mismatched").alias("mismatched_rows"),
    )
    monthly_totals = log_totals.join(ledger_totals, "month", "right").fillna(
        0, ["raw_rows", "counted_prints", "other_prints", "ledger_prints"]
    )
    counts_match = col("counted_prints") == col("ledger_prints") + col("other_prints")
    return monthly_totals.withColumn(
        "balanced", (col("mismatched_rows") == 0) & counts_match
    )
