"""Count and price prints.

Print counts (a *tally*) have the columns ``machine_code``, ``location``, ``doc_type``, ``day`` and
``prints``, and may contain duplicate keys. Both the log (one print per row) and the stored daily
counts fit this schema, so a ledger can be built from either one or from their union.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, concat, lit, when

from kioskledger.functions.money import from_cents, to_cents
from kioskledger.functions.rules import commission
from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.operators.joins import deduplicate_lookup
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import STANDING_TERMS, Contract, Terms
from kioskledger.vocabulary import FORMS

PRINT_COUNT_KEYS = [*MACHINE_KEY, "doc_type", "day"]


def count_prints(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Convert the log to print counts, with one row per counted print."""
    return get_counted_prints(log, terms).select(
        *PRINT_COUNT_KEYS, lit(1).cast("bigint").alias("prints")
    )


def daily_counts(counts: DataFrame) -> DataFrame:
    """Sum prints per machine, document type and day."""
    return counts.groupBy(*PRINT_COUNT_KEYS).agg(F.sum("prints").alias("prints"))


def with_rates(
    df: DataFrame, rates: DataFrame, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Add each row's ``rate`` and ``rate_cents``, which are null for an unrated type."""
    rate_lookup = deduplicate_lookup(rates, ["doc_type"], "rate")
    priced = df.join(
        rate_lookup.withColumn("rate_cents", to_cents(col("rate"))), "doc_type", "left"
    )
    if not terms.reject_unrated:
        return priced
    error_message = concat(lit("no rate for document type "), "doc_type")
    return priced.filter(assert_true(col("rate").isNotNull(), error_message).isNull())


def sum_earnings(print_count: Column) -> Column:
    """Sum print count times rate over the output of :func:`with_rates`; unrated rows earn 0."""
    return from_cents(coalesce(F.sum(print_count * col("rate_cents")), lit(0)))


def price_daily_counts(
    counts: DataFrame, rates: DataFrame, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Add the rate and commission to daily counts; both are null for an unrated type."""
    amount = commission(col("prints"), col("rate"))
    return with_rates(counts, rates, terms).select(
        *PRINT_COUNT_KEYS, "prints", "rate", amount.alias("commission")
    )


def aggregate_daily_earnings(counts: DataFrame, contract: Contract) -> DataFrame:
    """Aggregate ``prints`` and ``earned`` for each machine and day with at least one print."""
    return (
        with_rates(counts, contract.rates, contract.terms)
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            F.sum("prints").alias("prints"), sum_earnings(col("prints")).alias("earned")
        )
    )


def pivot_counts(counts: DataFrame) -> DataFrame:
    """Pivot to one count column per form, for each machine and day with a print of any type."""
    form_counts = [
        F.sum(when(col("doc_type") == title, col("prints")).otherwise(0)).alias(
            f"n_{token}"
        )
        for token, title in FORMS.items()
    ]
    return counts.groupBy(*MACHINE_DAY_KEY).agg(*form_counts)


def find_unrated_types(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the document types that have no rate, with their print counts and date ranges."""
    type_totals = counts.groupBy("doc_type").agg(
        F.sum("prints").alias("prints"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return type_totals.join(rates.dropna(subset="rate"), "doc_type", "left_anti")
