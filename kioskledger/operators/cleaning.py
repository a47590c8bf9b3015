"""Filter the print log to the rows that count towards settlement."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from kioskledger.functions.dates import month_of
from kioskledger.functions.labels import form_token
from kioskledger.functions.rules import has_keys, is_listed
from kioskledger.schemas import MACHINE_KEY, PERSONAL_COLUMNS
from kioskledger.terms import STANDING_TERMS, Terms
from kioskledger.vocabulary import PLACEHOLDER_DOC_NUMBER


def _is_cancelled(terms: Terms) -> Column:
    return is_listed(col("print_status"), terms.cancelled_statuses)


def _is_test_machine(terms: Terms) -> Column:
    return is_listed(col("machine_code"), terms.excluded_codes)


def is_counted(terms: Terms = STANDING_TERMS) -> Column:
    """Return whether a log row has all keys, is not from a test machine and is not cancelled."""
    return has_keys() & ~_is_test_machine(terms) & ~_is_cancelled(terms)


def issued_between(first_day: date, last_day: date) -> Column:
    """Return an inclusive date range filter that supports Parquet predicate pushdown."""
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (first_day, last_day + timedelta(days=1))
    )
    return (col("issued_at") >= start) & (col("issued_at") < end)


def has_document_number() -> Column:
    """Return whether a log row's document number is neither null nor the placeholder."""
    return col("doc_number").isNotNull() & (col("doc_number") != PLACEHOLDER_DOC_NUMBER)


def drop_cancelled(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Drop cancelled print attempts. Rows without a status are kept."""
    return log.filter(~_is_cancelled(terms))


def drop_test_machines(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Drop prints from test machines."""
    return log.filter(~_is_test_machine(terms))


def drop_null_keys(log: DataFrame) -> DataFrame:
    """Drop rows with a null machine key, document type or timestamp, and add ``day``."""
    return log.filter(has_keys()).withColumn("day", to_date("issued_at"))


def get_counted_prints(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Return the rows that count towards settlement, with ``day`` added. Duplicates are kept."""
    return drop_cancelled(drop_test_machines(drop_null_keys(log), terms), terms)


def get_print_attempts(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Return counted and cancelled prints, with ``day`` and a ``cancelled`` flag added."""
    attempts = drop_test_machines(drop_null_keys(log), terms)
    return attempts.withColumn("cancelled", _is_cancelled(terms))


def drop_personal_data(df: DataFrame) -> DataFrame:
    """Drop PII columns, which identify a person directly or indirectly."""
    return df.drop(*PERSONAL_COLUMNS)


def get_publishable_prints(log: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Return the counted prints for sharing, restricted to an allowlist of non-PII columns."""
    return get_counted_prints(log, terms).select(
        *MACHINE_KEY,
        "doc_type",
        form_token(col("doc_type")).alias("doc_token"),
        "issued_at",
        "day",
        month_of("day").alias("month"),
        "print_status",
    )


def build_cleaning_funnel(
    log: DataFrame, rates: DataFrame, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Count all log rows by month, document type and outcome (the first matching rule)."""
    drop_reason = (
        when(_is_cancelled(terms), "cancelled")
        .when(_is_test_machine(terms), "test_machine")
        .when(~has_keys(), "null_key")
    )
    counts = log.groupBy(
        month_of("issued_at").alias("month"), "doc_type", drop_reason.alias("dropped")
    ).agg(
        count("*").alias("n_rows"),
        to_date(F.min("issued_at")).alias("first_day"),
        to_date(F.max("issued_at")).alias("last_day"),
    )
    rated_types = (
        rates.dropna(subset="rate")
        .select("doc_type", lit("rated").alias("kept"))
        .distinct()
    )
    outcome = coalesce("dropped", "kept", lit("unrated"))
    return counts.join(rated_types, "doc_type", "left").select(
        "month", "doc_type", outcome.alias("outcome"), "n_rows", "first_day", "last_day"
    )
