"""Shared input loaders for the queries, using the default contract terms."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.operators.cleaning import get_print_attempts, get_counted_prints
from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import daily_ledger
from kioskledger.sources.tables import Tables
from kioskledger.terms import Contract


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return Tables(spark, data_dir).read(name)


def load_log_and_contract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Contract]:
    """Load the print log and its settlement contract."""
    tables = Tables(spark, data_dir)
    return tables.read("print_log"), tables.contract()


def load_counts_and_contract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Contract]:
    """Load the print counts and their settlement contract."""
    print_log, contract = load_log_and_contract(spark, data_dir)
    return count_prints(print_log), contract


def load_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prints that count towards settlement."""
    return get_counted_prints(table(spark, data_dir, "print_log"))


def load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both counted and cancelled prints from the log."""
    return get_print_attempts(table(spark, data_dir, "print_log"))


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger from the full print log."""
    return daily_ledger(*load_counts_and_contract(spark, data_dir))
