"""Ledger, total, statement and report queries over the print log."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.jobs.ingest import publish_clean_prints
from kioskledger.jobs.month_close import close_months
from kioskledger.jobs.settlement import publish_ledger
from kioskledger.jobs.statement_files import log_fleet_total
from kioskledger.operators import calendar, cleaning, counts, ledger, report, statements
from kioskledger.operators.ordering import with_global_row_number
from kioskledger.plans.inputs import (
    load_ledger,
    load_log_and_contract,
    load_prints,
    table,
    load_counts_and_contract,
)
from kioskledger.schemas import MACHINE_DAY_KEY
from kioskledger.sinks.csv_files import (
    write_ledger_csv,
    write_statements,
    write_summary,
)
from kioskledger.sinks.pages import write_html_pages
from kioskledger.sources.ledger_csv import read_ledger_csv
from kioskledger.sources.tables import Tables
from kioskledger.storage.scratch import materialize, scratch_folder
from kioskledger.storage.store import publishing


def clean_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid prints, partitioned by month and with personal data removed."""
    log_df = Tables(spark, data_dir).checked("print_log")
    return publish_clean_prints(log_df, scratch_folder(spark, "clean-prints")).read(
        "prints"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by outcome: the exclusion reason, or whether the document type has a rate."""
    tables = Tables(spark, data_dir)
    return cleaning.build_cleaning_funnel(
        tables.read("print_log"), tables.read("rate_card")
    )


def priced_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate print counts and commission by machine, document type and day."""
    counts_df, contract = load_counts_and_contract(spark, data_dir)
    return counts.price_daily_counts(counts.daily_counts(counts_df), contract.rates)


def daily_earned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prints and earnings by machine and day, without idle days or the daily minimum."""
    return counts.aggregate_daily_earnings(*load_counts_and_contract(spark, data_dir))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot print counts by form type, with one row per machine and day with prints."""
    return counts.pivot_counts(counts.count_prints(table(spark, data_dir, "print_log")))


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the settlement period's calendar, with day statuses and English and Arabic labels."""
    holidays_df = table(spark, data_dir, "public_holidays")
    return calendar.build_business_calendar(load_prints(spark, data_dir), holidays_df)


def narrow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish earned and payable amounts per machine and day, with data quality warnings."""
    output = publish_ledger(
        *load_log_and_contract(spark, data_dir), scratch_folder(spark, "ledger")
    )
    return output.read("ledger").drop("month")


def wide_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger with print count and commission columns for each form type."""
    return ledger.wide_ledger(*load_counts_and_contract(spark, data_dir))


def floored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily minimum regardless of deployment and report the difference from payable."""
    return ledger.build_floored_ledger(load_ledger(spark, data_dir))


def contracted_fleet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger for full months, including registered sites with no prints."""
    return ledger.build_contracted_fleet_ledger(
        *load_counts_and_contract(spark, data_dir)
    )


def machine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary sheet with each machine's total payable for the period."""
    summary_df = statements.build_summary_sheet(load_ledger(spark, data_dir))
    with publishing(spark, scratch_folder(spark, "summary")) as staging:
        write_summary(summary_df, staging.new_folder("summary"))
    return summary_df


def machine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a statement for each machine, with daily rows followed by a total row."""
    ledger_df = materialize(
        load_ledger(spark, data_dir).select(*statements.STATEMENT_INPUT_COLUMNS)
    )
    with publishing(spark, scratch_folder(spark, "statements")) as staging:
        write_statements(ledger_df, staging.new_folder("statements"))
    return statements.build_machine_statements(ledger_df)


def fleet_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's grand total and period, warning if the period spans multiple months."""
    total_df = materialize(statements.fleet_total(load_ledger(spark, data_dir)))
    log_fleet_total(total_df.first())
    return total_df


def month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each month in the log independently and return monthly totals per machine."""
    output_dir = scratch_folder(spark, "closed-months")
    return close_months(*load_log_and_contract(spark, data_dir), output_dir).read(
        "totals"
    )


def arabic_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide ledger with Arabic status labels and row numbers in report order."""
    return report.build_report_rows(*load_counts_and_contract(spark, data_dir))


def html_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide ledger as right-to-left HTML, one page per location and month."""
    html_rows_df = report.render_html_rows(materialize(wide_ledger(spark, data_dir)))
    with publishing(spark, scratch_folder(spark, "report")) as staging:
        write_html_pages(html_rows_df, staging.new_folder("report"))
    return report.render_html_statements(html_rows_df)


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as CSV for accounting, read it back and number rows by machine and day."""
    csv_dir = f"{scratch_folder(spark, 'accounting')}/ledger"
    write_ledger_csv(
        ledger.select_narrow_columns(load_ledger(spark, data_dir)), csv_dir
    )
    loaded_df = read_ledger_csv(spark, csv_dir)
    return with_global_row_number(loaded_df, *MACHINE_DAY_KEY).select(
        "position", *loaded_df.columns
    )
