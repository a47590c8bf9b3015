"""Exact and approximate queries on kiosk usage."""

from pyspark.sql import DataFrame, SparkSession

from kioskledger.analysis import activity, documents, sketches
from kioskledger.jobs.models import publish_forecast, publish_risk, publish_segments
from kioskledger.models import expected_prints, padding
from kioskledger.plans.inputs import (
    load_attempts,
    load_ledger,
    load_log_and_contract,
    load_prints,
    table,
)
from kioskledger.storage.scratch import scratch_folder


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more working days paid at the minimum with no prints."""
    return activity.idle_streaks(load_ledger(spark, data_dir))


def unusual_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect working days when a machine's print count is far above or below its rolling median."""
    return activity.detect_daily_print_anomalies(load_ledger(spark, data_dir))


def machine_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each machine's location history from its prints."""
    return activity.machine_location_periods(load_prints(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load and cancellations by site, weekday and hour, for planning service visits."""
    return activity.hourly_load_profile(load_attempts(spark, data_dir))


def cancel_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its first reprint within 24 hours, if any."""
    return documents.match_cancellations_to_reprints(load_attempts(spark, data_dir))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicant counts per site and fleet-wide, monthly and overall."""
    return sketches.distinct_applicants(load_prints(spark, data_dir))


def approx_earned_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily earnings quantiles for comparison with the guaranteed minimum."""
    return sketches.earned_quantiles(load_ledger(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of print records, to decide when a month can be closed."""
    return sketches.arrival_lag(load_prints(spark, data_dir))


def frequent_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants who account for at least 0.1% of all valid prints."""
    return sketches.frequent_applicants(load_prints(spark, data_dir))


def expected_prints_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's expected daily prints from its volume and daily fleet activity."""
    return expected_prints.estimate_expected_prints(load_ledger(spark, data_dir))


def earned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast earnings for the ledger's last two weeks from earlier weeks and report the error."""
    output = publish_forecast(
        *load_log_and_contract(spark, data_dir), scratch_folder(spark, "forecast")
    )
    return output.read("forecast").drop("baseline_earned")


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four segments by hourly usage and summarize each segment."""
    log_df = table(spark, data_dir, "print_log")
    return (
        publish_segments(log_df, scratch_folder(spark, "segments"))
        .read("segments")
        .drop("profile")
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation risk model and evaluate its ranking on the last two weeks."""
    log_df = table(spark, data_dir, "print_log")
    return publish_risk(log_df, scratch_folder(spark, "risk")).read("risk")


def padded_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by signs of artificially inflated print activity."""
    return padding.compute_padding_scores(
        load_prints(spark, data_dir), table(spark, data_dir, "rate_card")
    )
