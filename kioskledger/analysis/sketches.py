"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from kioskledger.functions import rules
from kioskledger.functions.dates import month_of, seconds_between

# Pre-aggregate fleet-wide sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 512


def distinct_applicants(prints: DataFrame, precision: int = 14) -> DataFrame:
    """Count prints and estimate distinct applicants per site and month, site, month and overall.

    One HyperLogLog sketch is built per site and month, then merged for the coarser groups. The
    default precision has a standard error of 0.8%, and is nearly exact for small groups.
    """
    # HLL sketches ignore empty strings, so hash the values first to include them in the count.
    applicant_hash = when(col("applicant").isNotNull(), xxhash64("applicant"))
    site_months = prints.groupBy("location", month_of("day").alias("month")).agg(
        count("*").alias("prints"),
        hll_sketch_agg(applicant_hash, precision).alias("people"),
    )
    scopes = lit(["site_month", "site", "fleet_month", "fleet"])
    groups = site_months.cube("location", "month").agg(
        get(scopes, grouping_id().cast("int")).alias("scope"),
        F.sum("prints").alias("prints"),
        hll_sketch_estimate(hll_union_agg("people")).alias("applicants"),
    )
    return groups.select("scope", "location", "month", "prints", "applicants")


def _percentiles(column: str, percents: Sequence[int], accuracy: int) -> Column:
    """Aggregate a column into a percentile-to-value map, with rank error of at most 1/accuracy."""
    values = percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    return map_from_arrays(lit(list(percents)), values)


def earned_quantiles(
    ledger: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate daily earnings percentiles for paid machines, per month and day status."""
    groups = (
        ledger.filter(rules.is_paid())
        .groupBy(month_of("day").alias("month"), "day_status")
        .agg(
            count("*").alias("machine_days"),
            _percentiles("earned", percents, accuracy).alias("percentiles"),
        )
    )
    percentile_rows = groups.select("*", explode("percentiles").alias("pct", "earned"))
    return percentile_rows.select(
        "month", "day_status", "pct", "machine_days", "earned"
    )


def arrival_lag(
    prints: DataFrame,
    percents: Sequence[int] = (50, 90, 95, 99),
    sketch_size: int = 8_192,
) -> DataFrame:
    """Estimate percentiles of issue-to-arrival lag in seconds, per site and fleet-wide.

    Fleet-wide rows have a null location. KLL sketches are merged in stages so that no single task
    receives every sketch for the fleet or a skewed site. With the default sketch size, rank error
    is below 0.04 percentage points at 99% confidence.
    """
    lag = seconds_between(col("issued_at"), col("received_at"))
    salt = (spark_partition_id() % _MERGE_GROUPS).alias("share")
    partial_sketches = prints.groupBy("location", salt).agg(
        kll_sketch_agg_bigint(lag, sketch_size).alias("lags")
    )
    merged_sketch = kll_merge_agg_bigint("lags", sketch_size).alias("lags")
    site_and_salt_groups = partial_sketches.groupingSets(
        [["location"], ["share"]], "location", "share"
    )
    groups = (
        site_and_salt_groups.agg(merged_sketch).groupBy("location").agg(merged_sketch)
    )

    values = kll_sketch_get_quantile_bigint(
        "lags", lit([pct / 100 for pct in percents])
    )
    percentile_rows = groups.select(
        "location",
        kll_sketch_get_n_bigint("lags").alias("prints"),
        explode(map_from_arrays(lit(list(percents)), values)).alias(
            "pct", "lag_seconds"
        ),
    )
    return percentile_rows.select("location", "pct", "prints", "lag_seconds")


def frequent_applicants(prints: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find applicants with at least ``min_share`` of the prints, using a frequent-items sketch.

    Raw applicant names are not shuffled. Counts are never underestimated, and are overestimated by
    less than a quarter of the threshold, so there are no false negatives.
    """
    max_items_tracked = lit(round(12 / min_share))
    partial_sketches = (
        prints.filter(col("applicant").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("named_prints"),
            call_function(
                "approx_top_k_accumulate", col("applicant"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    fleet_sketch = partial_sketches.groupBy(lit("fleet")).agg(
        F.sum("named_prints").alias("named_prints"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_applicants = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share))
    )
    return (
        fleet_sketch.select(
            "named_prints", inline(top_applicants).alias("applicant", "prints")
        )
        .filter(col("prints") / col("named_prints") >= min_share)
        .drop("named_prints")
    )
