"""Model the probability that an attempt is cancelled, and backtest it on the most recent days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    floor,
    hour,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
)

from kioskledger.schemas import MACHINE_KEY
from kioskledger.storage.scratch import materialize

_RISK_KEYS = [*MACHINE_KEY, "doc_type", "hour_no"]
_FACTORS = (MACHINE_KEY, ["doc_type"], ["hour_no"])


def backtest_risk(
    attempts: DataFrame, holdout_days: int = 14, prior_attempts: float = 50.0
) -> DataFrame:
    """Predict holdout ``risk`` per machine, document type and hour, training on the earlier days.

    The fleet's cancellation odds are multiplied by one odds ratio each for the machine, document
    type and hour. Each ratio is shrunk towards 1 by ``prior_attempts`` pseudo-observations at the
    fleet's rate, so rare values have little effect and unseen values have none.
    """
    hourly_counts = materialize(
        attempts.withColumn("hour_no", hour("issued_at"))
        .groupBy(*_RISK_KEYS, "day")
        .agg(count("*").alias("attempts"), count_if("cancelled").alias("cancelled"))
    )
    is_holdout = (
        datediff(hourly_counts.agg(F.max("day")).scalar(), "day") < holdout_days
    )
    training = hourly_counts.filter(~is_holdout)
    attempt_count = F.sum("attempts")
    cancelled_count = F.sum("cancelled")
    total_attempts, total_cancelled = training.agg(
        attempt_count, cancelled_count
    ).first()
    fleet_rate = ((total_cancelled or 0) + 1) / ((total_attempts or 0) + 2)
    fleet_odds = fleet_rate / (1 - fleet_rate)

    smoothed_odds = (cancelled_count + prior_attempts * fleet_rate) / (
        attempt_count - cancelled_count + prior_attempts * (1 - fleet_rate)
    )
    scored = (
        hourly_counts.filter(is_holdout)
        .groupBy(*_RISK_KEYS)
        .agg(
            attempt_count.alias("attempts"),
            cancelled_count.alias("cancelled"),
            lit(fleet_odds).alias("odds"),
        )
    )
    for factor in _FACTORS:
        odds_ratios = training.groupBy(*factor).agg(
            (smoothed_odds / fleet_odds).alias("ratio")
        )
        adjusted_odds = col("odds") * coalesce("ratio", lit(1.0))
        scored = (
            scored.join(odds_ratios, factor, "left")
            .withColumn("odds", adjusted_odds)
            .drop("ratio")
        )
    capped_odds = least(col("odds"), lit(1e9))
    return scored.select(
        *_RISK_KEYS,
        "attempts",
        "cancelled",
        (capped_odds / (1 + capped_odds)).alias("risk"),
    )


def compute_auc(scored: DataFrame, num_buckets: int = 1_000) -> DataFrame:
    """Return one row with the attempt count and the ROC ``auc`` of the risk scores.

    AUC is the probability that a cancelled attempt outranks a non-cancelled one, with ties counting
    as half. Scores are sorted within narrow buckets, so only the bucket totals need a global sort.
    """
    counts_by_risk = scored.groupBy("risk").agg(
        floor(col("risk") * num_buckets).alias("band"),
        F.sum("cancelled").cast("double").alias("failed"),
        F.sum(col("attempts") - col("cancelled")).cast("double").alias("passed"),
    )
    cumulative_negatives = F.sum("passed").over(
        Window.partitionBy("band").orderBy("risk")
    )
    bucket_totals = (
        counts_by_risk.withColumn(
            "wins", col("failed") * (cumulative_negatives - col("passed") / 2)
        )
        .groupBy("band")
        .agg(*[F.sum(name).alias(name) for name in ("wins", "failed", "passed")])
    )
    sorted_buckets = sort_array(collect_list(struct("band", "failed", "passed")))
    cross_bucket_wins = aggregate(
        sorted_buckets,
        struct(lit(0.0).alias("wins"), lit(0.0).alias("below")),
        lambda acc, bucket: struct(
            (acc["wins"] + bucket["failed"] * acc["below"]).alias("wins"),
            (acc["below"] + bucket["passed"]).alias("below"),
        ),
    )["wins"]
    pair_count = F.sum("failed") * F.sum("passed")
    return bucket_totals.agg(
        F.sum(col("failed") + col("passed")).cast("bigint").alias("attempts"),
        try_divide(F.sum("wins") + cross_bucket_wins, pair_count).alias("auc"),
    )
