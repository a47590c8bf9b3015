"""Forecast daily earnings, and backtest the forecast on the ledger's most recent days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from kioskledger.functions import rules
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import STANDING_TERMS, Terms

_HOLIDAY_DAY_TYPE = 7


def backtest_earnings(
    ledger: DataFrame,
    terms: Terms = STANDING_TERMS,
    horizon: int = 14,
    lookback_days: int = 28,
) -> DataFrame:
    """Forecast the ledger's last ``horizon`` days from the preceding days.

    A forecast is a machine's recent level times the fleet's seasonal factor for that weekday, or
    for holidays. The level is a median over the last ``lookback_days`` training days, so it is
    robust to outages and re-sent exports. It is computed separately for days inside and outside the
    deployment, so a removal date in the registry ends a machine's earnings. ``baseline_earned`` is
    the simple training mean, for comparison.
    """
    earned = col("earned").cast("double")
    is_training = col("training")
    machine_window = Window.partitionBy(*MACHINE_KEY)
    day_type = when(col("day_status") == rules.HOLIDAY, _HOLIDAY_DAY_TYPE).otherwise(
        weekday("day")
    )
    age_days = datediff("period_end", "day")
    with_history = (
        ledger.withColumns({"training": age_days >= horizon, "kind": day_type})
        .withColumn(
            "training_prints",
            F.sum(when(is_training, col("prints"))).over(machine_window),
        )
        .filter(col("training_prints") > 0)
    )
    factors = (
        with_history.filter(is_training & rules.is_paid())
        .groupBy("kind")
        .agg(avg(earned).alias("factor"))
    )
    # Safe to broadcast: there are at most eight day types.
    with_factors = with_history.join(broadcast(factors), "kind", "left")

    is_recent_workday = (
        is_training
        & (age_days < horizon + lookback_days)
        & (col("day_status") == rules.WORKING)
    )
    seasonally_adjusted = when(is_recent_workday, try_divide(earned, "factor"))
    level = median(seasonally_adjusted).over(
        Window.partitionBy(*MACHINE_KEY, rules.is_paid())
    )
    baseline = avg(when(is_training, earned)).over(machine_window)
    fallback = when(rules.is_paid(), baseline).otherwise(0.0)
    forecast = greatest(coalesce(level * col("factor"), fallback), lit(0.0))
    payable = rules.payable(col("forecast_earned"), terms.daily_minimum)
    return (
        with_factors.withColumns(
            {"forecast_earned": forecast, "baseline_earned": baseline}
        )
        .filter(~is_training)
        .withColumn("forecast_payable", payable.cast("double"))
        .select(
            *MACHINE_DAY_KEY,
            "earned",
            "forecast_earned",
            "forecast_payable",
            "baseline_earned"
        )
    )


def evaluate_forecast(backtest: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the baseline."""
    return backtest.agg(
        count("*").alias("machine_days"),
        avg(F.abs(col("forecast_earned") - col("earned"))).alias("model_error"),
        avg(F.abs(col("baseline_earned") - col("earned"))).alias("baseline_error"),
    )
