"""Decompose print volume into per-machine effects and fleet-wide day effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from kioskledger.functions import rules
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize

_DATE_RANGE_COLUMNS = ["first_day", "last_day"]


def estimate_expected_prints(ledger: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate ``expected`` prints for each paid machine-day by iterative proportional fitting.

    Each iteration scales the values to match the machine totals, then the daily totals. A machine
    is paid over one contiguous date range, and machines with the same range stay proportional to
    each other. They are therefore fitted as one pool, so the iterations run on a table whose size
    depends on the calendar rather than on the number of machines.
    """
    machine_window = Window.partitionBy(*MACHINE_KEY)
    paid_days = materialize(
        ledger.filter(rules.is_paid()).select(
            *MACHINE_DAY_KEY,
            "prints",
            F.sum("prints").over(machine_window).alias("machine_prints"),
            F.min("day").over(machine_window).alias("first_day"),
            F.max("day").over(machine_window).alias("last_day"),
        )
    )
    pool_days = paid_days.groupBy(*_DATE_RANGE_COLUMNS, "day").agg(
        F.sum("prints").alias("observed")
    )
    pool_window = Window.partitionBy(*_DATE_RANGE_COLUMNS)
    day_window = Window.partitionBy("day")
    pool_days = pool_days.withColumn("pool_prints", F.sum("observed").over(pool_window))

    fitted = pool_days.withColumn("fitted", lit(1.0))
    for window in (pool_window, day_window) * iterations:
        scale = try_divide(F.sum("observed").over(window), F.sum("fitted").over(window))
        fitted = fitted.withColumn("fitted", col("fitted") * coalesce(scale, lit(0.0)))

    share_of_pool = coalesce(try_divide("machine_prints", "pool_prints"), lit(0.0))
    return paid_days.join(
        broadcast_if_small(materialize(fitted)), [*_DATE_RANGE_COLUMNS, "day"]
    ).select(
        *MACHINE_DAY_KEY, "prints", (col("fitted") * share_of_pool).alias("expected")
    )
