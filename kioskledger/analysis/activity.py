"""Machine usage over time: idle streaks, daily anomalies, relocations and hourly load.

All window functions run on daily or hour-of-week aggregates, never on individual prints.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    get,
    hour,
    lag,
    sort_array,
    struct,
    weekday,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.money import totals
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY


def idle_streaks(ledger: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of guaranteed days with no prints. Days off neither end nor extend a streak."""
    running_active_days = count_if(col("prints") > 0).over(
        Window.partitionBy(*MACHINE_KEY).orderBy("day")
    )
    streaks = (
        ledger.filter(rules.is_guaranteed())
        .withColumn("streak", running_active_days)
        .filter(col("prints") == 0)
        .groupBy(*MACHINE_KEY, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("idle_days"),
            *totals("payable"),
        )
    )
    return streaks.filter(col("idle_days") >= min_days).drop("streak")


def detect_daily_print_anomalies(
    ledger: DataFrame, lookback_days: int = 15, factor: int = 3, margin: int = 20
) -> DataFrame:
    """Find guaranteed days whose prints deviate from the rolling median by a factor and margin."""
    lookback_window = (
        Window.partitionBy(*MACHINE_KEY).orderBy("day").rowsBetween(-lookback_days, -1)
    )
    prints, median = col("prints"), col("usual")
    direction = when(
        (prints >= factor * median) & (prints >= median + margin), "high"
    ).when((median >= factor * prints) & (median >= prints + margin), "low")
    return (
        ledger.filter(rules.is_guaranteed())
        .withColumn("recent", collect_list("prints").over(lookback_window))
        .filter(array_size("recent") == lookback_days)
        .withColumn("usual", get(sort_array("recent"), lookback_days // 2))
        .select(*MACHINE_DAY_KEY, "prints", "usual", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def machine_location_periods(prints: DataFrame) -> DataFrame:
    """Group each machine code's consecutive printing days into periods by busiest location."""
    busiest_location = F.min(struct(-col("count"), "location"))["location"]
    daily_locations = (
        prints.groupBy(*MACHINE_DAY_KEY)
        .count()
        .groupBy("machine_code", "day")
        .agg(busiest_location.alias("location"))
    )
    code_window = Window.partitionBy("machine_code").orderBy("day")
    return (
        daily_locations.withColumn(
            "moved", ~col("location").eqNullSafe(lag("location").over(code_window))
        )
        .withColumn("stay_no", count_if("moved").over(code_window))
        .groupBy("machine_code", "stay_no", "location")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("printing_days"),
        )
    )


def hourly_load_profile(attempts: DataFrame) -> DataFrame:
    """Count attempts and cancellations by location, weekday and hour, with the single-day peak."""
    hourly_counts = attempts.groupBy(
        "location", "day", hour("issued_at").alias("hour_no")
    ).agg(count("*").alias("attempts"), count_if("cancelled").alias("cancelled"))
    profile = hourly_counts.groupBy(
        "location", weekday("day").alias("weekday_no"), "hour_no"
    ).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("cancelled").alias("cancelled"),
        F.max("attempts").alias("peak"),
    )
    location_total = F.sum("attempts").over(Window.partitionBy("location"))
    return profile.withColumn("load_share", col("attempts") / location_total)
