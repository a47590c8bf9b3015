"""Build the business calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from kioskledger.functions.dates import day_label, date_range, month_label, weekday_name
from kioskledger.functions.rules import day_status
from kioskledger.terms import STANDING_TERMS, Terms
from kioskledger.vocabulary import ARABIC_WEEKDAYS


def date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the min and max ``day`` as ``period_start`` and ``period_end``."""
    return df.agg(F.min("day").alias("period_start"), F.max("day").alias("period_end"))


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Explode period bounds into one row per ``day``."""
    return bounds.select(explode(date_range("period_start", "period_end")).alias("day"))


def with_day_status(
    df: DataFrame, holidays: DataFrame, weekly_off: Column | Sequence[int]
) -> DataFrame:
    """Add ``is_holiday`` and ``day_status`` for each row's ``day``."""
    holiday_flags = holidays.select("day", lit(True).alias("is_holiday")).distinct()
    is_holiday = col("is_holiday").isNotNull()
    return df.join(holiday_flags, "day", "left").withColumns(
        {
            "is_holiday": is_holiday,
            "day_status": day_status(col("day"), is_holiday, weekly_off),
        }
    )


def build_business_calendar(
    prints: DataFrame, holidays: DataFrame, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Return every date from the first print to the last, with its day status and labels."""
    days = calendar_days(date_bounds(prints))
    return with_day_status(days, holidays, terms.weekly_off).select(
        "day",
        day_label("day").alias("day_label"),
        month_label("day").alias("month_label"),
        weekday_name("day").alias("day_name"),
        weekday_name("day", ARABIC_WEEKDAYS).alias("day_name_ar"),
        "is_holiday",
        "day_status",
    )
