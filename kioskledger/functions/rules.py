"""Settlement rules shared by all ledgers, analyses and streams.

Contract terms can be passed as Python values or as columns, so that one job can
settle under several sets of terms at once.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    greatest,
    lit,
    weekday,
    when,
)

from kioskledger.functions.money import money
from kioskledger.schemas import PRINT_KEYS

WORKING = "working"
WEEKLY_OFF = "weekly_off"
HOLIDAY = "holiday"
ACTIVE, INACTIVE = "active", "inactive"


def is_listed(value: Column, candidates: Column | Sequence) -> Column:
    """Check whether a value is in a list. Null-safe: a null value or list returns false.

    With a Python list, both the predicate and its negation are pushed down to Parquet scans.
    """
    if isinstance(candidates, Column):
        return coalesce(array_contains(candidates, value), lit(False))
    return value.isNotNull() & value.isin(*candidates)


def has_keys() -> Column:
    """Check that a log row's machine, document type and timestamp keys are all non-null."""
    return reduce(and_, (col(name).isNotNull() for name in PRINT_KEYS))


def commission(print_count: Column, rate: Column) -> Column:
    """Compute the commission for a print count; null if the rate is null."""
    return money(print_count * rate)


def day_status(
    day: Column, is_holiday: Column, weekly_off: Column | Sequence[int]
) -> Column:
    """Classify a day as a weekly day off, holiday or working day, in that order of precedence."""
    return (
        when(is_listed(weekday(day), weekly_off), WEEKLY_OFF)
        .when(is_holiday, HOLIDAY)
        .otherwise(WORKING)
    )


def is_deployed(day: Column, deployment: Column) -> Column:
    """Check whether a day is within a deployment struct's inclusive ``start`` and ``end`` dates.

    A null ``start`` means never deployed and a null ``end`` means not removed yet.
    """
    in_range = day.between(deployment["start"], coalesce(deployment["end"], day))
    return coalesce(in_range, lit(False))


def machine_status(day: Column, deployment: Column) -> Column:
    """Return active or inactive for a day; null for an unregistered site (null deployment)."""
    return when(is_deployed(day, deployment), ACTIVE).when(
        deployment.isNotNull(), INACTIVE
    )


def is_paid() -> Column:
    """Check whether a ledger row is eligible for payment. Unregistered sites count as active."""
    return ~col("machine_status").eqNullSafe(INACTIVE)


def is_guaranteed() -> Column:
    """Check whether the daily minimum applies to a ledger row."""
    return is_paid() & (col("day_status") == WORKING)


def floored_commission(earned: Column, minimum: Column | Decimal) -> Column:
    """Apply the daily minimum to earnings on working days, regardless of deployment."""
    floored = greatest(earned, money(minimum))
    return when(col("day_status") == WORKING, floored).otherwise(earned)


def payable(earned: Column, minimum: Column | Decimal) -> Column:
    """Compute the amount payable: the floored commission, or 0 outside the deployment."""
    return when(is_paid(), floored_commission(earned, minimum)).otherwise(money(0))


def top_up() -> Column:
    """Compute the amount added to a ledger row's earnings to meet the daily minimum."""
    return money(when(is_paid(), col("payable") - col("earned")).otherwise(0))
