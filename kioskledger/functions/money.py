"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from kioskledger.schemas import MONEY

_MONEY_SQL_TYPE = MONEY.simpleString()


def money(amount: Column | Decimal | int) -> Column:
    """Cast an amount to ``decimal(18,2)``, undoing any widening from decimal arithmetic."""
    return lit(amount).cast(_MONEY_SQL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum an amount across rows as the money type, returning 0 if there are no non-null values."""
    return money(coalesce(F.sum(amount), lit(0)))


def totals(*columns: str) -> list[Column]:
    """Build a :func:`total` aggregate for each column, aliased to the same name."""
    return [total(name).alias(name) for name in columns]


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which sum much faster than wide decimals."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to the money type."""
    return money(cents * lit(Decimal("0.01")))


def row_total(*columns: str) -> Column:
    """Sum the given columns row-wise, treating nulls as 0."""
    return sum(coalesce(name, lit(0)) for name in columns)
