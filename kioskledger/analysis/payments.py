"""Reconcile payments against the amounts payable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnull, when

from kioskledger.functions.dates import month_of
from kioskledger.functions.money import money, total, totals
from kioskledger.schemas import MACHINE_KEY


def payment_balances(restated: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``payable``, ``paid``, ``balance`` and a ``finding`` status per month and machine.

    ``restated`` contains the closed months with their later adjustments. Every transfer is counted
    under the month, code and location entered by the payer, even if null. Balances are not netted
    across rows. The inputs are unioned and aggregated rather than joined, so machines with many
    transfers are partially aggregated before the shuffle.
    """
    transfers = payments.select(
        month_of("month").alias("month"), *MACHINE_KEY, "amount", "paid_at"
    )
    combined = restated.unionByName(transfers, allowMissingColumns=True)
    is_transfer = isnull("payable")
    monthly_totals = combined.groupBy("month", *MACHINE_KEY).agg(
        *totals("payable_at_close", "adjustment", "payable"),
        count_if(is_transfer).alias("payments"),
        total("amount").alias("paid"),
        F.max("paid_at").alias("last_paid_at"),
        bool_and(is_transfer).alias("unmatched"),
    )
    paid = col("paid")
    balance = money(col("payable") - paid)
    finding = (
        when(col("unmatched"), "unmatched")
        .when(balance == 0, "settled")
        .when(paid == col("payable_at_close"), "adjustment_open")
        .when(paid == 0, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return monthly_totals.withColumns({"balance": balance, "finding": finding}).drop(
        "unmatched"
    )


def outstanding_totals(balances: DataFrame) -> DataFrame:
    """Return one row with the ``still_due`` and ``overpaid`` totals, without netting them."""
    balance = col("balance")
    return balances.agg(
        total(when(balance > 0, balance)).alias("still_due"),
        total(when(balance < 0, -balance)).alias("overpaid"),
    )
