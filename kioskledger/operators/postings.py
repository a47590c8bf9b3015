"""Track each export file's contribution to a ledger.

A *posting* is a print count row with its source file and ``earned`` amount. The source file is
null for prints that come from the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kioskledger.functions.dates import month_of
from kioskledger.functions.money import money, totals
from kioskledger.functions.rules import commission
from kioskledger.operators.counts import PRINT_COUNT_KEYS, with_rates
from kioskledger.schemas import EXPORT_FILES, FILE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import Contract


def build_postings(counts: DataFrame, contract: Contract) -> DataFrame:
    """Price daily counts and add ``month``, filling any missing file key columns with null."""
    missing_cols = [name for name in FILE_KEY if name not in counts.columns]
    null_cols = {
        name: lit(None).cast(EXPORT_FILES[name].dataType) for name in missing_cols
    }
    earned = coalesce(commission(col("prints"), col("rate")), money(0)).alias("earned")
    priced = with_rates(counts.withColumns(null_cols), contract.rates, contract.terms)
    return priced.select(
        *FILE_KEY, *PRINT_COUNT_KEYS, "prints", earned, month_of("day").alias("month")
    )


def reverse_postings(postings: DataFrame) -> DataFrame:
    """Return reversal postings, with ``prints`` and ``earned`` negated."""
    return postings.withColumns({name: -col(name) for name in ("prints", "earned")})


def net_postings(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``prints`` and ``earned`` per machine and day, dropping rows where both net to zero."""
    net_totals = postings.groupBy(*extra_keys, *MACHINE_DAY_KEY).agg(
        F.sum("prints").alias("prints"), *totals("earned")
    )
    return net_totals.filter((col("prints") != 0) | (col("earned") != 0))
