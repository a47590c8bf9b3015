"""Score machines for signs of activity fabricated to inflate commission.

Each of the four signals is a share of a machine's prints: ``rush`` for bursts that the daily volume
does not explain; ``repeat_documents`` and ``repeat_applicants`` for duplicates on the same machine;
and ``top_rate`` for the highest-rate forms. A high score warrants an audit but does not prove fraud.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    percentile,
    sqrt,
    struct,
    to_date,
    when,
    xxhash64,
)

from kioskledger.functions.dates import slot_start
from kioskledger.operators.cleaning import has_document_number
from kioskledger.operators.counts import with_rates
from kioskledger.operators.ordering import with_global_row_number
from kioskledger.schemas import MACHINE_KEY
from kioskledger.storage.scratch import materialize

SIGNALS = ("rush", "repeat_documents", "repeat_applicants", "top_rate")

_OPEN_MINUTES_PER_DAY = 8 * 60
_MIN_SPREAD = 0.02
_HALF_WEIGHT_PRINTS = 30


def compute_padding_scores(prints: DataFrame, rates: DataFrame) -> DataFrame:
    """Rank all machines by how far their signals exceed the fleet baseline.

    Each signal uses the lower bound of its 95% confidence interval, which discounts small samples.
    Its excess over the fleet median is scaled by the spread between the median and the 90th
    percentile; ``score`` sums the four excesses. The percentiles weight each machine by a saturating
    function of its print count, so that neither tiny machines nor a single huge one dominate them.
    """
    signal_counts = materialize(_count_signals(prints, rates))
    shares = {name: col(name) / col("prints") for name in SIGNALS}
    weight = ceil(100 * col("prints") / (col("prints") + _HALF_WEIGHT_PRINTS))
    percentiles = [
        percentile(F.round(s, 3), [0.5, 0.9], weight).alias(n)
        for n, s in shares.items()
    ]
    baselines = signal_counts.agg(struct(*percentiles))

    def compute_excess(name: str) -> Column:
        median = col("norms")[name][0]
        p90 = col("norms")[name][1]
        deviation = _wilson_lower_bound(shares[name], col("prints")) - median
        return greatest(deviation / greatest(p90 - median, lit(_MIN_SPREAD)), lit(0.0))

    top_signal = greatest(
        *[
            struct(compute_excess(name).alias("excess"), lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    scored = signal_counts.withColumn("norms", baselines.scalar()).select(
        *MACHINE_KEY,
        "prints",
        *[share.alias(f"{name}_share") for name, share in shares.items()],
        sum(map(compute_excess, SIGNALS)).alias("score"),
        when(top_signal["excess"] > 0, top_signal["name"]).alias("main_signal"),
    )
    return with_global_row_number(scored, desc("score"), *MACHINE_KEY, name="place")


def _wilson_lower_bound(share: Column, trials: Column, z: float = 1.96) -> Column:
    margin = z * sqrt((share * (1 - share) + z**2 / (4 * trials)) / trials)
    return (share + z**2 / (2 * trials) - margin) / (1 + z**2 / trials)


def _count_signals(prints: DataFrame, rates: DataFrame) -> DataFrame:
    """Count each machine's distinct ``prints`` and how many of them show each signal.

    Duplicate rows are dropped because they come from the data deliveries rather than the kiosk.
    """
    document_hash = when(has_document_number(), xxhash64("doc_number"))
    applicant_hash = when(col("applicant").isNotNull(), xxhash64("applicant"))
    distinct_prints = (
        with_rates(prints, rates)
        .select(
            *MACHINE_KEY,
            "issued_at",
            (col("rate") == rates.agg(F.max("rate")).scalar()).alias("is_top_rate"),
            document_hash.alias("document"),
            applicant_hash.alias("person"),
        )
        .distinct()
    )
    minute = slot_start(col("issued_at"), minutes=1).alias("minute")
    minute_counts = distinct_prints.groupBy(*MACHINE_KEY, minute).agg(
        count("*").alias("prints"), count_if("is_top_rate").alias("top_rate")
    )
    machine_day_window = Window.partitionBy(*MACHINE_KEY, to_date("minute"))
    mean_per_minute = F.sum("prints").over(machine_day_window) / _OPEN_MINUTES_PER_DAY
    is_burst = col("prints") > 2 + mean_per_minute + 3 * sqrt(mean_per_minute)
    machine_counts = (
        minute_counts.withColumn("rush", when(is_burst, col("prints")).otherwise(0))
        .groupBy(*MACHINE_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("prints", "rush", "top_rate")])
    )
    duplicate_counts = distinct_prints.groupBy(*MACHINE_KEY).agg(
        _count_duplicates("document").alias("repeat_documents"),
        _count_duplicates("person").alias("repeat_applicants"),
    )
    return machine_counts.join(duplicate_counts, MACHINE_KEY)


def _count_duplicates(column: str) -> Column:
    """Return an aggregate expression that counts duplicate values.

    The distinct count is exact because approximation error would be mistaken for duplicates.
    """
    return count(column) - count_distinct(column)
