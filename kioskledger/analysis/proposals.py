"""Compare settlements of the same log under multiple sets of contract terms."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, max_by, posexplode, to_date

from kioskledger.functions.money import to_cents, totals
from kioskledger.functions.rules import has_keys, is_listed
from kioskledger.operators.calendar import with_day_status
from kioskledger.operators.counts import sum_earnings
from kioskledger.operators.deployment import deployment_interval
from kioskledger.operators.joins import deduplicate_lookup
from kioskledger.operators.ledger import with_machine_status, with_payable
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.operators.timelines import fill_idle_days, build_machine_timelines
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY, REGISTRY_KEY


def proposed_rates(proposals: DataFrame) -> DataFrame:
    """Return the rate per proposal and document type, using the last complete ``rates`` entry."""
    entries = proposals.select("terms_id", posexplode("rates").alias("place", "entry"))
    return (
        entries.select("terms_id", "place", "entry.*")
        .dropna(subset=["doc_type", "rate"])
        .groupBy("terms_id", "doc_type")
        .agg(to_cents(max_by("rate", "place")).alias("rate_cents"))
    )


def compare_terms(
    log: DataFrame,
    registry: DataFrame,
    holidays: DataFrame,
    proposals: DataFrame,
    at_once: int = 32,
) -> DataFrame:
    """Compute each machine's days, earnings and amount payable for each ``contract_terms`` row.

    The log is scanned and aggregated once. The counts are partitioned by machine before being
    replicated per proposal, so extra proposals add no scans or shuffles of the daily counts.
    Proposals are settled in batches of ``at_once``, which limits the row fan-out per task.
    """
    status_counts = (
        log.filter(has_keys())
        .groupBy(
            *MACHINE_KEY, "doc_type", "print_status", to_date("issued_at").alias("day")
        )
        .agg(count("*").alias("prints"))
    )
    counts = repartition_for_explode(status_counts, *MACHINE_KEY)
    terms_ids = (row.terms_id for row in proposals.select("terms_id").toLocalIterator())
    batches = list(batched(terms_ids, at_once)) or [()]
    results = [
        _settle_proposals(ids, counts, registry, holidays, proposals) for ids in batches
    ]
    return reduce(DataFrame.unionByName, results)


def _settle_proposals(
    terms_ids: tuple[int, ...],
    counts: DataFrame,
    registry: DataFrame,
    holidays: DataFrame,
    proposals: DataFrame,
) -> DataFrame:
    is_cancelled = is_listed(col("print_status"), col("cancelled_statuses"))
    is_excluded = is_listed(col("machine_code"), col("excluded_codes"))
    daily_earnings = (
        counts.withColumn(
            "terms_id", explode(lit(list(terms_ids)).cast("array<bigint>"))
        )
        .join(
            proposals.select("terms_id", "cancelled_statuses", "excluded_codes"),
            "terms_id",
        )
        .filter(~is_cancelled & ~is_excluded)
        .join(proposed_rates(proposals), ["terms_id", "doc_type"], "left")
        .groupBy("terms_id", *MACHINE_DAY_KEY)
        .agg(sum_earnings(col("prints")).alias("earned"))
    )
    deployments = registry.withColumn("deployment", deployment_interval())
    timelines = (
        build_machine_timelines(daily_earnings, scope=["terms_id"])
        .join(
            proposals.select("terms_id", "category", "daily_minimum", "weekly_off"),
            "terms_id",
        )
        .join(
            deduplicate_lookup(deployments, REGISTRY_KEY, "deployment"),
            REGISTRY_KEY,
            "left",
        )
    )
    machine_days = with_day_status(
        fill_idle_days(timelines), holidays, col("weekly_off")
    )
    ledger = with_payable(with_machine_status(machine_days), col("daily_minimum"))
    return ledger.groupBy("terms_id", *MACHINE_KEY).agg(
        count("*").alias("days"), *totals("earned", "payable")
    )
