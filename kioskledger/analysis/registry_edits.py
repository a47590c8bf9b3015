"""Calculate the payment impact of deployment date edits and suggest corrections from the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    least,
    lit,
    struct,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.money import from_cents, money, to_cents
from kioskledger.operators.deployment import (
    deployment_interval,
    get_deployments,
    filter_by_category,
    with_deployment,
)
from kioskledger.operators.joins import build_lookup
from kioskledger.operators.registry import with_adjacent_version
from kioskledger.schemas import REGISTRY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.terms import Contract


def registry_edit_impact(
    ledger: DataFrame, records: DataFrame, contract: Contract
) -> DataFrame:
    """Return the adjustment for each saved edit that changed a location's payable amount.

    Amounts cover the ledger's period, and a location's first edit is compared with the contract's
    registry. The ledger is pre-aggregated to the amount payable per location and day if deployed,
    which avoids rerunning settlement for each edit.
    """
    terms = contract.terms
    cents_if_deployed = to_cents(
        rules.floored_commission(col("earned"), terms.daily_minimum)
    )
    daily_amounts = ledger.groupBy("location", "day").agg(
        F.sum(cents_if_deployed).alias("cents")
    )
    amounts_by_location = build_lookup(
        daily_amounts, ["location"], collect_list(struct("day", "cents")).alias("days")
    )

    def calculate_payable(deployment: Column) -> Column:
        def add_daily_amount(acc: Column, entry: Column) -> Column:
            is_paid = deployment.isNull() | rules.is_deployed(entry["day"], deployment)
            return acc + when(is_paid, entry["cents"]).otherwise(0)

        return from_cents(aggregate("days", lit(0).cast("bigint"), add_daily_amount))

    versions = filter_by_category(records, terms.category).select(
        *REGISTRY_KEY, "version_id", "saved_at", deployment_interval().alias("after")
    )
    version_pairs = with_adjacent_version(versions, "before", "after")
    edits = (
        with_deployment(version_pairs, contract.registry, terms.category)
        .withColumn("before", coalesce("before", "deployment"))
        .filter(~col("after").eqNullSafe(col("before")))
    )
    edit_amounts = edits.join(amounts_by_location, "location").select(
        "location",
        "version_id",
        "saved_at",
        calculate_payable(col("before")).alias("old_payable"),
        calculate_payable(col("after")).alias("payable"),
    )
    adjustment = money(col("payable") - col("old_payable"))
    return edit_amounts.withColumn("adjustment", adjustment).filter(
        col("adjustment") != 0
    )


def deployment_date_suggestions(
    prints: DataFrame, registry: DataFrame, category: str, min_inactive_days: int = 14
) -> DataFrame:
    """Return registry dates that conflict with the print log, each with a suggested correction.

    A site is flagged ``printed_undeployed`` if it printed but was never deployed,
    ``printed_earlier`` or ``printed_later`` if it printed outside its deployment interval, and
    ``looks_removed`` if it stayed deployed for at least ``min_inactive_days`` after its last print.
    The first two findings suggest a deploy date and the other two a removal date.
    """
    print_date_bounds = materialize(
        prints.groupBy("location").agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
    )
    first_print = col("first")
    last_print = col("last")
    start = col("deployment.start")
    end = col("deployment.end")
    is_inactive = datediff(least(end, "period_end"), last_print) >= min_inactive_days
    findings = {
        "printed_undeployed": (start.isNull(), start, first_print),
        "printed_earlier": (first_print < start, start, first_print),
        "printed_later": (start.isNotNull() & (last_print > end), end, last_print),
        "looks_removed": (start.isNotNull() & is_inactive, end, last_print),
    }
    suggestions = [
        when(
            condition,
            struct(lit(name), registered.alias("old"), suggested.alias("new")),
        )
        for name, (condition, registered, suggested) in findings.items()
    ]
    suggestion_rows = inline(array_compact(array(*suggestions)))
    return (
        print_date_bounds.withColumn(
            "period_end", print_date_bounds.agg(F.max("last")).scalar()
        )
        .join(get_deployments(registry, category), "location")
        .select(
            "location",
            suggestion_rows.alias("finding", "registered_date", "suggested_date"),
        )
    )
