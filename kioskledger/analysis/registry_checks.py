"""Validate the registry for internal consistency and reconcile it with the kiosk print log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from kioskledger.analysis.spelling import near_matches
from kioskledger.functions import rules
from kioskledger.functions.dates import date_range, is_blank
from kioskledger.functions.labels import normal_form
from kioskledger.functions.money import total
from kioskledger.operators.calendar import calendar_days
from kioskledger.operators.counts import aggregate_daily_earnings
from kioskledger.operators.deployment import (
    deployment_interval,
    get_deployments,
    filter_by_category,
    with_parsed_dates,
)
from kioskledger.operators.joins import build_lookup
from kioskledger.operators.ledger import settle
from kioskledger.operators.registry import get_last_seen_codes
from kioskledger.operators.timelines import build_machine_timelines
from kioskledger.schemas import MACHINE_KEY, REGISTRY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.terms import Contract


def audit_registry(registry: DataFrame) -> DataFrame:
    """Return one row per record and data quality ``issue`` that would silently change a payment."""
    records = with_parsed_dates(registry).withColumns(
        {"trimmed": trim("location"), "deployment": deployment_interval()}
    )
    status = col("declared_status")
    checks = {
        "padded_location": col("location") != col("trimmed"),
        "no_deploy_date": is_blank(col("deploy_raw")),
        "bad_date": col("bad_date"),
        "reversed_dates": col("remove_date") < col("deploy_date"),
        "status_conflict": ((status == "Active") & col("remove_date").isNotNull())
        | ((status == "Inactive") & is_blank(col("remove_raw"))),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    row_issues = records.select(*REGISTRY_KEY, explode(failed_checks).alias("issue"))
    duplicate_issues = _find_duplicate_records(records).select(
        *REGISTRY_KEY, lit("twin_location").alias("issue")
    )
    overlap_issues = _find_overlapping_deployments(records).select(
        *REGISTRY_KEY, lit("shared_code").alias("issue")
    )
    return row_issues.unionByName(duplicate_issues).unionByName(overlap_issues)


def _find_duplicate_records(records: DataFrame) -> DataFrame:
    location_key = ["category", "trimmed"]
    duplicate_keys = build_lookup(
        records, location_key, count("*").alias("sites")
    ).filter(col("sites") > 1)
    return records.join(duplicate_keys, location_key, "left_semi")


def _find_overlapping_deployments(records: DataFrame) -> DataFrame:
    """Return records whose deployment interval overlaps another with the same registry code.

    To avoid a pairwise self-join, each code's deployments are aggregated to one row per start
    date. A deployment overlaps if it shares its start date, starts on or before the end of an
    earlier deployment, or ends on or after the next start date.
    """
    code_key = ["category", "registry_code"]
    deployments = records.select(*REGISTRY_KEY, "registry_code", "deployment.*").dropna(
        subset=["registry_code", "start"]
    )
    max_date = lit("9999-12-31").cast("date")
    intervals = deployments.groupBy(*code_key, "start").agg(
        count("*").alias("sites"), F.max(coalesce("end", max_date)).alias("end")
    )
    code_window = Window.partitionBy(*code_key).orderBy("start")
    preceding_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    has_overlap = (
        (col("sites") > 1)
        | (F.max("end").over(preceding_window) >= col("start"))
        | (lead("start").over(code_window) <= col("end"))
    )
    overlapping_intervals = intervals.withColumn("overlapping", has_overlap).filter(
        "overlapping"
    )
    return deployments.join(overlapping_intervals, [*code_key, "start"], "left_semi")


def registry_drift(prints: DataFrame, registry: DataFrame, category: str) -> DataFrame:
    """Compare last logged and registered codes, with a ``finding`` per location in either source."""
    registered = filter_by_category(registry, category).select(
        "location", "registry_code", lit(True).alias("registered")
    )
    finding = (
        when(col("registered").isNull(), "unregistered")
        .when(col("logged_code").isNull(), "silent")
        .when(col("logged_code") == col("registry_code"), "same_code")
        .otherwise("other_code")
    )
    joined = get_last_seen_codes(prints).join(registered, "location", "full")
    return joined.select(
        "location", "logged_code", "registry_code", finding.alias("finding")
    )


def unregistered_locations(tally: DataFrame, contract: Contract) -> DataFrame:
    """Return each unregistered location's payable amount, as is and if matched by normalized name."""
    sites = get_deployments(contract.registry, contract.terms.category)
    normalized_lookup = build_lookup(
        sites.withColumn("normal_form", normal_form(col("location"))),
        ["normal_form"],
        F.min(struct("location", "deployment")).alias("likely"),
    )
    timelines = (
        build_machine_timelines(aggregate_daily_earnings(tally, contract))
        .withColumn("normal_form", normal_form(col("location")))
        .join(normalized_lookup, "normal_form", "left")
    )
    is_deployed = rules.is_deployed(col("day"), col("likely.deployment"))
    machine_totals = (
        settle(timelines, contract)
        .filter(col("deployment").isNull())
        .groupBy(*MACHINE_KEY, col("likely.location").alias("matched_location"))
        .agg(
            total("payable").alias("payable"),
            total(when(is_deployed, col("payable"))).alias("matched_payable"),
        )
    )
    is_matched = col("matched_location").isNotNull()
    location_totals = machine_totals.groupBy("location", "matched_location").agg(
        count("*").alias("machines"),
        total("payable").alias("payable"),
        when(is_matched, total("matched_payable")).alias("matched_payable"),
    )
    return location_totals.select(
        "location", "machines", "payable", "matched_location", "matched_payable"
    )


def location_match_suggestions(
    prints: DataFrame, registry: DataFrame, category: str
) -> DataFrame:
    """Rank registered locations within edit distance 2 of each unregistered one, closest first."""
    registered = filter_by_category(registry, category).select("location")
    unregistered = (
        prints.select("location").distinct().join(registered, "location", "left_anti")
    )
    matches = near_matches(unregistered, registered).toDF(
        "location", "registry_location", "distance"
    )
    rank_window = Window.partitionBy("location").orderBy(
        "distance", "registry_location"
    )
    return matches.withColumn("choice", row_number().over(rank_window).cast("bigint"))


def deployed_fleet_by_day(
    prints: DataFrame, registry: DataFrame, category: str
) -> DataFrame:
    """Count sites per day: deployed, opened, closed, printing, and printing while not deployed."""
    day = col("day")
    start = col("deployment.start")
    end = col("deployment.end")
    sites = get_deployments(registry, category)
    printing_days = materialize(
        prints.groupBy("location").agg(collect_set("day").alias("days"))
    )
    bounds = printing_days.agg(
        F.min(array_min("days")).alias("period_start"),
        F.max(array_max("days")).alias("period_end"),
    )
    is_deployed = rules.is_deployed(day, col("deployment"))
    activity_counts = (
        printing_days.join(sites, "location", "left")
        .withColumn("day", explode("days"))
        .groupBy("day")
        .agg(
            count_if(is_deployed).alias("printing"),
            count_if(~is_deployed).alias("stray"),
        )
    )
    # Aggregate sites with the same deployment interval before exploding to one row per day.
    deployed_dates = date_range(
        greatest(start, "period.period_start"), least(end, "period.period_end")
    )
    deployment_counts = (
        sites.filter(start.isNotNull())
        .groupBy("deployment")
        .agg(count("*").alias("sites"))
        .withColumn("period", bounds.dropna().select(struct("*")).scalar())
        .withColumn("day", explode(when(col("period").isNotNull(), deployed_dates)))
        .groupBy("day")
        .agg(
            F.sum("sites").alias("deployed"),
            F.sum(when(day == start, col("sites"))).alias("opened"),
            F.sum(when(day == end, col("sites"))).alias("closed"),
        )
    )
    return (
        calendar_days(bounds)
        .join(deployment_counts, "day", "left")
        .join(activity_counts, "day", "left")
        .fillna(0)
    )
