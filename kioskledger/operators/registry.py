"""Maintain the machine registry: build a draft, upsert edits and track change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from kioskledger.functions.dates import slot_start
from kioskledger.operators.deployment import with_parsed_dates
from kioskledger.operators.ordering import with_lag_or_lead, with_global_row_number
from kioskledger.schemas import REGISTRY_FIELDS, REGISTRY_KEY

VERSION_ORDER = ["saved_at", "version_id"]


def get_last_seen_codes(prints: DataFrame) -> DataFrame:
    """Return the machine code of each location's latest print as ``logged_code``.

    Ties are broken by the highest ``row_no``.
    """
    latest = F.max(struct("issued_at", "row_no", "machine_code"))
    return prints.groupBy("location").agg(latest["machine_code"].alias("logged_code"))


def build_draft_registry(prints: DataFrame) -> DataFrame:
    """Draft a registry of all logged locations, ordered by code, with dates to fill in by hand."""
    draft = get_last_seen_codes(prints).select(
        "location",
        col("logged_code").alias("registry_code"),
        lit("").alias("deploy_raw"),
        lit("").alias("remove_raw"),
    )
    return with_global_row_number(draft, "registry_code", "location")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each site. Sites omitted from later versions are kept."""
    latest = F.max(struct(*VERSION_ORDER, *REGISTRY_FIELDS)).alias("latest")
    return records.groupBy(*REGISTRY_KEY).agg(latest).select(*REGISTRY_KEY, "latest.*")


def build_current_registry(records: DataFrame) -> DataFrame:
    """Build the current registry snapshot from versioned records, with dates parsed."""
    return with_parsed_dates(get_latest_records(records).drop("saved_at"))


def upsert_records(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert edited records into a registry and report the ``action`` taken for every site.

    An update replaces all of a site's fields. The result retains each site's ``saved_at`` and
    ``version_id``, so the upsert is idempotent and ignores late-arriving older versions.
    """
    target = registry.unionByName(updates.limit(0), allowMissingColumns=True)
    record = struct(
        struct(*VERSION_ORDER).alias("version"),
        struct(*REGISTRY_FIELDS).alias("fields"),
    )
    old, new = col("old"), col("new")
    combined = (
        target.select(*REGISTRY_KEY, record.alias("old"))
        .unionByName(
            updates.select(*REGISTRY_KEY, record.alias("new")), allowMissingColumns=True
        )
        .groupBy(*REGISTRY_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (new["version"] < old["version"]), "kept")
        .when(new["fields"] == old["fields"], "unchanged")
        .otherwise("updated")
    )
    merged = combined.withColumn("action", action).withColumn(
        "winner", when(col("action") == "kept", old).otherwise(new)
    )
    return merged.select(*REGISTRY_KEY, "winner.fields.*", "action", "winner.version.*")


def with_adjacent_version(
    records: DataFrame, output_col: str, value_col: str, following: bool = False
) -> DataFrame:
    """Add ``value_col`` from each site's previous version (or next, if ``following``).

    Handles skew from sites that appear in every version.
    """
    block = slot_start(col("saved_at"), minutes=10)
    window_kwargs = {"keys": REGISTRY_KEY, "order": VERSION_ORDER, "block": block}
    return with_lag_or_lead(
        records, output_col, value_col, following=following, **window_kwargs
    )


def build_registry_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per site change, valid from its save until the next."""
    versions = records.select(
        *REGISTRY_KEY, *VERSION_ORDER, struct(*REGISTRY_FIELDS).alias("fields")
    )
    lagged = with_adjacent_version(versions, "before", "fields")
    changes = lagged.filter(~col("fields").eqNullSafe(col("before"))).drop("before")
    return with_adjacent_version(
        changes, "valid_to", "saved_at", following=True
    ).select(
        *REGISTRY_KEY,
        "version_id",
        "fields.*",
        col("saved_at").alias("valid_from"),
        "valid_to"
    )
