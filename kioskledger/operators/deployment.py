"""Derive each site's deployment interval from the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from kioskledger.functions.dates import is_blank, is_malformed_date, parse_registry_date
from kioskledger.operators.joins import deduplicate_lookup


def filter_by_category(registry: DataFrame, category: str) -> DataFrame:
    """Return the registry records for one service category."""
    return registry.filter(col("category") == category)


def with_parsed_dates(registry: DataFrame) -> DataFrame:
    """Add ``deploy_date``, ``remove_date`` and a ``bad_date`` flag set if either is malformed."""
    deploy_raw = col("deploy_raw")
    remove_raw = col("remove_raw")
    return registry.withColumns(
        {
            "deploy_date": parse_registry_date(deploy_raw),
            "remove_date": parse_registry_date(remove_raw),
            "bad_date": is_malformed_date(deploy_raw) | is_malformed_date(remove_raw),
        }
    )


def deployment_interval() -> Column:
    """Return a registry record's deployment as a struct of ``start`` and ``end``, both inclusive.

    ``start`` is null if the site is never deployed: it has no deploy date, its dates are reversed
    or one is malformed. A malformed removal date must not be treated as an open-ended deployment.
    """
    start = parse_registry_date(col("deploy_raw"))
    end = parse_registry_date(col("remove_raw"))
    is_valid = is_blank(col("remove_raw")) | (start <= end)
    return struct(when(is_valid, start).alias("start"), end.alias("end"))


def get_deployments(registry: DataFrame, category: str) -> DataFrame:
    """Return one ``deployment`` per ``location`` in a category."""
    sites = filter_by_category(registry, category).withColumn(
        "deployment", deployment_interval()
    )
    return deduplicate_lookup(sites, ["location"], "deployment")


def with_deployment(df: DataFrame, registry: DataFrame, category: str) -> DataFrame:
    """Add ``deployment`` by exact match on location; null for unregistered locations."""
    return df.join(get_deployments(registry, category), "location", "left")


def find_malformed_dates(registry: DataFrame, category: str) -> DataFrame:
    """Return the sites that are paid nothing because of a malformed deploy or removal date."""
    sites = with_parsed_dates(filter_by_category(registry, category))
    return sites.filter("bad_date").select("location", "deploy_raw", "remove_raw")
