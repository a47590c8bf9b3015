"""Write a draft registry as JSON documents to be completed manually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    create_map,
    expr,
    format_string,
    regexp_replace,
    sort_array,
    struct,
    to_json,
)

from kioskledger.schemas import REGISTRY_JSON_FIELDS

SITES_PER_DOCUMENT = 5_000


def write_registry_draft(
    draft: DataFrame, folder: str, sites_per_document: int = SITES_PER_DOCUMENT
) -> None:
    """Write UTF-8 JSON objects mapping location to ``code``, ``DeployDate`` and ``RemoveDate``.

    Each file contains one object with one site per line, in draft order. A large fleet is split
    across several documents so that no task or editor has to load all of it.
    """
    draft_columns = ("registry_code", "deploy_raw", "remove_raw")
    record = struct(
        *[col(name).alias(REGISTRY_JSON_FIELDS[name]) for name in draft_columns]
    )
    json_entry = regexp_replace(
        to_json(create_map("location", record)), r"\A\{|\}\z", ""
    )
    sorted_entries = sort_array(
        collect_list(struct("position", json_entry.alias("text")))
    )["text"]
    documents = draft.groupBy(expr(f"(position - 1) div {sites_per_document:d}")).agg(
        format_string("{\n  %s\n}", array_join(sorted_entries, ",\n  ")).alias(
            "document"
        )
    )
    documents.select("document").write.option("maxRecordsPerFile", 1).text(folder)
