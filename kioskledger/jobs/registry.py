"""Maintain the machine registry table and its history, and draft a registry from the print log."""

import logging

from pyspark.sql import DataFrame

from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.operators.registry import (
    build_current_registry,
    build_draft_registry,
    upsert_records,
    build_registry_history,
)
from kioskledger.sinks.registry_json import write_registry_draft
from kioskledger.sources.registry_documents import (
    parse_documents,
    extract_registry_records,
    skipped_documents,
)
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot, publishing
from kioskledger.terms import STANDING_TERMS, Terms

logger = logging.getLogger(__name__)


def extract_readable_records(txn: Draft, documents: DataFrame) -> DataFrame:
    """Return records from readable documents; upsert unreadable ones into ``skipped_documents``."""
    parsed = materialize(parse_documents(documents))
    skipped = txn.upsert(
        "skipped_documents", skipped_documents(parsed), keys=["version_id"]
    )
    if not skipped.isEmpty():
        logger.warning("some registry documents are unreadable; see skipped_documents")
    return extract_registry_records(parsed)


def publish_registry(documents: DataFrame, output: str) -> Snapshot:
    """Rebuild the ``registry`` table from the given documents only."""
    with publishing(documents.sparkSession, output, afresh=True) as txn:
        txn.replace(
            "registry", build_current_registry(extract_readable_records(txn, documents))
        )
    return txn


def merge_registry(
    initial_registry: DataFrame, documents: DataFrame, output: str
) -> Snapshot:
    """Upsert edited documents into ``registry``, seeding it from ``initial_registry`` if absent."""
    with publishing(documents.sparkSession, output) as txn:
        current_registry = (
            txn.read("registry") if "registry" in txn else initial_registry
        )
        txn.replace(
            "registry",
            upsert_records(current_registry, extract_readable_records(txn, documents)),
        )
    return txn


def publish_history(documents: DataFrame, output: str) -> Snapshot:
    """Write every record change found in the documents to ``history``."""
    with publishing(documents.sparkSession, output) as txn:
        txn.replace(
            "history", build_registry_history(extract_readable_records(txn, documents))
        )
    return txn


def publish_registry_draft(
    print_log: DataFrame, output: str, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Draft a registry from the print log, write it as JSON to ``registry_draft`` and return it."""
    sites = build_draft_registry(get_counted_prints(print_log, terms))
    with publishing(print_log.sparkSession, output) as txn:
        write_registry_draft(sites, txn.new_folder("registry_draft"))
    return sites
