"""Persist the contract used to settle a ledger, and find machines affected by contract changes."""

import json
from dataclasses import asdict
from datetime import date
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from kioskledger.functions.hashing import row_hash
from kioskledger.operators.deployment import get_deployments, filter_by_category
from kioskledger.sources.tables import build_holiday_table, build_rate_table
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.terms import Contract, Terms

Clauses = dict[str, Any]
_SITE_COLUMNS = ["category", "location", "deploy_raw", "remove_raw"]


def serialize_contract(contract: Contract) -> Clauses:
    """Return a JSON-compatible dict of the contract's terms, rates, holidays and site checksum."""
    dfs = [
        contract.rates.dropna(subset="rate").select(
            struct("doc_type", "rate").alias("rate")
        ),
        contract.holidays.select("day"),
        _select_contract_sites(contract).select(
            row_hash(*_SITE_COLUMNS).cast("decimal(28,0)").alias("site")
        ),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    rates, holidays, site_checksum = combined.agg(
        *map(collect_set, ["rate", "day"]), F.sum("site")
    ).first()
    clauses = {
        "rates": dict(rates),
        "holidays": sorted(holidays),
        "sites": site_checksum,
    }
    return json.loads(
        json.dumps(clauses | {"terms": asdict(contract.terms)}, default=str)
    )


def save_contract(txn: Draft, contract: Contract) -> None:
    """Save the serialized contract in the notes, and write its registry rows to ``sites``."""
    txn.notes["contract"] = serialize_contract(contract)
    txn.replace("sites", _select_contract_sites(contract))


def load_saved_contract(snapshot: Snapshot) -> Contract:
    """Load the contract used to settle the snapshot's ledger."""
    if "contract" not in snapshot.notes:
        raise ValueError(
            f"{snapshot.root} holds no ledger yet, so a contract must be given"
        )
    clauses = snapshot.notes["contract"]
    terms = clauses["terms"] | {
        "daily_minimum": Decimal(clauses["terms"]["daily_minimum"])
    }
    return Contract(
        snapshot.read("sites"),
        build_rate_table(
            snapshot.spark,
            {doc_type: Decimal(rate) for doc_type, rate in clauses["rates"].items()},
        ),
        build_holiday_table(
            snapshot.spark, [date.fromisoformat(day) for day in clauses["holidays"]]
        ),
        Terms(**terms),
    )


def find_restated_machines(
    snapshot: Snapshot, machines: DataFrame, contract: Contract, clauses: Clauses
) -> DataFrame:
    """Return the machines whose terms, holidays or deployments differ from the saved contract."""
    saved_clauses = snapshot.notes["contract"]
    category = contract.terms.category
    if any(clauses[name] != saved_clauses[name] for name in ("terms", "holidays")):
        return machines
    old_df, new_df = (
        get_deployments(sites, category)
        for sites in (snapshot.read("sites"), contract.registry)
    )
    changed_deployments = (
        old_df.union(new_df).groupBy(*old_df.columns).count().filter(col("count") == 1)
    )
    return machines.join(changed_deployments, "location", "left_semi")


def _select_contract_sites(contract: Contract) -> DataFrame:
    return filter_by_category(contract.registry, contract.terms.category).select(
        *_SITE_COLUMNS
    )
