"""Preview the impact of withdrawing each export from a stored settlement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kioskledger.analysis.withdrawals import withdrawal_impact
from kioskledger.jobs.loaded_files import is_loaded_state
from kioskledger.jobs.recorded_contract import load_saved_contract
from kioskledger.schemas import FILE_KEY
from kioskledger.storage.store import Snapshot


def trace_exports(snapshot: Snapshot) -> DataFrame:
    """Return the :func:`withdrawal_impact` and ``state`` of each active export. Read-only."""
    files = (
        snapshot.read("loaded_files")
        .filter(is_loaded_state(col("state")))
        .select(*FILE_KEY, "state")
    )
    terms = load_saved_contract(snapshot).terms
    impact = withdrawal_impact(
        files, snapshot.read("postings"), snapshot.read("ledger"), terms
    )
    return impact.join(files, FILE_KEY)
