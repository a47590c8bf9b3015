"""Test that rows per task stay bounded regardless of how many print attempts arrive at once."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from kioskledger.operators import partitioning
from kioskledger.sources.tables import Tables
from kioskledger.streaming.activity import cancellation_bursts, watch_cancellations
from tests.support import CANCELLED, log_row, write_tables


def test_slot_and_window_partitions_scale_with_attempt_count(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100, raising=False)
    num_machines = 2 * spark.sparkContext.defaultParallelism
    start = datetime(2024, 1, 3, 1)
    timestamps = [start + timedelta(minutes=10 * slot) for slot in range(100)]
    log_rows = [
        log_row(code, at=ts) for code in range(num_machines) for ts in timestamps
    ]
    log_rows += [log_row(0, at=start, print_status=CANCELLED)] * 5
    tables = Tables(spark, write_tables(tmp_path / "tables", print_log=log_rows))
    snapshot = watch_cancellations(tables.stream("print_log"), output)

    bursts_df = snapshot.read("bursts").select("machine_code", "attempts", "cancelled")
    assert sorted(bursts_df.collect()) == [(0, 6, 5), (0, 7, 5), (0, 8, 5)]
    files = Path(output, "versions", "slots").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 200
    assert (
        cancellation_bursts(snapshot.read("slots")).rdd.getNumPartitions()
        == num_machines
    )
