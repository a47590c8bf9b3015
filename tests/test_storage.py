"""Tests for atomic output commits and scratch data on shared storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from kioskledger.cli import main
from kioskledger.storage import store
from kioskledger.storage.files import write_files
from kioskledger.storage.scratch import scratch_folder, shared_folder
from kioskledger.storage.store import Draft, Snapshot, publishing
from tests.support import make_df_from_columns, local_path, count_written_rows


def rows(spark, *records):
    part, key, value = zip(*records)
    return make_df_from_columns(spark, part=part, key=key, value=value)


def read_rows_at_version(spark, output, version=None):
    return set(Snapshot(spark, output, version).read("table").collect())


def test_interrupted_transaction_preserves_previous_snapshot(spark, output):
    with publishing(spark, output) as txn:
        txn.replace("table", rows(spark, ("a", 1, "old")))
    with pytest.raises(KeyboardInterrupt), publishing(spark, output) as txn:
        txn.replace("table", rows(spark, ("a", 1, "new")))
        txn.notes["progress"] = 1
        raise KeyboardInterrupt
    assert read_rows_at_version(spark, output) == {("a", 1, "old")}
    assert Snapshot(spark, output).notes == {}


def test_earlier_versions_stay_readable(spark, output):
    for value in ("first", "second"):
        with publishing(spark, output) as txn:
            txn.replace("table", rows(spark, ("a", 1, value)), "part")
    assert read_rows_at_version(spark, output) == {("a", 1, "second")}
    assert read_rows_at_version(spark, output, version=1) == {("a", 1, "first")}


@pytest.mark.parametrize("partition_by", ["part", None])
def test_upsert_writes_only_changed_rows_and_last_write_wins(
    spark, output, partition_by
):
    def upsert(*records, withdrawn=None):
        with publishing(spark, output) as txn:
            txn.upsert("table", rows(spark, *records), ["key"], partition_by, withdrawn)

    upsert(
        ("a", None, "old"), ("b", 0, "old"), *[("a", key, "old") for key in range(1, 5)]
    )
    upsert(("a", 1, "new"), ("a", 1, "also new"), ("a", None, "new"), ("a", 2, "new"))
    deleted_keys_df = rows(spark, ("a", 2, ""), ("a", 3, ""), ("c", 9, "")).drop(
        "value"
    )
    upsert(("a", 3, "last"), ("c", 5, "last"), withdrawn=deleted_keys_df)

    expected = {
        ("a", None, "new"),
        ("b", 0, "old"),
        ("a", 1, "new"),
        ("a", 1, "also new"),
    }
    expected |= {("a", 3, "last"), ("a", 4, "old"), ("c", 5, "last")}
    assert read_rows_at_version(spark, output) == expected
    assert count_written_rows(output) == {"table": 6 + 4 + 5}
    main(["compact", f"--output={output}"], spark)
    assert read_rows_at_version(spark, output) == expected
    assert len(Snapshot(spark, output).folders("table")) == (3 if partition_by else 1)


@pytest.mark.parametrize(
    "key_length, join", [(10, "BroadcastHashJoin"), (10**5, "SortMergeJoin")]
)
def test_join_strategy_uses_delta_size_recorded_at_write_time(
    spark, output, monkeypatch, capsys, key_length, join
):
    def make_batch_df(start_id, value):
        ids_df = spark.range(start_id, start_id + 100)
        key_expr = f"lpad(string(id), {key_length}, '0') AS key"
        return ids_df.selectExpr("id % 2 AS part", key_expr, f"{value} AS value")

    monkeypatch.setattr(store, "MERGED_AT_ONCE", 2)
    for run, start_id in enumerate([0, 50, 100]):
        with publishing(spark, output) as txn:
            txn.upsert("table", make_batch_df(start_id, run), ["key"], "part")

    with monkeypatch.context() as patched:
        patched.setattr(
            type(spark.range(0)), "collect", lambda _: pytest.fail("a job was run")
        )
        table_df = Snapshot(spark, output).read("table")
    table_df.explain()
    assert join in capsys.readouterr().out
    assert dict(table_df.groupBy("value").count().collect()) == {0: 50, 1: 50, 2: 100}


def test_small_writes_are_compacted_without_rewriting_table(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 3)
    with publishing(spark, output) as txn:
        txn.replace(
            "table", rows(spark, *[("a", key, "old") for key in range(100)]), "part"
        )
    for run in range(10):
        with publishing(spark, output) as txn:
            txn.upsert("table", rows(spark, ("a", run % 2, str(run))), ["key"], "part")
            txn.append("log", rows(spark, ("a", run, "")))
    assert (len(txn.folders("table")), len(txn.folders("log"))) == (3, 2)
    assert count_written_rows(output)["table"] == 100 + 10 + 9 + 9
    assert sorted(read_rows_at_version(spark, output))[:3] == [
        ("a", 0, "8"),
        ("a", 1, "9"),
        ("a", 2, "old"),
    ]
    assert sorted(txn.read("log").collect()) == [("a", run, "") for run in range(10)]


def test_delta_compaction_bounds_read_amplification(spark, output):
    def count_stored_rows(folders):
        files = [
            file for folder in folders for file in local_path(folder).glob("*.parquet")
        ]
        return sum(pq.read_metadata(file).num_rows for file in files)

    with publishing(spark, output) as txn:
        records = [(part, key, "old") for part in "ab" for key in range(100)]
        txn.replace("table", rows(spark, *records), "part")
    (_, unchanged_folder), row_counts = txn.folders("table"), []
    for batch in range(50):
        updates = [("a", (3 * batch + n) % 100, "new") for n in range(3)]
        with publishing(spark, output) as txn:
            txn.upsert(
                "table", rows(spark, *updates).coalesce(1), ["part", "key"], "part"
            )
        row_counts.append(count_stored_rows(txn.folders("table")))

    assert max(row_counts) < 1.2 * row_counts[1] and unchanged_folder in txn.folders(
        "table"
    )
    assert count_written_rows(output)["table"] <= 200 + 4 * 150
    assert read_rows_at_version(spark, output) == {
        (p, k, "new" if p == "a" else v) for p, k, v in records
    }


@pytest.mark.parametrize("partition_by, folders", [("part", 2), (None, 1)])
def test_compaction_merges_appends_and_preserves_all_rows(
    spark, output, partition_by, folders
):
    records = [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x")]
    with publishing(spark, output) as txn:
        for record in records:
            txn.append("table", rows(spark, record), partition_by)
    main(["compact", f"--output={output}"], spark)
    assert len(Snapshot(spark, output).folders("table")) == folders
    assert sorted(Snapshot(spark, output).read("table").collect()) == records


def test_transaction_starts_from_latest_committed_version(spark, output):
    for expected_version in range(18):
        with publishing(spark, output) as txn:
            assert txn.version == expected_version


def test_second_concurrent_commit_fails(spark, output):
    first_txn = Draft(spark, output)
    second_txn = Draft(spark, output)
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path, second_path = (
        local_path(scratch_folder(spark, "work")) for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.parent == second_path.parent == local_path(shared_folder(spark))


def test_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:/shared/app"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert shared_folder(session) == "hdfs:/shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_files_rejects_path_traversal(spark, output):
    with pytest.raises(PythonException, match="leads out of"):
        write_files(
            make_df_from_columns(spark, path=["../escaped"], content=["x"]), output
        )


def test_existing_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "page.html").write_text("earlier")
    with pytest.raises(FileExistsError):
        write_files(
            make_df_from_columns(spark, path=["page.html"], content=["later"]),
            str(tmp_path),
        )
