"""Tests for overwritten exports, record recovery, input validation and payment reconciliation.

The corrupt files used here are synthetic test data.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from kioskledger.cli import main
from kioskledger.jobs.from_files import Options, run_statements
from kioskledger.jobs.gate import InputError, read_validation_report
from kioskledger.jobs.ingest import load_exports
from kioskledger.jobs.payments import reconcile_payments
from kioskledger.jobs.recovery import recover_exports
from kioskledger.jobs.upkeep import correct_ledger, rebuild_ledger
from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import daily_ledger, select_storage_columns
from kioskledger.sources.inbox import read_inbox
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.vocabulary import FORMS_CATEGORY, SHEET_HEADERS
from tests.support import (
    FORM_50,
    HEADER,
    row_multiset,
    export_file,
    make_df,
    log_row,
    count_written_rows,
    make_default_contract,
    write_tables,
)


def make_export(code, *timestamps, header=HEADER):
    return "\n".join(
        [header, *[f"1,Alpha,{code},{FORM_50},,,{ts},,," for ts in timestamps]]
    )


def january_timestamp(day):
    return f"2024-01-{day:02} 10:00:00"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_overwritten_export_is_retracted_exactly_once_after_interrupted_commit(
    spark, tmp_path, inbox, output, monkeypatch
):
    rates = [{"doc_type": FORM_50, "rate": Decimal(5)}]
    tables_dir = write_tables(
        tmp_path, print_log=[log_row(1, at=january_timestamp(2))], rate_card=rates
    )

    def run_correction():
        main(
            [
                "correct",
                f"--inbox={inbox}",
                f"--tables={tables_dir}",
                f"--output={output}",
            ],
            spark,
        )
        changes = Snapshot(spark, output).read("changes").collect()
        return {(row.machine_code, row.day.day): row.action for row in changes}

    def interrupt_commit(transaction):
        raise KeyboardInterrupt

    (inbox / "a.xls").write_bytes(make_export(2, january_timestamp(3)).encode())
    (inbox / "b.xls").write_bytes(f'{HEADER}\n1,"cut off'.encode())
    assert run_correction() == dict.fromkeys([(1, 3), (2, 2), (2, 3)], "inserted")
    before = Snapshot(spark, output)
    assert [row.path for row in before.read("quarantine").collect()] == ["b.xls"]

    (inbox / "a.xls").write_bytes(HEADER.encode())
    (inbox / "b.xls").write_bytes(make_export(1, january_timestamp(2)).encode())
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(Draft, "commit", interrupt_commit)
        run_correction()
    assert Snapshot(spark, output).version == before.version

    assert run_correction() == {(1, 2): "updated"} | dict.fromkeys(
        [(1, 3), (2, 2), (2, 3)], "deleted"
    )
    assert run_correction() == {}
    after = Snapshot(spark, output)
    assert [
        (row.machine_code, row.earned) for row in after.read("ledger").collect()
    ] == [(1, 10)]
    assert after.read("quarantine").isEmpty()


def test_late_arriving_older_version_is_ignored(spark, output):
    log_rows = [
        log_row(code, at=january_timestamp(day))
        for code in range(20)
        for day in (1, 20)
    ]
    contract = make_default_contract(spark)
    print_counts = count_prints(make_df(spark, "print_log", log_rows))
    rebuild_ledger(print_counts, make_df(spark, "export_files", []), contract, output)
    for file_id, day in [(8, 9), (7, 10)]:
        file_version = export_file(
            file_id, make_export(3, january_timestamp(day)), "a.xls"
        )
        snapshot = correct_ledger(
            make_df(spark, "later_files", [file_version]), contract, output
        )

    expected_counts = count_prints(
        make_df(spark, "print_log", [*log_rows, log_row(3, at=january_timestamp(9))])
    )
    assert row_multiset(snapshot.read("ledger")) == row_multiset(
        select_storage_columns(daily_ledger(expected_counts, contract))
    )
    assert count_written_rows(output)["ledger"] == 20 * 20 + 1


def test_content_change_is_detected_with_same_id_path_and_mtime(spark, output):
    contract = make_default_contract(spark)
    empty_counts = count_prints(make_df(spark, "print_log", []))
    original_files, updated_files = (
        [export_file(1, make_export(3, *[january_timestamp(2)] * n))] for n in (1, 3)
    )
    rebuild_ledger(
        empty_counts, make_df(spark, "export_files", original_files), contract, output
    )
    changes_df = correct_ledger(
        make_df(spark, "later_files", updated_files), contract, output
    ).read("changes")
    assert changes_df.select("action", "old_earned", "earned").collect() == [
        ("updated", 5, 15)
    ]


def test_recovery_is_idempotent_and_invalid_records_stay_quarantined(
    spark, inbox, output
):
    renamed_header = HEADER.replace(SHEET_HEADERS["machine_code"], "code")
    (inbox / "1.xls").write_bytes(make_export(1, "1/7/2024 9:05", "never").encode())
    (inbox / "2.xls").write_bytes(
        make_export(2, january_timestamp(8), header=renamed_header).encode()
    )
    (inbox / "3.xls").write_bytes(make_export(3, january_timestamp(9)).encode())
    (inbox / "4.xls").write_bytes(b"\xff")

    def run_and_collect(job, *job_args):
        snapshot = job(read_inbox(spark, str(inbox)), output, *job_args)
        records_df = snapshot.read("records").selectExpr(
            "file_id", "machine_code", "day(issued_at)"
        )
        quarantine_df = snapshot.read("quarantine").select("file_id", "record_no")
        return [sorted(map(tuple, df.collect())) for df in (records_df, quarantine_df)]

    assert run_and_collect(load_exports) == [
        [(2, None, 8), (3, 3, 9)],
        [(1, 1), (1, 2), (4, 0)],
    ]
    recovered_state = [[(1, 1, 7), (2, 2, 8), (3, 3, 9)], [(1, 2), (4, 0)]]
    assert run_and_collect(recover_exports) == recovered_state
    assert run_and_collect(recover_exports) == recovered_state
    assert Snapshot(spark, output).read("recovered").isEmpty()
    assert run_and_collect(load_exports, True) == recovered_state


def test_validation_blocks_publishing_only_on_fatal_findings(
    spark, tmp_path, inbox, output, caplog
):
    sites = {"Alpha": {"DeployDate": "1-1-2024"}, "Silent": {"DeployDate": "soon"}}
    registry_path = tmp_path / "registry.json"
    registry_path.write_text(json.dumps({FORMS_CATEGORY: sites}))

    def run_strict_statements():
        return run_statements(
            spark, str(inbox), str(registry_path), output, Options(strict=True)
        )

    def collect_findings():
        rows = read_validation_report(spark, output).read("findings").collect()
        return {(row.issue, row.path, row.records, row.fatal) for row in rows}

    (inbox / "a.xls").write_bytes(
        make_export(1, january_timestamp(2), "never").encode()
    )
    snapshot = run_strict_statements()
    assert (
        "statements" in snapshot
        and read_validation_report(spark, output).notes["passed"]
    )
    assert collect_findings() == {("bad_records", "a.xls", 1, False)}

    (inbox / "b.xls").write_bytes(HEADER.rpartition(",")[0].encode())
    with pytest.raises(InputError, match="missing_column"):
        run_strict_statements()
    assert collect_findings() == {
        ("bad_records", "a.xls", 1, False),
        ("missing_column", "b.xls", 0, True),
    }
    assert "1 case(s) of missing_column" in caplog.text
    assert Snapshot(spark, output).version == snapshot.version


def test_amounts_due_are_not_netted_against_overpayments(spark, output):
    log_rows = [log_row(code, at=january_timestamp(2)) for code in range(1, 6)]
    log_rows.append(
        log_row(1, at=january_timestamp(3), received_at=datetime(2024, 2, 2))
    )
    paid_by_machine = {1: 800, 2: 400, 4: 100, 5: 900, None: 50}
    payments = [
        {
            "month": date(2024, 1, 9),
            "machine_code": code,
            "location": "Alpha",
            "amount": amount,
        }
        for code, amount in paid_by_machine.items()
    ]
    input_dfs = make_df(spark, "payments", payments), make_df(
        spark, "print_log", log_rows
    )
    snapshot = reconcile_payments(*input_dfs, make_default_contract(spark), output)
    assert dict(
        snapshot.read("balances").select("machine_code", "finding").collect()
    ) == {
        1: "settled",
        2: "adjustment_open",
        3: "unpaid",
        4: "underpaid",
        5: "overpaid",
        None: "unmatched",
    }
    assert snapshot.notes["open"] == {
        "still_due": 400 + 800 + 700,
        "overpaid": 100 + 50,
    }
