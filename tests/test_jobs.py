"""Test that batch jobs publish atomically and can be interrupted, resumed and rerun."""

import json
import logging
import re
from datetime import date
from pathlib import Path

import pytest

from kioskledger.jobs.from_files import Options, run_report, run_statements
from kioskledger.jobs.gate import InputError
from kioskledger.jobs.ingest import load_exports, publish_clean_prints
from kioskledger.jobs.month_close import close_months, closed_months
from kioskledger.jobs.reconcile import reconcile_ledgers
from kioskledger.jobs.settlement import publish_ledger
from kioskledger.jobs.upkeep import refresh_ledger, restate_ledger
from kioskledger.plans import exports_sql, ledgers, ledgers_sql
from kioskledger.plans.inputs import load_log_and_contract, table
from kioskledger.schemas import SchemaError
from kioskledger.sources.inbox import read_inbox
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.vocabulary import FORMS_CATEGORY
from tests.support import (
    CANCELLED,
    FORM_50,
    FORM_175,
    HEADER,
    assert_matches_sql,
    row_multiset,
    export_file,
    make_df,
    local_path,
    log_row,
    count_written_rows,
    registry_row,
    make_default_contract,
)

# Fictitious applicant name used as test data.
APPLICANT = "Ada Example"


def make_export(code, location, *days):
    lines = [
        f"1,{location},{code},{FORM_50},D1,,{day} 10:00:00,{APPLICANT},,"
        for day in days
    ]
    return "\n".join([HEADER, *lines, "Total,1"]).encode()


def list_snapshot_files(snapshot, name, pattern):
    return [
        path
        for folder in snapshot.folders(name)
        for path in local_path(folder).glob(pattern)
    ]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "first.xls").write_bytes(
        make_export(1, "Alpha", "2024-01-02", "2024-01-03")
    )
    return folder


@pytest.fixture
def registry(tmp_path):
    folder = tmp_path / "registry"
    folder.mkdir()
    sites = {"Alpha": {"code": 1, "DeployDate": "3-1-2024", "RemoveDate": ""}}
    (folder / "machines.json").write_text(json.dumps({FORMS_CATEGORY: sites}))
    return str(folder)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Fail one upcoming commit to simulate the job being killed just before it."""

    def inject_failure(after=0):
        original_commit = Draft.commit
        countdown = iter(range(after, -1, -1))

        def commit_or_fail(transaction):
            if next(countdown, None) == 0:
                raise InterruptedError
            original_commit(transaction)

        monkeypatch.setattr(Draft, "commit", commit_or_fail)
        return pytest.raises(InterruptedError)

    return inject_failure


def test_statement_job_overwrites_all_outputs(spark, inbox, registry, output):
    first_snapshot = run_statements(spark, str(inbox), registry, output)
    total = Snapshot(spark, output).notes["fleet_total"]
    assert (total["payable"], total["period_label"]) == ("400.00", "Jan, 2024")
    (summary_path,) = list_snapshot_files(first_snapshot, "summary", "*.csv")
    assert summary_path.read_text().splitlines()[1:] == ["1,Alpha,1_Alpha,400.00,1"]

    (inbox / "first.xls").write_bytes(make_export(2, "Beta", "2024-02-01"))
    second_snapshot = run_statements(spark, str(inbox), registry, output)
    assert [
        path.name for path in list_snapshot_files(second_snapshot, "statements", "*/")
    ] == ["machine_code=2"]
    assert second_snapshot.partitions("ledger") == ["2024-02-01"]
    assert second_snapshot.read("quarantine").select("path", "reason").collect() == [
        ("first.xls", "cell_count")
    ]


def test_report_job_resumes_and_omits_applicant_names(
    spark, inbox, registry, output, stop_at_commit
):
    with stop_at_commit():
        run_report(spark, str(inbox), registry, output)
    assert list(Snapshot(spark, output)) == []
    snapshot = run_report(spark, str(inbox), registry, output)
    (page_path,) = list_snapshot_files(snapshot, "report", "2024-01/Alpha-*.html")
    ledger_rows = snapshot.read("wide_ledger").collect()
    assert sorted(row.payable for row in ledger_rows) == [0, 400]
    assert APPLICANT not in page_path.read_text(encoding="utf-8") + str(ledger_rows)


def test_report_writes_one_sorted_page_for_location_with_many_codes(
    spark, inbox, registry, output
):
    lines = [
        f"1,Unnamed,{code},{FORM_50},,,2024-01-02 10:00:00,,," for code in range(2_001)
    ]
    (inbox / "blank.xls").write_text(
        "\n".join([HEADER, *reversed(lines)]), encoding="utf-8"
    )
    snapshot = run_report(spark, str(inbox), registry, output)
    (page_path,) = list_snapshot_files(snapshot, "report", "2024-01/Unnamed-*.html")
    html = page_path.read_text(encoding="utf-8")
    cells = re.findall(r"<tr><td>2024-01-0(\d).*?Unnamed</td><td>(\d+)", html)
    assert cells == [(day, str(code)) for day in "23" for code in range(2_001)]
    assert html.count("<table>") == html.count("</html>") == 1


def test_refresh_after_statement_job_does_not_double_count(
    spark, inbox, registry, output
):
    settled = run_statements(spark, str(inbox), f"{registry}/machines.json", output)
    contract = make_default_contract(spark, [registry_row("Alpha", "3-1-2024")])
    refreshed = refresh_ledger(read_inbox(spark, str(inbox)), contract, output)
    assert settled.notes["fleet_total"]["payable"] == 400
    assert refreshed.read("changes").isEmpty()
    assert row_multiset(refreshed.read("ledger")) == row_multiset(
        settled.read("ledger")
    )


def test_refresh_loads_repaired_export_once_and_only_warns_on_modified_export(
    spark, inbox, output
):
    def refresh():
        files_df = read_inbox(spark, str(inbox))
        snapshot = refresh_ledger(
            files_df, make_default_contract(spark, [registry_row("Alpha")]), output
        )
        earned = sum(row.earned for row in snapshot.read("ledger").collect())
        reasons = sorted(row.reason for row in snapshot.read("quarantine").collect())
        return earned, reasons, set(snapshot.notes["warnings"]) - {"rejected_records"}

    (inbox / "late.xls").write_bytes(HEADER.encode() + b'\n1,"cut off')
    assert refresh() == (10, ["cell_count", "open_quote"], {"unreadable_export"})
    (inbox / "late.xls").write_bytes(make_export(1, "Alpha", "2024-01-02"))
    assert refresh() == refresh() == (15, ["cell_count"] * 2, set())
    (inbox / "late.xls").write_bytes(
        make_export(1, "Alpha", "2024-01-02", "2024-01-03")
    )
    assert refresh() == (15, ["cell_count"] * 2, {"changed_export"})


def test_invalid_input_warns_by_default_and_fails_in_strict_mode(
    spark, inbox, registry, output, caplog
):
    # The corruption in these files is synthetic.
    Path(registry, "edit.json").write_text('{"unclosed": {')
    (inbox / "binary.xls").write_bytes(b"\xff")
    missing_status_csv = (
        f"{HEADER.rpartition(',')[0]}\n1,Alfa,1,{FORM_50},,,2024-01-02 10:00:00,,"
    )
    (inbox / "short.xls").write_text(missing_status_csv, encoding="utf-8")
    snapshot = run_report(spark, str(inbox), registry, output)
    warnings = dict(snapshot.read("warnings").select("kind", "subject").collect())
    assert warnings == {
        "skipped_document": "edit.json",
        "unreadable_export": "binary.xls",
        "rejected_records": "first.xls",
        "missing_column": "short.xls",
        "unregistered_location": "Alfa",
    }
    assert all(kind in caplog.text for kind in warnings)

    with pytest.raises(
        InputError, match="bad_registry.*missing_column.*unreadable_export"
    ):
        run_report(spark, str(inbox), registry, output, Options(strict=True))
    assert Snapshot(spark, output).version == snapshot.version


def test_load_exports_is_idempotent(spark, inbox, output):
    def load():
        snapshot = load_exports(read_inbox(spark, str(inbox)), output)
        return snapshot.read("records").count(), snapshot.read("quarantine").count()

    assert load() == load() == (2, 1)
    (inbox / "first (2).xls").write_bytes((inbox / "first.xls").read_bytes())
    assert load() == (4, 2)
    assert [count_written_rows(output)[name] for name in ("records", "quarantine")] == [
        4,
        2,
    ]


def test_lenient_mode_recovers_fully_rejected_export(spark, inbox, output):
    def load(lenient):
        snapshot = load_exports(read_inbox(spark, str(inbox)), output, lenient)
        return snapshot.read("records").count(), snapshot.read("quarantine").count()

    (inbox / "other software.xls").write_bytes(
        make_export(2, "Beta", "1/25/2024", "2024/01/26")
    )
    assert load(lenient=False) == (2, 4)
    assert load(lenient=True) == load(lenient=True) == (4, 2)


def test_log_with_schema_drift_raises_schema_error(spark, output):
    log_df = make_df(spark, "print_log", [log_row()])
    drifted_df = log_df.drop("print_status").withColumn(
        "machine_code", log_df.machine_code.cast("string")
    )
    with pytest.raises(
        SchemaError, match="machine_code should be bigint.*print_status.*missing"
    ):
        publish_clean_prints(drifted_df, output)


def test_ledger_job_warns_about_issues_that_reduce_payment(
    spark, awkward_dir, output, caplog
):
    snapshot = publish_ledger(*load_log_and_contract(spark, awkward_dir), output)
    payment_warnings_df = snapshot.read("warnings").filter(
        "kind != 'unregistered_location'"
    )
    assert set(payment_warnings_df.select("kind", "subject").collect()) == {
        ("unrated_type", FORM_175),
        ("unrated_type", FORM_50 + " "),
        ("malformed_date", "mistyped"),
        ("malformed_date", "100001"),
    }
    assert "unrated_type" in caplog.text and "malformed_date" in caplog.text


def test_fleet_total_warns_when_ledger_spans_multiple_months(
    spark, awkward_dir, caplog
):
    ledgers.fleet_total(spark, awkward_dir)
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == ["the ledger covers 4 months, 2023-12-24 to 2024-03-11"]


def test_reconciliation_reports_mismatched_days(spark, awkward_dir, output):
    snapshot = reconcile_ledgers(*load_log_and_contract(spark, awkward_dir), output)
    receipt_days_sql = f"""
        SELECT DISTINCT machine_code, location, day
        FROM ({ledgers_sql.COUNTED_PRINTS}) WHERE doc_type = 'receipt'"""
    assert_matches_sql(snapshot.read("mismatches"), awkward_dir, receipt_days_sql)


def test_backfill_resumes_and_recloses_individual_months(
    spark, awkward_dir, output, stop_at_commit
):
    log_df, contract = load_log_and_contract(spark, awkward_dir)
    with stop_at_commit(after=1):
        close_months(log_df, contract, output, months_per_step=1)
    interrupted = Snapshot(spark, output)
    assert closed_months(interrupted) == [date(2023, 12, 1)]

    resumed = close_months(log_df, contract, output)
    assert set(interrupted.folders("ledger")) < set(resumed.folders("ledger"))
    assert_matches_sql(resumed.read("totals"), awkward_dir, ledgers_sql.MONTH_CLOSE)

    reclosed = close_months(
        log_df.filter("machine_code = 8"), contract, output, [date(2024, 1, 1)]
    )
    other_months = ["2023-12-01", "2024-03-01"]
    assert row_multiset(reclosed.read("totals", other_months)) == row_multiset(
        resumed.read("totals", other_months)
    )
    assert [
        row.machine_code for row in reclosed.read("totals", ["2024-01-01"]).collect()
    ] == [8]


def test_long_backfill_resumes_with_default_settings(spark, output, stop_at_commit):
    log_df = make_df(
        spark, "print_log", [log_row(at=f"2024-0{month}-02") for month in range(1, 9)]
    )
    with stop_at_commit(after=1):
        close_months(log_df, make_default_contract(spark), output)
    assert 0 < len(closed_months(Snapshot(spark, output))) < 8
    resumed = close_months(log_df, make_default_contract(spark), output)
    assert len(closed_months(resumed)) == resumed.read("totals").count() == 8


def test_month_close_requires_counted_prints_and_warns_on_late_arrivals(
    spark, output, caplog
):
    def run_month_close(rows):
        return close_months(
            make_df(spark, "print_log", rows), make_default_contract(spark), output
        )

    initial_rows = [log_row(), log_row(9999, at="2024-02-01")]
    initial_rows.append(log_row(at="2024-02-01", print_status=CANCELLED))
    assert closed_months(run_month_close(initial_rows)) == [date(2024, 1, 1)]
    totals_df = run_month_close(
        [*initial_rows, log_row(), log_row(at="2024-02-05")]
    ).read("totals")
    assert {row.month.month: row.earned for row in totals_df.collect()} == {1: 5, 2: 5}
    assert "2024-01 was closed with 1 prints and now has 2" in caplog.text


def test_refresh_writes_changed_rows_without_rewriting_partitions(spark, output):
    contract = make_default_contract(spark)
    days = ["2023-12-05", "2024-01-05", "2024-02-05"]
    log_rows = [
        log_row(code, at=day)
        for code in range(20)
        for day in ("2023-12-01", "2024-02-29")
    ]
    publish_ledger(make_df(spark, "print_log", log_rows), contract, output)
    late_files_df = make_df(
        spark, "export_files", [export_file(1, make_export(3, "Alpha", *days))]
    )
    assert (
        refresh_ledger(late_files_df, contract, output).read("ledger").count()
        == 20 * 91
    )
    assert count_written_rows(output)["ledger"] == 20 * 91 + 3


def test_incremental_refreshes_match_full_recompute(
    spark, awkward_dir, output, stop_at_commit
):
    log_df, contract = load_log_and_contract(spark, awkward_dir)
    files_df = table(spark, awkward_dir, "export_files")
    publish_ledger(log_df, contract, output)
    refresh_ledger(files_df.filter("file_id < 1"), contract, output)
    with stop_at_commit():
        refresh_ledger(files_df, contract, output)
    warnings_df = refresh_ledger(files_df, contract, output).read("warnings")
    assert ("unrated_type", FORM_175) in warnings_df.select("kind", "subject").collect()
    rerun_snapshot = refresh_ledger(files_df, contract, output)

    full_ledger_sql = ledgers_sql.with_tables(
        ledgers_sql.NARROW_LEDGER, print_log=exports_sql.LOG_AND_INBOX
    )
    assert rerun_snapshot.read("changes").isEmpty()
    assert_matches_sql(rerun_snapshot.read("ledger"), awkward_dir, full_ledger_sql)
    assert_matches_sql(
        rerun_snapshot.read("quarantine"), awkward_dir, exports_sql.EXPORT_REJECTS
    )


def test_refresh_appends_new_machine_without_rewriting_past_months(spark, output):
    contract = make_default_contract(spark)
    log_df = make_df(
        spark, "print_log", [log_row(at="2024-01-31"), log_row(at="2024-02-01")]
    )
    before = publish_ledger(log_df, contract, output)
    files_df = make_df(
        spark, "export_files", [export_file(1, make_export(2, "Beta", "2024-02-01"))]
    )
    after = refresh_ledger(files_df, contract, output)
    assert before.folders("ledger")[0] in after.folders("ledger")
    assert set(
        after.read("changes").select("location", "day", "action", "earned").collect()
    ) == {
        ("Beta", date(2024, 1, 31), "inserted", 0),
        ("Beta", date(2024, 2, 1), "inserted", 5),
    }


def test_restate_applies_registry_changes_to_ledger_and_statements(spark, output):
    log_df = make_df(
        spark, "print_log", [log_row(at=f"2024-01-0{day} 09:00") for day in (1, 3)]
    )
    publish_ledger(log_df, make_default_contract(spark), output, with_statements=True)
    restated = restate_ledger(
        make_default_contract(spark, [registry_row("Alpha", "2-1-2024")]), output
    )
    changes_df = restated.read("changes").select(
        "day", "earned", "old_payable", "payable"
    )
    assert changes_df.collect() == [(date(2024, 1, 1), 5, 400, 0)]
    assert restated.notes["fleet_total"]["payable"] == 800
    (summary_path,) = list_snapshot_files(restated, "summary", "*.csv")
    assert ",800.00," in summary_path.read_text()
