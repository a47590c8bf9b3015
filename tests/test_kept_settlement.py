"""Test that a settlement matches a full recompute regardless of which jobs update it.

All corrupt files are synthetic.
"""

import csv
import json
import os
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from kioskledger.cli import main
from kioskledger.jobs.books import read_last_adjustments, get_ledger_period
from kioskledger.jobs.from_files import Options, keep_statements, run_statements
from kioskledger.jobs.gate import InputError
from kioskledger.jobs.ingest import load_exports
from kioskledger.jobs.settlement import publish_ledger
from kioskledger.jobs.upkeep import (
    mirror_inbox,
    rebuild_ledger,
    refresh_ledger,
    restate_ledger,
)
from kioskledger.operators.counts import count_prints
from kioskledger.sources.inbox import read_inbox
from kioskledger.sources.tables import build_holiday_table, build_rate_table
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.terms import DEFAULT_HOLIDAYS
from kioskledger.vocabulary import FORMS_CATEGORY
from tests.support import (
    FORM_50,
    HEADER,
    row_multiset,
    export_file,
    make_df,
    local_path,
    log_row,
    count_written_rows,
    make_default_contract,
)


def date_for_day(day):
    return date(2023, 12, 31) + timedelta(day)


def build_export(*prints, time_format="%Y-%m-%d 10:00:00"):
    """Build export file bytes from (code, day) pairs, where day 1 is 2024-01-01."""
    lines = [
        f"1,S{code},{code},{FORM_50},,,{date_for_day(day):{time_format}},,,"
        for code, day in prints
    ]
    return "\n".join([HEADER, *lines]).encode()


def create_print_log_df(spark, prints):
    return make_df(
        spark,
        "print_log",
        [log_row(code, f"S{code}", str(date_for_day(day))) for code, day in prints],
    )


def compute_expected_settlement(
    prints, rate=5, minimum=400, holidays=DEFAULT_HOLIDAYS, removed=()
):
    """Return the expected (earned, payable) amounts keyed by (machine code, date)."""
    counts = Counter(prints)
    days = [day for _, day in prints]
    ledger = {}
    for code in {code for code, _ in prints}:
        for day in range(min(days), max(days) + 1):
            earned = rate * counts[code, day]
            is_workday = date_for_day(day).weekday() != 4
            payable = max(
                earned, minimum * (is_workday and date_for_day(day) not in holidays)
            )
            ledger[code, date_for_day(day)] = earned, 0 if code in removed else payable
    return ledger


def read_snapshot_csv_rows(snapshot, name):
    for folder in snapshot.folders(name):
        for path in local_path(folder).rglob("*.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                yield from csv.DictReader(file)


def assert_settlement_matches(snapshot, prints, **contract_terms):
    """Assert that the ledger, totals and all current CSV files reflect exactly these prints."""
    expected = compute_expected_settlement(prints, **contract_terms)
    payable_by_location = {}
    expected_rows = sorted(
        (f"S{code}", str(day), *amounts) for (code, day), amounts in expected.items()
    )
    for location, _, _, payable in expected_rows:
        payable_by_location[location] = payable_by_location.get(location, 0) + payable

    ledger_df = snapshot.read("ledger").selectExpr(
        "location", "string(day)", "earned", "payable"
    )
    assert sorted(ledger_df.collect()) == expected_rows
    assert sorted(snapshot.read("totals").select("location", "payable").collect()) == [
        *payable_by_location.items()
    ]
    if "statements" not in snapshot:
        return

    def read_daily_rows(name):
        return sorted(
            (
                row.get("location") or row["machine_label"].partition("_")[2],
                row["day"],
                Decimal(row["earned"]),
                Decimal(row["payable"]),
            )
            for row in read_snapshot_csv_rows(snapshot, name)
            if row["day"]
        )

    summary = [
        (row["location"], Decimal(row["payable"]))
        for row in read_snapshot_csv_rows(snapshot, "summary")
    ]
    assert (
        read_daily_rows("statements") == read_daily_rows("ledger_csv") == expected_rows
    )
    assert sorted(summary) == [*payable_by_location.items()]
    assert Decimal(snapshot.notes["fleet_total"]["payable"]) == sum(
        payable_by_location.values()
    )


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.leafNodeDefaultParallelism", 2)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def registry(tmp_path):
    (tmp_path / "registry.json").write_text("{}")
    return tmp_path / "registry.json"


def test_refresh_recover_and_correct_update_statement_job_output(
    spark, inbox, registry, output
):
    def run_cli(command):
        main([*command.split(), f"--inbox={inbox}", f"--output={output}"], spark)
        snapshot = Snapshot(spark, output)
        return snapshot, sorted(
            snapshot.read("quarantine").select("path", "record_no").collect()
        )

    initial_prints = [(1, 2), (2, 3)]
    alt_format_prints = [(1, 5), (1, 5), (3, 4)]
    (inbox / "a.xls").write_bytes(build_export(*initial_prints))
    run_cli(f"statements --registry={registry} --daily-minimum=450")

    _, _, alt_format_body = build_export(
        *alt_format_prints, time_format="%Y/%m/%d 10:00"
    ).partition(b"\n")
    (inbox / "b.xls").write_bytes(
        b"\n".join([build_export((1, 5)), alt_format_body, b"Total"])
    )
    snapshot, quarantine = run_cli("refresh")
    assert_settlement_matches(snapshot, [*initial_prints, (1, 5)], minimum=450)
    assert quarantine == [("b.xls", record_no) for record_no in (2, 3, 4, 5)]

    snapshot, quarantine = run_cli("recover")
    assert_settlement_matches(
        snapshot, [*initial_prints, (1, 5), *alt_format_prints], minimum=450
    )
    assert quarantine == [("b.xls", 5)]

    (inbox / "a.xls").unlink()
    snapshot, quarantine = run_cli("correct")
    assert_settlement_matches(snapshot, [(1, 5), *alt_format_prints], minimum=450)
    assert quarantine == [("b.xls", 5)] and get_ledger_period(snapshot) == (
        date_for_day(4),
        date_for_day(5),
    )
    assert {row.path for row in snapshot.read("postings").collect()} == {"b.xls"}


def test_only_changed_statements_are_rewritten(spark, inbox, registry, output):
    def update_statements():
        snapshot = keep_statements(spark, str(inbox), str(registry), output)
        return snapshot, {
            folder.rpartition("=")[2]: folder
            for folder in snapshot.folders("statements")
        }

    def overwrite_preserving_mtime(name, content):
        original_stat = os.stat(inbox / name)
        (inbox / name).write_bytes(content)
        os.utime(
            inbox / name, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )

    unchanged_prints = [(1, 30), (1, 33), (5, 31)]
    (inbox / "steady.xls").write_bytes(build_export(*unchanged_prints))
    (inbox / "edited.xls").write_bytes(build_export((2, 31), (3, 31)))
    (initial_folder,) = update_statements()[0].folders("statements")

    overwrite_preserving_mtime("edited.xls", build_export((2, 32), (4, 31)))
    snapshot, folders = update_statements()
    assert_settlement_matches(snapshot, [*unchanged_prints, (2, 32), (4, 31)])
    assert {
        code: folder.startswith(initial_folder) for code, folder in folders.items()
    } == {
        **dict.fromkeys("15", True),
        **dict.fromkeys("24", False),
    }
    assert sorted(
        read_last_adjustments(snapshot).drop("location", "earned").collect()
    ) == [
        (1, 4, 1205, 0, 0),
        (2, 4, 1200, 2, 0),
        (3, 0, 0, 4, -1200),
        (4, 4, 1200, 4, 1200),
        (5, 4, 1200, 0, 0),
    ]

    sites = {"S2": {"DeployDate": "1-1-2030"}, "S5": {"DeployDate": "1-1-2020"}}
    registry.write_text(json.dumps({FORMS_CATEGORY: sites}))
    overwrite_preserving_mtime("edited.xls", b'"cut off')
    snapshot, updated_folders = update_statements()
    assert_settlement_matches(
        snapshot, [*unchanged_prints, (2, 32), (4, 31)], removed=[2]
    )
    assert {code for code in folders if folders[code] != updated_folders[code]} == {
        "2",
        "5",
    }
    assert {row.machine_code for row in snapshot.read("changes").collect()} == {2}
    assert [row.reason for row in snapshot.read("quarantine").collect()] == [
        "open_quote"
    ]

    counts_before = count_written_rows(output)
    warnings_before = row_multiset(snapshot.read("warnings"))
    snapshot, rerun_folders = update_statements()
    assert row_multiset(snapshot.read("warnings")) == warnings_before
    assert snapshot.notes["warnings"] == {
        "unreadable_export": 1,
        "unregistered_location": 2,
    }
    assert rerun_folders == updated_folders and snapshot.read("changes").isEmpty()
    assert set(count_written_rows(output) - counts_before) <= {"registry", "warnings"}


def test_ledger_from_log_stays_intact_after_validation_failure_and_interrupt(
    spark, inbox, registry, output, monkeypatch
):
    def update_statements(**options):
        return keep_statements(
            spark, str(inbox), str(registry), output, Options(**options)
        )

    def interrupt_commit(transaction):
        raise KeyboardInterrupt

    logged_prints = [(1, 2), (1, 4)]
    publish_ledger(
        create_print_log_df(spark, logged_prints), make_default_contract(spark), output
    )
    (inbox / "a.xls").write_bytes(build_export((1, 2), (2, 1)))
    (inbox / "b.xls").write_bytes(b"\xff")
    with pytest.raises(InputError, match="unreadable_export"):
        update_statements(strict=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "commit", interrupt_commit)
        update_statements()
    assert_settlement_matches(Snapshot(spark, output), logged_prints)

    snapshot = update_statements()
    assert "statements" in snapshot
    assert_settlement_matches(snapshot, [*logged_prints, (1, 2), (2, 1)])


def test_mirror_inbox_handles_emptied_and_repopulated_inbox(
    spark, inbox, registry, output
):
    def sync_and_verify(*prints):
        (inbox / "a.xls").unlink(missing_ok=True)
        if prints:
            (inbox / "a.xls").write_bytes(build_export(*prints))
        assert_settlement_matches(
            mirror_inbox(read_inbox(spark, str(inbox)), None, output), prints
        )

    (inbox / "a.xls").write_bytes(build_export((1, 3), (2, 4)))
    run_statements(spark, str(inbox), str(registry), output)
    sync_and_verify((1, 70), (1, 71))
    sync_and_verify()
    sync_and_verify((2, 4))


def test_restate_applies_updated_rates_holidays_and_daily_minimum(spark, output):
    prints = [(1, 2), (1, 2), (2, 3), (2, 5)]
    contract = make_default_contract(spark)
    publish_ledger(
        create_print_log_df(spark, prints), contract, output, with_statements=True
    )
    updated_contract = replace(
        make_default_contract(spark, daily_minimum=Decimal(10)),
        rates=build_rate_table(spark, {FORM_50: Decimal(7)}),
        holidays=build_holiday_table(spark, [date_for_day(3)]),
    )
    assert_settlement_matches(
        restate_ledger(updated_contract, output),
        prints,
        rate=7,
        minimum=10,
        holidays=[date_for_day(3)],
    )


def test_late_print_refresh_prunes_partitions_and_writes_one_row(
    spark, output, monkeypatch
):
    logged_prints = [(code, day) for code in range(40) for day in (1, 90)]
    publish_ledger(
        create_print_log_df(spark, logged_prints),
        make_default_contract(spark),
        output,
        with_statements=True,
    )
    counts_before = count_written_rows(output)
    read_counts = Counter()
    original_read = Snapshot.read

    def read_spy(snapshot, name, partitions=None):
        read_counts[name, partitions and tuple(partitions)] += 1
        return original_read(snapshot, name, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "read", read_spy)
        late_files_df = make_df(
            spark, "export_files", [export_file(1, build_export((7, 40)))]
        )
        snapshot = refresh_ledger(late_files_df, None, output)

    assert_settlement_matches(snapshot, [*logged_prints, (7, 40)])
    ledger_reads = {
        months: count
        for (name, months), count in read_counts.items()
        if name == "ledger"
    }
    assert ledger_reads == {("2024-02-01",): 2, None: 1} and "postings" not in dict(
        read_counts.keys()
    )
    rows_written = count_written_rows(output) - counts_before
    assert [rows_written[name] for name in ("ledger", "totals", "postings")] == [
        1,
        1,
        1,
    ]
    rewritten_paths = local_path(output).glob("versions/*/write=v2-*/*/*.csv")
    assert {path.parent.name for path in rewritten_paths} == {
        "machine_code=7",
        "month=2024-02-01",
    }


def test_ledger_and_ingest_jobs_cannot_share_output_folder(spark, tmp_path):
    files_df = make_df(spark, "export_files", [])
    contract = make_default_contract(spark)
    load_exports(files_df, f"{tmp_path}/table")
    with pytest.raises(ValueError, match="without being settled"):
        refresh_ledger(files_df, contract, f"{tmp_path}/table")
    refresh_ledger(files_df, contract, f"{tmp_path}/ledger")
    with pytest.raises(ValueError, match="holds a ledger"):
        load_exports(files_df, f"{tmp_path}/ledger")


@pytest.mark.parametrize(
    "logged, files",
    [
        ([], [[(1, 3), (1, 6)], []]),
        (
            [(1, 4)],
            [[(2, 1), (1, 5), (1, 9)], [(1, 4)] * 90 + [(3, 3)], [(4, 6)], [(4, 6)]],
        ),
        ([], [[(1, 1), (1, 2), (2, 5)], [(2, 5), (2, 12)], [(3, 8)]]),
    ],
)
def test_withdrawal_impact_matches_recompute_without_file(
    spark, tmp_path, output, logged, files
):
    exports_df = make_df(
        spark,
        "export_files",
        [export_file(n, build_export(*p)) for n, p in enumerate(files)],
    )
    print_counts_df = count_prints(create_print_log_df(spark, logged))
    snapshot = rebuild_ledger(
        print_counts_df, exports_df, make_default_contract(spark), output
    )
    main(
        ["withdrawal-impact", f"--books={output}", f"--output={tmp_path}/impact"], spark
    )
    impact_rows = sorted(
        Snapshot(spark, f"{tmp_path}/impact").read("withdrawal_impact").collect()
    )
    assert Snapshot(spark, output).version == snapshot.version

    baseline = compute_expected_settlement(sum(files, logged))
    for file_id, row in zip(range(len(files)), impact_rows, strict=True):
        without_file = compute_expected_settlement(
            sum(files[:file_id] + files[file_id + 1 :], logged)
        )
        assert row[2:-1] == (
            len(files[file_id]),
            5 * len(files[file_id]),
            *[
                len({key[i] for key in baseline} - {key[i] for key in without_file})
                for i in (0, 1)
            ],
            sum(
                payable != baseline[key][1]
                for key, (_, payable) in without_file.items()
            ),
            sum(payable for _, payable in without_file.values())
            - sum(payable for _, payable in baseline.values()),
        )
