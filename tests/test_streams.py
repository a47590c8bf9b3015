"""Streams reach the batch result in any order of arrival, across restarts and replays."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from kioskledger.plans import controls_sql, exports_sql, streams_sql
from kioskledger.sources.inbox import stream_inbox
from kioskledger.sources.tables import Tables
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.streaming import activity, intake, resettle, settlement
from kioskledger.streaming.runner import commit_batch
from kioskledger.vocabulary import FORMS_CATEGORY
from tests.support import (
    CANCELLED,
    FORM_50,
    HEADER,
    add_file,
    assert_matches_sql,
    log_row,
    count_written_rows,
    registry_row,
    write_tables,
)


def read_print_log_stream(tables):
    return tables.stream("print_log", files_per_batch=1)


def unique_prints(tables, output):
    return intake.pass_unique_prints(read_print_log_stream(tables), output).read(
        "prints"
    )


def alerts(tables, output):
    registry = tables.read("machine_registry")
    return intake.alert_undeployed(
        read_print_log_stream(tables), registry, output
    ).read("alerts")


def daily_counts(tables, output):
    rates = tables.read("rate_card")
    return settlement.keep_daily_counts(
        read_print_log_stream(tables), rates, output
    ).read("daily_counts")


def ledger(tables, output):
    return settlement.keep_ledger(
        read_print_log_stream(tables), tables.contract(), output
    ).read("ledger")


def signals(tables, output):
    rates = tables.read("rate_card")
    return settlement.signal_minimum_reached(
        read_print_log_stream(tables), rates, output
    ).read("signals")


def silences(tables, output):
    return activity.watch_silences(read_print_log_stream(tables), output).read(
        "silences"
    )


def spells(tables, output):
    return activity.get_activity_sessions(
        activity.keep_busy_spells(read_print_log_stream(tables), output)
    )


def bursts(tables, output):
    return activity.watch_cancellations(read_print_log_stream(tables), output).read(
        "bursts"
    )


def inbox_prints(tables, output):
    snapshot = intake.watch_inbox(
        tables.stream("export_files", files_per_batch=1), output
    )
    assert_matches_sql(
        snapshot.read("quarantine"), tables.folder, exports_sql.EXPORT_REJECTS
    )
    return snapshot.read("prints")


def resettled(tables, output):
    documents = tables.stream("registry_files", files_per_batch=1)
    log = tables.read("print_log")
    contract = tables.contract()
    return resettle.resettle_on_edits(documents, log, contract, output).read(
        "machine_totals"
    )


STREAM_CASES = [
    (unique_prints, "print_log", controls_sql.UNIQUE_PRINTS),
    (alerts, "print_log", streams_sql.UNDEPLOYED_ALERTS),
    (daily_counts, "print_log", streams_sql.LIVE_COUNTS),
    (ledger, "print_log", streams_sql.LIVE_LEDGER),
    (signals, "print_log", streams_sql.MINIMUM_REACHED),
    (silences, "print_log", streams_sql.SILENCES),
    (spells, "print_log", streams_sql.BUSY_SPELLS),
    (bursts, "print_log", streams_sql.CANCELLATION_BURSTS),
    (inbox_prints, "export_files", streams_sql.COUNTED_PRINTS_OF_INBOX),
    (resettled, "registry_files", streams_sql.RESETTLED_TOTALS),
]


@pytest.mark.parametrize(
    "run, source, sql", STREAM_CASES, ids=[run.__name__ for run, _, _ in STREAM_CASES]
)
def test_a_stream_survives_a_stop_and_a_replayed_batch(
    spark, awkward, tmp_path, output, monkeypatch, run, source, sql
):
    rows = awkward[source]
    folder = write_tables(tmp_path / "tables", **{**awkward, source: rows[3:5]})
    tables = Tables(spark, folder)
    add_file(folder, source, rows[5::2])

    commit = Draft.commit

    def commit_then_stop(draft):
        commit(draft)
        if draft.version == 2:
            raise InterruptedError("stopped before Spark could record the batch")

    monkeypatch.setattr(Draft, "commit", commit_then_stop)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run(tables, output)

    add_file(folder, source, rows[:3] + rows[6::2])
    result = run(tables, output)
    assert not result.isEmpty()
    assert_matches_sql(result, folder, sql)


@pytest.mark.parametrize(
    "run", [daily_counts, ledger, signals, silences, spells, resettled]
)
def test_a_later_batch_writes_as_little_as_it_changes(
    spark, awkward, tmp_path, output, run
):
    def edit(number):
        body = json.dumps(
            {FORMS_CATEGORY: {f"site {number}": {"DeployDate": "9-1-2024"}}}
        )
        return [
            {"version_id": number, "saved_at": datetime(2024, 3, number), "body": body}
        ]

    days = [f"2024-0{month}-{day}" for month in (1, 2, 3) for day in (10, 20)]
    log = [log_row(code, f"site {code}", day) for code in range(60) for day in days]
    sites = [registry_row(f"site {code}") for code in range(60)]
    changed = {
        "print_log": log * 80,
        "machine_registry": sites,
        "registry_files": edit(1),
    }
    folder = write_tables(tmp_path / "tables", **awkward | changed)
    assert run(Tables(spark, folder), output).count() >= 60
    before = count_written_rows(output)

    add_file(folder, "print_log", log[:6:2])
    add_file(folder, "registry_files", edit(2))
    assert run(Tables(spark, folder), output).count() >= 60
    assert 0 < max((count_written_rows(output) - before).values()) <= 6


def test_progress_that_does_not_fit_the_tables_is_refused(spark, output):
    applied = []
    for batch_id in (0, 1, 1):
        commit_batch(
            output, lambda draft, batch: applied.append(batch), spark.range(1), batch_id
        )
    assert len(applied) == 2
    for batch_id in (0, 3):
        with pytest.raises(RuntimeError, match="holds batch 1"):
            commit_batch(output, lambda draft, batch: None, spark.range(1), batch_id)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Add rows to the log, run a stream over them and return some columns of its result."""

    def run_with(run, rows, *columns):
        add_file(tmp_path, "print_log", rows)
        return set(run(Tables(spark, str(tmp_path)), output).select(*columns).collect())

    return run_with


def test_a_silence_opens_ends_and_is_withdrawn_by_a_late_print(deliver):
    def noon(day):
        return datetime(2024, 1, day, 12)

    columns = "machine_code", "last_print_at", "resumed_at"
    first = [log_row(1, at=noon(1)), log_row(2, at=noon(5))]
    assert deliver(silences, first, *columns) == {(1, noon(1), None)}
    assert deliver(silences, [log_row(1, at=noon(7))], *columns) == {
        (1, noon(1), noon(7))
    }
    assert deliver(silences, [log_row(1, at=noon(4))], *columns) == set()


def test_another_machines_prints_open_a_silence_once_enough_time_has_passed(deliver):
    first = [log_row(1, at="2024-01-01"), log_row(2, at="2024-01-04")]
    assert deliver(silences, first, "machine_code") == set()
    assert deliver(
        silences, [log_row(2, at="2024-01-04 00:00:01")], "machine_code"
    ) == {(1,)}


def test_a_late_print_joins_spells_across_the_end_of_a_week(deliver):
    sunday = datetime(2024, 1, 7, 23, 50)
    monday = datetime(2024, 1, 8, 0, 10)
    columns = "first_at", "last_at", "prints"
    assert len(deliver(spells, [log_row(at=sunday), log_row(at=monday)], *columns)) == 2
    assert deliver(spells, [log_row(at="2024-01-08 00:00")], *columns) == {
        (sunday, monday, 3)
    }


def test_late_successes_withdraw_a_burst(deliver):
    jam = [log_row(at="2024-01-07 23:55", print_status=CANCELLED)] * 5
    assert len(deliver(bursts, jam, "window_start")) == 3
    after_midnight = [log_row(at="2024-01-08 00:00")] * 6
    assert deliver(bursts, after_midnight, "window_start") == {
        (datetime(2024, 1, 7, 23, 30),)
    }


def test_a_watched_folder_gives_up_every_file_once_whatever_its_name(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def arrive(*names):
        for name in names:
            sheet = f"{HEADER}\n1,A,7,{FORM_50},,,2024-03-07 09:05:00,,,"
            (inbox / name).write_bytes(b"" if name == "empty.xls" else sheet.encode())
        snapshot = intake.watch_inbox(stream_inbox(spark, str(inbox)), output)
        return snapshot.read("prints").count(), snapshot.read("quarantine").count()

    assert arrive() == (0, 0)
    assert arrive("_a.xls", "b.xls", "empty.xls") == arrive() == (2, 1)
    assert arrive("_alone.xls") == (3, 1)
    assert arrive("at 09:05.xls") == (4, 1)


def test_a_watched_backlog_is_committed_in_batches_of_the_asked_size(
    spark, tmp_path, output
):
    (tmp_path / "inbox").mkdir()
    for number in range(3):
        sheet = f"{HEADER}\n1,A,7,{FORM_50},,,2024-03-07 09:05:00,,,"
        (tmp_path / f"inbox/{number}.xls").write_bytes(sheet.encode())
    intake.watch_inbox(
        stream_inbox(spark, f"{tmp_path}/inbox", files_per_batch=2), output
    )
    assert [Snapshot(spark, output, n).read("prints").count() for n in (1, 2)] == [2, 3]


def test_a_running_watch_notices_a_lone_underscore_file_and_replays_it_once(
    spark, tmp_path, output, monkeypatch
):
    inbox, commit = tmp_path / "inbox", Draft.commit
    inbox.mkdir()

    def deliver_then_stop(draft):
        commit(draft)
        if draft.version == 1:
            sheet = f"{HEADER}\n1,A,7,{FORM_50},,,2024-03-07 09:05:00,,,"
            (inbox / "_a.xls").write_bytes(sheet.encode())
        elif draft.version == 2:
            raise InterruptedError("stopped before Spark could record the batch")

    monkeypatch.setattr(Draft, "commit", deliver_then_stop)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        intake.watch_inbox(stream_inbox(spark, str(inbox)), output, interval="1 second")
    assert Snapshot(spark, output).read("prints").count() == 1
    assert (
        intake.watch_inbox(stream_inbox(spark, str(inbox)), output)
        .read("prints")
        .count()
        == 1
    )
