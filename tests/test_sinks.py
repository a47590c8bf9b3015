"""Tests for the CSV, HTML, PDF and JSON sinks, mostly reading the output without Spark."""

import csv
import json
import random
from collections import defaultdict
from html import escape
from pathlib import Path

from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.operators.counts import count_prints
from kioskledger.operators.ledger import (
    WIDE_COLUMNS,
    daily_ledger,
    select_narrow_columns,
)
from kioskledger.operators.registry import build_draft_registry
from kioskledger.operators.report import render_html_rows
from kioskledger.operators.statements import build_summary_sheet
from kioskledger.plans import ledgers, ledgers_sql
from kioskledger.plans.inputs import load_ledger, table
from kioskledger.sinks import csv_files
from kioskledger.sinks import pages as pages_sink
from kioskledger.sinks.csv_files import (
    write_ledger_csv,
    write_statements,
    write_summary,
)
from kioskledger.sinks.pages import write_html_pages, write_pdf_pages
from kioskledger.sinks.registry_json import write_registry_draft
from kioskledger.sources.ledger_csv import read_ledger_csv
from kioskledger.storage.scratch import materialize
from tests.awkward import MACHINES
from tests.support import row_multiset, make_df, log_row, run_sql, make_default_contract


def read_csv_lines(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_summary_is_sorted_by_position_across_files(
    spark, configure, awkward_dir, output
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_summary(build_summary_sheet(load_ledger(spark, awkward_dir)), output)
    labels = sorted(f"{code}_{location}" for code, location in MACHINES)
    actual = [
        (int(row["position"]), row["machine_label"]) for row in read_csv_lines(output)
    ]
    assert actual == list(enumerate(labels, 1))


def test_statements_are_partitioned_by_machine_code_and_sorted(
    spark, awkward_dir, output
):
    write_statements(load_ledger(spark, awkward_dir), output)
    expected = defaultdict(list)
    for row in run_sql(awkward_dir, ledgers_sql.MACHINE_STATEMENTS).to_pylist():
        line = row["location"], row["line_no"], str(row["payable"])
        expected[f"machine_code={row['machine_code']}"].append(line)
    actual = {
        folder.name: [
            (r["location"], int(r["line_no"]), r["payable"])
            for r in read_csv_lines(folder)
        ]
        for folder in Path(output).glob("*/")
    }
    assert actual == {name: sorted(lines) for name, lines in expected.items()}


def test_direct_statement_write_matches_spark_writer_without_extra_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "م",
        "\ufeff",
        "\x00",
        "😀",
    ]
    locations = sorted(
        {"".join(rng.choices(special_chars, k=rng.randrange(5))) for _ in range(2000)}
    )
    rows = [
        log_row(i % 5 - 1, location)
        for i, location in enumerate([*locations, "x" * 200_000])
    ]
    log_df = make_df(spark, "print_log", rows)
    ledger_df = materialize(
        daily_ledger(count_prints(log_df), make_default_contract(spark))
    )
    statements_df = materialize(csv_files.ranged_statements(ledger_df))
    monkeypatch.setattr(csv_files, "ranged_statements", lambda _: statements_df)

    def write_and_read(subdir, pattern):
        write_statements(ledger_df, str(tmp_path / subdir))
        return [
            (f.parent.name, f.read_bytes())
            for f in sorted((tmp_path / subdir).glob(pattern))
        ]

    direct_files = write_and_read("direct", "*/*")
    monkeypatch.setattr(csv_files, "is_reachable", lambda *_: False, raising=False)
    assert direct_files == write_and_read("committed", "*/*.csv")


def test_large_partition_is_split_at_statement_boundaries(spark, output, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 5)
    monkeypatch.setattr(csv_files, "task_count", lambda _: 1)
    rows = [
        log_row(7, location, f"2024-01-0{day}") for location in "abcd" for day in (1, 2)
    ]
    log_df = make_df(spark, "print_log", rows)
    write_statements(
        daily_ledger(count_prints(log_df), make_default_contract(spark)), output
    )
    lines_by_file = [
        path.read_text().splitlines()[1:]
        for path in sorted(Path(output).glob("*/*.csv"))
    ]
    assert ["".join(line[0] for line in lines) for lines in lines_by_file] == [
        "aaabbb",
        "cccddd",
    ]


def test_csv_round_trip_preserves_arbitrary_locations(spark, output):
    rng = random.Random(4)
    special_chars = [
        '"',
        ",",
        "_",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "م",
        "\ufeff",
        "\x00",
        "😀",
    ]
    locations = {
        "".join(rng.choices(special_chars, k=rng.randrange(5))) for _ in range(3000)
    }
    log_df = make_df(
        spark,
        "print_log",
        [log_row(location=location) for location in [*locations, "x" * 200_000]],
    )
    narrow_df = select_narrow_columns(
        daily_ledger(count_prints(log_df), make_default_contract(spark))
    )
    write_ledger_csv(narrow_df, output)
    loaded_df = read_ledger_csv(spark, output)
    assert [folder.name for folder in Path(output).glob("*/")] == ["month=2024-01-01"]
    assert row_multiset(loaded_df) == row_multiset(narrow_df.select(*loaded_df.columns))


def test_pages_contain_report_rows_and_are_written_to_separate_files(
    spark, awkward_dir, tmp_path, configure
):
    def render_cell(value):
        return f"<td>{'' if value is None else escape(str(value), quote=False)}</td>"

    expected = defaultdict(list)
    report_rows = run_sql(awkward_dir, ledgers_sql.ARABIC_REPORT_ROWS).to_pylist()
    for row in sorted(report_rows, key=lambda row: (row["day"], row["machine_code"])):
        cells = "".join(render_cell(row[column]) for column in WIDE_COLUMNS)
        expected[row["location"], row["day"].replace(day=1)].append(f"<tr>{cells}</tr>")

    pages_df = ledgers.html_statements(spark, awkward_dir)
    pages = pages_df.collect()
    assert {
        (page.location, page.month): (page.n_rows, page.table_rows) for page in pages
    } == {
        key: (len(html_rows), "".join(html_rows)) for key, html_rows in expected.items()
    }
    for page in pages:
        assert page.html.count("<th>") == 15
        assert all(
            fragment in page.html
            for fragment in (page.table_rows, 'dir="rtl"', "A4 landscape")
        )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    html_rows_df = render_html_rows(ledgers.wide_ledger(spark, awkward_dir))
    for lines_per_task in (1_000, 40):
        folder = tmp_path / str(lines_per_task)
        assert write_html_pages(html_rows_df, str(folder), lines_per_task) == len(pages)
        files = [
            (path.parent.name, path.read_bytes().decode())
            for path in folder.glob("*/*")
        ]
        assert sorted(files) == sorted(
            (f"{page.month:%Y-%m}", page.html) for page in pages
        )

    write_pdf_pages(
        pages_df, str(tmp_path / "pdf"), typeset=lambda html: b"%d" % len(html)
    )
    html_lengths = [int(path.read_bytes()) for path in tmp_path.glob("pdf/*/*.pdf")]
    assert sorted(html_lengths) == sorted(len(page.html) for page in pages)


def test_large_page_sorted_in_chunks_is_byte_identical(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        pages_sink, "scratch_folder", lambda *_: f"file:{tmp_path}/parts"
    )
    html_rows_df = spark.range(9_000, numPartitions=3).selectExpr(
        "if(id % 30 = 0, 'quiet', 'hall') AS location",
        "date'2024-01-01' AS month",
        "date'2024-01-01' + int(id % 2) AS day",
        "hash(id) AS machine_code",
        "concat('<tr>', id, '</tr>') AS markup",
    )

    def write_and_read(lines_per_task):
        write_html_pages(
            html_rows_df, str(tmp_path / str(lines_per_task)), lines_per_task
        )
        return {
            path.name: path.read_bytes()
            for path in tmp_path.glob(f"{lines_per_task}/*/*")
        }

    assert write_and_read(9_000) == write_and_read(1_000)
    chunk_sizes = [
        path.read_text().count("<tr>") for path in tmp_path.glob("parts/*/*")
    ]
    assert len(chunk_sizes) == 9 and max(chunk_sizes) < 1_500


def test_draft_registry_is_split_into_valid_json_documents(spark, awkward_dir, output):
    draft_df = build_draft_registry(
        get_counted_prints(table(spark, awkward_dir, "print_log"))
    )
    write_registry_draft(draft_df, output, sites_per_document=5)
    documents = [json.loads(path.read_bytes()) for path in Path(output).glob("[!._]*")]
    assert sorted(map(len, documents)) == [4, 5, 5]
    assert {
        location: record for sites in documents for location, record in sites.items()
    } == {
        row.location: {"code": row.registry_code, "DeployDate": "", "RemoveDate": ""}
        for row in draft_df.collect()
    }
