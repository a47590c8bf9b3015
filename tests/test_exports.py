"""Test the export decoder against Python's csv module. All corrupt files are synthetic."""

import csv
import io
import json
import random
import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import PythonException

from kioskledger.jobs.ingest import load_exports
from kioskledger.sources import sheets
from kioskledger.sources.exports import (
    decode_exports,
    export_inventory,
    get_valid_records,
    get_rejected_records,
)
from kioskledger.sources.inbox import read_inbox, restore_inbox
from kioskledger.sources.workbooks import WORKBOOK_SIGNATURES, convert_workbooks
from kioskledger.vocabulary import SHEET_HEADERS
from tests.support import HEADER, row_multiset, export_file, make_df, collect_records


def parse_number(text):
    if not re.fullmatch("[0-9]{1,18}", text):
        raise ValueError(text)
    return int(text)


def parse_time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text, re.ASCII):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def validate_record(header, cells):
    if len(cells) != len(header):
        return "cell_count", None
    record = {
        name: cells[header.index(text)] or None if text in header else None
        for name, text in SHEET_HEADERS.items()
    }
    parsers = {
        "row_no": parse_number,
        "machine_code": parse_number,
        "issued_at": parse_time,
    }
    for name, parse in parsers.items():
        try:
            record[name] = record[name] and parse(record[name])
        except ValueError:
            return f"bad_{name}", record[name]
    return record


def reference_decode(content):
    """Map each record number to its parsed record, or to (reason, bad_value) if rejected."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return {0: ("not_utf8", None)}
    *rows, sentinel_row = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    if sentinel_row != ["END"]:
        return {0: ("open_quote", None)}
    if not rows:
        return {0: ("no_header", None)}
    return {
        record_no: validate_record(rows[0], cells)
        for record_no, cells in enumerate(rows[1:], 1)
    }


def make_files_df(spark, contents, folder=None):
    """Build an export files DataFrame in memory, or from files written to `folder` if given."""
    if folder is None:
        return make_df(
            spark,
            "export_files",
            [export_file(*entry) for entry in enumerate(contents)],
        )
    for file_id, content in enumerate(contents):
        (folder / f"{file_id}.xls").write_bytes(content)
    return read_inbox(spark, str(folder))


def decode_with_spark(spark, contents, lenient=False, folder=None):
    results = [{} for _ in contents]
    for row in collect_records(
        decode_exports(make_files_df(spark, contents, folder), lenient)
    ):
        assert row["record_no"] not in results[row["file_id"]]
        record = {name: row[name] for name in SHEET_HEADERS}
        result = (row["reason"], row["bad_value"]) if row["reason"] else record
        results[row["file_id"]][row["record_no"]] = result
    return results


def random_export(rng):
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "7",
        "٧",
        "نص",
        "\\",
        "$1",
    ]
    tokens += [
        "\ufeff",
        "\u2028",
        "\x85",
        "\x00",
        "😀",
        "2024-03-07T09:05:00",
        "9" * 18,
    ]
    header = rng.choices(
        [*SHEET_HEADERS.values(), '"الموقع"', "other"], k=rng.randrange(4)
    )
    text = rng.choice(["", "\ufeff", "\r\n"]) + ",".join(header) + "\n"
    content = (text + "".join(rng.choices(tokens, k=rng.randrange(30)))).encode()
    return content[: rng.randrange(len(content))] if rng.random() < 0.1 else content


@pytest.fixture(params=["table", "folder"])
def folder(request, tmp_path):
    return tmp_path if request.param == "folder" else None


@pytest.mark.parametrize("block_bytes", [sheets.BLOCK_BYTES, 7])
def test_decoder_matches_csv_module_on_random_files(
    spark, folder, monkeypatch, block_bytes
):
    monkeypatch.setattr(sheets, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    contents = [random_export(rng) for _ in range(3000)]
    contents += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80"]
    for content, result in zip(
        contents, decode_with_spark(spark, contents, folder=folder)
    ):
        assert result == reference_decode(content), content


def test_large_export_with_quoted_newlines_is_split_across_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(sheets, "BLOCK_BYTES", 2_000)
    owners = [
        '5" disk',
        '"a\r\n7,""b""\n"',
        '"' + "long\n" * 900 + '"',
        *['"x\ny"'] * 97,
    ]
    lines = [f"{n},A,7,t,d,{owners[n % 100]},,,," for n in range(1, 3_001)]
    content = "\r\n".join(["\ufeff", HEADER, *lines]).encode()
    files_df = make_files_df(spark, [content, content + b"\xff"], folder)

    *decoded_rows, rejected_row = sorted(
        collect_records(
            decode_exports(files_df).selectExpr("*", "spark_partition_id() AS task")
        ),
        key=lambda row: (row["file_id"], row["record_no"]),
    )
    actual = {
        row["record_no"]: {name: row[name] for name in SHEET_HEADERS}
        for row in decoded_rows
    }
    assert actual == reference_decode(content) and len(decoded_rows) == 3_000
    assert max(Counter(row["task"] for row in decoded_rows).values()) < 3_000 / 4
    assert (rejected_row["reason"], rejected_row["raw"]) == (
        "not_utf8",
        content + b"\xff",
    )

    digests = {row["file_id"]: row["digest"] for row in (decoded_rows[0], rejected_row)}
    assert (
        dict(sheets.compute_content_digests(files_df).drop("path").collect()) == digests
    )
    assert len(set(digests.values())) == 2


def test_inventory_record_counts_are_independent_of_block_size(spark, monkeypatch):
    files_df = make_files_df(
        spark, [f'\n\n{HEADER}\n1,"a\nb"\n\n2\n', f'{HEADER}\n"open\n', "\n" * 99]
    )
    expected = row_multiset(export_inventory(files_df))
    monkeypatch.setattr(sheets, "BLOCK_BYTES", 2)
    assert row_multiset(export_inventory(files_df)) == expected


def test_long_cells_and_wide_records_are_not_truncated(spark):
    owner = 'line "one",\n' * 100_000
    escaped_owner = owner.replace('"', '""')
    content = f'{HEADER}\n1,A,7,t,d,"{escaped_owner}",,,,\n' + '"x",' * 100_000
    (result,) = decode_with_spark(spark, [content])
    assert result[1]["doc_owner"] == owner
    assert result[2] == ("cell_count", None)


def test_rejected_records_preserve_raw_bytes(spark):
    files = [export_file(1, f'{HEADER}\n"Total",3\n'), export_file(2, b"\xff\xfe")]
    rejected_df = get_rejected_records(
        decode_exports(make_df(spark, "export_files", files))
    )
    assert {row["file_id"]: row["raw"] for row in collect_records(rejected_df)} == {
        1: b'"Total",3',
        2: b"\xff\xfe",
    }


def test_read_inbox_lists_all_top_level_files_once(spark, tmp_path):
    expected_states = {
        "17.xls": "read",
        "017.xls": "read",
        "مسائى (2) 5% [a].xls": "read",
        "_underscore.xls": "read",
        "export 09:05.xls": "read",
        "empty.xls": "unreadable",
        ".hidden.xls": "ignored",
        "upper.XLS": "ignored",
    }
    inbox = tmp_path / "in box"
    (inbox / "year=2023.xls").mkdir(parents=True)
    (inbox / "year=2023.xls/endless").symlink_to(inbox)
    for name in [*expected_states, "year=2023.xls/old.xls"]:
        (inbox / name).write_bytes(b"" if name == "empty.xls" else HEADER.encode())
    files_df = read_inbox(spark, str(inbox))
    (inbox / "after the listing.xls").write_bytes(b"")
    inventory = export_inventory(files_df).collect()
    assert sorted((row.path, row.state) for row in inventory) == sorted(
        expected_states.items()
    )
    assert [row.path for row in inventory if row.file_id == 17] == ["17.xls"]

    (inbox / "17.xls").write_bytes(b"saved over")
    assert (
        len(files_df.where("file_id != 17").select("content").collect())
        == len(expected_states) - 1
    )
    with pytest.raises(PythonException, match="17.xls has changed since it was listed"):
        files_df.collect()


def test_converts_valid_workbooks_and_rejects_corrupt_ones(spark):
    def read_sheet(workbook):
        header, row = json.loads(workbook[4:])
        return pd.DataFrame([header, [*row, datetime(2024, 3, 7)]], dtype=object)

    header = [
        SHEET_HEADERS[name]
        for name in ("machine_code", "location", "kinship", "issued_at")
    ]
    fake_workbook = (
        WORKBOOK_SIGNATURES[0] + json.dumps([header, [1910.0, "a,\rb", None]]).encode()
    )
    files = [
        export_file(1, fake_workbook),
        export_file(2, fake_workbook[:-5]),
        export_file(3, f"{HEADER}\n1,plain,7,,,,,,,"),
    ]
    decoded_df = decode_exports(
        convert_workbooks(make_df(spark, "export_files", files), read_sheet)
    )
    valid_df = get_valid_records(decoded_df).select(
        "machine_code", "location", "kinship", "issued_at"
    )
    assert set(valid_df.collect()) == {
        (1910, "a,\rb", None, datetime(2024, 3, 7)),
        (7, "plain", None, None),
    }
    assert get_rejected_records(decoded_df).select("file_id", "reason").collect() == [
        (2, "not_utf8")
    ]


def test_missing_excel_library_raises_instead_of_rejecting_workbooks(spark):
    def read_sheet(workbook):
        raise ImportError("no Excel library")

    files_df = make_df(spark, "export_files", [export_file(1, WORKBOOK_SIGNATURES[0])])
    with pytest.raises(PythonException, match="no Excel library"):
        convert_workbooks(files_df, read_sheet).collect()


def test_restore_inbox_preserves_file_ids_and_paths(spark, tmp_path):
    paths = {7: "_cut 09:05.xls", -8: "again.xls", 9: "again.xls", 10: "id=3,11.xls"}
    archive = [export_file(file_id, b"\xff", path) for file_id, path in paths.items()]
    restore_inbox(make_df(spark, "export_files", archive), str(tmp_path))
    quarantine_df = get_rejected_records(
        decode_exports(read_inbox(spark, str(tmp_path)))
    )
    assert dict(quarantine_df.select("file_id", "path").collect()) == paths


def test_filename_over_filesystem_limit_loads_with_original_path(
    spark, tmp_path, output
):
    path = f"{'تصدير' * 30}.{'x' * 45}.xls"
    archive = [export_file(7, f"{HEADER}\n1,A,7,,,,,,,\nTotal", path)]
    restore_inbox(make_df(spark, "export_files", archive), f"{tmp_path}/inbox")
    snapshot = load_exports(read_inbox(spark, f"{tmp_path}/inbox"), output)
    assert snapshot.read("records").select("file_id", "machine_code").collect() == [
        (7, 7)
    ]
    for name in ("quarantine", "loaded_files"):
        assert snapshot.read(name).select("file_id", "path").collect() == [(7, path)]


def test_lenient_mode_parses_alternate_timestamp_formats(spark):
    valid_cases = {
        "1/7/2024 9:05": datetime(2024, 1, 7, 9, 5),
        "25/01/2024 09:05:30": datetime(2024, 1, 25, 9, 5, 30),
        "2024/01/07 09:05:00": datetime(2024, 1, 7, 9, 5),
        "2024-1-7T09:05": datetime(2024, 1, 7, 9, 5),
        "2024-01-07": datetime(2024, 1, 7),
    }
    invalid_inputs = [
        "13/13/2024",
        "2/30/2024",
        "1/7/0000",
        "2024-01/07",
        "2024-01-07 24:00",
        " 2024-01-07",
    ]
    content = "\n".join([SHEET_HEADERS["issued_at"], *valid_cases, *invalid_inputs])
    (result,) = decode_with_spark(spark, [content], lenient=True)
    actual = [result[record_no] for record_no in sorted(result)]
    assert [record["issued_at"] for record in actual[: len(valid_cases)]] == list(
        valid_cases.values()
    )
    assert actual[len(valid_cases) :] == [
        ("bad_issued_at", text) for text in invalid_inputs
    ]


def test_lenient_mode_maps_unknown_headers_by_position(spark):
    english_header = list(SHEET_HEADERS)
    record = "1,Alpha,7,form,D1,,2024-03-07 09:05:00,,,printed"
    mixed_header = [*english_header[:3], SHEET_HEADERS["location"], *english_header[4:]]
    contents = [
        f"{','.join(header)}\n{record}" for header in (english_header, mixed_header)
    ]
    contents.append(f"{','.join(english_header)},extra\n{record},x")
    actual = [result[1] for result in decode_with_spark(spark, contents, lenient=True)]
    assert [
        (row["location"], row["machine_code"], row["doc_type"]) for row in actual
    ] == [
        ("Alpha", 7, "form"),
        ("form", 7, None),
        (None, None, None),
    ]
