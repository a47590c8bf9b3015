"""Small test tables covering edge-case values.

All names, documents and malformed files here are synthetic.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from kioskledger.vocabulary import FORMS_CATEGORY, SHEET_HEADERS
from tests.support import (
    CANCELLED,
    FORM_50,
    FORM_125,
    FORM_175,
    HEADER,
    export_file,
    log_row,
    registry_row,
)

HALL_MACHINE = (70001, "Central hall")
LONG_NAME = "مكتب " + "بجوار البوابة " * 30
MACHINES = [
    HALL_MACHINE,
    (100001, "under_score_site"),
    (100001, 'a,"b" <c> & d\\'),
    (7, "line\nbreak\r\nand\rreturn"),
    (7, ""),
    (-3, " padded "),
    (8, LONG_NAME),
    (9, LONG_NAME),
    (9, "100001"),
    (10, "../50%=x/😀"),
    (11, "CENTRAL\u00a0 hall\u200f"),
    (12, "محطه الامل"),
    (13, "one day"),
    (14, "reversed"),
    (15, "mistyped"),
]

REGISTRY = [
    registry_row("Central hall", "1-1-2020", "", 70001, declared_status="Inactive"),
    registry_row(
        " Central hall", "05-01-2024", "9-3-2024", 70001, declared_status="Active"
    ),
    registry_row("under_score_site", "30-12-2023", "3-1-2024", 5),
    registry_row("line\nbreak\r\nand\rreturn", "3-1-2024", None, 5),
    registry_row("", "4-1-2024", "8-1-2024", 6),
    registry_row(LONG_NAME, "9-1-2024", "", 6),
    registry_row("padded", None, None),
    registry_row("محطة الأمل", "1-1-2024", "31-1-2024", 12),
    registry_row("one day", "2-1-2024", "2-1-2024", 13),
    registry_row("reversed", "9-1-2024", "1-1-2024", 13),
    registry_row("mistyped", "1-1-2024", "31-2-2024", 13),
    registry_row("100001", "1-1-2024\n", "", 9),
    registry_row("silent", "15-12-2023", "20-3-2024", 40),
    registry_row("silent test", "1-1-2024", "", 9999),
    registry_row("Central hall", "1-3-2024", "", 70001, category="licences"),
]

RATES = [
    {"doc_type": FORM_50, "rate": Decimal("5.25")},
    {"doc_type": FORM_125, "rate": Decimal("40.00")},
    {"doc_type": "receipt", "rate": Decimal("0.01")},
]

HOLIDAYS = [
    {"day": day}
    for day in [date(2024, 1, 5), *[date(2024, 1, 7)] * 2, date(2023, 1, 8)]
]

PROPOSALS = [
    {
        "terms_id": 1,
        "category": FORMS_CATEGORY,
        "daily_minimum": Decimal(400),
        "weekly_off": [4],
        "excluded_codes": [9999],
        "cancelled_statuses": [CANCELLED],
        "rates": RATES,
    },
    {"terms_id": 2, "category": "nothing", "daily_minimum": Decimal("0.50")},
    {
        "terms_id": 3,
        "category": "licences",
        "daily_minimum": Decimal(20),
        "weekly_off": [None, 0, 0, 6, 9],
        "excluded_codes": [None, 7],
        "cancelled_statuses": [None, "printed"],
        "rates": [
            {"doc_type": FORM_50, "rate": Decimal(1)},
            None,
            {"doc_type": FORM_50, "rate": Decimal(30)},
            {"doc_type": FORM_50, "rate": None},
            {"doc_type": None, "rate": Decimal(9)},
        ],
    },
]

# February has no prints, and March 10 includes the New York daylight saving time gap.
DAYS = [datetime(2023, 12, 24) + timedelta(days=n) for n in range(30)]
DAYS += [datetime(2024, 3, 9), datetime(2024, 3, 10), datetime(2024, 3, 11)]


def _random_print(rng, days, machines):
    code, location = HALL_MACHINE if rng.random() < 0.4 else rng.choice(machines)
    minute = rng.choice([rng.randrange(1440), rng.randrange(-25, 25) % 1440, 150])
    issued_at = rng.choice(days) + timedelta(
        minutes=minute, seconds=rng.choice([0, 0, 0.25, 59])
    )
    row = log_row(
        code if rng.random() < 0.97 else 9999,
        location,
        issued_at,
        rng.choice([FORM_50, FORM_125, FORM_125, FORM_175, "receipt", FORM_50 + " "]),
        doc_number=rng.choice(["000000", "", *[f"D{rng.randrange(150)}"] * 6]),
        doc_owner=rng.choice(['Owner "Q", junior', "two\nlines", "plain"]),
        applicant=rng.choice(["agent", "", f"person {rng.randrange(400)}"]),
        kinship="self",
        print_status=rng.choice(
            [*["printed"] * 5, CANCELLED, CANCELLED, CANCELLED + " "]
        ),
        received_at=issued_at + timedelta(hours=rng.choice([-1.0001, 5, 24, 48, 900])),
    )
    if rng.random() < 0.15:
        row[rng.choice(list(SHEET_HEADERS))] = None
    return row


def _print_log(rng):
    rows = [_random_print(rng, DAYS, MACHINES) for _ in range(1200)]
    cancellations_start = datetime(2023, 12, 31, 23, 51)
    rows += [
        log_row(
            *HALL_MACHINE,
            cancellations_start + timedelta(minutes=2 * n),
            print_status=CANCELLED,
        )
        for n in range(12)
    ]
    burst_start = datetime(2024, 1, 20, 20)
    rows += [
        log_row(*HALL_MACHINE, burst_start + timedelta(minutes=10 * n), FORM_125)
        for n in range(200)
    ]
    for index, row in enumerate(rows):
        row_no = rng.choice([*[index % 40 + 1] * 12, None, 0, -4, 2**40, 2**63 - 1])
        row.update(export_id=index // 40, row_no=row_no)
    first_export = rows[:40]
    second_export = rows[40:80]
    rows += [
        {**row, "export_id": export_id}
        for export_id in (100, 101)
        for row in reversed(first_export)
    ]
    rows += [{**row, "export_id": 102} for row in [*first_export, first_export[0]]]
    rows += [
        {**row, "export_id": 103, "row_no": n}
        for n, row in enumerate(second_export[:32], 1)
    ]
    rows += [{**row, "export_id": 104} for row in second_export[:31]]
    rng.shuffle(rows)
    return rows


def _build_csv(rows, columns, **dialect):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow([SHEET_HEADERS.get(name, name) for name in columns])
    for row_no, row in enumerate(rows, 1):
        writer.writerow([{**row, "row_no": row_no}.get(name) for name in columns])
    return buffer.getvalue()


def _export_files(rng):
    days = [
        datetime(2023, 12, 20),
        *DAYS[8:12],
        datetime(2024, 3, 10),
        datetime(2024, 4, 2),
    ]

    def make_rows():
        return [
            _random_print(rng, days, [*MACHINES, (99, "newcomer")]) for _ in range(60)
        ]

    columns = list(SHEET_HEADERS)
    duplicate_csv = _build_csv(make_rows(), columns)
    contents = [
        duplicate_csv,
        duplicate_csv,
        "\ufeff"
        + _build_csv(
            make_rows(), columns[::-1], quoting=csv.QUOTE_ALL, lineterminator="\r"
        ),
        "\n"
        + _build_csv(
            make_rows(), ["extra", *columns[:-1], "location"], lineterminator="\n\n"
        ),
        _build_csv(make_rows(), columns)
        + f"{HEADER}\ntotal,60\n1,x,7.0,t,,,,,,\n1,x,7,t,,,yesterday,,,",
        HEADER,
        "",
        HEADER + '\n1,"cut off',
        HEADER.encode("cp1256"),
    ]
    ignored_paths = ["old/a.xls", ".hidden.xls", "upper.XLS", "newer.xlsx"]
    return [
        *(export_file(index, content) for index, content in enumerate(contents, -1)),
        *(
            export_file(index, duplicate_csv, path)
            for index, path in enumerate(ignored_paths, 50)
        ),
        export_file(60, _build_csv(make_rows(), columns), "_underscore [1] 5%.xls"),
    ]


def _later_files(rng, log):
    columns = list(SHEET_HEADERS)
    reexported_csv = _build_csv([*log[:80], *log[:5]], columns)
    timestamps = [
        "1/7/2024 9:05",
        "25/01/2024 09:05:00",
        "2024/1/7",
        "2024-01-07T09:05",
        "2/30/2024",
    ]
    timestamps += [
        "2024-01-07 09:05:00",
        " 2024-01-07",
        "13/13/2024",
        "1/7/2024 24:00",
        "1/7/0000",
        "",
    ]
    timestamp_csv = _build_csv(
        [{**log_row(*HALL_MACHINE), "issued_at": ts} for ts in timestamps], columns
    )
    _, _, timestamp_records = timestamp_csv.partition("\n")
    headers = list(SHEET_HEADERS.values())
    shifted_headers = ["no.", headers[2], "code", headers[2], *headers[4:]]
    contents = [
        ("export -1.xls", reexported_csv),
        ("export -1.xls", HEADER),
        ("export -1.xls", HEADER + '\n1,"cut off'),
        (
            "export 6.xls",
            _build_csv(
                [_random_print(rng, DAYS, MACHINES) for _ in range(30)], columns
            ),
        ),
        ("_again.xls", reexported_csv),
        ("old/again.xls", reexported_csv),
        ("retimed.xls", timestamp_csv),
        ("english.xls", f"{','.join(columns)}\n{timestamp_records}"),
        (
            "shifted.xls",
            f"{','.join(shifted_headers)}\n1,7,8,9,D1,,2024-01-07 09:05:00,,,\nx,7,,,,,,,,",
        ),
    ]
    return [
        export_file(index, content, path)
        for index, (path, content) in enumerate(contents)
    ]


def _payments(rng):
    months = [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
    ]
    machines = [
        *MACHINES,
        (None, HALL_MACHINE[1]),
        (HALL_MACHINE[0], None),
        (None, None),
    ]
    return [
        {
            "payment_id": payment_id,
            "month": rng.choice(months),
            **dict(zip(("machine_code", "location"), rng.choice(machines))),
            "amount": rng.choice(
                [Decimal(400), Decimal(-400), Decimal("9000.01"), None]
            ),
            "paid_at": rng.choice([*DAYS[-3:], None]),
        }
        for payment_id in range(150)
    ]


def _registry_files():
    def make_body(**sites):
        return json.dumps({FORMS_CATEGORY: sites})

    removed = {"code": 70001, "DeployDate": "1-1-2020", "RemoveDate": "2-1-2024"}
    restored = {**removed, "RemoveDate": ""}
    location = HALL_MACHINE[1]
    versions = [
        (
            5,
            "2024-03-01 10:00:00",
            make_body(**{location: removed}, newcomer={"DeployDate": "3-1-2024"}),
        ),
        (
            4,
            "2024-03-01 10:00:00.000001",
            make_body(**{location: restored}, reversed={"Floor": [1]}),
        ),
        (
            3,
            "2024-03-10 02:30:00",
            make_body(**{location: restored}, mistyped={"DeployDate": "soon"}),
        ),
        (
            7,
            "2024-03-10 03:10:00.5",
            make_body(**{location: removed}, mistyped=restored),
        ),
        (6, "2024-03-10 03:10:00.5", make_body(**{location: {**restored, "name": ""}})),
        (8, "2024-03-11 00:00:00", make_body(**{location: restored})[:-3]),
        (9, "2024-03-11 00:00:00", make_body(**{location: {"code": "70001"}})),
        (
            10,
            "2024-03-11 00:00:00",
            '{"c": {"gone": {}}, "c": {"s": {"code": 1}, "s": {}}}',
        ),
        (11, "2024-03-11 00:00:00", ""),
    ]
    return [
        {
            "version_id": version,
            "saved_at": datetime.fromisoformat(saved_at),
            "body": text,
        }
        for version, saved_at, text in versions
    ]


def build_edge_case_tables(seed=7):
    rng = random.Random(seed)
    log = _print_log(rng)
    return {
        "print_log": log,
        "export_files": _export_files(rng),
        "later_files": _later_files(rng, log),
        "payments": _payments(rng),
        "machine_registry": REGISTRY,
        "registry_files": _registry_files(),
        "rate_card": RATES,
        "public_holidays": HOLIDAYS,
        "contract_terms": PROPOSALS,
    }
