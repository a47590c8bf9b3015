"""Test parsing and merging hand-edited registry JSON. The malformed documents are synthetic."""

import json
import os
import random
from collections import Counter
from datetime import datetime

from kioskledger.jobs.registry import merge_registry, publish_registry
from kioskledger.schemas import REGISTRY_JSON_FIELDS
from kioskledger.sources.inbox import read_registry_folder
from kioskledger.sources.registry_documents import (
    parse_documents,
    extract_registry_records,
    skipped_documents,
)
from tests.support import row_multiset, make_df, registry_row


def documents(spark, bodies, first_id=0):
    versions = [
        {"version_id": version, "saved_at": datetime(2024, 3, 1), "body": body}
        for version, body in enumerate(bodies, first_id)
    ]
    return make_df(spark, "registry_files", versions)


def read_by_hand(body):
    """Parse records with Python's json module, or return None if the document must be skipped."""
    try:
        records = [
            (category, location, *map(record.get, REGISTRY_JSON_FIELDS.values()))
            for category, sites in json.loads(body).items()
            for location, record in sites.items()
        ]
    except (ValueError, AttributeError):
        return None
    for _, _, code, *string_fields in records:
        is_valid_code = code is None or (type(code) is int and -(2**63) <= code < 2**63)
        if not is_valid_code or not all(
            isinstance(value, str | None) for value in string_fields
        ):
            return None
    return records


def random_document(rng):
    names = ["", "s", "end", " a", "موقع", "😀", '"', "\\", "$1 %s", "{}", "5", "a\nb"]
    edge_values = [
        "null",
        "7",
        "-0",
        "1e2",
        "true",
        "[]",
        '["end"]',
        "{}",
        '"{}"',
        str(2**63),
    ]

    def make_string(choices=names):
        return json.dumps(rng.choice(choices), ensure_ascii=rng.random() < 0.5)

    def make_object(make_member):
        if rng.random() < 0.03:
            return rng.choice(edge_values)
        return "{" + ",\n".join(make_member() for _ in range(rng.randrange(4))) + "}"

    def make_field():
        name = make_string([*REGISTRY_JSON_FIELDS.values(), "Code"])
        valid_value = (
            str(rng.choice([1, -(2**63)])) if name == '"code"' else make_string()
        )
        return (
            f"{name}: {rng.choice(edge_values) if rng.random() < 0.1 else valid_value}"
        )

    body = make_object(
        lambda: f"{make_string()}:{make_object(lambda: f'{make_string()} : {make_object(make_field)}')}"
    )
    index = rng.choice([rng.randrange(len(body)), len(body)])
    noise = rng.choice(['"', ",", "]", ',"end"]', " ", "\\", "}"])
    return rng.choice(
        [body, body, body, body[:index], body[:index] + noise + body[index:]]
    )


def test_parser_matches_stdlib_json_on_fuzzed_documents(spark):
    rng = random.Random(9)
    bodies = [random_document(rng) for _ in range(3000)]
    expected = dict(enumerate(map(read_by_hand, bodies)))
    parsed = parse_documents(documents(spark, bodies))
    assert sorted(row.body for row in skipped_documents(parsed).collect()) == sorted(
        bodies[version] for version, records in expected.items() if records is None
    )
    actual = extract_registry_records(parsed).select(
        "category", "location", *REGISTRY_JSON_FIELDS
    )
    assert row_multiset(actual) == Counter(
        row for records in expected.values() for row in records or []
    )


def test_parses_all_records_in_large_document(spark):
    body = json.dumps({"c": {f"site {code}": {"code": code} for code in range(50_000)}})
    assert (
        extract_registry_records(parse_documents(documents(spark, [body]))).count()
        == 50_000
    )


def test_skips_entire_document_on_schema_mismatch_or_malformed_json(spark):
    records = ["null", "[]", '"{}"', '{"code": "1"}', '{"code": 1.0}', '{"code": true}']
    records += [
        '{"code": 9223372036854775808}',
        '{"name": 5}',
        '{"Status": {}}',
        '{"x": NaN}',
    ]
    bodies = [f'{{"c": {{"sound": {{}}, "s": {record}}}}}' for record in records]
    bodies += [
        "",
        "null",
        "[{}]",
        '{"c": null}',
        "{'c': {}}",
        '{"c": {},}',
        '{"c": {}} x',
        '{"c',
    ]
    parsed = parse_documents(documents(spark, bodies))
    assert sorted(row.body for row in skipped_documents(parsed).collect()) == sorted(
        bodies
    )
    assert extract_registry_records(parsed).isEmpty()


def test_duplicate_keys_keep_last_value_at_every_nesting_level(spark):
    body = r"""{
        "c": {"dropped": 5},
        "\u0063": {"s": {"name": "old"}, " s": {}, "s": {"code": "x", "code": -2, "floor": [1]}},
        "empty": {}
    }"""
    records = extract_registry_records(parse_documents(documents(spark, [body, "{}"])))
    assert set(
        records.select("category", "location", "registry_code", "name").collect()
    ) == {
        ("c", "s", -2, None),
        ("c", " s", None, None),
    }


def test_unversioned_files_are_ordered_by_modification_time(spark, tmp_path, output):
    registry_dir = tmp_path / "registry"
    registry_dir.mkdir()
    files = {
        "b.json": b'{"c": {"s": {"code": 1}}}',
        "a.json": b'{"c": {"s": {"code": 2}}}',
        "legacy.json": '{"c": {"موقع": {}}}'.encode("cp1256"),
        "notes.txt": b"",
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        (registry_dir / name).write_bytes(content)
        os.utime(registry_dir / name, (0, 1_700_000_000 + mtime_offset))
    published = publish_registry(read_registry_folder(spark, str(registry_dir)), output)
    assert [row.registry_code for row in published.read("registry").collect()] == [2]
    assert [row.path for row in published.read("skipped_documents").collect()] == [
        "legacy.json"
    ]


def test_merge_is_idempotent_and_ignores_stale_updates(spark, output):
    initial = make_df(
        spark, "machine_registry", [registry_row("s", code=1, category="c")]
    )
    newer = documents(spark, ['{"c": {"s": {"code": 3}}}', "{"], first_id=10)
    older = documents(spark, ['{"c": {"s": {"code": 2}}}'])
    for updates, expected_action in [
        (newer, "updated"),
        (newer, "unchanged"),
        (older, "kept"),
    ]:
        merged = merge_registry(initial, updates, output)
        (record,) = merged.read("registry").collect()
        assert (record.registry_code, record.deploy_raw, record.action) == (
            3,
            None,
            expected_action,
        )
    assert merged.read("skipped_documents").count() == 1
