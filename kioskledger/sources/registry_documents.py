"""Parse manually edited JSON registry documents, nested as category -> location -> record.

A single ``from_json`` would keep duplicate keys, accept a number in a date field and ignore
trailing text after the closing brace. Documents are therefore parsed one level at a time, as text.
Every string is first prefixed with a tag to distinguish ``"5"`` from ``5`` and ``"{}"`` from ``{}``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    transform_values,
    when,
)

from kioskledger.schemas import REGISTRY_JSON_FIELDS, REGISTRY_KEY

_TAG = "s"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_SCHEMA = "map<string, string>"
_RECORD_SCHEMA = ", ".join(
    f"{_TAG}{field} string" for field in REGISTRY_JSON_FIELDS.values()
)


def _tag_json_strings(body: Column) -> Column:
    """Tag every string in ``body``; return null unless it is exactly one JSON value."""
    with_sentinel = format_string(
        '[%s,"end"]', regexp_replace(body, _JSON_STRING_PATTERN, f'"{_TAG}$1"')
    )
    values = from_json(with_sentinel, "array<string>", _STRICT_JSON_OPTIONS)
    return when(get(values, 1) == "end", get(values, 0))


def _strip_tag(text: Column | str) -> Column:
    return substr(text, lit(len(_TAG) + 1))


def _opened(json_text: Column, schema: str) -> Column:
    """Parse a JSON object with the given schema; return null for any other JSON type."""
    return when(json_text.startswith("{"), from_json(json_text, schema))


def _parse_json_object(json_text: Column) -> Column:
    """Parse a JSON object into a map of key to JSON text, keeping the last value for each key."""

    def deduplicate_keys(sorted_entries: Column) -> Column:
        unique_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(get(sorted_entries, i + 1).key),
        )
        return map_from_entries(unique_entries["member"])

    indexed_entries = transform(
        map_entries(_opened(json_text, _OBJECT_SCHEMA)),
        lambda entry, i: struct(entry.key.alias("key"), i, entry.alias("member")),
    )
    # Bind the sorted entries to a lambda variable so that they are evaluated only once.
    return transform(array(sort_array(indexed_entries)), deduplicate_keys)[0]


def _fields(record: Column) -> list[Column]:
    return [record[_TAG + field] for field in REGISTRY_JSON_FIELDS.values()]


def _is_valid_record(record: Column) -> Column:
    code, *string_fields = _fields(record)
    is_integer = code.rlike(r"\A-?\d+\z") & code.try_cast("bigint").isNotNull()
    string_checks = (field.isNull() | field.startswith(_TAG) for field in string_fields)
    return reduce(
        and_, string_checks, record.isNotNull() & (code.isNull() | is_integer)
    )


def parse_documents(registry_files: DataFrame) -> DataFrame:
    """Parse each version's ``body`` into a ``document`` column, which is null if it is invalid."""

    def parse_sites(_: Column, sites: Column) -> Column:
        return transform_values(
            _parse_json_object(sites), lambda _, record: _opened(record, _RECORD_SCHEMA)
        )

    is_valid = forall(
        flatten(transform(map_values("document"), map_values)), _is_valid_record
    )
    categories = transform_values(_parse_json_object(col("tagged")), parse_sites)
    return (
        registry_files.withColumn("tagged", _tag_json_strings(col("body")))
        .withColumn("document", categories)
        .withColumn("document", when(is_valid, col("document")))
        .drop("tagged")
    )


def skipped_documents(parsed: DataFrame) -> DataFrame:
    """Return the original rows of versions that are malformed or violate the registry schema."""
    return parsed.filter(col("document").isNull()).drop("document")


def extract_registry_records(parsed: DataFrame) -> DataFrame:
    """Flatten valid documents into one typed row per version and site."""
    version_columns = ["version_id", "saved_at"]
    key_columns = [_strip_tag(name).alias(name) for name in REGISTRY_KEY]
    code, *string_fields = _fields(col("record"))
    values = [code.cast("bigint"), *map(_strip_tag, string_fields)]
    value_columns = [
        value.alias(name) for name, value in zip(REGISTRY_JSON_FIELDS, values)
    ]
    # An inner explode would add a filter that parses each document a second time.
    return (
        parsed.select(
            *version_columns, explode_outer("document").alias("category", "sites")
        )
        .select(
            *version_columns,
            "category",
            explode_outer("sites").alias("location", "record"),
        )
        .filter(col("location").isNotNull())
        .select(*key_columns, *version_columns, *value_columns)
    )
