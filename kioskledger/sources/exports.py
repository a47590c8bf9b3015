"""Decode kiosk exports: sheets saved as UTF-8 CSV, whose columns vary from file to file.

Spark's CSV reader maps columns by position across files and parses malformed input on a
best-effort basis. This module resolves columns from each file's own header, and either parses or
rejects each record with a reason. Parsing uses only built-in expressions, with no Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    when,
)

from kioskledger.functions.csv_text import split_fields, evaluate_once
from kioskledger.functions.dates import parse_issued_at, parse_loose_time
from kioskledger.schemas import FILE_KEY, PRINT_KEYS
from kioskledger.sources.sheets import file_size, read_sheet_chunks
from kioskledger.vocabulary import SHEET_HEADERS

RECORD_KEY = ["file_id", "record_no"]
REJECT_KEY = [*RECORD_KEY, "path"]
REJECT_COLUMNS = [*REJECT_KEY, "reason", "bad_value"]
RECORD_COLUMNS = [*RECORD_KEY, *SHEET_HEADERS]
IS_HEADER = "is_header"

_INTEGER_PATTERN = r"\A\d{1,18}\z"


def is_export(path: Column) -> Column:
    """Check whether a path is a non-hidden ``*.xls`` file at the top level of the inbox."""
    return path.endswith(".xls") & ~path.startswith(".") & ~path.contains("/")


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


_PARSERS = {
    "row_no": _parse_integer,
    "machine_code": _parse_integer,
    "issued_at": parse_issued_at,
}


def export_inventory(files: DataFrame) -> DataFrame:
    """Report the read status and schema drift of each file in the inbox."""
    header = col("header")
    expected_header = lit(list(SHEET_HEADERS.values()))
    is_readable = header.isNotNull()
    is_export_file = is_export(col("path"))
    missing_columns = [
        when(~array_contains(header, label), name)
        for name, label in SHEET_HEADERS.items()
    ]
    extra_header_count = array_size(header) - array_size(
        array_intersect(header, expected_header)
    )
    first_chunks = read_sheet_chunks(files.filter(is_export_file)).filter(
        col("first_no") == 0
    )
    exports = first_chunks.select(
        *FILE_KEY,
        "bytes",
        when(is_readable, "read").otherwise("unreadable").alias("state"),
        when(is_readable, col("file_records") - 1).alias("records"),
        when(is_readable, concat_ws(",", *missing_columns)).alias("missing_columns"),
        extra_header_count.cast("bigint").alias("extra_headers"),
        (header == expected_header).alias("standard_layout"),
    )
    ignored_files = files.filter(~is_export_file).select(
        *FILE_KEY, file_size(files).alias("bytes"), lit("ignored").alias("state")
    )
    return exports.unionByName(ignored_files, allowMissingColumns=True)


def _header_positions(lenient: bool) -> Column:
    """Return the zero-based position of each sheet column in ``header``, or -1 if it is missing."""
    has_expected_width = array_size("header") == len(SHEET_HEADERS)
    positions = []
    for expected_position, label in enumerate(SHEET_HEADERS.values()):
        position = array_position("header", label).cast("int") - 1
        if lenient:
            cell = get("header", expected_position)
            is_mapped = cell.isin(*SHEET_HEADERS.values()) & (
                array_position("header", cell) == expected_position + 1
            )
            position = when(
                (position < 0) & has_expected_width & ~is_mapped, expected_position
            ).otherwise(position)
        positions.append(position)
    return array(*positions)


def _read_numbered_records(files: DataFrame, lenient: bool) -> DataFrame:
    """Return one row per record. Record 0 is the header, or a placeholder for an unreadable file."""
    chunks = read_sheet_chunks(files.filter(is_export(col("path")))).select(
        *FILE_KEY,
        "digest",
        "problem",
        "content",
        "first_no",
        "records",
        array_size("header").alias("width"),
        _header_positions(lenient).alias("places"),
        *([_header_positions(lenient=False).alias("named_places")] if lenient else []),
    )
    positions = {name: get("places", index) for index, name in enumerate(SHEET_HEADERS)}
    missing_columns = [
        when(positions[name] < 0, name) for name in (*PRINT_KEYS, "print_status")
    ]
    checked_chunks = chunks.withColumn("lacking", concat_ws(",", *missing_columns))
    exploded = checked_chunks.select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    return exploded.withColumn("record_no", col("first_no") + col("place")).drop(
        "records"
    )


def _strict_parse_error() -> Column:
    """Classify how strict parsing fails on a leniently parsed record; null if both modes agree."""
    matched_by_name = {
        name: get("named_places", index) >= 0
        for index, name in enumerate(SHEET_HEADERS)
    }
    issued_at = col("issued_at")
    is_rejected = (
        matched_by_name["issued_at"]
        & issued_at.isNotNull()
        & parse_issued_at(issued_at).isNull()
    )
    unmapped_value = coalesce(
        *[when(~matched_by_name[name], col(name)) for name in SHEET_HEADERS]
    )
    return when(is_rejected, "rejected").when(unmapped_value.isNotNull(), "misread")


def decode_exports(
    files: DataFrame, lenient: bool = False, headers: bool = False
) -> DataFrame:
    """Parse and validate every record of the exports in ``files``.

    A valid record has a null ``reason`` and the ten typed sheet columns. An invalid record or
    unreadable file has the first applicable reason and its ``raw`` bytes. ``lacking`` lists the
    columns needed to calculate payment that are missing from the source file, and ``digest`` is a
    hash of that file's content.

    ``lenient`` adds support for sheets from other kiosk software: if the header has ten cells,
    columns not found by name are mapped by position, and more timestamp formats are accepted. For
    valid records, ``strict_fault`` shows whether they would be ``rejected`` or ``misread`` in
    strict mode.

    ``headers`` includes each header as record 0 with the reason ``IS_HEADER``, so that exports
    with no data records still appear in the output.
    """
    records = _read_numbered_records(files, lenient)
    is_header = isnull("problem") & (col("record_no") == 0)
    if not headers:
        records = records.filter(~is_header)
    tokenized = records.withColumn("cells", evaluate_once(split_fields(col("record"))))
    string_columns = {
        name: nullif(get("cells", get("places", index)), lit(""))
        for index, name in enumerate(SHEET_HEADERS)
    }
    parsers = _PARSERS | ({"issued_at": parse_loose_time} if lenient else {})
    typed_columns = {name: parse(col(name)) for name, parse in parsers.items()}
    bad_values = {
        f"bad_{name}": when(typed_columns[name].isNull(), col(name))
        for name in typed_columns
    }

    has_wrong_width = array_size("cells") != col("width")
    structural_error = coalesce(
        "problem", when(is_header, IS_HEADER).when(has_wrong_width, "cell_count")
    )
    strict_errors = {"strict_fault": _strict_parse_error()} if lenient else {}
    reason = coalesce(
        "misshapen", *[when(isnotnull(name), name) for name in bad_values]
    )
    raw_bytes = coalesce("content", col("record").cast("binary"))
    validated = tokenized.withColumns(string_columns).withColumns(
        {**typed_columns, **bad_values, **strict_errors, "misshapen": structural_error}
    )
    return validated.select(
        *REJECT_KEY,
        "digest",
        "lacking",
        reason.alias("reason"),
        when(isnull("misshapen"), coalesce(*bad_values)).alias("bad_value"),
        when(reason.isNotNull(), raw_bytes).alias("raw"),
        *SHEET_HEADERS,
        *strict_errors,
    )


def get_valid_records(decoded: DataFrame) -> DataFrame:
    """Return successfully parsed records, including cancelled, test and duplicate records."""
    return decoded.filter(col("reason").isNull()).select(*RECORD_COLUMNS)


def get_recovered_records(files: DataFrame) -> DataFrame:
    """Return records that parse correctly only in lenient mode, with a ``was_rejected`` flag."""
    strict_error = col("strict_fault")
    recovered = decode_exports(files, lenient=True).filter(
        isnull("reason") & strict_error.isNotNull()
    )
    return recovered.select(
        *RECORD_COLUMNS, (strict_error == "rejected").alias("was_rejected"), "path"
    )


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return unreadable files and invalid records, with their reasons and ``raw`` bytes."""
    return decoded.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS, "raw")
