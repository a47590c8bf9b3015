"""Parse CSV text into records and fields using spreadsheet quoting rules.

A field that starts with a quote extends to its closing quote, and may contain commas, line breaks
and doubled quotes. Any other quote is treated as a literal. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# Matches an opening quote and everything up to, but excluding, the closing quote.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_PREFIX_PATTERN}\z"
# Matches a record in which quotes only enclose whole fields that contain no commas.
_SIMPLE_RECORD_PATTERN = r'\A(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+\z'
# In a quoted field, matches the next doubled quote, or the closing quote and any trailing text.
_UNQUOTE_PATTERN = r'(?s)\G([^"]*+)"(?:(")|(.*))'


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it."""
    return explode(array(expr))


def split_records(text: Column) -> Column:
    """Split CSV text into records. An unclosed quoted field stays in the last record."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def has_unclosed_quote(records: Column) -> Column:
    """Check whether the last record is missing a closing quote."""
    return (
        try_element_at(records, lit(-1)).rlike(_UNCLOSED_QUOTE_PATTERN).eqNullSafe(True)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, with a fast path for the common case of nothing to escape."""
    is_simple = ~record.contains('"') | record.rlike(_SIMPLE_RECORD_PATTERN)
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    simple_fields = split(replace(record, lit('"')), ",")
    return when(is_simple, simple_fields).otherwise(
        transform(raw_fields, _unquote_field)
    )


def _unquote_field(cell: Column) -> Column:
    unquoted = regexp_replace(substr(cell, lit(2)), _UNQUOTE_PATTERN, "$1$2$3")
    return when(cell.startswith('"'), unquoted).otherwise(cell)
