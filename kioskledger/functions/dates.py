"""Date and kiosk-local timestamp expressions, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    floor,
    get,
    hour,
    lit,
    minute,
    regexp_replace,
    sequence,
    substring_index,
    to_date,
    translate,
    trunc,
    weekday,
    when,
)

from kioskledger.vocabulary import ENGLISH_WEEKDAYS

DAY_LABEL_FORMAT = "dd-MM-yyyy"
MONTH_LABEL_FORMAT = "MMM, yyyy"

_ISSUED_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_YEAR_LAST_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}(?:-\d\d?-|/\d\d?/)\d\d?"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"(?:{_YEAR_FIRST_PATTERN}|{_YEAR_LAST_PATTERN})(?:[ T]\d\d?:\d\d(?::\d\d)?)?\z"
)
_REGISTRY_DATE_PATTERN = r"\A(\d\d?)-(\d\d?)-(?!0000)(\d{4})\z"


def month_of(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(day), "month")


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(day), "week")


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return all dates in an inclusive range; null if a bound is null or ``start > end``."""
    return when(datediff(end, start) >= 0, sequence(start, end))


def day_count(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return (datediff(end, start) + 1).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed wall-clock seconds, rounded down; negative if ``start > end``."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def slot_start(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to a tumbling window of ``minutes``; windows restart at midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    since_midnight = (minute_of_day - minute_of_day % minutes) * timedelta(minutes=1)
    return to_date(timestamp).cast("timestamp_ntz") + since_midnight


def day_label(day: Column | str) -> Column:
    """Format a date in the accounting format, e.g. ``25-01-2024``."""
    return date_format(day, DAY_LABEL_FORMAT)


def parse_day_label(label: Column | str) -> Column:
    """Parse a :func:`day_label` string into a date."""
    return to_date(label, DAY_LABEL_FORMAT)


def month_label(day: Column | str) -> Column:
    """Format a date's month as a reporting period, e.g. ``Jan, 2024``."""
    return date_format(day, MONTH_LABEL_FORMAT)


def weekday_name(day: Column | str, names: Sequence[str] = ENGLISH_WEEKDAYS) -> Column:
    """Look up a date's weekday in a list of seven names, starting with Monday."""
    return get(lit(list(names)), weekday(day))


def parse_issued_at(text: Column) -> Column:
    """A time written exactly like ``2024-03-07 09:05:00``, or with ``T``; otherwise null."""
    return when(text.rlike(_ISSUED_AT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_loose_time(text: Column) -> Column:
    """Leniently parse the timestamp formats used by other kiosk software; null if invalid.

    Accepts year-first dates and dates like ``1/7/2024``, which are read month-first unless the
    first number exceeds 12. Seconds and leading zeros are optional. A date without a time is
    parsed as midnight.
    """
    is_day_first = substring_index(text, "/", 1).try_cast("int") > 12
    replacement = when(is_day_first, "$3-$2-$1").otherwise("$3-$1-$2")
    year_first = translate(
        regexp_replace(text, lit(_YEAR_LAST_PATTERN), replacement), "/", "-"
    )
    return when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def parse_registry_date(text: Column) -> Column:
    """Parse a day-month-year date such as ``6-1-2024`` or ``06-01-2024``; null if invalid."""
    year_first = regexp_replace(text, _REGISTRY_DATE_PATTERN, "$3-$2-$1")
    return when(text.rlike(_REGISTRY_DATE_PATTERN), year_first.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")


def is_malformed_date(text: Column) -> Column:
    """Check whether a registry date is non-empty but cannot be parsed."""
    return ~is_blank(text) & parse_registry_date(text).isNull()
