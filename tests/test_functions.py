"""Test column expressions on edge cases."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from kioskledger.functions import dates, html, labels
from kioskledger.functions.hashing import row_fingerprint
from tests.support import make_df_from_columns


def assert_maps(spark, column_fn, cases):
    input_df = make_df_from_columns(spark, value=list(cases))
    results = input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_parse_registry_date_requires_strict_day_first_format(spark):
    valid_cases = {
        "6-1-2024": date(2024, 1, 6),
        "06-01-2024": date(2024, 1, 6),
        "29-2-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "",
        None,
        "29-2-2023",
        "1-13-2024",
        "0-1-2024",
        "1-1-24",
        "1-1-20244",
        "1/1/2024",
    ]
    invalid_inputs += [
        " 1-1-2024",
        "1-1-2024\n",
        "2024-01-06",
        "١-١-٢٠٢٤",
        "1-1-0000",
        "001-1-2024",
    ]
    assert_maps(
        spark, dates.parse_registry_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_issued_at_requires_valid_complete_timestamp(spark):
    valid_cases = {
        "2024-03-07 09:05:00": datetime(2024, 3, 7, 9, 5),
        "2024-03-10T02:30:59": datetime(2024, 3, 10, 2, 30, 59),
    }
    invalid_inputs = [
        "2024-03-07",
        "2024-3-7 09:05:00",
        "2024-02-30 00:00:00",
        "2024-03-07 24:00:00",
    ]
    invalid_inputs += [
        "2024-03-07 23:59:60",
        "2024-03-07 09:05:00Z",
        "2024-03-07 09:05:00\n",
    ]
    assert_maps(
        spark, dates.parse_issued_at, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_seconds_between_floors_and_ignores_daylight_saving(spark):
    start = lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    cases = {
        datetime(2024, 3, 10, 2, 30): 3600,
        datetime(2024, 3, 10, 3, 30, 0, 999999): 7200,
        datetime(2024, 3, 10, 1, 29, 59, 999999): -1,
    }
    assert_maps(spark, lambda end: dates.seconds_between(start, end), cases)


def test_date_range_returns_null_for_reversed_bounds(spark):
    start = lit(date(2024, 1, 2))
    cases = {date(2024, 1, 1): None, date(2024, 1, 2): [date(2024, 1, 2)], None: None}
    assert_maps(spark, lambda end: dates.date_range(start, end), cases)


def test_machine_label_round_trip_preserves_location(spark):
    def round_trip(location):
        return labels.split_machine_label(labels.machine_label(lit(-5), location))[1]

    assert_maps(spark, round_trip, {name: name for name in ["a_b_", "_", "", "1\n_2"]})


def test_normal_form_normalizes_only_typing_variants(spark):
    cases = {
        "  Main\u00a0 HALL ": "main hall",
        "محطة الأمل\u200f": "محطه الامل",
        "ناد\u0640ى": "نادي",
        "É\tİ": "É\tİ",
    }
    assert_maps(spark, labels.normal_form, cases)


def test_html_row_escapes_cells_and_renders_null_as_empty(spark):
    cases = {
        "<b>&lt;\"'": "<tr><td>&lt;b&gt;&amp;lt;\"'</td></tr>",
        None: "<tr><td></td></tr>",
    }
    assert_maps(spark, html.html_row, cases)


def test_row_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    a, b = zip(
        ("x", None), (None, "x"), ("", "x"), ("x", "y"), ("xy", ""), (None, None)
    )
    df = make_df_from_columns(spark, a=a, b=b)
    assert df.select(row_fingerprint("a", "b")).distinct().count() == 6
