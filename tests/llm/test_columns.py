import random
from itertools import accumulate, groupby

from pyspark.sql.functions import col

from kioskledger.llm.columns import (
    merge_spans,
    replace_spans,
    running_totals,
    split_into_runs,
)
from tests.support import make_df_from_columns


def evaluate_expression(spark, expression, **columns):
    return (
        make_df_from_columns(spark, **columns)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def spans(*pairs):
    return [{"start": start, "end": end} for start, end in pairs]


def test_running_totals_handles_short_and_very_long_arrays(spark):
    arrays = [
        random.Random(n).choices(range(9), k=n)
        for n in (1, 127, 128, 129, 256, 200_000)
    ]
    totals = evaluate_expression(spark, running_totals(col("numbers")), numbers=arrays)
    assert totals == [list(accumulate(numbers)) for numbers in arrays]


def test_split_into_runs_handles_empty_and_very_long_arrays(spark):
    arrays = [[], [4], random.Random(0).choices(range(3), k=200_000)]
    actual = evaluate_expression(
        spark, split_into_runs(col("items"), lambda a, b: a != b), items=arrays
    )
    assert actual == [[list(run) for _, run in groupby(items)] for items in arrays]


def test_merges_adjacent_overlapping_and_nested_spans(spark):
    input_spans = [
        [],
        spans((9, 12), (0, 2), (2, 4), (8, 20), (5, 7), (10, 11), (5, 7)),
    ]
    merged = evaluate_expression(spark, merge_spans(col("spans")), spans=input_spans)
    assert merged == [[], spans((0, 4), (5, 7), (8, 20))]


def test_replace_spans_uses_code_point_offsets(spark):
    texts = ["\ufeff😀ab\ufeffcdé", "abc", None, "abc"]
    input_spans = [spans((2, 4), (6, 8)), spans((0, 3)), [], None]
    replace_expr = replace_spans(col("text"), col("spans"), "_")
    assert evaluate_expression(spark, replace_expr, text=texts, spans=input_spans) == [
        "\ufeff😀_\ufeffc_",
        "_",
        None,
        "abc",
    ]
