"""Test row numbering and lag/lead when a table or key spans multiple partitions."""

import random

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from kioskledger.operators.ordering import with_lag_or_lead, with_global_row_number
from tests.support import make_df_from_columns


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"{letter}{number}" for letter in "aZ\uffee😀م" for number in range(200)]
    shuffled = make_df_from_columns(
        spark, name=random.Random(1).sample(names, len(names))
    )
    numbered = (
        with_global_row_number(shuffled, "name")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in numbered}) > 1
    assert sorted((row.position, row.name) for row in numbered) == list(
        enumerate(sorted(names), 1)
    )


@pytest.mark.parametrize("following", [False, True])
def test_lag_and_lead_cross_block_boundaries(spark, following):
    steps = sorted(random.Random(2).sample(range(1000), 150), reverse=following)
    df = make_df_from_columns(spark, key=[step % 2 for step in steps], step=steps)
    actual = with_lag_or_lead(
        df,
        "neighbour",
        "step",
        keys=["key"],
        order=["step"],
        block=floor(col("step") / 16),
        following=following,
    )
    expected = {}
    for key in (0, 1):
        key_steps = [step for step in steps if step % 2 == key]
        expected.update(zip(key_steps, [None, *key_steps]))
    assert {row.step: row.neighbour for row in actual.collect()} == expected
