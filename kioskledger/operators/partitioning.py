"""Choose partition counts for stages whose data is much larger than their input size suggests."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, if set, and at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory, at least one per core.

    Uses the row count, because Spark sizes partitions by compressed bytes and can put millions of
    short rows in one task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), num_cores)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count before an explode.

    Adaptive query execution (AQE) coalesces partitions by shuffle size, so a few megabytes that
    explode into gigabytes would go to a single task. AQE does not override an explicit count.
    """
    return df.repartition(task_count(df.sparkSession), *keys)
