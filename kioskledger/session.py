"""Spark session configuration for the settlement jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Overflow in a monetary amount must fail the job rather than produce null.
    "spark.sql.ansi.enabled": "true",
    # Let AQE choose join strategies from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark starts a thread per stage, up to 1,024, each with a one-minute keep-alive.
    "spark.sql.shuffleExchange.maxThreadThreshold": "128",
    "spark.sql.resultQueryStage.maxThreadThreshold": "64",
    # Plans of completed queries are large, and unused while the Spark UI is disabled.
    "spark.sql.ui.retainedExecutions": "10",
    # Each task writes only a few month or week partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # An output is complete once a commit references it, so no _SUCCESS marker is needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("kioskledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
