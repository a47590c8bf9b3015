"""Test that writes are partitioned by month without buffering rows, in any Spark session."""

from pathlib import Path

from kioskledger.jobs.ingest import publish_clean_prints
from tests.support import make_df, log_row

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def last_plan(spark):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def test_prints_are_partitioned_by_month_without_sorting(spark, configure, output):
    configure(OPEN_FILES_SETTING, 0)
    spark.conf.unset(OPEN_FILES_SETTING)
    log_df = make_df(
        spark, "print_log", [log_row(n, at=f"2024-0{1 + n % 3}-05") for n in range(90)]
    )
    snapshot = publish_clean_prints(log_df, output)

    plan = last_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(list(Path(output).glob("versions/prints/*/month=*"))) == 3
    written_df = snapshot.read("prints").selectExpr("machine_code", "month(month)")
    assert sorted(written_df.collect()) == [(n, 1 + n % 3) for n in range(90)]
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
