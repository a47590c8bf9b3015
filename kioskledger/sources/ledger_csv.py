"""Load a ledger from the CSV files exported for accounting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kioskledger.functions.dates import parse_day_label
from kioskledger.functions.labels import split_machine_label
from kioskledger.schemas import LEDGER_CSV
from kioskledger.sinks.csv_files import CSV_DIALECT


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read eight-column ledger files, parsing the machine key and date from their labels.

    A header mismatch or an unparseable value fails the job.
    """
    raw_ledger = (
        spark.read.schema(LEDGER_CSV)
        .options(**CSV_DIALECT, multiLine=True, recursiveFileLookup=True)
        .options(mode="FAILFAST", enforceSchema=False)
        .csv(folder)
    )
    machine_code, location = split_machine_label(col("machine_label"))
    return raw_ledger.select(
        machine_code.alias("machine_code"),
        location.alias("location"),
        parse_day_label("day_label").alias("day"),
        "earned",
        "day_name",
        "day_status",
        "machine_status",
        "payable",
    )
