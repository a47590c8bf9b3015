"""Write the ledger, summary and statements as CSV files for accounting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_csv,
)

from kioskledger.functions.dates import month_of
from kioskledger.operators.partitioning import task_count
from kioskledger.operators.statements import build_machine_statements
from kioskledger.schemas import LEDGER_CSV, MACHINE_KEY
from kioskledger.storage.files import is_reachable, write_files

# Spreadsheet-compatible CSV. Preserves leading/trailing spaces and carriage returns in names.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each file small enough to open in a spreadsheet and to read back in a single task.
ROWS_PER_FILE = 1_000_000
_IDS_PER_TASK = 2**33


def _write(rows: DataFrame, folder: str, *partition_by: str) -> None:
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.partitionBy(*partition_by).csv(folder)


def write_ledger_csv(narrow_ledger: DataFrame, folder: str) -> None:
    """Write the narrow ledger's eight columns, partitioned by month."""
    _write(
        narrow_ledger.select(*LEDGER_CSV.names, month_of("day").alias("month")),
        folder,
        "month",
    )


def write_summary(summary: DataFrame, folder: str) -> None:
    """Write the summary sheet, globally sorted by ``position`` across files in name order."""
    _write(summary.orderBy("position"), folder)


def write_statements(ledger: DataFrame, folder: str) -> None:
    """Write statements partitioned by machine code and sorted by location and line number.

    Tasks write directly to the final paths. Spark's writer has much higher overhead per small file
    and moves folders serially on the driver, so it is only a fallback where Arrow cannot write.
    """
    statements = ranged_statements(ledger)
    if not is_reachable(ledger.sparkSession, folder):
        _write(statements, folder, "machine_code")
        return

    columns = statements.drop("machine_code").columns
    csv_line = concat(to_csv(struct(*columns), CSV_DIALECT), lit("\n"))
    # Each task rolls over to a new file every ROWS_PER_FILE rows, at the next statement boundary.
    statement_offset = monotonically_increasing_id() % _IDS_PER_TASK - (
        col("line_no") - 1
    )
    part_indices = spark_partition_id(), floor(statement_offset / ROWS_PER_FILE)
    part_id = concat_ws(
        "-", *[lpad(index.cast("string"), 7, "0") for index in part_indices]
    )
    machine_code = col("machine_code").cast("string")
    path = concat(
        lit("machine_code="), machine_code, lit("/part-"), part_id, lit(".csv")
    )
    lines = statements.select(path.alias("path"), csv_line.alias("content"))
    write_files(lines, folder, header=f"{','.join(columns)}\n".encode())


def ranged_statements(ledger: DataFrame) -> DataFrame:
    """Build statements in output order with a single shuffle of the ledger.

    The ledger is range-partitioned by machine key. A code with many locations can span several
    files, ordered by file name, but a machine's statement is never split across partitions.
    """
    partitioned = ledger.repartitionByRange(
        task_count(ledger.sparkSession), *MACHINE_KEY
    )
    return build_machine_statements(partitioned).sortWithinPartitions(
        *MACHINE_KEY, "line_no"
    )
