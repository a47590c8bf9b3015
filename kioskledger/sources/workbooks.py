"""Convert binary Excel workbooks to CSV for the export decoder."""

import sys
from collections.abc import Callable
from io import BytesIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, pandas_udf, substring, when

from kioskledger.sources.exports import is_export

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magic bytes of Excel 97-2003 (.xls) and ZIP-based (.xlsx) workbooks.
WORKBOOK_SIGNATURES = (b"\xd0\xcf\x11\xe0", b"PK\x03\x04")

SheetReader = Callable[[bytes], pd.DataFrame]


def read_first_sheet(workbook: bytes) -> pd.DataFrame:
    """Read a workbook's first sheet, including the header row. Requires xlrd or openpyxl."""
    return pd.read_excel(
        BytesIO(workbook), header=None, dtype=object, keep_default_na=False
    )


def _cell_text(value: object) -> str:
    if pd.isna(value):
        return ""
    if hasattr(value, "strftime"):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def convert_workbooks(
    files: DataFrame, read_sheet: SheetReader = read_first_sheet
) -> DataFrame:
    """Replace the ``content`` of each binary workbook with its first sheet as CSV, on executors.

    Other files pass through unchanged and never leave the JVM. Corrupt workbooks are also left
    unchanged for the decoder to quarantine, but a missing Excel library fails the job.
    """

    def convert_to_csv(workbook: bytes | None) -> bytes | None:
        if workbook is None:
            return None
        try:
            sheet = read_sheet(workbook)
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None
        csv_text = sheet.map(_cell_text).to_csv(
            index=False, header=False, lineterminator="\r\n"
        )
        return csv_text.encode()

    @pandas_udf("binary")
    def convert_to_csv_udf(workbooks: pd.Series) -> pd.Series:
        return workbooks.map(convert_to_csv)

    is_workbook = is_export(col("path")) & substring("content", 1, 4).isin(
        *WORKBOOK_SIGNATURES
    )
    csv_content = convert_to_csv_udf(when(is_workbook, col("content")))
    # Drop ``uri`` so that downstream readers use the converted content, not the original file.
    return files.withColumn("content", coalesce(csv_content, "content")).drop("uri")
