"""Write report pages as HTML files, or as PDF if a renderer is installed."""

import math
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    create_map,
    date_format,
    explode,
    format_string,
    lag,
    lead,
    lit,
    pandas_udf,
    sha2,
    spark_partition_id,
    when,
)

from kioskledger.functions.html import PAGE_END
from kioskledger.functions.labels import file_stem
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.operators.report import PAGE_KEYS, render_page_header
from kioskledger.storage.files import write_files
from kioskledger.storage.scratch import materialize, scratch_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_TASK = 500_000
_LINE_ORDER = ["day", "machine_code"]

PdfRenderer = Callable[[str], bytes]


def typeset_pdf(html: str) -> bytes:
    """Render an HTML page as PDF. Requires WeasyPrint on the executors."""
    from weasyprint import HTML

    return HTML(string=html).write_pdf()


def _page_path(extension: str) -> Column:
    """Build a page's relative path: ``<month>/<location stem>.<extension>``."""
    month = date_format("month", "yyyy-MM")
    stem = file_stem(col("location"))
    return concat(month, lit("/"), stem, lit(f".{extension}")).alias("path")


def write_html_pages(
    lines: DataFrame, folder: str, lines_per_task: int = LINES_PER_TASK
) -> int:
    """Write rendered lines as one UTF-8 file per location and month; return the number of files.

    Lines are streamed to the file, so page length is unbounded. Pages longer than
    ``lines_per_task`` are range-partitioned, sorted and written in parallel, then concatenated.
    ``lines`` is evaluated more than once, so it should come from a materialized ledger.
    """
    line_counts = lines.groupBy(*PAGE_KEYS).agg(count("*").alias("lines"))
    large_pages = materialize(line_counts.where(col("lines") > lines_per_task))
    if large_pages.isEmpty():
        return write_files(_build_small_pages(lines), folder)

    large_page_lookup = broadcast_if_small(large_pages)
    large_page_lines, small_page_lines = (
        lines.join(large_page_lookup, PAGE_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    files = _build_small_pages(small_page_lines).unionByName(
        _write_page_parts(large_page_lines, large_pages, lines_per_task),
        allowMissingColumns=True,
    )
    return write_files(files, folder)


def _build_small_pages(lines: DataFrame) -> DataFrame:
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy(*_LINE_ORDER)
    header = when(lag("day").over(page_window).isNull(), render_page_header())
    footer = when(lead("day").over(page_window).isNull(), PAGE_END)
    page_rows = repartition_for_explode(lines, *PAGE_KEYS).withColumn(
        "content", concat_ws("", header, "markup", footer)
    )
    return page_rows.sortWithinPartitions(*PAGE_KEYS, *_LINE_ORDER).select(
        _page_path("html"), "content"
    )


def _write_page_parts(
    lines: DataFrame, pages: DataFrame, lines_per_task: int
) -> DataFrame:
    """Write part files to shared scratch storage and return each page's path and ``parts`` folder."""
    scratch_path = scratch_folder(lines.sparkSession, "pages")
    page_hash = sha2(_page_path("html"), 256)
    markup_by_section = create_map(lit(-1), render_page_header(), lit(1), lit(PAGE_END))
    header_footer_rows = pages.select(
        *PAGE_KEYS, explode(markup_by_section).alias("section", "markup")
    )
    page_rows = lines.withColumn("section", lit(0)).unionByName(
        header_footer_rows, allowMissingColumns=True
    )

    sort_keys, (total_lines,) = [*PAGE_KEYS, "section", *_LINE_ORDER], pages.agg(
        F.sum("lines")
    ).first()
    partitioned = page_rows.repartitionByRange(
        math.ceil(total_lines / lines_per_task), *sort_keys
    )
    part_path = format_string("%s/%010d", page_hash, spark_partition_id()).alias("path")
    part_rows = partitioned.sortWithinPartitions(*sort_keys).select(
        part_path, col("markup").alias("content")
    )
    write_files(part_rows, scratch_path)

    parts_folder = concat(lit(f"{scratch_path}/"), page_hash).alias("parts")
    return repartition_for_explode(pages, *PAGE_KEYS).select(
        _page_path("html"), parts_folder
    )


def write_pdf_pages(
    pages: DataFrame, folder: str, typeset: PdfRenderer = typeset_pdf
) -> int:
    """Render and write each page as a PDF on the executors; return the number of files."""

    @pandas_udf("binary")
    def render_pdf_udf(markup: pd.Series) -> pd.Series:
        return markup.map(typeset)

    return write_files(
        pages.select(_page_path("pdf"), render_pdf_udf("html").alias("content")), folder
    )
