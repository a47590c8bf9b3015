"""Format the wide ledger for the Arabic report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    sort_array,
    struct,
)

from kioskledger.functions.dates import day_count, month_of
from kioskledger.functions.html import PAGE_END, html_row, page_start
from kioskledger.functions.labels import localize
from kioskledger.operators.ledger import (
    WIDE_COLUMNS,
    build_form_timelines,
    settle_forms,
)
from kioskledger.operators.ordering import with_global_row_number
from kioskledger.operators.timelines import printing_days
from kioskledger.terms import Contract
from kioskledger.vocabulary import (
    DAY_STATUS_LABELS,
    MACHINE_STATUS_LABELS,
    REPORT_TITLES,
)

PAGE_KEYS = ["location", "month"]


def with_arabic_statuses(ledger: DataFrame) -> DataFrame:
    """Replace the day and machine statuses with their Arabic labels."""
    return ledger.withColumns(
        {
            "day_status": localize(col("day_status"), DAY_STATUS_LABELS),
            "machine_status": localize(col("machine_status"), MACHINE_STATUS_LABELS),
        }
    )


def build_report_rows(counts: DataFrame, contract: Contract) -> DataFrame:
    """Build the wide ledger in Arabic, numbered by first print date, location, code and day.

    All machines cover the same days, so only the machines are sorted and each row's position is
    derived from its machine's number.
    """
    order = [array_min(printing_days()), "location", "machine_code"]
    machines = with_global_row_number(
        build_form_timelines(counts, contract), *order, name="machine_no"
    )
    row_offset = (col("machine_no") - 1) * day_count("period_start", "period_end")
    position = row_offset + day_count("period_start", "day")
    ledger = with_arabic_statuses(settle_forms(machines, contract))
    return ledger.select(position.alias("position"), *WIDE_COLUMNS)


def render_html_rows(ledger: DataFrame) -> DataFrame:
    """Render each wide ledger row as HTML ``markup`` with its ``PAGE_KEYS``, without a shuffle."""
    markup = html_row(*map(col, WIDE_COLUMNS)).alias("markup")
    month = month_of("day").alias("month")
    return with_arabic_statuses(ledger).select(
        "location", month, "day", "machine_code", markup
    )


def render_page_header() -> Column:
    """Render the HTML page header for a row's location and month."""
    title = concat_ws(" ", "location", date_format("month", "yyyy-MM"))
    return page_start(title, REPORT_TITLES.values())


def render_html_statements(html_rows: DataFrame) -> DataFrame:
    """Concatenate :func:`render_html_rows` output into one value per page, ordered by day and code.

    Rows are first aggregated per location and day, so the final aggregation handles at most 31
    fragments per page. The report files are written without holding a whole page in memory.
    """

    def concat_markup(sort_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, "markup")))["markup"], ""
        )

    daily_markup = html_rows.groupBy(*PAGE_KEYS, "day").agg(
        count("*").alias("n_rows"), concat_markup("machine_code").alias("markup")
    )
    pages = daily_markup.groupBy(*PAGE_KEYS).agg(
        F.sum("n_rows").alias("n_rows"), concat_markup("day").alias("table_rows")
    )
    return pages.withColumn(
        "html", concat(render_page_header(), "table_rows", lit(PAGE_END))
    )
