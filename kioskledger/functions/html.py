"""Markup for the printable right-to-left report."""

from collections.abc import Iterable
from html import escape as escape_text

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
)

_PAGE_START = """<!DOCTYPE html>
<html lang="ar" dir="rtl">
<head>
<meta charset="UTF-8">
<title>%s</title>
<style>
@page { size: A4 landscape; margin: 12mm; }
body { direction: rtl; font: 9pt sans-serif; }
table { border-collapse: collapse; }
th, td { border: 1px solid; padding: 1pt 4pt; text-align: center; }
</style>
</head>
<body>
<table>%s"""
PAGE_END = "</table>\n</body>\n</html>\n"


def escape(text: Column) -> Column:
    """Escape a string for use as HTML element content."""
    for character in "&<>":
        text = replace(text, lit(character), lit(escape_text(character)))
    return text


def html_row(*values: Column) -> Column:
    """Render a table row of escaped values; nulls become empty cells."""
    cells = [coalesce(escape(value.cast("string")), lit("")) for value in values]
    return concat(lit("<tr><td>"), concat_ws("</td><td>", *cells), lit("</td></tr>"))


def page_start(title: Column, headers: Iterable[str]) -> Column:
    """Render an A4 landscape page through its header row. Append rows and ``PAGE_END`` to it."""
    header_cells = "".join(f"<th>{escape_text(text)}</th>" for text in headers)
    return format_string(_PAGE_START, escape(title), lit(f"<tr>{header_cells}</tr>"))
