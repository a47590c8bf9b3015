"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from kioskledger.schemas import TABLE_SCHEMAS
from kioskledger.sources.tables import build_holiday_table, build_rate_table
from kioskledger.terms import Contract, Terms
from kioskledger.vocabulary import (
    CANCELLED_STATUS,
    FORMS,
    FORMS_CATEGORY,
    SHEET_HEADERS,
)

FORM_50 = FORMS["form_50"]
FORM_125 = FORMS["form_125"]
FORM_175 = FORMS["form_175"]
CANCELLED = CANCELLED_STATUS
HEADER = ",".join(SHEET_HEADERS.values())


def log_row(
    code=101, location="Alpha", at="2024-01-04 09:00:00", doc_type=FORM_50, **overrides
):
    issued_at = datetime.fromisoformat(at) if isinstance(at, str) else at
    return {
        "machine_code": code,
        "location": location,
        "doc_type": doc_type,
        "issued_at": issued_at,
        "print_status": "printed",
        "export_id": 1,
        "received_at": issued_at or datetime(2024, 1, 1),
        **overrides,
    }


def registry_row(
    location, deploy_raw="1-12-2023", remove_raw="", code=None, **overrides
):
    return {
        "category": FORMS_CATEGORY,
        "location": location,
        "registry_code": code,
        "deploy_raw": deploy_raw,
        "remove_raw": remove_raw,
        **overrides,
    }


def export_file(file_id, content, path=None):
    return {
        "file_id": file_id,
        "path": path or f"export {file_id}.xls",
        "modified_at": datetime(2024, 3, 1),
        "content": content.encode() if isinstance(content, str) else content,
    }


def arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(spark, table_name, records):
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def make_df_from_columns(spark, **columns):
    table = pa.table(columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_default_contract(spark, sites=(), **terms):
    registry_df = make_df(spark, "machine_registry", sites)
    return Contract(
        registry_df, build_rate_table(spark), build_holiday_table(spark), Terms(**terms)
    )


def write_tables(folder, **records):
    """Write each table as a directory with one Parquet file, empty unless records are given."""
    for table_name in TABLE_SCHEMAS:
        add_file(folder, table_name, records.get(table_name, []))
    return str(folder)


def add_file(folder, table_name, records):
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_records(df):
    return df.toArrow().to_pylist()


def row_multiset(result):
    """Return DataFrame or Arrow table rows as a multiset, rounding away floating-point noise."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def assert_matches_sql(df, folder, sql, further_columns=True):
    """Assert that the DataFrame contains the SQL result's columns, with the same types and rows."""
    expected = run_sql(folder, sql)
    assert further_columns or df.columns == expected.column_names
    actual = df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def count_written_rows(output_dir):
    """Count the rows written to each table in an output directory, across all versions."""
    row_counts = Counter()
    for table_dir in Path(output_dir, "versions").glob("*"):
        row_counts[table_dir.name] = sum(
            pq.read_metadata(f).num_rows for f in table_dir.rglob("*.parquet")
        )
    return row_counts
