"""Readers for the jobs' Parquet input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kioskledger.schemas import (
    PUBLIC_HOLIDAYS,
    RATE_CARD,
    TABLE_SCHEMAS,
    require_columns,
)
from kioskledger.storage.folders import Folder
from kioskledger.terms import (
    DEFAULT_HOLIDAYS,
    DEFAULT_RATES,
    STANDING_TERMS,
    Contract,
    Terms,
)

BYTES_PER_BATCH = 2**40


@dataclass(frozen=True)
class Tables:
    """A folder of tables, each stored as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def checked(self, name: str) -> DataFrame:
        """Read a table and validate its columns and types against the declared schema.

        Applying the schema without validation reads missing columns as null, so a log without
        ``print_status`` would have its cancelled prints treated as payable.
        """
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return require_columns(df, TABLE_SCHEMAS[name], name).select(
            *TABLE_SCHEMAS[name].names
        )

    def check_present(self, *names: str) -> None:
        """Validate the schemas of the given tables, skipping those that have no files yet."""
        for name in names:
            try:
                if f"{name}.parquet" in Folder(self.spark, self.folder):
                    self.checked(name)
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Validate a table's schema and stream its files in micro-batches, regardless of age."""
        self.check_present(name)
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # Unlike a plain path, a glob pattern can match a single file as well as a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def contract(self, terms: Terms = STANDING_TERMS) -> Contract:
        """Build a contract from ``terms`` and the stored registry, rate card and holidays."""
        return Contract(
            registry=self.read("machine_registry"),
            rates=self.read("rate_card"),
            holidays=self.read("public_holidays"),
            terms=terms,
        )


def build_rate_table(
    spark: SparkSession, rates: Mapping[str, Decimal] = DEFAULT_RATES
) -> DataFrame:
    """Build a rate card from a mapping of document type to commission per print."""
    arrow_table = pa.table(
        {
            "doc_type": pa.array(rates.keys(), pa.string()),
            "rate": pa.array(rates.values(), pa.decimal128(18, 2)),
        }
    )
    return spark.createDataFrame(arrow_table, RATE_CARD)


def build_holiday_table(
    spark: SparkSession, days: Iterable[date] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Build a public holiday table from the given dates."""
    return spark.createDataFrame(
        pa.table({"day": pa.array(days, pa.date32())}), PUBLIC_HOLIDAYS
    )
