"""Input table schemas, key columns and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

MACHINE_KEY = ["machine_code", "location"]
MACHINE_DAY_KEY = [*MACHINE_KEY, "day"]
PRINT_KEYS = [*MACHINE_KEY, "doc_type", "issued_at"]
PRINT_DEDUP_KEY = [*MACHINE_KEY, "doc_type", "doc_number", "issued_at"]
PERSONAL_COLUMNS = ["row_no", "doc_number", "doc_owner", "applicant", "kinship"]
REGISTRY_KEY = ["category", "location"]
FILE_KEY = ["file_id", "path"]

# Maps each registry column to its source field in the JSON record.
REGISTRY_JSON_FIELDS = {
    "registry_code": "code",
    "name": "name",
    "deploy_raw": "DeployDate",
    "remove_raw": "RemoveDate",
    "declared_status": "Status",
}
REGISTRY_FIELDS = list(REGISTRY_JSON_FIELDS)


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


PRINT_LOG = _struct(
    row_no=LongType(),
    location=StringType(),
    machine_code=LongType(),
    doc_type=StringType(),
    doc_number=StringType(),
    doc_owner=StringType(),
    issued_at=TimestampNTZType(),
    applicant=StringType(),
    kinship=StringType(),
    print_status=StringType(),
    export_id=LongType(),
    received_at=TimestampNTZType(),
)

EXPORT_FILES = _struct(
    file_id=LongType(),
    path=StringType(),
    modified_at=TimestampNTZType(),
    content=BinaryType(),
)

MACHINE_REGISTRY = _struct(
    category=StringType(),
    location=StringType(),
    registry_code=LongType(),
    name=StringType(),
    deploy_raw=StringType(),
    remove_raw=StringType(),
    declared_status=StringType(),
)

REGISTRY_FILES = _struct(
    version_id=LongType(), saved_at=TimestampNTZType(), body=StringType()
)

PAYMENTS = _struct(
    payment_id=LongType(),
    month=DateType(),
    machine_code=LongType(),
    location=StringType(),
    amount=MONEY,
    paid_at=TimestampNTZType(),
)

RATE_CARD = _struct(doc_type=StringType(), rate=MONEY)

PUBLIC_HOLIDAYS = _struct(day=DateType())

CONTRACT_TERMS = _struct(
    terms_id=LongType(),
    title=StringType(),
    category=StringType(),
    daily_minimum=MONEY,
    weekly_off=ArrayType(IntegerType()),
    excluded_codes=ArrayType(LongType()),
    cancelled_statuses=ArrayType(StringType()),
    rates=ArrayType(RATE_CARD),
)

# Schema of the eight-column ledger CSV exported to accounting.
LEDGER_CSV = _struct(
    machine_label=StringType(),
    day_label=StringType(),
    earned=MONEY,
    day=DateType(),
    day_name=StringType(),
    day_status=StringType(),
    machine_status=StringType(),
    payable=MONEY,
)

TABLE_SCHEMAS = {
    "print_log": PRINT_LOG,
    "export_files": EXPORT_FILES,
    "later_files": EXPORT_FILES,
    "machine_registry": MACHINE_REGISTRY,
    "registry_files": REGISTRY_FILES,
    "payments": PAYMENTS,
    "rate_card": RATE_CARD,
    "public_holidays": PUBLIC_HOLIDAYS,
    "contract_terms": CONTRACT_TERMS,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, expected: Iterable[StructField], name: str
) -> DataFrame:
    """Validate required columns and their types, then return ``df``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df
