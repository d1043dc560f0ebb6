"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(28, 2)


class SchemaError(ValueError):
    """Raised when an input column is missing or does not match its declared type."""


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MEMBERS_SCHEMA = struct(
    member_id=STRING,
    member_type=STRING,
    is_flagged=INT,
    signup_date=DATE,
    customer_id=LONG,
)
ORDERS_SCHEMA = struct(
    order_id=LONG,
    member_id=STRING,
    consumer_id=STRING,
    order_type=INT,
    status_id=INT,
    amount=AMOUNT,
    order_date=STRING,
    loaded_at=TimestampNTZType(),
)
SNAPSHOT_SCHEMA = struct(
    member_id=STRING, category=STRING, rfm_score=STRING, created_on=STRING
)
CUSTOMERS_SCHEMA = struct(
    customer_id=LONG,
    churn=INT,
    login_device=STRING,
    payment_mode=STRING,
    gender=STRING,
    order_category=STRING,
    marital_status=STRING,
    tenure=DOUBLE,
    warehouse_to_home=DOUBLE,
    hours_on_app=DOUBLE,
    order_amount_hike=DOUBLE,
    coupons_used=DOUBLE,
    order_count=DOUBLE,
    days_since_last_order=DOUBLE,
    balance=DOUBLE,
    city_tier=INT,
    complain=INT,
)

INPUT_SCHEMAS = {
    "members": MEMBERS_SCHEMA,
    "member_orders": ORDERS_SCHEMA,
    "blocked_members": struct(member_id=STRING),
    "segment_rules": struct(rfm_score=STRING, category=STRING),
    "segment_snapshots": SNAPSHOT_SCHEMA,
    "segment_log": SNAPSHOT_SCHEMA,
    "snapshot_files": struct(file_name=STRING, content=STRING),
    "churn_customers": CUSTOMERS_SCHEMA,
    "churn_workbooks": struct(file_name=STRING, content=BINARY),
}


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Validate ``df`` against ``schema``, raising a :class:`SchemaError` listing all mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        # Whether Parquet timestamps load with a time zone depends on the session.
        elif actual_types[field.name].removesuffix(
            "_ntz"
        ) != expected_type.removesuffix("_ntz"):
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
