"""Schemas of the tables that the jobs read and publish."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


_ROW_NUMBER_FIELDS = _build_fields(row_no=LongType())
_SALE_DETAIL_FIELDS = _build_fields(
    transaction_id=LongType(),
    customer_id=LongType(),
    customer_name=StringType(),
    product_id=LongType(),
    price=DoubleType(),
    product_name=StringType(),
    category=StringType(),
    purchase_location=StringType(),
    city=StringType(),
    transaction_date=StringType(),
    quantity=DoubleType(),
    payment_method=StringType(),
    discount=DoubleType(),
    payment_status=StringType(),
)
_PRODUCT_DETAIL_FIELDS = _build_fields(
    product_name=StringType(), category=StringType(), price=DoubleType()
)

# A raw sale record from a source system.
SALE_SCHEMA = StructType(
    _SALE_DETAIL_FIELDS + _build_fields(email=StringType(), phone=StringType())
)

# An extract from one source system. row_no defines the row order, and so which row counts as first.
FEED_SCHEMA = StructType(_ROW_NUMBER_FIELDS + SALE_SCHEMA.fields)

# Manually maintained lookup tables. For duplicate keys, the row with the highest row_no is current.
CATALOG_SCHEMA = StructType(
    _ROW_NUMBER_FIELDS + _build_fields(product_id=LongType()) + _PRODUCT_DETAIL_FIELDS
)
CITY_REGIONS_SCHEMA = StructType(
    _ROW_NUMBER_FIELDS + _build_fields(city=StringType(), region_name=StringType())
)

# Incremental sales sent after the extracts were taken, one per message, with at-least-once delivery.
DELIVERIES_SCHEMA = StructType(
    _build_fields(
        delivery_id=LongType(), received_at=TimestampNTZType(), feed_name=StringType()
    )
    + SALE_SCHEMA.fields
)

# The catalog's change log. Each row holds the full state of a product after the change.
CATALOG_UPDATES_SCHEMA = StructType(
    _build_fields(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        product_id=LongType(),
        is_deleted=BooleanType(),
    )
    + _PRODUCT_DETAIL_FIELDS
)

# Sales CSV exports, one row per text line. The line with the lowest line_no in each file is the header.
EXPORT_LINES_SCHEMA = StructType(
    _build_fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

# The curated fact table: one row per sale.
FACT_SCHEMA = StructType(
    [
        (
            StructField(field.name, TimestampNTZType())
            if field.name == "transaction_date"
            else field
        )
        for field in _SALE_DETAIL_FIELDS
    ]
    + _build_fields(
        source=StringType(),
        email_masked=StringType(),
        phone_masked=StringType(),
        revenue=DoubleType(),
        year_month=StringType(),
        year=IntegerType(),
        month=IntegerType(),
        month_name=StringType(),
        quarter=StringType(),
    )
)

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")
NUMERIC_COLUMNS = ("price", "quantity", "discount")
LABEL_COLUMNS = (
    "product_name",
    "category",
    "city",
    "payment_method",
    "purchase_location",
    "payment_status",
)

# Columns that a feed may omit without failing schema validation.
OPTIONAL_COLUMNS = ("customer_name", "payment_status", "email", "phone")


def with_string_ids(schema: StructType) -> StructType:
    """Return the schema with string ID columns, for sources with non-numeric IDs such as 'T-0042'."""
    return StructType(
        [
            StructField(field.name, StringType()) if field.name in ID_COLUMNS else field
            for field in schema
        ]
    )
