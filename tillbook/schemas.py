"""Names, keys and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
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

# These labels are stored in the warehouse, and downstream consumers filter on them.
DAILY_SOURCE = "data_csv"
HISTORY_SOURCE = "online_retail_ii"
UNKNOWN = "UNKNOWN"
NO_CATEGORY = "SIN_CATEGORIA"
DERIVED_SOURCE = "derived_from_transactions"

DEFAULT_PRIORITY = HISTORY_SOURCE
DEFAULT_REJECT_TABLE = "rejected_records"

BUSINESS_KEY = ["invoice_no", "product_code", "invoice_date_utc"]
STORAGE_KEY = [*BUSINESS_KEY, "source_dataset"]
# Invoice numbers get reused, so the number alone doesn't identify an invoice.
INVOICE_KEY = ["invoice_no", "invoice_date_utc", "source_dataset"]

LINE_FIELDS = [
    "invoice_no",
    "product_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

TEXT = StringType()
TIME = TimestampNTZType()
FEED_NUMBER = DecimalType(18, 6)
CURATED_AMOUNT = DecimalType(38, 6)
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *schema_of(**columns)])


def text_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return schema_of(**dict.fromkeys(names, TEXT))


def records_schema(fields: list[str]) -> StructType:
    """Build the schema for CSV records with `fields` as string columns. See `sources.deliveries.parse_records`."""
    return schema_of(
        file_id=LongType(),
        **dict.fromkeys(fields, TEXT),
        source_dataset=TEXT,
        surplus=IntegerType(),
        record=TEXT,
        status=TEXT,
    )


DELIVERIES = schema_of(
    file_id=LongType(),
    file_name=TEXT,
    source_dataset=TEXT,
    delivered_on=DateType(),
    content=BinaryType(),
)

CLEAN_LINES = schema_of(
    invoice_no=TEXT,
    product_code=TEXT,
    description=TEXT,
    quantity=FEED_NUMBER,
    invoice_date=TIME,
    unit_price=FEED_NUMBER,
    customer_id=TEXT,
    country=TEXT,
    source_dataset=TEXT,
    invoice_date_utc=TIME,
)

CATALOG_ENTRIES = schema_of(
    entry_id=LongType(),
    run_date=DateType(),
    product_code=TEXT,
    canonical_description=TEXT,
    category=TEXT,
    supplier_country=TEXT,
    is_active=BooleanType(),
    source=TEXT,
)

PENDING_SALES = schema_of(
    row_id=LongType(),
    run_date=DateType(),
    invoice_no=TEXT,
    product_code=TEXT,
    quantity=FEED_NUMBER,
    unit_price=FEED_NUMBER,
    gross_revenue=DecimalType(24, 6),
    net_revenue=DecimalType(24, 6),
    invoice_date_utc=TIME,
    country=TEXT,
    customer_id=TEXT,
    source_dataset=TEXT,
)

PENDING_RETURNS = schema_of(
    row_id=LongType(),
    run_date=DateType(),
    invoice_no=TEXT,
    product_code=TEXT,
    quantity_returned=FEED_NUMBER,
    unit_price=FEED_NUMBER,
    invoice_date_utc=TIME,
    country=TEXT,
    customer_id=TEXT,
    source_dataset=TEXT,
)

SALES = schema_of(
    sale_id=LongType(),
    invoice_no=TEXT,
    product_code=TEXT,
    quantity=IntegerType(),
    unit_price=PRICE,
    gross_revenue=AMOUNT,
    net_revenue=AMOUNT,
    invoice_date_utc=TIME,
    country=TEXT,
    customer_id=TEXT,
    source_dataset=TEXT,
    process_date=DateType(),
)

RETURNS = schema_of(
    return_id=LongType(),
    invoice_no=TEXT,
    product_code=TEXT,
    quantity_returned=IntegerType(),
    unit_price=PRICE,
    return_value=AMOUNT,
    invoice_date_utc=TIME,
    country=TEXT,
    customer_id=TEXT,
    source_dataset=TEXT,
    process_date=DateType(),
)

PRODUCTS = schema_of(
    product_code=TEXT,
    canonical_name=TEXT,
    category=TEXT,
    supplier_country=TEXT,
    is_active=BooleanType(),
    source=TEXT,
)

REJECTS = schema_of(
    rejected_id=LongType(),
    source_dataset=TEXT,
    reason=TEXT,
    raw_payload=TEXT,
    rejected_at=TIME,
    process_date=DateType(),
)

QUARANTINE = schema_of(
    broken_rule=TEXT, payload=TEXT, load=TEXT, process_date=DateType()
)
