"""Schemas of the tables that the library reads and writes. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per point-of-sale line item. The date is a string because tills send malformed dates.
SALES = _table(
    sale_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    quantity=DoubleType(),
    sale_date=StringType(),
    amount=DoubleType(),
)

PRODUCTS = _table(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
)

STORES = _table(
    store_id=StringType(),
    store_name=StringType(),
    city=StringType(),
    region=StringType(),
)

# Sales rows uploaded after the extract, with an ingestion timestamp.
SALES_FEED = StructType(
    _table(message_id=LongType(), received_at=TimestampType()).fields + SALES.fields
)

# Product change feed. Each record is either a full-row upsert or a delete.
PRODUCT_UPDATES = StructType(
    _table(update_id=LongType(), changed_at=TimestampType()).fields
    + PRODUCTS.fields
    + _table(is_deleted=BooleanType()).fields
)

# One row per CSV file expected from a franchise; the content is null if it was never delivered.
DELIVERIES = _table(
    file_id=LongType(),
    source=StringType(),
    file_name=StringType(),
    logged_at=TimestampType(),
    content=StringType(),
)

# The stored sales table: cleaned sales enriched with store, product and revenue columns.
SALES_LINES = _table(
    sale_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    quantity=LongType(),
    sale_date=DateType(),
    amount=DoubleType(),
    store_name=StringType(),
    city=StringType(),
    region=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
    total_revenue=DoubleType(),
)

SALE_COLUMNS = tuple(SALES.names)

# Required schema for each input source.
SOURCES = {"sales": SALES, "products": PRODUCTS, "stores": STORES}
