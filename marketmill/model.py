"""The marketplace data model: schemas, primary keys and foreign keys of all nine tables, defined in one place."""

from dataclasses import dataclass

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
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()

PURCHASE_TS = "order_purchase_timestamp"
APPROVAL_TS = "order_approved_at"
CARRIER_TS = "order_delivered_carrier_date"
DELIVERY_TS = "order_delivered_customer_date"
ESTIMATED_DELIVERY_TS = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASE_TS,
    APPROVAL_TS,
    CARRIER_TS,
    DELIVERY_TS,
    ESTIMATED_DELIVERY_TS,
)
REVIEW_CREATION_TS = "review_creation_date"
REVIEW_ANSWER_TS = "review_answer_timestamp"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"

# Valid order statuses.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# The country's bounding box in degrees; bounds are inclusive.
LATITUDE_RANGE = (-33.8, 5.3)
LONGITUDE_RANGE = (-73.9, -34.8)

# Maps misspelled column names in the export to their corrected names.
COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of an exported table and the schema changes applied during cleaning."""

    name: str
    raw_schema: StructType
    key: tuple[str, ...]
    keyed_when_raw: bool = True
    times: tuple[str, ...] = ()
    zip_column: str | None = None
    flags: tuple[str, ...] = ()

    @property
    def clean_schema(self) -> StructType:
        """The schema after cleaning: typed timestamps, string ZIP prefixes, corrected names and appended flags."""
        overrides = {**dict.fromkeys(self.times, TIMESTAMP_NTZ), self.zip_column: TEXT}
        columns = {
            COLUMN_RENAMES.get(f.name, f.name): overrides.get(f.name, f.dataType)
            for f in self.raw_schema
        }
        return schema(**columns, **dict.fromkeys(self.flags, BOOLEAN))


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that every `child` row references a `parent` row through `column`."""

    child: str
    parent: str
    column: str


_TABLES = (
    TableSpec(
        "orders",
        schema(
            order_id=TEXT,
            customer_id=TEXT,
            order_status=TEXT,
            **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TEXT),
        ),
        key=("order_id",),
        times=ORDER_TIMESTAMP_COLUMNS,
        flags=(
            "flag_carrier_before_approval",
            "flag_delivery_before_carrier",
            "flag_delivered_missing_date",
        ),
    ),
    TableSpec(
        "customers",
        schema(
            customer_id=TEXT,
            customer_unique_id=TEXT,
            customer_zip_code_prefix=LONG,
            customer_city=TEXT,
            customer_state=TEXT,
        ),
        key=("customer_id",),
        zip_column="customer_zip_code_prefix",
    ),
    TableSpec(
        "items",
        schema(
            order_id=TEXT,
            order_item_id=LONG,
            product_id=TEXT,
            seller_id=TEXT,
            shipping_limit_date=TEXT,
            price=MONEY,
            freight_value=MONEY,
        ),
        key=("order_id", "order_item_id"),
        times=("shipping_limit_date",),
    ),
    TableSpec(
        "payments",
        schema(
            order_id=TEXT,
            payment_sequential=LONG,
            payment_type=TEXT,
            payment_installments=INT,
            payment_value=MONEY,
        ),
        key=("order_id", "payment_sequential"),
        flags=("flag_zero_installments", "flag_missing_first_payment"),
    ),
    TableSpec(
        "reviews",
        schema(
            order_id=TEXT,
            review_id=TEXT,
            review_score=INT,
            review_comment_title=TEXT,
            review_comment_message=TEXT,
            review_creation_date=TEXT,
            review_answer_timestamp=TEXT,
        ),
        key=("order_id",),
        keyed_when_raw=False,
        times=(REVIEW_CREATION_TS, REVIEW_ANSWER_TS),
        flags=("has_comment",),
    ),
    TableSpec(
        "products",
        schema(
            product_id=TEXT,
            product_category_name=TEXT,
            product_name_lenght=DOUBLE,
            product_description_lenght=DOUBLE,
            product_photos_qty=DOUBLE,
            product_weight_g=DOUBLE,
            product_length_cm=DOUBLE,
            product_height_cm=DOUBLE,
            product_width_cm=DOUBLE,
        ),
        key=("product_id",),
        flags=("flag_zero_weight",),
    ),
    TableSpec(
        "sellers",
        schema(
            seller_id=TEXT,
            seller_zip_code_prefix=LONG,
            seller_city=TEXT,
            seller_state=TEXT,
        ),
        key=("seller_id",),
        zip_column="seller_zip_code_prefix",
    ),
    TableSpec(
        "geolocation",
        schema(
            geolocation_zip_code_prefix=LONG,
            geolocation_lat=DOUBLE,
            geolocation_lng=DOUBLE,
            geolocation_city=TEXT,
            geolocation_state=TEXT,
        ),
        key=("geolocation_zip_code_prefix",),
        keyed_when_raw=False,
        zip_column="geolocation_zip_code_prefix",
    ),
    TableSpec(
        "translation",
        schema(product_category_name=TEXT, product_category_name_english=TEXT),
        key=("product_category_name",),
    ),
)
TABLES = {table.name: table for table in _TABLES}
RAW_SCHEMAS = {table.name: table.raw_schema for table in _TABLES}
CLEAN_SCHEMAS = {table.name: table.clean_schema for table in _TABLES}

# ZIP prefixes and categories intentionally have no foreign keys, so gaps in their coverage stay visible.
FOREIGN_KEYS = (
    ForeignKey("orders", "customers", "customer_id"),
    ForeignKey("items", "orders", "order_id"),
    ForeignKey("items", "products", "product_id"),
    ForeignKey("items", "sellers", "seller_id"),
    ForeignKey("payments", "orders", "order_id"),
    ForeignKey("reviews", "orders", "order_id"),
)

# Three sources supplement the main export: a later orders export with no data quality guarantees;
# the order topic archive, with one row per message delivery; and the files uploaded by shops.
RESENT_ORDERS = "resent_orders"
MESSAGES = "order_messages"
DELIVERED_FILES = "csv_files"
SOURCE_SCHEMAS = {
    **RAW_SCHEMAS,
    RESENT_ORDERS: RAW_SCHEMAS["orders"],
    MESSAGES: schema(
        topic=TEXT,
        partition_id=INT,
        offset_id=LONG,
        message_key=BYTES,
        payload=BYTES,
        broker_time=TIMESTAMP_NTZ,
    ),
    DELIVERED_FILES: schema(
        delivery_id=LONG, file_name=TEXT, content=BYTES, dropped_at=TIMESTAMP_NTZ
    ),
}


def source_name(table: str) -> str:
    """Return the table name used in data directories and findings, e.g. `raw_orders` for `orders`."""
    return f"raw_{table}" if table in TABLES else table
