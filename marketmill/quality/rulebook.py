"""Data quality rules for the marketplace tables.

Gate rules and constraints can fail a run. Exploratory rules are stricter but are only used for reporting.
"""

from collections.abc import Collection

from marketmill.model import (
    APPROVAL_TS,
    CARRIER_TS,
    CATEGORY,
    CLEAN_SCHEMAS,
    DELIVERY_TS,
    LATITUDE_RANGE,
    FOREIGN_KEYS,
    LONGITUDE_RANGE,
    ORDER_STATUSES,
    ORDER_TIMESTAMP_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    PURCHASE_TS,
    RAW_SCHEMAS,
    RESENT_ORDERS,
    REVIEW_ANSWER_TS,
    REVIEW_CREATION_TS,
    TABLES,
)
from marketmill.quality import rules
from marketmill.quality.rules import ERROR, WARNING, Rule

ORDER_EXPORTS = ("orders", RESENT_ORDERS)
_ZIP_COLUMNS = {
    name: table.zip_column for name, table in TABLES.items() if table.zip_column
}

# Reject invalid values: negative amounts and out-of-range review scores.
VALID_VALUE_RULES = (
    rules.in_range("items", "price", 0),
    rules.in_range("items", "freight_value", 0),
    rules.in_range("payments", "payment_value", 0),
    rules.in_range("reviews", "review_score", 1, 5),
)

# Relational table constraints that the post-cleaning gate does not enforce.
EXTRA_CONSTRAINTS = (
    rules.in_range("items", "order_item_id", 1),
    rules.in_range("payments", "payment_sequential", 1),
    rules.not_null("customers", CUSTOMER_UNIQUE_ID, severity=ERROR),
    rules.not_null("orders", "order_status", severity=ERROR),
    rules.not_null("orders", PURCHASE_TS, severity=ERROR),
    rules.not_null("reviews", "review_id", severity=ERROR),
)


def key_integrity_rules(
    table_names: Collection[str] = TABLES, cleaned: bool = True
) -> list[Rule]:
    """Return primary key rules for the given tables and rules for the foreign keys between them."""
    keyed_tables = [
        TABLES[name] for name in table_names if cleaned or TABLES[name].keyed_when_raw
    ]
    foreign_keys = [
        fk
        for fk in FOREIGN_KEYS
        if fk.child in table_names and fk.parent in table_names
    ]
    return [
        *(
            rule
            for table in keyed_tables
            for rule in rules.primary_key(table.name, *table.key)
        ),
        *(
            rule
            for fk in foreign_keys
            for rule in rules.foreign_key(fk.child, fk.column, fk.parent)
        ),
    ]


def timestamp_format_rules(table_names: Collection[str] = TABLES) -> list[Rule]:
    """Return timestamp format rules. They apply to raw strings because cleaning sets unparsable values to null."""
    return [
        rules.parsable_timestamps(name, column)
        for name in table_names
        for column in TABLES[name].times
    ]


def completeness_rules(cleaned: bool = False) -> list[Rule]:
    schemas = CLEAN_SCHEMAS if cleaned else RAW_SCHEMAS
    return [
        rules.not_null(name, column)
        for name, schema in schemas.items()
        for column in schema.names
    ]


def duplicate_row_rules(cleaned: bool = False) -> list[Rule]:
    schemas = CLEAN_SCHEMAS if cleaned else RAW_SCHEMAS
    return [
        rules.no_duplicate_rows(name, schema.names) for name, schema in schemas.items()
    ]


def gate_rules(cleaned: bool) -> list[Rule]:
    """Return the pre- or post-cleaning gate rules. Out-of-order timestamps only warn because cleaning flags them."""
    return [
        *completeness_rules(cleaned),
        *duplicate_row_rules(cleaned),
        *key_integrity_rules(cleaned=cleaned),
        *VALID_VALUE_RULES,
        rules.in_time_order("orders", APPROVAL_TS, CARRIER_TS, WARNING, typed=cleaned),
        rules.in_time_order("orders", CARRIER_TS, DELIVERY_TS, WARNING, typed=cleaned),
        *(
            rules.zip_format(name, column)
            for name, column in _ZIP_COLUMNS.items()
            if cleaned
        ),
    ]


def relational_constraints() -> list[Rule]:
    """Return the constraints cleaned rows must satisfy to be loaded. Unlike the gate, these allow null ZIP prefixes."""
    zip_rules = [
        rules.zip_format(name, column, required=False)
        for name, column in _ZIP_COLUMNS.items()
    ]
    return [*key_integrity_rules(), *VALID_VALUE_RULES, *EXTRA_CONSTRAINTS, *zip_rules]


# Candidate primary keys. Both candidates for the reviews table are known to fail.
CANDIDATE_KEY_RULES = (
    *rules.primary_key("customers", "customer_id"),
    *rules.primary_key("orders", "order_id"),
    *rules.primary_key("products", "product_id"),
    *rules.primary_key("sellers", "seller_id"),
    *rules.primary_key("items", "order_id", "order_item_id"),
    *rules.primary_key("reviews", "order_id"),
    *rules.primary_key("reviews", "review_id"),
    *rules.primary_key("translation", CATEGORY),
    *rules.primary_key(RESENT_ORDERS, "order_id"),
)

# Values outside these ranges may be valid (e.g. free shipping) but should be reviewed.
PLAUSIBLE_RANGE_RULES = (
    rules.in_range("payments", "payment_installments", 1),
    rules.in_range("payments", "payment_value", 0.01),
    rules.in_range("items", "price", 0.01),
    rules.in_range("items", "freight_value", 0.01),
    rules.in_range("products", "product_weight_g", 1),
    rules.in_range("reviews", "review_score", 1, 5),
    rules.in_range("geolocation", "geolocation_lat", *LATITUDE_RANGE),
    rules.in_range("geolocation", "geolocation_lng", *LONGITUDE_RANGE),
)

# Timestamp pairs where the first should not be later than the second.
_ORDER_TIMESTAMP_PAIRS = (
    (PURCHASE_TS, APPROVAL_TS),
    (APPROVAL_TS, CARRIER_TS),
    (CARRIER_TS, DELIVERY_TS),
    (PURCHASE_TS, DELIVERY_TS),
)
TIMESTAMP_ORDER_RULES = (
    *(
        rules.in_time_order(export, *pair)
        for export in ORDER_EXPORTS
        for pair in _ORDER_TIMESTAMP_PAIRS
    ),
    rules.in_time_order("reviews", REVIEW_CREATION_TS, REVIEW_ANSWER_TS),
)

# Required foreign keys, plus optional relationships whose unmatched rows show what a join would drop.
REFERENTIAL_COVERAGE_RULES = (
    *(rules.references(fk.child, fk.column, fk.parent) for fk in FOREIGN_KEYS),
    *(
        rules.references("orders", fk.column, fk.child)
        for fk in FOREIGN_KEYS
        if fk.parent == "orders"
    ),
    rules.references(RESENT_ORDERS, "customer_id", "customers"),
    rules.references("products", CATEGORY, "translation"),
    rules.references(
        "customers",
        _ZIP_COLUMNS["customers"],
        "geolocation",
        _ZIP_COLUMNS["geolocation"],
    ),
    rules.references(
        "sellers", _ZIP_COLUMNS["sellers"], "geolocation", _ZIP_COLUMNS["geolocation"]
    ),
)

# Expected logical data types, keyed by (table, column).
EXPECTED_TYPES = {
    **dict.fromkeys(_ZIP_COLUMNS.items(), "string"),
    **{
        (name, column): "timestamp"
        for name, table in TABLES.items()
        for column in table.times
    },
    **{(RESENT_ORDERS, column): "timestamp" for column in ORDER_TIMESTAMP_COLUMNS},
    ("products", "product_weight_g"): "double",
    ("products", "product_name_length"): "double",
}

# Columns whose values should be spelled consistently.
CATEGORICAL_COLUMNS = {
    **dict.fromkeys(ORDER_EXPORTS, ("order_status",)),
    "payments": ("payment_type",),
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "geolocation": ("geolocation_city", "geolocation_state"),
    "products": (CATEGORY,),
}
ALLOWED_VALUES = {"order_status": ORDER_STATUSES}

# Columns checked for outliers.
OUTLIER_COLUMNS = {
    "items": ("price", "freight_value"),
    "payments": ("payment_value",),
    "products": ("product_weight_g",),
}

# Common left joins on the raw tables, as (left table, left key, right table, right key).
COMMON_JOINS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "order_id", "reviews", "order_id"),
    ("items", "product_id", "products", "product_id"),
    *(
        ("items", "order_id", right, "order_id")
        for right in (*ORDER_EXPORTS, "payments")
    ),
    ("products", CATEGORY, "translation", CATEGORY),
    (
        "customers",
        _ZIP_COLUMNS["customers"],
        "geolocation",
        _ZIP_COLUMNS["geolocation"],
    ),
)
