"""Warehouse table schemas. Tables are validated against these before they are published."""

from marketmill.model import (
    APPROVAL_TS,
    CARRIER_TS,
    CLEAN_SCHEMAS,
    DATE,
    DELIVERY_TS,
    DOUBLE,
    ESTIMATED_DELIVERY_TS,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    PURCHASE_TS,
    TABLES,
    TEXT,
    schema,
)
from marketmill.warehouse.dimensions import PRODUCT_MEASURES

# Maps each relational table to its cleaned source table.
RELATIONAL_SOURCES = {
    "geolocation": "geolocation",
    "category_translation": "translation",
    "customers": "customers",
    "products": "products",
    "sellers": "sellers",
    "orders": "orders",
    "order_items": "items",
    "order_payments": "payments",
    "order_reviews": "reviews",
}
RELATIONAL_SCHEMAS = {
    target: CLEAN_SCHEMAS[source] for target, source in RELATIONAL_SOURCES.items()
}

# dim_date is a role-playing dimension: maps each of an order's five date keys to its source timestamp.
DATE_ROLES = {
    "purchase_date_key": PURCHASE_TS,
    "approval_date_key": APPROVAL_TS,
    "carrier_date_key": CARRIER_TS,
    "delivery_date_key": DELIVERY_TS,
    "estimated_date_key": ESTIMATED_DELIVERY_TS,
}

STAR_SCHEMAS = {
    "dim_customer": schema(customer_unique_id=TEXT, customer_key=LONG),
    "dim_geography": schema(
        zip_code_prefix=TEXT,
        geography_key=LONG,
        city=TEXT,
        state=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        has_coordinates=BOOLEAN,
    ),
    "dim_product": schema(
        product_id=TEXT,
        product_key=LONG,
        category=TEXT,
        category_english=TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, DOUBLE),
        flag_zero_weight=BOOLEAN,
    ),
    "dim_seller": schema(
        seller_id=TEXT, seller_key=LONG, city=TEXT, state=TEXT, geography_key=LONG
    ),
    "dim_date": schema(
        date_key=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        day=INT,
        iso_week=INT,
        iso_weekday=INT,
    ),
    "fact_orders": schema(
        order_id=TEXT,
        customer_key=LONG,
        geography_key=LONG,
        **dict.fromkeys(DATE_ROLES, INT),
        order_status=TEXT,
        item_count=LONG,
        payment_count=LONG,
        total_item_value=MONEY,
        total_freight=MONEY,
        total_payment=MONEY,
        review_score=INT,
        has_comment=BOOLEAN,
        delivery_duration_days=DOUBLE,
        delivery_delay_days=INT,
        is_late=BOOLEAN,
        **dict.fromkeys(TABLES["orders"].flags, BOOLEAN),
    ),
    "fact_order_items": schema(
        order_id=TEXT,
        order_item_id=LONG,
        customer_key=LONG,
        product_key=LONG,
        seller_key=LONG,
        purchase_date_key=INT,
        units=INT,
        price=MONEY,
        freight_value=MONEY,
    ),
}
