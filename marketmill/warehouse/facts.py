"""The two fact tables of the star schema, and a sales report built on that schema."""

from pyspark.sql import DataFrame

from marketmill.features.orders import order_metrics, enrich_orders
from marketmill.functions.numbers import money_sum
from marketmill.functions.sql import named, with_named
from marketmill.functions.times import date_key
from marketmill.model import CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.joins import lookup_join
from marketmill.sources.tables import Tables
from marketmill.warehouse.dimensions import with_geography_key
from marketmill.warehouse.schemas import DATE_ROLES, STAR_SCHEMAS

_ORDER_KEYS = ("order_id", "customer_key", "purchase_date_key")


def fact_orders(
    clean: Tables, dim_customer: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return one row per order with a customer record. The delivery address is per order, not per customer."""
    keyed_customers = lookup_join(
        clean["customers"], dim_customer, CUSTOMER_UNIQUE_ID, "inner"
    )
    customers = with_geography_key(
        keyed_customers, "customer_zip_code_prefix", geography
    )
    sources = {name: clean[name] for name in ("orders", "items", "payments", "reviews")}
    date_keys = {role: date_key(ts_column) for role, ts_column in DATE_ROLES.items()}
    facts = with_named(order_metrics({**sources, "customers": customers}), **date_keys)
    return facts.select(*STAR_SCHEMAS["fact_orders"].names)


def build_order_keys(clean: Tables, dim_customer: DataFrame) -> DataFrame:
    """Build only the three `fact_orders` columns that the item facts need, avoiding the cost of the rest."""
    orders = with_named(
        enrich_orders(clean, "customers"), purchase_date_key=date_key(PURCHASE_TS)
    )
    return lookup_join(orders, dim_customer, CUSTOMER_UNIQUE_ID, "inner").select(
        *_ORDER_KEYS
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, dim_product: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Return one row per item with a matching order, customer, product and seller. Payments do not apply at this grain.

    `orders` is the output of `fact_orders` or `build_order_keys`.
    """
    facts = lookup_join(items, orders.select(*_ORDER_KEYS), "order_id", "inner")
    facts = lookup_join(
        facts, dim_product.select("product_id", "product_key"), "product_id", "inner"
    )
    facts = lookup_join(
        facts, dim_seller.select("seller_id", "seller_key"), "seller_id", "inner"
    )
    return with_named(facts, units="1").select(*STAR_SCHEMAS["fact_order_items"].names)


def build_product_day_facts(clean: Tables, dim_product: DataFrame) -> DataFrame:
    """Build `fact_order_items` rows with only product and date keys, skipping customer and seller key generation."""
    orders = lookup_join(
        clean["orders"],
        clean["customers"].filter(f"{CUSTOMER_UNIQUE_ID} IS NOT NULL"),
        "customer_id",
        "left_semi",
    )
    items = lookup_join(clean["items"], clean["sellers"], "seller_id", "left_semi")
    dated_items = lookup_join(
        items,
        orders.select("order_id", *named(purchase_date_key=date_key(PURCHASE_TS))),
        "order_id",
        "inner",
    )
    facts = lookup_join(dated_items, dim_product, "product_id", "inner")
    return facts.select("product_key", "purchase_date_key", *named(units="1"), "price")


def sales_by_month_and_category(
    item_facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate units and revenue by year, month and English category. Untranslated categories are grouped under null."""
    months = dim_date.select(*named(purchase_date_key="date_key"), "year", "month")
    sales = lookup_join(
        lookup_join(item_facts, dim_product, "product_key", "inner"),
        months,
        "purchase_date_key",
        "inner",
    )
    totals = named(units="sum(units)", item_revenue=money_sum("price"))
    return sales.groupBy("year", "month", "category_english").agg(*totals)
