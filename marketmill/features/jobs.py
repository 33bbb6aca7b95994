"""Build the three feature tables and publish them only if they reconcile with their sources."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketmill.features.customers import customer_features, order_sequence
from marketmill.features.orders import order_features
from marketmill.features.products import catalogue, product_features
from marketmill.model import CLEAN_SCHEMAS, CUSTOMER_UNIQUE_ID
from marketmill.operators.compare import find_unmatched_keys
from marketmill.operators.reconcile import (
    Check,
    Reconciliation,
    Total,
    Totals,
    reconcile,
)
from marketmill.quality import rulebook
from marketmill.quality.findings import enforce_rules
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables, validate_schemas

SOURCES = (
    "orders",
    "customers",
    "items",
    "payments",
    "reviews",
    "products",
    "translation",
)
FEATURE_KEYS = {
    "orders": "order_id",
    "customers": CUSTOMER_UNIQUE_ID,
    "products": "product_id",
}
RECONCILIATION = "reconciliation"
MONEY_TOLERANCE = Decimal("0.01")


def validate_sources(clean: Tables, table_names: Collection[str] = SOURCES) -> None:
    """Validate schemas, primary keys and foreign keys. Raise on a violation instead of dropping invalid rows."""
    validate_schemas(
        clean, {name: CLEAN_SCHEMAS[name] for name in table_names}, typed=True
    )
    enforce_rules(clean, rulebook.key_integrity_rules(table_names))


def store_features(clean: Tables, store: Store, gated: bool = False) -> Tables:
    """Publish `orders`, `customers`, `products` and their `reconciliation`. On failure, raise and leave no output.

    Set `gated` to skip source validation when the quality gate has already checked primary and foreign keys.
    """
    if not gated:
        validate_sources(clean)
    with store.replacing() as draft:
        features = draft.build(
            _build_checks(),
            orders=lambda _: order_features(clean),
            customers=lambda upstream: customer_features(
                upstream["orders"], clean["customers"]
            ),
            products=lambda upstream: product_features(
                catalogue(clean), clean["items"], upstream["orders"]
            ),
        )
        reconciliation = reconcile_features(store.spark, clean, features, draft.totals)
        reconciliation.enforce()
        return {
            **features,
            RECONCILIATION: draft.write_one(RECONCILIATION, reconciliation.report),
        }


def store_order_sequence(clean: Tables, store: Store) -> DataFrame:
    """Publish the per-customer order sequence. Raise if the sources fail schema, primary key or foreign key checks."""
    validate_sources(clean, ("orders", "customers", "items", "payments"))
    return store.replace({"order_sequence": order_sequence(clean)})["order_sequence"]


def reconcile_features(
    spark: SparkSession, clean: Tables, features: Tables, known: Totals | None = None
) -> Reconciliation:
    """Run twenty checks verifying that no rows, counts or amounts were lost or duplicated in the feature tables."""
    tables = {f"clean {name}": clean[name] for name in SOURCES}
    tables["product/order pairs"] = (
        clean["items"].select("product_id", "order_id").distinct()
    )
    for name, key in FEATURE_KEYS.items():
        tables[name], tables[f"unmatched {name}"] = features[name], find_unmatched_keys(
            features[name], clean[name], [key]
        )
    return reconcile(spark, tables, _build_checks(), known)


def _build_checks() -> list[Check]:
    checks = []
    for name, key in FEATURE_KEYS.items():
        unmatched = f"unmatched {name}"
        expected_count = Total(
            f"clean {name}",
            f"count(DISTINCT {key})" if key == CUSTOMER_UNIQUE_ID else "count(*)",
        )
        checks += [
            Check(f"{name}: row count", Total(name), expected_count),
            Check(
                f"{name}: full key population",
                Total(unmatched, "int(count(*) = 0)"),
                Total(unmatched, "1"),
            ),
        ]
    scored_review_count = Total("clean reviews", "count(review_score)")
    checks += [
        _amount_check("orders", "item value", "total_item_value", "items", "price"),
        _amount_check("orders", "freight", "total_freight", "items", "freight_value"),
        _amount_check(
            "orders", "payments", "total_payment", "payments", "payment_value"
        ),
        _count_check("orders", "item count", "item_count", Total("clean items")),
        _count_check(
            "orders", "payment count", "payment_count", Total("clean payments")
        ),
        _count_check(
            "orders", "review count", "int(has_review)", Total("clean reviews")
        ),
        _amount_check("customers", "spend", "total_spend", "payments", "payment_value"),
        _count_check("customers", "order count", "order_count", Total("clean orders")),
        _count_check(
            "customers", "item count", "total_items_purchased", Total("clean items")
        ),
        _count_check(
            "customers", "reviewed orders", "reviewed_order_count", scored_review_count
        ),
        _amount_check("products", "revenue", "revenue", "items", "price"),
        _amount_check("products", "freight", "total_freight", "items", "freight_value"),
        _count_check("products", "units sold", "units_sold", Total("clean items")),
        _count_check(
            "products",
            "product/order pairs",
            "order_count",
            Total("product/order pairs"),
        ),
    ]
    return checks


def _sum(table: str, column: str) -> Total:
    return Total(table, f"coalesce(sum({column}), 0)")


def _amount_check(
    table: str, label: str, column: str, source: str, amount: str
) -> Check:
    return Check(
        f"{table}: {label}",
        _sum(table, column),
        _sum(f"clean {source}", amount),
        MONEY_TOLERANCE,
    )


def _count_check(table: str, label: str, column: str, expected: Total) -> Check:
    return Check(f"{table}: {label}", _sum(table, column), expected)
