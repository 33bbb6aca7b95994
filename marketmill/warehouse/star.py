"""Star schema refresh: all seven tables are rebuilt, reconciled, and then published atomically."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.features.products import catalogue
from marketmill.model import CUSTOMER_UNIQUE_ID
from marketmill.operators.reconcile import (
    Check,
    Reconciliation,
    Total,
    Totals,
    reconcile,
)
from marketmill.sources.store import Draft, Store
from marketmill.sources.tables import Tables, validate_schemas
from marketmill.warehouse import dimensions, facts
from marketmill.warehouse.schemas import STAR_SCHEMAS

VALIDATION = "validation"

STAR_CHECKS = (
    Check("orders", Total("fact_orders"), Total("orders")),
    Check("items", Total("fact_order_items"), Total("items")),
    Check("products", Total("dim_product"), Total("products")),
    Check("sellers", Total("dim_seller"), Total("sellers")),
    Check(
        "customers",
        Total("dim_customer"),
        Total("customers", f"count(DISTINCT {CUSTOMER_UNIQUE_ID})"),
    ),
    Check(
        "item_value",
        Total("fact_order_items", "sum(price)"),
        Total("items", "sum(price)"),
    ),
    Check(
        "freight",
        Total("fact_order_items", "sum(freight_value)"),
        Total("items", "sum(freight_value)"),
    ),
    Check(
        "payments",
        Total("fact_orders", "sum(total_payment)"),
        Total("payments", "sum(payment_value)"),
    ),
    Check(
        "order_item_value",
        Total("fact_orders", "sum(total_item_value)"),
        Total("items", "sum(price)"),
    ),
)


def refresh_star(clean: Tables, store: Store) -> Tables:
    """Rebuild the star schema from `clean` and publish it, or raise and keep the current version.

    Rows with unmatched foreign keys are dropped from the facts, which reconciliation detects. The report is
    saved to the `validation` child store whether or not the checks pass.
    """
    with store.replacing() as draft:
        star = _write_star(clean, draft)
        validate_schemas(star, STAR_SCHEMAS, typed=True)
        reconciliation = reconcile_star(store.spark, clean, star, draft.totals)
        store.child(VALIDATION).replace(
            {VALIDATION: reconciliation.report}, passed=not reconciliation.failures
        )
        reconciliation.enforce()
    return star


def reconcile_star(
    spark: SparkSession, clean: Tables, star: Tables, known_totals: Totals | None = None
) -> Reconciliation:
    """Run nine exact checks of the star schema's row counts and monetary totals against its sources."""
    sources = {
        check.expected.table: clean[check.expected.table] for check in STAR_CHECKS
    }
    return reconcile(spark, {**sources, **star}, STAR_CHECKS, known_totals)


def _write_star(clean: Tables, draft: Draft) -> Tables:
    def build_dim_geography() -> DataFrame:
        keys = dimensions.build_geography_keys(
            clean["geolocation"], clean["customers"], clean["sellers"]
        )
        return dimensions.dim_geography(keys, clean["geolocation"])

    return draft.build(
        STAR_CHECKS,
        dim_customer=lambda _: dimensions.dim_customer(clean["customers"]),
        dim_geography=lambda _: build_dim_geography(),
        dim_product=lambda _: dimensions.dim_product(catalogue(clean)),
        dim_seller=lambda star: dimensions.dim_seller(
            clean["sellers"], star["dim_geography"]
        ),
        dim_date=lambda _: dimensions.dim_date(clean["orders"]),
        fact_orders=lambda star: facts.fact_orders(
            clean, star["dim_customer"], star["dim_geography"]
        ),
        fact_order_items=lambda star: facts.fact_order_items(
            clean["items"], star["fact_orders"], star["dim_product"], star["dim_seller"]
        ),
    )
