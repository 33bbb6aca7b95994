"""Data profiling for the feature tables: coverage, distributions and mismatches."""

from pyspark.sql import DataFrame

from marketmill.features.orders import DURATIONS, PAYMENT_DIFFERENCE, enrich_orders
from marketmill.features.products import catalogue
from marketmill.functions.sql import explode_records, literal, named, with_named
from marketmill.model import ENGLISH_CATEGORY, CUSTOMER_UNIQUE_ID
from marketmill.operators.frames import union_all, add_missing_groups
from marketmill.operators.quantiles import STATISTICS, describe, value_counts
from marketmill.quality import rules
from marketmill.quality.findings import count_violations
from marketmill.sources.tables import Tables

ORDER_MEASURES = (*DURATIONS, "total_item_value", "total_payment", "item_count")


def coverage(tables: Tables) -> DataFrame:
    """Count the orders, unique customers and products with no related rows, along with the total for each."""
    reference_rules = [
        *(
            rules.references(
                "orders", "order_id", child, check=f"orders_without_{child}"
            )
            for child in ("items", "payments", "reviews")
        ),
        rules.references(
            "products", "product_id", "items", check="products_without_sales"
        ),
    ]
    unmatched_counts = count_violations(tables, reference_rules).select(
        *named(
            measure="check_name", missing_count="finding_count", total_count="row_count"
        )
    )

    def count_missing(measure: str, df: DataFrame, condition: str) -> DataFrame:
        counts = named(missing_count=f"count_if({condition})", total_count="count(*)")
        return df.agg(*named(measure=literal(measure)), *counts)

    inactive_counts = count_missing(
        "customers_without_orders", _orders_per_person(tables), "order_count = 0"
    )
    untranslated_counts = count_missing(
        "products_without_translation", catalogue(tables), f"{ENGLISH_CATEGORY} IS NULL"
    )
    return union_all([unmatched_counts, inactive_counts, untranslated_counts])


def measure_summary(orders: DataFrame) -> DataFrame:
    """Compute counts, mean, dispersion and exact quartiles for each of the `ORDER_MEASURES`."""
    records = (
        {"measure": str(index), "value": f"double({name})"}
        for index, name in enumerate(ORDER_MEASURES)
    )
    statistics = describe(
        value_counts(orders.selectExpr(explode_records(records)), ["measure"]),
        ["measure"],
    )
    labelled_df = with_named(
        statistics, measure=f"array({', '.join(map(literal, ORDER_MEASURES))})[measure]"
    )
    count_columns = ["value_count", "negative_count"]
    summary_df = add_missing_groups(
        labelled_df, ["measure"], [(name,) for name in ORDER_MEASURES], count_columns
    )
    return summary_df.select("measure", *count_columns, *STATISTICS)


def distributions(tables: Tables) -> DataFrame:
    """Return frequency tables of review scores, items per order and orders per unique customer."""
    measures = {
        "review_score": (
            enrich_orders(tables, "reviews").filter("review_score IS NOT NULL"),
            "review_score",
        ),
        "items_per_order": (enrich_orders(tables, "items"), "item_count"),
        "orders_per_person": (_orders_per_person(tables), "order_count"),
    }
    values = union_all(
        df.select(*named(measure=literal(measure), measure_value=f"bigint({column})"))
        for measure, (df, column) in measures.items()
    )
    return values.groupBy("measure", "measure_value").agg(*named(frequency="count(*)"))


def payment_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose payments differ from item value plus freight by more than a cent."""
    totals = orders.select(
        "order_id", "order_status", "total_item_value", "total_freight", "total_payment"
    )
    return with_named(totals, payment_item_difference=PAYMENT_DIFFERENCE).filter(
        "abs(payment_item_difference) > 0.01"
    )


def _orders_per_person(tables: Tables) -> DataFrame:
    order_counts = (
        tables["orders"].groupBy("customer_id").agg(*named(orders="count(*)"))
    )
    joined_df = tables["customers"].join(order_counts, "customer_id", "left")
    return joined_df.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *named(order_count="coalesce(sum(orders), 0)")
    )
