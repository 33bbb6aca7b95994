"""Business reports computed from a directory of raw tables. Each joins only the tables it needs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.tables import cleaned_tables, open_cleaned
from marketmill.features.orders import order_metrics, enrich_orders
from marketmill.features.products import catalogue
from marketmill.operators.joins import lookup_join
from marketmill.reports import (
    assortment,
    delivery,
    payments,
    population,
    retention,
    sales,
)
from marketmill.reports.export import ReportData, export_reports, summarize_reports
from marketmill.reports.population import ALL_ORDERS, DELIVERED, Selection
from marketmill.sources.store import Store
from marketmill.sources.tables import LazyTables, Tables, read_raw_tables

REPORTING_YEAR = (date(2023, 1, 1), date(2023, 12, 31))
DELIVERED_IN_YEAR = Selection(["delivered"], *REPORTING_YEAR)
SHIPPED_IN_YEAR = Selection(["delivered", "shipped"], *REPORTING_YEAR)
POPULATIONS = {"all": None, "delivered": ["delivered"], "none": []}
ORDER_LIST_LIMIT = 100


def sales_overview(
    spark: SparkSession,
    data_dir: str,
    populations: Mapping[str, Sequence[str] | None] = POPULATIONS,
) -> DataFrame:
    """Return twelve KPIs covering orders, revenue, reviews, late deliveries and repeat purchases for each status list."""
    return sales.compare_populations(
        order_metrics(open_cleaned(spark, data_dir)), populations
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return sales by purchase month, with order growth and running revenue."""
    return sales.monthly_sales(
        selection.of(order_metrics(_load_clean_tables(spark, data_dir, selection)))
    )


def delivered_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue and payments for delivered orders to Parquet, verify the output and return it."""
    revenue_by_month = sales.monthly_revenue(
        DELIVERED.of(enrich_orders(open_cleaned(spark, data_dir), "items", "payments"))
    )
    return Store.at(spark, output_dir, "monthly-revenue").replace(
        {"monthly_revenue": revenue_by_month}
    )["monthly_revenue"]


def status_scorecard(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return late delivery metrics, payments and freight share per order status."""
    return sales.status_scorecard(
        selection.of(
            enrich_orders(
                _load_clean_tables(spark, data_dir, selection), "items", "payments"
            )
        )
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, payments and purchase date range per status, to populate dashboard filters."""
    return sales.status_summary(
        enrich_orders(open_cleaned(spark, data_dir), "items", "payments")
    )


def category_sales(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return units, revenue, ratings and revenue rank per product category."""
    tables = _load_clean_tables(spark, data_dir, selection)
    return assortment.category_sales(
        selection.of(enrich_orders(tables, "reviews")),
        tables["items"],
        catalogue(tables),
    )


def product_sales(
    spark: SparkSession, data_dir: str, selection: Selection = DELIVERED
) -> DataFrame:
    """Return units, price, revenue and ratings per product. Defaults to delivered orders."""
    tables = _load_clean_tables(spark, data_dir, selection)
    return assortment.product_sales(
        selection.of(enrich_orders(tables, "reviews")),
        tables["items"],
        catalogue(tables),
    )


def seller_performance(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return revenue, delivery time, late delivery metrics and ratings per seller."""
    tables = _load_clean_tables(spark, data_dir, selection)
    return assortment.seller_performance(
        selection.of(enrich_orders(tables, "reviews")),
        tables["items"],
        tables["sellers"],
    )


def dashboard_period_panels(
    spark: SparkSession, data_dir: str, selection: Selection = DELIVERED_IN_YEAR
) -> DataFrame:
    """Return the dashboard's top categories and products, filtered by order status and purchase date."""
    tables = _load_clean_tables(spark, data_dir, selection)
    return assortment.top_panels(
        selection.of(tables["orders"]), tables["items"], catalogue(tables)
    )


def listing_quality(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Correlate listing photo counts and text lengths with sales and ratings."""
    tables = _load_clean_tables(spark, data_dir, selection)
    return assortment.listing_quality(
        selection.of(enrich_orders(tables, "reviews")),
        tables["items"],
        tables["products"],
    )


def enriched_items(
    spark: SparkSession, data_dir: str, selection: Selection = SHIPPED_IN_YEAR
) -> DataFrame:
    """Return the items of the selected orders, with customer ID, review score, delivery outcome and category."""
    tables = _load_clean_tables(spark, data_dir, selection)
    orders = _left_join_customers(
        selection.of(enrich_orders(tables, "reviews")), tables
    )
    return population.enriched_items(orders, tables["items"], catalogue(tables))


def customer_activity(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Count active, new and returning customers per month."""
    return retention.customer_activity(
        selection.of(
            enrich_orders(_load_clean_tables(spark, data_dir, selection), "customers")
        )
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return monthly retention by first-purchase cohort. Inactive months are zero-filled; future months are omitted."""
    return retention.customer_cohorts(
        selection.of(
            enrich_orders(_load_clean_tables(spark, data_dir, selection), "customers")
        )
    )


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, selection: Selection = DELIVERED
) -> DataFrame:
    """Return one row of retention rates per cohort, for a heat map. Defaults to delivered orders."""
    return retention.retention_matrix(
        selection.of(
            enrich_orders(_load_clean_tables(spark, data_dir, selection), "customers")
        )
    )


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = ALL_ORDERS,
    as_of: date | None = None,
) -> DataFrame:
    """Return unscored recency, frequency and monetary value per customer, as of a deterministic reference date."""
    orders = enrich_orders(
        _load_clean_tables(spark, data_dir, selection), "customers", "payments"
    )
    return retention.customer_rfm(selection.of(orders), as_of)


def repeat_customers(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return customers with more than one order, ranked by observed spend."""
    orders = enrich_orders(
        _load_clean_tables(spark, data_dir, selection), "customers", "payments"
    )
    return retention.repeat_customers(selection.of(orders))


def state_performance(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return order, revenue, delivery and rating metrics per customer state."""
    orders = enrich_orders(
        _load_clean_tables(spark, data_dir, selection), "customers", "items", "reviews"
    )
    return delivery.state_performance(selection.of(orders))


def review_by_delivery(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_ORDERS
) -> DataFrame:
    """Return review score and comment metrics by delivery outcome: late, on time or unknown."""
    return delivery.review_by_delivery(
        selection.of(
            enrich_orders(_load_clean_tables(spark, data_dir, selection), "reviews")
        )
    )


def recent_delivered_orders(
    spark: SparkSession, data_dir: str, count: int = ORDER_LIST_LIMIT
) -> DataFrame:
    """Return the most recently purchased delivered orders, with payment and delivery outcome."""
    tables = open_cleaned(spark, data_dir)
    return delivery.latest_orders(
        DELIVERED.of(enrich_orders(tables)), tables["payments"], count
    )


def delivery_duration_histogram(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DELIVERED,
    bins: int = delivery.DURATION_BINS,
) -> DataFrame:
    """Return an equal-width histogram of the time from purchase to delivery."""
    return delivery.duration_histogram(
        selection.of(_load_clean_tables(spark, data_dir, selection)["orders"]), bins
    )


def shipping_distance_bands(
    spark: SparkSession, data_dir: str, selection: Selection = DELIVERED
) -> DataFrame:
    """Return freight, delivery time and late delivery metrics by seller-to-customer distance band."""
    tables = _load_clean_tables(spark, data_dir, selection)
    orders = _left_join_customers(selection.of(enrich_orders(tables)), tables)
    return delivery.distance_bands(
        orders, tables["items"], tables["sellers"], tables["geolocation"]
    )


def above_average_payments(
    spark: SparkSession, data_dir: str, count: int = ORDER_LIST_LIMIT
) -> DataFrame:
    """Return the largest order payments above the overall mean."""
    return payments.above_average_payments(
        enrich_orders(open_cleaned(spark, data_dir), "payments"), count
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, payment value and average order value by payment type and installment count."""
    return payments.payment_mix(open_cleaned(spark, data_dir)["payments"])


def export_business_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = DELIVERED,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Write the ten business reports as CSV and return the row count and revenue of each.

    Reports read only the latest fully published snapshot in `snapshots_dir`. If it is not given,
    the input tables are first built from `data_dir` and published to a scratch directory.
    """
    snapshot_store = Store.at(spark, snapshots_dir, "snapshots")
    if not snapshots_dir:
        tables = open_cleaned(spark, data_dir)
        data = ReportData(
            order_metrics(tables), tables["items"], catalogue(tables), tables["sellers"]
        )
        snapshot_store.replace(data.as_snapshot())
    reports = export_reports(
        ReportData.published_in(snapshot_store),
        selection,
        Store.at(spark, output_dir, "reports"),
    )
    return summarize_reports(reports)


def _left_join_customers(orders: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(orders, tables["customers"], "customer_id")


def _load_clean_tables(
    spark: SparkSession, data_dir: str, selection: Selection
) -> Tables:
    """Load and clean the raw tables, pushing the date filter down to the orders scan."""
    raw_tables = read_raw_tables(spark, data_dir)
    return cleaned_tables(
        LazyTables(
            raw_tables,
            lambda name: (
                selection.of_raw(raw_tables[name])
                if name == "orders"
                else raw_tables[name]
            ),
        )
    )
