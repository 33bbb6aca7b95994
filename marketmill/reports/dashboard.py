"""Datasets for each dashboard page. Rendering is left to the visualization tool."""

from pyspark.sql import DataFrame

from marketmill.functions.sql import named
from marketmill.reports import assortment, delivery
from marketmill.reports.export import ReportData, build_business_reports
from marketmill.reports.population import DELIVERED, Selection
from marketmill.sources.tables import LazyTables, Tables

PAGES = {
    "overview": ("overview", "monthly_sales"),
    "sales": ("monthly_sales", "top_panels", "category_sales"),
    "customers": (
        "customer_activity",
        "customer_cohorts",
        "orders_per_person",
        "geography",
        "customer_rfm",
    ),
    "logistics": ("delivery_durations", "geography", "seller_performance"),
    "reviews": ("review_scores", "review_delivery"),
}


def build_dashboard_page(
    data: ReportData,
    page: str,
    order_filter: Selection = DELIVERED,
    with_orders: bool = False,
) -> Tables:
    """Return the tables for a page in `PAGES` with `order_filter` applied. `with_orders` adds `selected_orders`."""
    data = data.select(order_filter)
    reports = build_business_reports(data)
    charts = LazyTables.of(
        top_panels=lambda: assortment.top_panels(
            data.orders, data.items, data.catalogue
        ),
        orders_per_person=lambda: _count_values(
            reports["customer_rfm"], "frequency", "customers"
        ),
        delivery_durations=lambda: delivery.duration_histogram(data.orders),
        review_scores=lambda: _count_values(data.orders, "review_score", "order_count"),
        selected_orders=lambda: data.orders,
    )
    table_names = [*PAGES[page], "selected_orders"] if with_orders else PAGES[page]
    return LazyTables(
        table_names, lambda name: (charts if name in charts else reports)[name]
    )


def _count_values(df: DataFrame, column: str, count_alias: str) -> DataFrame:
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*named(**{count_alias: "count(*)"}))
    )
