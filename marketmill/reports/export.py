"""Export the ten business reports for one order population as CSV and reconcile their totals."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.errors import SourceError
from marketmill.functions.numbers import as_money, money_sum
from marketmill.functions.sql import literal, named
from marketmill.model import CUSTOMER_UNIQUE_ID
from marketmill.operators.frames import union_all
from marketmill.operators.reconcile import (
    Check,
    Reconciliation,
    Total,
    Totals,
    reconcile,
)
from marketmill.operators.slices import may_be_skewed
from marketmill.reports import assortment, delivery, retention, sales
from marketmill.reports.population import Selection, filter_dated_orders
from marketmill.sources.scratch import materialize
from marketmill.sources.store import Store
from marketmill.sources.tables import LazyTables, Tables

# Snapshot table name for each of the four report inputs.
SNAPSHOT_NAMES = {
    "orders": "analytical/orders",
    "items": "clean/items",
    "catalogue": "analytical/products",
    "sellers": "clean/sellers",
}

# Key columns of each report, used to sort its output.
REPORT_KEYS = {
    "overview": (),
    "monthly_sales": ("month",),
    "category_sales": ("category",),
    "product_sales": ("product_id",),
    "seller_performance": ("seller_id",),
    "customer_activity": ("month",),
    "customer_cohorts": ("cohort_month", "month_offset"),
    "customer_rfm": (CUSTOMER_UNIQUE_ID,),
    "geography": ("customer_state",),
    "review_delivery": ("delivery_outcome",),
}

# Ranked reports are sorted by this metric in descending order, then by their key columns.
RANKING_COLUMNS = {
    "category_sales": "item_revenue",
    "product_sales": "units",
    "seller_performance": "item_revenue",
}

# Only these reports grow with the input. The others have one row per month, category, etc. and are sorted in one task.
UNBOUNDED_REPORTS = ("product_sales", "seller_performance", "customer_rfm")


@dataclass(frozen=True)
class ReportData:
    """The four input tables that all reports are built from."""

    orders: DataFrame
    items: DataFrame
    catalogue: DataFrame
    sellers: DataFrame

    @classmethod
    def published_in(cls, snapshot_store: Store) -> "ReportData":
        """Load the input tables from the latest fully published snapshot."""
        return cls._among(snapshot_store.published())

    @classmethod
    def of_steps(cls, clean_tables: Tables, feature_tables: Tables) -> "ReportData":
        """Load the input tables from the stored outputs of the cleaning and feature steps."""
        layers = {"clean": clean_tables, "analytical": feature_tables}
        return cls._among(
            {
                f"{layer}/{name}": tables[name]
                for layer, tables in layers.items()
                for name in tables
            }
        )

    @classmethod
    def _among(cls, tables: Tables) -> "ReportData":
        if missing_tables := [
            name for name in SNAPSHOT_NAMES.values() if name not in tables
        ]:
            raise SourceError(f"Reports need the tables {', '.join(missing_tables)}")
        return cls(**{field: tables[name] for field, name in SNAPSHOT_NAMES.items()})

    def as_snapshot(self) -> Tables:
        return {name: getattr(self, field) for field, name in SNAPSHOT_NAMES.items()}

    def select(self, selection: Selection) -> "ReportData":
        """Filter to selected orders with a customer ID and purchase timestamp, so all reports cover the same orders."""
        return replace(
            self,
            orders=filter_dated_orders(selection.of(self.orders)).filter(
                f"{CUSTOMER_UNIQUE_ID} IS NOT NULL"
            ),
        )


def build_business_reports(data: ReportData, crowded: bool = True) -> Tables:
    """Lazily build the ten reports from filtered data. Customer-based reports share one materialized aggregate."""
    shared_tables = LazyTables.of(
        persons=lambda: materialize(
            sales.aggregate_customer_totals(
                data.orders, **retention.CUSTOMER_HISTORY_AGGS
            )
        )
    )
    return LazyTables.of(
        overview=lambda: sales.overview_from_totals(shared_tables["persons"]),
        monthly_sales=lambda: sales.monthly_sales(data.orders),
        category_sales=lambda: assortment.category_sales(
            data.orders, data.items, data.catalogue, crowded
        ),
        product_sales=lambda: assortment.product_sales(
            data.orders, data.items, data.catalogue, crowded
        ),
        seller_performance=lambda: assortment.seller_performance(
            data.orders, data.items, data.sellers, crowded
        ),
        customer_activity=lambda: retention.activity_from_history(
            shared_tables["persons"]
        ),
        customer_cohorts=lambda: retention.cohorts_from_history(
            shared_tables["persons"]
        ),
        customer_rfm=lambda: retention.rfm_from_history(shared_tables["persons"]),
        geography=lambda: delivery.state_performance(data.orders),
        review_delivery=lambda: delivery.review_by_delivery(data.orders),
    )


def export_reports(data: ReportData, selection: Selection, store: Store) -> Tables:
    """Write the reports as sorted CSV and return them. They are published only if the written files reconcile."""
    reports = build_business_reports(
        data.select(selection), crowded=may_be_skewed(data.items, ["order_id"])
    )

    def prepare_for_export(name: str) -> DataFrame:
        if name == "overview":
            return reports[name].select(
                *named(population=literal(selection.label)), "*"
            )
        ranking_order = (
            [F.desc_nulls_last(RANKING_COLUMNS[name])]
            if name in RANKING_COLUMNS
            else []
        )
        if name in UNBOUNDED_REPORTS:
            return reports[name].orderBy(*ranking_order, *REPORT_KEYS[name])
        return (
            reports[name]
            .coalesce(1)
            .sortWithinPartitions(*ranking_order, *REPORT_KEYS[name])
        )

    with store.replacing() as staging:
        written_reports = staging.write(
            LazyTables(reports, prepare_for_export),
            "csv",
            _build_reconciliation_checks(),
        )
        reconcile_reports(store.spark, written_reports, staging.totals).enforce()
    return written_reports


def reconcile_reports(
    spark: SparkSession, reports: Tables, precomputed_totals: Totals | None = None
) -> Reconciliation:
    """Check that every breakdown sums to the overview totals and every cohort starts at 100% retention."""
    return reconcile(spark, reports, _build_reconciliation_checks(), precomputed_totals)


def _build_reconciliation_checks() -> list[Check]:
    def build_sum_check(report: str, value_expr: str, overview_metric: str) -> Check:
        return Check(
            f"{report}: {overview_metric}",
            Total(report, f"coalesce(sum({value_expr}), 0)"),
            _overview_total(overview_metric),
        )

    revenue_reports = (
        "monthly_sales",
        "category_sales",
        "product_sales",
        "seller_performance",
        "geography",
    )
    order_count_reports = ("monthly_sales", "geography", "review_delivery")
    initial_cohort_size_expr = (
        "IF(month_offset = 0 AND retention_rate = 1, cohort_size, 0)"
    )
    return [
        *(
            build_sum_check(report, "item_revenue", "item_revenue")
            for report in revenue_reports
        ),
        *(
            build_sum_check(report, "order_count", "order_count")
            for report in order_count_reports
        ),
        build_sum_check("customer_rfm", "frequency", "order_count"),
        build_sum_check("customer_activity", "new_customers", "customer_count"),
        build_sum_check("customer_cohorts", initial_cohort_size_expr, "customer_count"),
    ]


def summarize_reports(reports: Tables) -> DataFrame:
    """Return one row per report with its row count and total item revenue (null if it has no such column)."""
    return union_all(
        report.agg(
            *named(
                report_name=literal(name),
                row_count="count(*)",
                item_revenue=(
                    money_sum("item_revenue")
                    if "item_revenue" in report.columns
                    else as_money("NULL")
                ),
            )
        )
        for name, report in reports.items()
    )


def _overview_total(metric: str) -> Total:
    return Total("overview", f"coalesce(sum({metric}), 0)")
