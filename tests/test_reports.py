import csv
from datetime import date
from pathlib import Path

import pytest

from marketmill.errors import DataError
from marketmill.features.orders import order_metrics
from marketmill.features.products import catalogue
from marketmill.functions.sql import with_named
from marketmill.reports import retention
from marketmill.reports.dashboard import PAGES, build_dashboard_page
from marketmill.reports.export import (
    REPORT_KEYS,
    ReportData,
    reconcile_reports,
    export_reports,
)
from marketmill.reports.population import ALL_ORDERS, Selection
from marketmill.sources.scratch import materialize
from marketmill.sources.store import Store
from tests.support import collect_by_key, rows


@pytest.fixture(scope="module")
def data(clean) -> ReportData:
    return ReportData(
        materialize(order_metrics(clean)),
        clean["items"],
        catalogue(clean),
        clean["sellers"],
    )


@pytest.fixture(scope="module")
def exported(spark, data, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("reports"))
    export_reports(data, ALL_ORDERS, store)
    return store


@pytest.fixture(scope="module")
def reports(exported):
    return exported.published()


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), {"basket", "slow", "bare"}),
        (Selection([]), set()),
        (Selection(["canceled", "it's new"]), {"bare"}),
        (Selection(None, date(2023, 3, 11), date(2023, 3, 11)), {"slow"}),
        (Selection(["delivered"], last_day=date(2023, 3, 10)), {"basket"}),
    ],
)
def test_order_filter_selects_by_status_and_date_range(data, selection, expected):
    assert set(collect_by_key(selection.of(data.orders), "order_id")) == expected


def test_order_filter_rejects_string_instead_of_status_list():
    with pytest.raises(TypeError):
        Selection("delivered")


def test_averages_and_rates_exclude_nulls(reports):
    overview = reports["overview"].first()
    assert (
        overview.order_count,
        overview.known_payment_orders,
        overview.average_order_value,
    ) == (3, 2, 53.75)
    assert (overview.known_delivery_outcomes, overview.late_delivery_rate) == (2, 0.5)
    assert (overview.customer_count, overview.repeat_customer_rate) == (2, 0.5)


def test_running_revenue_carries_forward_when_monthly_revenue_is_null(reports):
    months = rows(
        reports["monthly_sales"].selectExpr(
            "month(month)", "item_revenue", "running_item_revenue"
        )
    )
    assert months == [(1, 80, 80), (3, 18, 98), (4, None, 98)]


def test_order_counts_once_per_category_and_seller(reports):
    category = collect_by_key(reports["category_sales"], "category")["kites"]
    seller = collect_by_key(reports["seller_performance"], "seller_id")["north"]
    assert (
        category.units,
        category.reviewed_orders,
        category.average_review_score,
        category.revenue_rank,
    ) == (3, 2, 3.0, 2)
    assert (
        seller.units,
        seller.order_count,
        seller.late_delivery_rate,
        seller.seller_city,
    ) == (3, 2, 0.5, "sao tome")


def test_cohorts_zero_fill_inactive_months_and_omit_future_months(data, reports):
    cohort_rows = rows(
        reports["customer_cohorts"].selectExpr(
            "month(cohort_month)", "month_offset", "customers"
        )
    )
    assert cohort_rows == [(1, 0, 1), (1, 1, 0), (1, 2, 1), (1, 3, 0), (4, 0, 1)]
    assert [row[-1] for row in rows(retention.retention_matrix(data.orders))] == [
        [1, 0, 1, 0],
        [1, None, None, None],
    ]


def test_recency_uses_deterministic_as_of_date(data, reports):
    assert (
        collect_by_key(reports["customer_rfm"], "customer_unique_id")["bo"].recency_days
        == 1
    )
    assert (
        collect_by_key(
            retention.customer_rfm(data.orders, date(2023, 4, 2)), "customer_unique_id"
        )["bo"].recency_days
        == 0
    )
    with pytest.raises(ValueError, match="before the last purchase"):
        retention.customer_rfm(data.orders, date(2023, 4, 1))


def test_reports_are_exported_as_sorted_csv(exported):
    assert set(exported.current().tables) == set(REPORT_KEYS)
    (part,) = exported.current().tables["category_sales"]
    files = sorted(Path(exported.folder / part.folder).glob("*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    revenues = [(record["category"], record["item_revenue"]) for record in records]
    assert revenues == [("luzes", "50.00"), ("kites", "48.00")]


def test_inconsistent_reports_fail_reconciliation(spark, reports):
    corrupted_reports = {
        "product_sales": reports["product_sales"].filter("product_id != 'lamp'"),
        "customer_cohorts": with_named(
            reports["customer_cohorts"], retention_rate="retention_rate / 2"
        ),
    }
    with pytest.raises(
        DataError,
        match="product_sales: item_revenue is 48.00, not 98.00; customer_cohorts",
    ):
        reconcile_reports(spark, {**reports, **corrupted_reports}).enforce()


@pytest.mark.parametrize("page", PAGES)
def test_order_filter_applies_to_every_table_on_dashboard_page(data, page, store):
    with store.replacing() as draft:
        tables = draft.write(
            build_dashboard_page(
                data, page, Selection(["delivered"], date(2023, 2, 1)), True
            ),
            "csv",
        )
    assert tuple(build_dashboard_page(data, page)) == PAGES[page]
    assert {name: df.count() for name, df in tables.items()} == {
        name: 2 if name == "top_panels" else 1
        for name in (*PAGES[page], "selected_orders")
    }
