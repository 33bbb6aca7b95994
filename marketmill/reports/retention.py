"""Customer retention reports. A customer's first purchase is their earliest among the selected orders only."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketmill.functions.sql import literal, named, with_named
from marketmill.functions.times import calendar_days, day_of, month_start, months_apart
from marketmill.model import CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.ordering import add_row_numbers
from marketmill.reports.population import filter_dated_orders
from marketmill.reports.sales import PAYMENTS
from marketmill.sources.scratch import materialize

# Per-customer aggregates for the activity, cohort and RFM reports. Computing them together takes a single shuffle.
_ACTIVE_MONTHS_AGGS = {"months": f"collect_set({month_start(PURCHASE_TS)})"}
_RFM_AGGS = {
    "frequency": "count(*)",
    "last_purchase": f"max({PURCHASE_TS})",
    "monetary": PAYMENTS,
}
CUSTOMER_HISTORY_AGGS = _ACTIVE_MONTHS_AGGS | _RFM_AGGS


def customer_activity(orders: DataFrame) -> DataFrame:
    """Count active, new and returning customers for each month with orders."""
    return activity_from_history(_aggregate_active_months(orders))


def activity_from_history(customer_history: DataFrame) -> DataFrame:
    """Compute `customer_activity` from per-customer aggregates (see `CUSTOMER_HISTORY_AGGS`)."""
    agg_exprs = named(
        customers="count(*)",
        new_customers="count_if(month = cohort_month)",
        returning_customers="count_if(month > cohort_month)",
    )
    return _explode_active_months(customer_history).groupBy("month").agg(*agg_exprs)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Return one row per cohort and month, from the cohort month to the last observed month. Inactive months are zero-filled."""
    return cohorts_from_history(_aggregate_active_months(orders))


def cohorts_from_history(customer_history: DataFrame) -> DataFrame:
    """Compute `customer_cohorts` from per-customer aggregates (see `CUSTOMER_HISTORY_AGGS`)."""
    cohort_offsets = with_named(
        _aggregate_cohorts(customer_history),
        month_offset="explode(sequence(0, last_offset))",
    )
    active_count_expr = "coalesce(try_element_at(active, month_offset), 0)"
    cohort_retention = with_named(
        cohort_offsets,
        customers=active_count_expr,
        retention_rate=f"{active_count_expr} / cohort_size",
    )
    return cohort_retention.select(
        "cohort_month", "month_offset", "customers", "cohort_size", "retention_rate"
    )


def retention_matrix(orders: DataFrame) -> DataFrame:
    """Return an array of retention rates per cohort, padded to equal length with nulls for future months."""
    rate_expr = "IF(months <= last_offset, coalesce(try_element_at(active, months), 0) / cohort_size, NULL)"
    cohorts = with_named(
        _aggregate_cohorts(_aggregate_active_months(orders)),
        widest="max(last_offset) OVER ()",
    )
    retention_expr = f"transform(sequence(0, widest), months -> {rate_expr})"
    return cohorts.select(
        "cohort_month", "cohort_size", *named(retention=retention_expr)
    )


def customer_rfm(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute recency, frequency and monetary value per customer.

    Recency is measured relative to `as_of`. To keep the report reproducible, it defaults to the day
    after the latest purchase rather than the current date.
    """
    return rfm_from_history(
        materialize(
            _group_by_customer(filter_dated_orders(orders)).agg(*named(**_RFM_AGGS))
        ),
        as_of,
    )


def rfm_from_history(
    customer_history: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute `customer_rfm` from per-customer aggregates (see `CUSTOMER_HISTORY_AGGS`). Scans the input twice."""
    customer_history = customer_history.select(CUSTOMER_UNIQUE_ID, *_RFM_AGGS)
    last_purchase_date = customer_history.selectExpr(
        day_of("max(last_purchase)")
    ).first()[0]
    if last_purchase_date is None:
        return with_named(customer_history, recency_days="CAST(NULL AS int)")
    as_of = as_of or last_purchase_date + timedelta(days=1)
    if as_of < last_purchase_date:
        raise ValueError(
            f"as_of is {as_of}, which is before the last purchase on {last_purchase_date}"
        )
    return with_named(
        customer_history,
        recency_days=calendar_days("last_purchase", literal(as_of.isoformat())),
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Return all customers with more than one order, ranked by observed spend."""
    customer_totals = _group_by_customer(orders).agg(
        *named(order_count="count(*)", observed_spend=PAYMENTS)
    )
    return add_row_numbers(
        customer_totals.filter("order_count > 1"),
        [F.desc_nulls_last("observed_spend"), CUSTOMER_UNIQUE_ID],
        "position",
    )


def _group_by_customer(orders: DataFrame) -> GroupedData:
    return orders.filter(f"{CUSTOMER_UNIQUE_ID} IS NOT NULL").groupBy(
        CUSTOMER_UNIQUE_ID
    )


def _aggregate_active_months(orders: DataFrame) -> DataFrame:
    """Collect each customer's distinct purchase months. The set size is bounded by the date range, regardless of order volume."""
    return _group_by_customer(orders).agg(*named(**_ACTIVE_MONTHS_AGGS))


def _explode_active_months(customer_history: DataFrame) -> DataFrame:
    identified_customers = customer_history.filter(f"{CUSTOMER_UNIQUE_ID} IS NOT NULL")
    return identified_customers.select(
        *named(cohort_month="array_min(months)", month="explode(months)")
    )


def _aggregate_cohorts(customer_history: DataFrame) -> DataFrame:
    """Return one row per cohort with its size, `active` customer counts by month offset, and last observed offset."""
    monthly_counts = (
        _explode_active_months(customer_history)
        .groupBy("cohort_month", "month")
        .agg(*named(persons="count(*)"))
    )
    cohorts = monthly_counts.groupBy("cohort_month").agg(
        *named(
            cohort_size="min_by(persons, month)",
            active=f"map_from_entries(collect_list(struct({months_apart('cohort_month', 'month')}, persons)))",
            last_active="max(month)",
        )
    )
    with_last_month = with_named(cohorts, last_month="max(last_active) OVER ()")
    return with_named(
        with_last_month, last_offset=months_apart("cohort_month", "last_month")
    )
