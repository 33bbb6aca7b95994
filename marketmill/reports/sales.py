"""Sales reports: overall, by month and by order status.

Unpartitioned windows are used only on monthly aggregates, whose size is bounded by the date range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from marketmill.functions.numbers import (
    as_money,
    count_sum,
    money_mean,
    money_sum,
    ratio,
    true_rate,
)
from marketmill.functions.sql import Sql, is_one_of, literal, named, with_named
from marketmill.functions.times import month_start
from marketmill.model import CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.frames import add_missing_groups
from marketmill.reports.population import filter_dated_orders

ITEM_REVENUE, FREIGHT, PAYMENTS = map(
    money_sum, ("total_item_value", "total_freight", "total_payment")
)
_RUNNING_REVENUE = as_money(
    "sum(item_revenue) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING)"
)


def overview(orders: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute twelve KPIs per group. Without `group_cols`, return a single row even if there are no orders."""
    return overview_from_totals(
        aggregate_customer_totals(orders, group_cols), group_cols
    )


def aggregate_customer_totals(
    orders: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Sql
) -> DataFrame:
    """Aggregate orders per customer. Rolling these totals up gives the customer count and repeat rate in the same pass."""
    return orders.groupBy(*group_cols, CUSTOMER_UNIQUE_ID).agg(
        *named(
            orders="count(*)",
            total_item_value=ITEM_REVENUE,
            total_freight=FREIGHT,
            total_payment=PAYMENTS,
            paid="count(total_payment)",
            stars="sum(review_score)",
            scored="count(review_score)",
            late="count_if(is_late)",
            timed="count(is_late)",
            **extra_aggs,
        )
    )


def overview_from_totals(
    customer_totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `overview` from the output of `aggregate_customer_totals`."""
    return customer_totals.groupBy(*group_cols).agg(
        *named(
            order_count=count_sum("orders"),
            customer_count=f"count({CUSTOMER_UNIQUE_ID})",
            item_revenue=ITEM_REVENUE,
            freight=FREIGHT,
            payments=PAYMENTS,
            average_order_value=ratio(PAYMENTS, "sum(paid)"),
            known_payment_orders=count_sum("paid"),
            average_review_score=ratio("sum(stars)", "sum(scored)"),
            reviewed_orders=count_sum("scored"),
            late_delivery_rate=ratio("sum(late)", "sum(timed)"),
            known_delivery_outcomes=count_sum("timed"),
            repeat_customer_rate=true_rate(
                f"IF({CUSTOMER_UNIQUE_ID} IS NOT NULL, orders > 1, NULL)"
            ),
        )
    )


def compare_populations(
    orders: DataFrame, populations: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Compute one `overview` row per named status list in a single pass over the orders. None matches all statuses."""
    population_exprs = (
        (
            literal(name)
            if statuses is None
            else f"IF({is_one_of('order_status', statuses)}, {literal(name)}, NULL)"
        )
        for name, statuses in populations.items()
    )
    tagged_orders = with_named(
        orders, population=f"explode(array({', '.join(population_exprs)}))"
    ).filter("population IS NOT NULL")
    metrics = overview(tagged_orders, ["population"])
    count_cols = [name for name, data_type in metrics.dtypes if data_type == "bigint"]
    return add_missing_groups(
        metrics, ["population"], [(name,) for name in populations], count_cols
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by purchase month, omitting empty months. Growth is relative to the previous month with orders."""
    monthly_totals = _group_by_month(orders).agg(
        *named(
            order_count="count(*)",
            customer_count=f"count(DISTINCT {CUSTOMER_UNIQUE_ID})",
            average_order_value=money_mean("total_payment"),
            reviewed_orders="count(review_score)",
            average_review_score="avg(review_score)",
            item_revenue=ITEM_REVENUE,
            freight=FREIGHT,
            payments=PAYMENTS,
        )
    )
    growth_expr = "order_count / lag(order_count) OVER (ORDER BY month) - 1"
    return with_named(
        monthly_totals,
        order_growth_rate=growth_expr,
        running_item_revenue=_RUNNING_REVENUE,
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and payments by purchase month. Months with null revenue carry the running total forward."""
    monthly_totals = _group_by_month(orders).agg(
        *named(order_count="count(*)", item_revenue=ITEM_REVENUE, payments=PAYMENTS)
    )
    return with_named(monthly_totals, running_item_revenue=_RUNNING_REVENUE)


def status_scorecard(orders: DataFrame) -> DataFrame:
    """Aggregate late deliveries, payments and freight share per status. The share is a ratio of sums, not a mean of ratios."""
    return orders.groupBy("order_status").agg(
        *named(
            order_count="count(*)",
            late_orders="count_if(is_late)",
            known_outcomes="count(is_late)",
            late_rate=true_rate("is_late"),
            payments=PAYMENTS,
            freight_to_item_value=ratio(FREIGHT, ITEM_REVENUE),
        )
    )


def status_summary(orders: DataFrame) -> DataFrame:
    """Return order count, revenue, payments and purchase date range per order status."""
    return orders.groupBy("order_status").agg(
        *named(
            order_count="count(*)",
            item_revenue=ITEM_REVENUE,
            payments=PAYMENTS,
            first_purchase=f"min({PURCHASE_TS})",
            last_purchase=f"max({PURCHASE_TS})",
        )
    )


def _group_by_month(orders: DataFrame) -> GroupedData:
    return filter_dated_orders(orders).groupBy(*named(month=month_start(PURCHASE_TS)))
