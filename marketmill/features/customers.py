"""Features per unique customer. The source creates a new customer record for every order."""

from pyspark.sql import DataFrame

from marketmill.features.orders import ITEM_TOTALS, PAYMENT_TOTALS, enrich_orders
from marketmill.functions.numbers import as_money, count_sum, money_mean, money_sum
from marketmill.functions.sql import named, with_named
from marketmill.functions.times import elapsed_days
from marketmill.model import CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.cardinality import validate_lookup_keys
from marketmill.operators.ordering import add_running_sums
from marketmill.sources.scratch import materialize
from marketmill.sources.tables import Tables


def customer_features(
    orders_df: DataFrame, customers_df: DataFrame, guarded: bool = False
) -> DataFrame:
    """Aggregate order metrics or order features into one row per unique customer in `customers_df`.

    Total spend is 0 for customers with no orders, and null for customers whose payments are all null.
    If `guarded` is true, validate the keys first and raise DataError on a null or duplicate order or customer id.
    """
    if guarded:
        validate_lookup_keys(
            orders=(orders_df, "order_id"), customers=(customers_df, "customer_id")
        )
    # Union in the customer records as rows with null measures before aggregating, to save a shuffle and a join.
    purchases_df = with_named(
        orders_df.filter(f"{CUSTOMER_UNIQUE_ID} IS NOT NULL"), is_order="true"
    )
    combined_df = purchases_df.unionByName(
        customers_df.select(CUSTOMER_UNIQUE_ID), allowMissingColumns=True
    )
    return combined_df.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *named(
            order_count="count(is_order)",
            total_spend=f"IF(count(is_order) = 0, {as_money('0')}, {money_sum('total_payment')})",
            average_order_value=money_mean("total_payment"),
            total_items_purchased=count_sum("item_count"),
            first_purchase=f"min({PURCHASE_TS})",
            last_purchase=f"max({PURCHASE_TS})",
            average_delivery_duration_days="avg(delivery_duration_days)",
            average_review_score="avg(review_score)",
            reviewed_order_count="count(review_score)",
            orders_with_payment="count_if(payment_count > 0)",
            orders_with_known_payment="count(total_payment)",
            active_period_days=elapsed_days(
                f"min({PURCHASE_TS})", f"max({PURCHASE_TS})"
            ),
            is_repeat_customer="count(is_order) > 1",
        )
    )


def order_sequence(clean: Tables) -> DataFrame:
    """Return each order with its totals, plus a sequence number and running payment total per unique customer."""
    orders_df = enrich_orders(clean, "customers", "items", "payments").select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASE_TS,
        CUSTOMER_UNIQUE_ID,
        *ITEM_TOTALS,
        *PAYMENT_TOTALS,
    )
    sum_exprs = {
        "customer_order_number": "1",
        "customer_running_payment": "total_payment",
    }
    sequence_df = add_running_sums(
        materialize(orders_df),
        [CUSTOMER_UNIQUE_ID],
        [PURCHASE_TS, "order_id"],
        sum_exprs,
    )
    return with_named(
        sequence_df, customer_running_payment=as_money("customer_running_payment")
    )
