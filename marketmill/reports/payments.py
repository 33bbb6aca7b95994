"""Payment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import money_mean, money_sum, ratio
from marketmill.functions.sql import named, with_named
from marketmill.operators.ordering import top_n_rows

PAYMENT_METHOD_COLUMNS = ("payment_type", "payment_installments")


def above_average_payments(orders: DataFrame, count: int) -> DataFrame:
    """Return the `count` largest order payments strictly above the mean, breaking ties by ascending order ID."""
    paid_orders = orders.filter("total_payment IS NOT NULL").select(
        "order_id", "total_payment"
    )
    overall_totals = paid_orders.selectExpr(
        "struct(sum(total_payment) AS amount, count(*) AS orders)"
    ).scalar()
    top_orders = top_n_rows(
        paid_orders, [F.desc("total_payment"), "order_id"], count
    ).withColumn("overall", overall_totals)
    # Multiply to keep the comparison exact; dividing to get the mean would lose precision.
    above_average = top_orders.filter("total_payment * overall.orders > overall.amount")
    return with_named(
        above_average, mean_payment=ratio("overall.amount", "overall.orders")
    ).drop("overall")


def payment_mix(payments: DataFrame) -> DataFrame:
    """Aggregate usage, payment value and average order value by payment type and installment count."""
    order_method_totals = payments.groupBy("order_id", *PAYMENT_METHOD_COLUMNS).agg(
        *named(payments="count(*)", paid=money_sum("payment_value"))
    )
    # Each order now has at most one row per payment type and installment count, however many payments it has.
    with_order_value = with_named(
        order_method_totals, order_value="sum(paid) OVER (PARTITION BY order_id)"
    )
    method_totals = with_order_value.groupBy(*PAYMENT_METHOD_COLUMNS).agg(
        *named(
            payment_count="sum(payments)",
            order_count="count(*)",
            total_value=money_sum("paid"),
            average_order_value=money_mean("order_value"),
        )
    )
    with_grand_total = method_totals.withColumn(
        "grand_total", payments.selectExpr("sum(payment_value)").scalar()
    )
    return with_named(
        with_grand_total, value_share=ratio("total_value", "grand_total")
    ).select(
        *PAYMENT_METHOD_COLUMNS,
        "payment_count",
        "order_count",
        "total_value",
        "value_share",
        "average_order_value"
    )
