"""Product-level features for the full catalogue, including unsold products."""

from pyspark.sql import DataFrame

from marketmill.functions.numbers import as_money, count_sum, money_sum, ratio
from marketmill.functions.sql import named, with_named
from marketmill.model import CATEGORY, ENGLISH_CATEGORY, CUSTOMER_UNIQUE_ID
from marketmill.operators.cardinality import validate_lookup_keys
from marketmill.operators.frames import fill_null_counts
from marketmill.operators.joins import lookup_join
from marketmill.sources.tables import Tables


def catalogue(tables: Tables, guarded: bool = False) -> DataFrame:
    """Return the cleaned products with their English category name (null if there is no translation)."""
    if guarded:
        validate_lookup_keys(translation=(tables["translation"], CATEGORY))
    return lookup_join(tables["products"], tables["translation"], CATEGORY)


def product_features(
    products: DataFrame, items: DataFrame, orders: DataFrame, guarded: bool = False
) -> DataFrame:
    """Add sales and review metrics to the `catalogue`, using only items with a match in `orders`.

    Revenue is 0 for an unsold product and null for a sold product whose prices are all null.
    If `guarded`, validate the keys first and raise DataError on a null or duplicate product or order ID.
    """
    if guarded:
        validate_lookup_keys(
            products=(products, "product_id"), orders=(orders, "order_id")
        )
    sales = _aggregate_sales(
        lookup_join(
            items,
            orders.select("order_id", CUSTOMER_UNIQUE_ID, "review_score"),
            "order_id",
            "inner",
        )
    )
    flagged_df = with_named(
        products, flag_missing_category_translation=f"{ENGLISH_CATEGORY} IS NULL"
    )
    count_columns = [
        "units_sold",
        *(name for name in sales.columns if name.endswith("_count")),
    ]
    amount_exprs = {
        name: f"IF(units_sold = 0, {as_money('0')}, {name})"
        for name in ("revenue", "total_freight")
    }
    return with_named(
        fill_null_counts(flagged_df.join(sales, "product_id", "left"), count_columns),
        **amount_exprs,
    )


def _aggregate_sales(items: DataFrame) -> DataFrame:
    """Aggregate sales per product via grouping sets on (product, order), (product, customer) and (product, seller).

    Counting the rows in each set gives the three distinct counts. The order-level rows also supply the
    amounts and ensure that each order's review score counts once, regardless of the number of units.
    """
    grouping_sets = [
        ["product_id", "order_id", "review_score"],
        ["product_id", CUSTOMER_UNIQUE_ID],
        ["product_id", "seller_id"],
    ]
    subtotals = items.groupingSets(
        grouping_sets,
        "product_id",
        "order_id",
        "review_score",
        CUSTOMER_UNIQUE_ID,
        "seller_id",
    ).agg(
        *named(
            units="count(*)",
            price="sum(price)",
            prices="count(price)",
            freight="sum(freight_value)",
            freights="count(freight_value)",
        )
    )

    def at_order_grain(measure: str) -> str:
        return f"IF(order_id IS NOT NULL, {measure}, NULL)"

    return subtotals.groupBy("product_id").agg(
        *named(
            units_sold=count_sum(at_order_grain("units")),
            order_count="count(order_id)",
            customer_count=f"count({CUSTOMER_UNIQUE_ID})",
            revenue=money_sum(at_order_grain("price")),
            total_freight=money_sum(at_order_grain("freight")),
            average_selling_price=ratio(
                money_sum(at_order_grain("price")), count_sum(at_order_grain("prices"))
            ),
            average_freight=ratio(
                money_sum(at_order_grain("freight")),
                count_sum(at_order_grain("freights")),
            ),
            seller_count="count(seller_id)",
            missing_price_count=count_sum(at_order_grain("units - prices")),
            missing_freight_count=count_sum(at_order_grain("units - freights")),
            average_review_score="avg(review_score)",
            review_count="count(review_score)",
        )
    )
