"""Sales by category, product and seller.

Reviews and late deliveries are order-level facts, so items are first aggregated to one row per order
and category, product or seller. Each order then counts once per group, regardless of its unit count.
If items are known not to be skewed by order, pass `crowded=False` to save each report one shuffle of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import money_sum, ratio, true_rate
from marketmill.functions.sql import explode_records, literal, named, with_named
from marketmill.operators.frames import fill_null_counts
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import top_n_rows
from marketmill.reports.population import with_category

TOP_CATEGORIES, TOP_PRODUCTS = 15, 100

LISTING_ATTRIBUTES = {
    "photos": "product_photos_qty",
    "name_length": "product_name_length",
    "description_length": "product_description_length",
}

_VOLUME_AGGS = {"units": "sum(units)", "order_count": "count(*)"}
_REVENUE_AGGS = {
    "item_revenue": money_sum("price"),
    "freight": money_sum("freight_value"),
}
_RATING_AGGS = {
    "average_review_score": "avg(review_score)",
    "reviewed_orders": "count(review_score)",
}


def category_sales(
    orders: DataFrame, items: DataFrame, catalogue: DataFrame, crowded: bool = True
) -> DataFrame:
    """Return units, revenue, freight, ratings and dense revenue rank per category."""
    order_totals = _aggregate_per_order(
        with_category(items, catalogue),
        "category",
        orders.select("order_id", "review_score"),
        crowded,
    )
    categories = order_totals.groupBy("category").agg(
        *named(**_VOLUME_AGGS, **_REVENUE_AGGS, **_RATING_AGGS)
    )
    return with_named(
        categories,
        revenue_rank="dense_rank() OVER (ORDER BY item_revenue DESC NULLS LAST)",
    )


def product_sales(
    orders: DataFrame, items: DataFrame, catalogue: DataFrame, crowded: bool = True
) -> DataFrame:
    """Return units, average price, revenue and ratings per product sold, including those missing from the catalogue."""
    order_totals = _aggregate_per_order(
        items, "product_id", orders.select("order_id", "review_score"), crowded
    )
    price_aggs = {
        "average_price": ratio("sum(price)", "sum(priced_units)"),
        "item_revenue": _REVENUE_AGGS["item_revenue"],
    }
    products = order_totals.groupBy("product_id").agg(
        *named(**_VOLUME_AGGS, **price_aggs, **_RATING_AGGS)
    )
    return with_category(products, catalogue).select(
        "product_id", *_VOLUME_AGGS, "category", *price_aggs, *_RATING_AGGS
    )


def seller_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, crowded: bool = True
) -> DataFrame:
    """Return revenue, freight, delivery time, late delivery rate and ratings per seller with at least one sale."""
    outcomes = orders.select(
        "order_id", "delivery_duration_days", "is_late", "review_score"
    )
    aggs = named(
        units="sum(units)",
        **_REVENUE_AGGS,
        order_count="count(*)",
        average_delivery_days="avg(delivery_duration_days)",
        late_delivery_rate=true_rate("is_late"),
        known_delivery_outcomes="count(is_late)",
        average_review_score="avg(review_score)",
    )
    performance = (
        _aggregate_per_order(items, "seller_id", outcomes, crowded)
        .groupBy("seller_id")
        .agg(*aggs)
    )
    return performance.join(
        sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left"
    )


def top_panels(orders: DataFrame, items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the top categories by revenue and the top products by units, breaking ties by ascending label."""
    sold_items = lookup_join(items, orders.select("order_id"), "order_id", "left_semi")

    def build_panel(
        name: str, df: DataFrame, label_column: str, metric: str, limit: int
    ) -> DataFrame:
        aggs = named(
            units="count(*)",
            order_count="count(DISTINCT order_id)",
            item_revenue=money_sum("price"),
        )
        totals = df.groupBy(*named(label=label_column)).agg(*aggs)
        return top_n_rows(totals, [F.desc_nulls_last(metric), "label"], limit).select(
            *named(panel=literal(name)), "*"
        )

    categories = build_panel(
        "categories",
        with_category(sold_items, catalogue),
        "category",
        "item_revenue",
        TOP_CATEGORIES,
    )
    return categories.unionByName(
        build_panel("products", sold_items, "product_id", "units", TOP_PRODUCTS)
    )


def listing_quality(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the Pearson correlation of each listing attribute with units sold and with ratings, over all products."""
    outcome_aggs = {
        "units_sold": "sum(units)",
        "average_review_score": "avg(review_score)",
    }
    order_totals = _aggregate_per_order(
        items, "product_id", orders.select("order_id", "review_score")
    )
    sales = order_totals.groupBy("product_id").agg(*named(**outcome_aggs))
    listings = fill_null_counts(
        products.join(sales, "product_id", "left"), ["units_sold"]
    )

    def build_corr_exprs(attribute: str, outcome: str) -> dict[str, str]:
        column = LISTING_ATTRIBUTES[attribute]
        x = f"nvl2({outcome}, {column}, NULL)"
        y = f"nvl2({column}, {outcome}, NULL)"
        # Avoid the built-in `corr`, which raises in ANSI mode if either input is constant.
        pearson = ratio(f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})")
        return {
            "attribute": literal(attribute),
            "outcome": literal(outcome),
            "product_count": f"count({x})",
            "correlation": f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {pearson}, NULL)",
        }

    return listings.selectExpr(
        explode_records(
            build_corr_exprs(name, outcome)
            for name in LISTING_ATTRIBUTES
            for outcome in outcome_aggs
        )
    )


def _aggregate_per_order(
    items: DataFrame, key: str, orders: DataFrame, crowded: bool = True
) -> DataFrame:
    """Aggregate items to one row per order and `key`, then inner join the totals to `orders`."""
    aggs = named(
        units="count(*)",
        priced_units="count(price)",
        price=_REVENUE_AGGS["item_revenue"],
        freight_value=_REVENUE_AGGS["freight"],
    )
    if crowded:
        return lookup_join(
            items.groupBy("order_id", key).agg(*aggs), orders, "order_id", "inner"
        )
    return (
        items.repartition("order_id")
        .groupBy("order_id", key)
        .agg(*aggs)
        .join(orders, "order_id")
    )
