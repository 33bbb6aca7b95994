"""Filter the orders that a report covers and enrich their items."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marketmill.cleaning.tables import UNKNOWN_CATEGORY
from marketmill.functions.sql import named, with_named
from marketmill.model import CATEGORY, ENGLISH_CATEGORY, CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.joins import lookup_join


@dataclass(frozen=True)
class Selection:
    """Filter on order status and an inclusive purchase date range. None disables a condition; empty `statuses` matches nothing."""

    statuses: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self):
        if isinstance(self.statuses, str):
            raise TypeError("statuses must be a list of statuses, not one string")

    @property
    def label(self) -> str:
        """A short description, such as 'all' or 'delivered+shipped from 2023-01-01'."""
        status_label = (
            "all" if self.statuses is None else "+".join(self.statuses) or "none"
        )
        date_labels = (
            f" {prefix} {day}"
            for prefix, day in (("from", self.first_day), ("through", self.last_day))
            if day
        )
        return status_label + "".join(date_labels)

    def of(self, orders: DataFrame) -> DataFrame:
        """Return the matching orders. Columns are compared directly with literals to allow Parquet predicate pushdown."""
        if self.statuses is not None:
            orders = orders.filter(orders["order_status"].isin(list(self.statuses)))
        if self.first_day:
            orders = orders.filter(
                f"{PURCHASE_TS} >= TIMESTAMP_NTZ '{date.isoformat(self.first_day)} 00:00:00'"
            )
        if self.last_day:
            orders = orders.filter(
                f"{PURCHASE_TS} <= TIMESTAMP_NTZ '{date.isoformat(self.last_day)} 23:59:59.999999'"
            )
        return orders

    def of_raw(self, orders: DataFrame) -> DataFrame:
        """Pre-filter raw orders by date. Valid timestamps sort lexicographically, which allows predicate pushdown."""
        if self.first_day:
            orders = orders.filter(
                f"{PURCHASE_TS} >= '{date.isoformat(self.first_day)}'"
            )
        if self.last_day:
            orders = orders.filter(
                f"{PURCHASE_TS} <= '{date.isoformat(self.last_day)} 23:59:59'"
            )
        return orders


ALL_ORDERS = Selection()
DELIVERED = Selection(["delivered"])


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null purchase timestamp."""
    return orders.filter(f"{PURCHASE_TS} IS NOT NULL")


def with_category(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add each product's `category`: the English name, falling back to the source name and then 'unknown'."""
    categories = catalogue.select(
        "product_id", *named(category=f"coalesce({ENGLISH_CATEGORY}, {CATEGORY})")
    )
    return with_named(
        lookup_join(df, categories, "product_id"),
        category=f"coalesce(category, '{UNKNOWN_CATEGORY}')",
    )


def enriched_items(
    orders: DataFrame, items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the items of `orders`, enriched with customer ID, review score, delivery outcome and category."""
    order_attributes = orders.select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "review_score",
        "delivery_duration_days",
        "is_late",
    )
    return with_category(
        lookup_join(
            items.drop("shipping_limit_date"), order_attributes, "order_id", "inner"
        ),
        catalogue,
    )
