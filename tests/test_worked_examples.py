"""Query tests on small synthetic datasets with hand-computed results, covering boundary values, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from marketmill.registry import discover_queries
from tests import market
from tests.market import (
    NAN,
    make_event,
    item,
    message,
    order,
    payment,
    make_product,
    review,
)
from tests.support import assert_close, sort_rows, rows

QUERIES = discover_queries()
REVIEW_ANSWERED_AT = "2023-02-01 00:00:00"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on an export containing only the given rows."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, market.write(market.empty() | tables, tmp_path)
    )


def assert_rows_match(actual_df, *expected: tuple) -> None:
    assert_close(rows(actual_df), sort_rows(expected))


def plain(
    order_id, customer_id="c", status="delivered", purchase="2023-01-01", **timestamps
) -> tuple:
    return order(order_id, customer_id, status, purchase, **timestamps)


def make_customer(
    customer_id: str,
    unique_id: str,
    zip_code: int | None = None,
    city: str | None = None,
) -> tuple:
    return customer_id, unique_id, zip_code, city, None


def test_spelling_variants(ask):
    cities = ["Açu", "acu", "ACU", "acu", "Açu", "Foz", "Foz", None]
    result_df = ask(
        "spelling_variants",
        customers=[
            make_customer(str(n), "p", city=city) for n, city in enumerate(cities)
        ],
    )
    assert_rows_match(
        result_df, ("raw_customers", "customer_city", "acu", 3, 5, "Açu", 2)
    )


def test_priciest_items(ask):
    items = [item("b", item_id, "p", "s", "5.00", None) for item_id in range(1, 12)]
    items += [
        item(*key, "p", "s", price, None)
        for *key, price in [("a", 9, "5.00"), ("z", 1, "5.01"), ("a", 1, None)]
    ]
    result_df = ask("priciest_items", items=items).select(
        "position", "order_id", "order_item_id"
    )
    assert_rows_match(
        result_df,
        (1, "z", 1),
        (2, "a", 9),
        *((item_id + 2, "b", item_id) for item_id in range(1, 9)),
    )


def test_date_gap_buckets(ask):
    approvals = [
        "01-01",
        "01-01 12",
        "01-02",
        "01-02 06",
        "01-08",
        "01-03",
        "01-31",
        "02-01",
        "02-30",
    ]
    orders = [
        plain(day, approval=f"2023-{day}", carrier="2023-01-01") for day in approvals
    ]
    orders.append(
        plain("x", status="lost", carrier="2023-01-09", delivery="2023-01-01")
    )
    assert_rows_match(
        ask("date_gap_buckets", orders=orders),
        ("carrier_before_approval", "under 1 day", "delivered", 2, 0.75, 0.75, 1.0),
        ("carrier_before_approval", "1-7 days", "delivered", 3, 10.25 / 3, 2.0, 7.0),
        ("carrier_before_approval", "7-30 days", "delivered", 1, 30.0, 30.0, 30.0),
        ("carrier_before_approval", "over 30 days", "delivered", 1, 31.0, 31.0, 31.0),
        ("delivery_before_carrier", "7-30 days", "lost", 1, 8.0, 8.0, 8.0),
    )


def test_status_missing_dates(ask):
    orders = [
        plain("a", approval="2023-01-02"),
        plain("b", approval="2023-02-30"),
        plain("c", status="Delivered"),
    ]
    result_df = (
        ask("status_missing_dates", orders=orders)
        .filter("column_name = 'order_approved_at'")
        .drop("column_name")
    )
    assert_rows_match(
        result_df,
        ("delivered", False, 1, 1, 2),
        ("Delivered", False, 0, 1, 1),
        (None, True, 1, 2, 3),
    )


def test_payment_sequence_gaps(ask):
    sequences = {
        "whole": [1, 2],
        "late": [2, 3],
        "holed": [1, 3],
        "both": [2, 4],
        "early": [0, 1],
    }
    assert_rows_match(
        ask(
            "payment_sequence_gaps",
            payments=[
                payment(order_id, n, None)
                for order_id, seq in sequences.items()
                for n in seq
            ],
        ),
        ("late", 2, 3, 2, True, False),
        ("holed", 1, 3, 2, False, True),
        ("both", 2, 4, 2, True, True),
        ("early", 0, 1, 2, False, False),
    )


def test_doubtful_payments(ask):
    payments = [
        payment("a", 1, "0.01"),
        payment("a", 2, None, None, None),
        payment("a", 3, "0.00"),
    ]
    payments += [
        payment("a", 4, None, installments=0),
        payment("ghost", 5, "1.00", "not_defined"),
    ]
    result_df = ask("doubtful_payments", orders=[plain("a")], payments=payments)
    assert_rows_match(
        result_df.select(
            "payment_sequential",
            "no_installments",
            "no_value",
            "placeholder_type",
            "order_status",
        ),
        (3, False, True, False, "delivered"),
        (4, True, False, False, "delivered"),
        (5, False, False, True, None),
    )


def test_repeated_reviews(ask):
    scores = [
        ("a", "r1", 5),
        ("a", "r2", None),
        ("b", "r1", 1),
        ("c", "r3", 2),
        ("c", "r3", 2),
        ("d", "R1", 4),
    ]
    assert_rows_match(
        ask(
            "repeated_reviews",
            reviews=[review(*score, REVIEW_ANSWERED_AT) for score in scores],
        ),
        ("order", "a", 2, 2, 1, False),
        ("order", "c", 2, 1, 1, False),
        ("review", "r1", 2, 2, 2, True),
        ("review", "r3", 2, 1, 1, False),
    )


def test_free_shipping_sellers(ask):
    items = [
        ("a", "north", "1.00", "0.00"),
        ("a", "north", "4.00", "0.00"),
        ("a", "south", "9.00", "0.01"),
    ]
    items += [
        ("b", "north", None, "0.00"),
        ("b", "north", "7.00", None),
        ("c", "east", None, "0.00"),
    ]
    result_df = ask(
        "free_shipping_sellers",
        items=[item(row[0], n, "p", *row[1:]) for n, row in enumerate(items)],
    )
    assert_rows_match(
        result_df, ("north", 3, 4, 0.75, 2.5, 1), ("east", 1, 1, 0.25, None, 0)
    )


def test_cleaning_null_changes(ask):
    products = [
        make_product("a", None, 0.0),
        make_product("b", "x", NAN),
        make_product("c", "x", 0.1),
    ]
    reviews = [
        review("a", "r1", None, REVIEW_ANSWERED_AT),
        review("a", "r2", 3, REVIEW_ANSWERED_AT, "kept"),
    ]
    result_df = ask(
        "cleaning_null_changes",
        orders=[plain("a", approval="2023-02-30")],
        products=products,
        reviews=reviews,
    )
    assert_rows_match(
        result_df.filter("null_change != 0").drop("table_name"),
        ("order_approved_at", 0, 1, 1),
        ("product_category_name", 1, 0, -1),
        ("product_weight_g", 1, 2, 1),
        ("review_score", 1, 0, -1),
        ("review_comment_title", 2, 1, -1),
        ("review_comment_message", 1, 0, -1),
    )


def test_cleaning_control_totals(ask):
    totals = {
        "orders": 3,
        "persons": 3,
        "customer ZIP prefixes": 3,
        "reviewed orders": 2,
        "products": 3,
    }
    totals |= {
        "seller ZIP prefixes": 2,
        "item value": 98,
        "freight": D("9.50"),
        "payments": D("107.50"),
    }
    assert_rows_match(
        ask("cleaning_control_totals", **market.sound()),
        *((name, n, n, True) for name, n in totals.items()),
    )


def test_discarded_zip_points(ask):
    points = [
        (1, 5.3, -34.8),
        (1, -33.8, -73.9),
        (2, 5.3, -40.0),
        (2, 5.31, -40.0),
        (3, NAN, -40.0),
        (3, 0.0, None),
    ]
    result_df = ask(
        "discarded_zip_points", geolocation=[(*point, None, None) for point in points]
    )
    assert_rows_match(result_df, ("00002", 2, 1, False), ("00003", 2, 2, True))


def test_feature_coverage(ask):
    result_df = ask(
        "feature_coverage",
        orders=[plain("a", "c1"), plain("b", "c1")],
        customers=[
            make_customer("c1", "ana"),
            make_customer("c2", "ana"),
            make_customer("c3", "bo"),
        ],
        items=[item("a", 1, "sold", "s", None, None)],
        reviews=[review(order_id, "r", None, None) for order_id in "aab"],
        products=[
            make_product("sold", None, 1.0),
            make_product("mute", "mudo", 1.0),
            make_product("new", "novo", 1.0),
        ],
        translation=[("mudo", None)],
    )
    assert_rows_match(
        result_df,
        ("orders_without_items", 1, 2),
        ("orders_without_payments", 2, 2),
        ("orders_without_reviews", 0, 2),
        ("customers_without_orders", 1, 2),
        ("products_without_sales", 2, 3),
        ("products_without_translation", 2, 3),
    )


def test_order_distributions(ask):
    tables = market.sound()
    tables["reviews"] += [
        review("slow", "r0", None, None),
        review("ghost", "r9", 3, REVIEW_ANSWERED_AT),
    ]
    sizes = [("items_per_order", size, 1) for size in (0, 1, 3)] + [
        ("orders_per_person", n, 1) for n in (0, 1, 2)
    ]
    assert_rows_match(
        ask("order_distributions", **tables), ("review_score", 5, 1), *sizes
    )


def test_payment_mismatch_orders(ask):
    amounts = {
        "over": "10.02",
        "cent over": "10.01",
        "cent under": "9.99",
        "under": "9.98",
        "unknown": None,
    }
    result_df = ask(
        "payment_mismatch_orders",
        orders=[plain(order_id) for order_id in amounts],
        items=[
            item(order_id, item_id, "p", "s", "4.00", "1.00")
            for order_id in amounts
            for item_id in (1, 2)
        ],
        payments=[payment(order_id, 1, value) for order_id, value in amounts.items()],
    )
    assert_rows_match(
        result_df,
        ("over", "delivered", 8, 2, D("10.02"), D("0.02")),
        ("under", "delivered", 8, 2, D("9.98"), D("-0.02")),
    )


def test_star_month_category(ask):
    assert_rows_match(
        ask("star_month_category", **market.awkward()),
        (2023, 1, "kites", 2, 30),
        (2023, 1, None, 2, 50),
        (2023, 3, "kites", 1, 18),
        (2024, 1, "kites", 12, D("79.20")),
    )


def test_delivered_monthly_revenue(ask):
    tables = market.awkward()
    tables["orders"].append(plain("empty", purchase="2023-02-28 23:59:59"))
    assert_rows_match(
        ask("delivered_monthly_revenue", **tables),
        (date(2022, 12, 1), 1, None, None, None),
        (date(2023, 1, 1), 1, 80, D("86.50"), 80),
        (date(2023, 2, 1), 1, None, None, 80),
        (date(2023, 3, 1), 1, 18, 21, 98),
        (date(2023, 12, 1), 1, 0, 500, 98),
    )


def test_status_scorecard(ask):
    assert_rows_match(
        ask("status_scorecard", **market.awkward()),
        ("delivered", 5, 1, 3, 1 / 3, D("607.51"), 10.5 / 97),
        ("Delivered", 1, 1, 1, 1.0, None, 0.0),
        *(
            (status, 1, 0, 0, None, None, None)
            for status in ("canceled", "created", "shipped")
        ),
    )


def test_status_summary(ask):
    assert_rows_match(
        ask("status_summary", **market.sound()),
        (
            "delivered",
            2,
            98,
            D("107.50"),
            datetime(2023, 1, 10, 9),
            datetime(2023, 3, 11, 23, 59, 59),
        ),
        ("canceled", 1, None, None, datetime(2023, 4, 2, 8), datetime(2023, 4, 2, 8)),
    )


def test_listing_quality(ask):
    result_df = ask(
        "listing_quality",
        orders=[plain("x"), plain("y")],
        items=[
            item(order_id, n, product_id, "s", None, None)
            for n, (order_id, product_id) in enumerate(["xb", "xb", "yb", "xc", "za"])
        ],
        reviews=[
            review("x", "r", 1, REVIEW_ANSWERED_AT),
            review("y", "r", 5, REVIEW_ANSWERED_AT),
        ],
        products=[
            make_product(product_id, None, 1.0, photos)
            for product_id, photos in zip("abcd", (1.0, 2.0, 3.0, NAN))
        ],
    )
    # Expected correlations: photo counts (1, 2, 3) vs. units sold (0, 3, 1); photo counts (2, 3) vs. scores (3, 1).
    assert_rows_match(
        result_df.filter("attribute != 'description_length'"),
        ("photos", "units_sold", 3, (3 / 28) ** 0.5),
        ("photos", "average_review_score", 2, -1.0),
        ("name_length", "units_sold", 4, None),
        ("name_length", "average_review_score", 2, None),
    )


def test_enriched_items(ask):
    tables = market.awkward()
    tables["orders"].append(plain("next year", purchase="2024-01-01"))
    tables["items"].append(item("next year", 1, "kite", "north", "1.00", "1.00"))
    assert_rows_match(
        ask("enriched_items", **tables).drop(
            "product_id", "seller_id", "price", "freight_value"
        ),
        *(
            ("basket", n, "ana", 5, 10.5, False, category)
            for n, category in enumerate(["kites", "kites", "luzes"], 1)
        ),
        ("slow", 1, "ana", None, 13 + 1 / 86400, True, "kites"),
        ("stranger", 1, None, None, -2 + 1 / 86400, False, "unknown"),
        ("twin", 1, "ana", 3, None, None, "mudo"),
    )


def test_recent_delivered_orders(ask):
    tables = market.awkward()
    tables["orders"] += [plain(f"o{n:03}", purchase="2023-01-01") for n in range(100)]
    assert_rows_match(
        ask("recent_delivered_orders", **tables),
        (1, "stranger", 500, "on_time"),
        (2, "slow", 21, "late"),
        (3, "basket", D("86.50"), "on_time"),
        *((n + 4, f"o{n:03}", None, "unknown") for n in range(97)),
    )


def test_shipping_distance_bands(ask):
    freight_costs = [
        ("near", "1.00"),
        ("near", "2.00"),
        ("far", None),
        ("lost", "4.00"),
    ]
    result_df = ask(
        "shipping_distance_bands",
        orders=[
            plain("a", delivery="2023-01-03 12", estimate="2023-01-03"),
            plain("b", status="shipped"),
        ],
        customers=[make_customer("c", "ana", 1)],
        sellers=[
            (seller_id, zip_code, None, None)
            for zip_code, seller_id in enumerate(["near", "far", "lost"], 2)
        ],
        items=[
            item(order_id, n, "p", seller_id, None, cost)
            for order_id in "ab"
            for n, (seller_id, cost) in enumerate(freight_costs)
        ],
        geolocation=[
            (zip_code, lat, -40.0, None, None)
            for zip_code, lat in enumerate([0.0, -2.24, -2.25, 9.0], 1)
        ],
    )
    km_per_degree = 111.19492664455873
    assert_rows_match(
        result_df,
        (0, 1, 2.24 * km_per_degree, 3.0, 2.5, 0.0),
        (250, 1, 2.25 * km_per_degree, None, 2.5, 0.0),
        (None, 1, None, 4.0, 2.5, 0.0),
    )


def test_above_average_payments(ask):
    amounts = [
        ("b", "4.00"),
        ("b", "4.00"),
        ("a", "8.00"),
        ("mean", "6.00"),
        ("low", "2.00"),
        ("none", None),
    ]
    payments = [
        payment(order_id, n, value)
        for n, (order_id, value) in enumerate([*amounts, ("ghost", "99.00")])
    ]
    result_df = ask(
        "above_average_payments",
        orders=[plain(order_id) for order_id in dict(amounts)],
        payments=payments,
    )
    assert_rows_match(result_df, (1, "a", 8, 6.0), (2, "b", 8, 6.0))


def test_payment_mix(ask):
    payments = [
        payment("a", 1, "2.00"),
        payment("a", 2, "3.00"),
        payment("a", 3, "4.00", "voucher", 0),
    ]
    assert_rows_match(
        ask(
            "payment_mix",
            payments=[
                *payments,
                payment("b", 1, "1.00"),
                payment("c", 1, None, None, None),
            ],
        ),
        ("credit_card", 1, 3, 2, 6, 0.6, 5.0),
        ("voucher", 0, 1, 1, 4, 0.4, 9.0),
        (None, None, 1, 1, None, None, None),
    )


def test_repeat_customers(ask):
    customer_ids = ["al", "al", "cy", "cy2", "bo", "bo", "once", "nobody", "nobody"]
    result_df = ask(
        "repeat_customers",
        orders=[
            plain(str(n), customer_id) for n, customer_id in enumerate(customer_ids)
        ],
        customers=[
            make_customer(customer_id, customer_id[:2])
            for customer_id in ("al", "bo", "cy", "cy2", "once")
        ],
        payments=[
            payment("2", 1, "1.00"),
            payment("2", 2, "2.00"),
            payment("4", 1, "3.00"),
            payment("6", 1, "9.00"),
        ],
    )
    assert_rows_match(result_df, ("bo", 2, 3, 1), ("cy", 2, 3, 2), ("al", 2, None, 3))


def test_consumer_restart_replay(ask):
    messages = list(
        map(
            message,
            [0, 1, 1, 2, 3],
            [make_event(), None, None, make_event(), make_event("other")],
        )
    )
    result_df = ask("consumer_restart_replay", order_messages=messages)
    assert_rows_match(
        result_df,
        ("first", 2, 1, 2, 2, 1),
        ("restart", 0, 0, 0, 2, 1),
        ("replay", 0, 3, 2, 2, 1),
    )


def test_check_join_cardinality(ask):
    result_df = ask(
        "check_join_cardinality",
        orders=[plain("a"), plain("b")],
        items=[
            item(order_id, n, "p", "s", None, None) for n, order_id in enumerate("aaz")
        ],
        payments=[payment(order_id, n, None) for n, order_id in enumerate("aaayyyy")],
        resent_orders=[plain("a"), plain(None), plain(None)],
    )
    assert_rows_match(
        result_df.filter("left_table = 'raw_items'").drop("left_table"),
        ("raw_orders", "many_to_one", 3, 3, 1, True),
        ("raw_payments", "many_to_many", 3, 7, 3, False),
        ("raw_products", "many_to_one", 3, 3, 0, True),
        ("resent_orders", "many_to_one", 3, 3, 1, False),
    )
