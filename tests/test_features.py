from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketmill.errors import DataError, SourceError
from marketmill.features import jobs, queries
from marketmill.features.customers import customer_features
from marketmill.features.orders import order_features
from marketmill.features.products import catalogue, product_features
from marketmill.functions.sql import with_named
from marketmill.sources.store import Store
from tests import market
from tests.support import collect_by_key, get_file_mtimes


@pytest.fixture(scope="module")
def features(spark, clean, tmp_path_factory):
    return jobs.store_features(clean, Store(spark, tmp_path_factory.mktemp("features")))


def test_item_and_payment_joins_do_not_fan_out(features):
    basket = collect_by_key(features["orders"], "order_id")["basket"]
    assert (basket.total_item_value, basket.total_freight, basket.total_payment) == (
        80,
        6.5,
        86.5,
    )
    assert (
        basket.item_count,
        basket.payment_count,
        basket.product_count,
        basket.seller_count,
    ) == (3, 2, 2, 2)
    assert (basket.flag_zero_installments, basket.payment_item_difference) == (True, 0)


def test_is_late_compares_dates_and_delays_are_signed(features):
    orders = collect_by_key(features["orders"], "order_id")
    assert (orders["basket"].is_late, orders["basket"].shipping_delay_days) == (
        False,
        -1,
    )
    assert (orders["slow"].is_late, orders["slow"].delivery_delay_days) == (True, 3)


def test_order_without_child_rows_has_zero_counts_and_null_amounts(features):
    order = collect_by_key(features["orders"], "order_id")["bare"]
    assert (
        order.item_count,
        order.payment_count,
        order.has_items,
        order.has_review,
    ) == (0, 0, False, False)
    assert {order.total_item_value, order.total_payment} == {None}
    assert {order.has_comment, order.is_late, order.flag_zero_installments} == {None}


def test_customers_aggregate_by_unique_id_and_distinguish_zero_from_null_spend(
    features,
):
    customers = collect_by_key(features["customers"], "customer_unique_id")
    spend = {
        name: (row.order_count, row.total_spend, row.is_repeat_customer)
        for name, row in customers.items()
    }
    assert spend == {
        "ana": (2, Decimal("107.50"), True),
        "bo": (1, None, False),
        "cy": (0, 0, False),
    }


def test_product_reviews_count_once_per_order_and_unsold_products_are_retained(
    features,
):
    products = collect_by_key(features["products"], "product_id")
    kite, unsold = products["kite"], products["idle"]
    assert (
        kite.units_sold,
        kite.revenue,
        kite.customer_count,
        kite.average_review_score,
    ) == (3, 48, 1, 3.0)
    assert (unsold.units_sold, unsold.revenue, unsold.average_review_score) == (
        0,
        0,
        None,
    )
    assert [
        name for name, row in products.items() if row.flag_missing_category_translation
    ] == ["lamp"]


def test_sold_product_with_null_prices_has_null_revenue(clean, features):
    items_df = with_named(clean["items"], price="nullif(price, price)")
    kite = collect_by_key(
        product_features(catalogue(clean), items_df, features["orders"]), "product_id"
    )["kite"]
    assert (kite.revenue, kite.missing_price_count, kite.total_freight) == (
        None,
        3,
        5.5,
    )


def test_any_payment_flag_propagates_to_order(clean):
    payments_df = with_named(
        clean["payments"], flag_voucher="nullif(payment_type = 'voucher', false)"
    )
    orders_df = order_features({**clean, "payments": payments_df}).select(
        "order_id", "flag_voucher"
    )
    assert dict(orders_df.collect()) == {"basket": True, "slow": False, "bare": None}


def test_reconciliation_checks_are_stored_with_features(features):
    assert [row.passed for row in features[jobs.RECONCILIATION].collect()] == [
        True
    ] * 20


def test_features_are_not_stored_when_reconciliation_fails(clean, store, monkeypatch):
    def build_inflated_order_features(tables):
        return with_named(order_features(tables), total_freight="total_freight + 0.01")

    monkeypatch.setattr(jobs, "order_features", build_inflated_order_features)
    with pytest.raises(DataError, match="orders: freight is 9.52, not 9.50"):
        jobs.store_features(clean, store, gated=True)
    assert not get_file_mtimes(store.folder.path)


def test_duplicate_keys_and_orphan_rows_raise_data_error(clean, store):
    duplicated_tables = {name: df.union(df) for name, df in clean.items()}
    duplicated_tables["products"] = duplicated_tables["products"].filter(
        "product_id != 'lamp'"
    )
    with pytest.raises(DataError) as exc_info:
        jobs.store_features(duplicated_tables, store)
    assert str(exc_info.value).count("unique_values") == len(jobs.SOURCES)
    assert "raw_items (product_id), referential_integrity" in str(exc_info.value)


def test_string_timestamps_are_rejected(clean, store):
    orders_df = clean["orders"].withColumn(
        "order_approved_at", F.col("order_approved_at").cast("string")
    )
    with pytest.raises(
        SourceError, match="order_approved_at is string, not timestamp_ntz"
    ):
        jobs.store_features({**clean, "orders": orders_df}, store)


def test_order_sequence_is_not_stored_when_referential_integrity_fails(
    spark, tmp_path, store
):
    sequence_df = queries.customer_order_sequence(
        spark, market.write(market.awkward(), tmp_path), store.folder.path
    )
    history = collect_by_key(
        sequence_df.filter("customer_unique_id = 'ana'"), "customer_order_number"
    )
    assert [history[number].order_id for number in (1, 2, 3, 4)] == [
        "undated",
        "basket",
        "twin",
        "slow",
    ]
    assert (
        history[2].customer_running_payment
        == history[3].customer_running_payment
        == Decimal("86.51")
    )
    assert not get_file_mtimes(store.folder.path)


def test_order_metrics_is_registered_as_sql_view(spark, sound_dir):
    queries.order_metrics(spark, sound_dir)
    assert (
        spark.sql("SELECT order_id FROM order_metrics WHERE is_late").first()[0]
        == "slow"
    )


def test_guarded_builders_reject_null_and_duplicate_lookup_keys(clean):
    orders_df = order_features(clean, guarded=True)
    duplicated_tables = {name: df.union(df) for name, df in clean.items()}
    null_key_df = with_named(clean["products"], product_id="nullif(product_id, 'idle')")
    with pytest.raises(
        DataError, match="in customers.customer_id, products.product_id$"
    ):
        order_features(
            {
                **clean,
                "customers": duplicated_tables["customers"],
                "products": null_key_df,
            },
            guarded=True,
        )
    with pytest.raises(DataError, match="in customers.customer_id$"):
        customer_features(orders_df, duplicated_tables["customers"], guarded=True)
    with pytest.raises(DataError, match="in translation.product_category_name$"):
        catalogue(duplicated_tables, guarded=True)
    with pytest.raises(DataError, match="in orders.order_id$"):
        product_features(
            catalogue(clean), clean["items"], orders_df.union(orders_df), guarded=True
        )
