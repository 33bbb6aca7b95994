import pytest

from marketmill.errors import DataError, StoreError
from marketmill.functions.sql import with_named
from marketmill.sources.store import Store
from marketmill.warehouse import queries
from marketmill.warehouse.parity import check_parity
from marketmill.warehouse.relational import load_relational
from marketmill.warehouse.schemas import RELATIONAL_SCHEMAS, STAR_SCHEMAS
from marketmill.warehouse.star import VALIDATION, refresh_star
from tests.support import collect_by_key, get_file_mtimes, rows


@pytest.fixture(scope="module")
def relational(spark, clean, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("relational"))
    load_relational(clean, store)
    return store


@pytest.fixture(scope="module")
def star(spark, clean, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("star"))
    refresh_star(clean, store)
    return store


def test_stored_tables_match_declared_schemas(relational, star):
    assert {
        name: df.schema for name, df in relational.published().items()
    } == RELATIONAL_SCHEMAS
    assert {name: df.schema for name, df in star.published().items()} == STAR_SCHEMAS


def test_loading_populated_target_requires_replace_flag(clean, relational):
    with pytest.raises(StoreError, match="ask for replacement"):
        load_relational(clean, relational)


def test_constraint_violation_preserves_previous_load(clean, relational):
    invalid_tables = {
        "items": with_named(
            clean["items"], order_item_id="order_item_id - 1", price="-price"
        ),
        "sellers": with_named(clean["sellers"], seller_zip_code_prefix="'123456'"),
        "customers": clean["customers"].filter("customer_id != 'bo-1'"),
    }
    mtimes_before = get_file_mtimes(relational.folder.path)
    with pytest.raises(
        DataError, match="order_item_id.*price.*customer_id.*zip_format"
    ):
        load_relational({**clean, **invalid_tables}, relational, replace=True)
    assert get_file_mtimes(relational.folder.path) == mtimes_before


def test_dim_geography_includes_zip_codes_without_coordinates(star):
    geography_df = star.published()["dim_geography"]
    assert rows(
        geography_df.select(
            "geography_key", "zip_code_prefix", "city", "has_coordinates"
        )
    ) == [
        (1, "00055", None, False),
        (2, "01234", "sao tome", True),
        (3, "77001", "ponta", True),
        (4, "99999", None, False),
    ]


def test_customer_key_is_stable_across_addresses(star):
    facts = collect_by_key(star.published()["fact_orders"], "order_id")
    assert facts["basket"].customer_key == facts["slow"].customer_key
    assert (facts["basket"].geography_key, facts["slow"].geography_key) == (2, 3)
    assert (facts["bare"].purchase_date_key, facts["bare"].delivery_date_key) == (
        20230402,
        None,
    )


def test_star_refresh_with_row_loss_keeps_previous_version_and_reports_failed_checks(
    clean, star
):
    previous_version = star.current()
    with pytest.raises(DataError, match="items is 3.00, not 4.00"):
        refresh_star(
            {**clean, "sellers": clean["sellers"].filter("seller_id = 'north'")}, star
        )
    assert star.current() == previous_version
    report_df = star.child(VALIDATION).published()[VALIDATION]
    assert set(collect_by_key(report_df.filter("NOT passed"), "check_name")) == {
        "items",
        "item_value",
        "freight",
    }


def test_sql_views_match_dataframe_reports(spark, sample_data):
    checks = queries.relational_parity_check(
        spark, str(sample_data / "sf0.01")
    ).collect()
    assert len(checks) == 15
    assert all(
        check.passed and check.actual_rows == check.expected_rows > 0
        for check in checks
    )


def test_parity_check_detects_changed_value_in_table_and_downstream_views(
    spark, clean, relational
):
    loaded_tables = dict(relational.published())
    loaded_tables["order_payments"] = with_named(
        loaded_tables["order_payments"], payment_value="nullif(payment_value, 21)"
    )
    failed_df = (
        check_parity(spark, clean, loaded_tables)
        .filter("NOT passed")
        .select("check_name", "changed_rows")
    )
    assert dict(failed_df.collect()) == {
        "order_payments": 1,
        "order_metrics": 1,
        "overview": 1,
        "monthly_sales": 1,
    }
