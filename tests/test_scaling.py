"""Query plan tests for tables that are too large to broadcast and skewed, with one key holding a third of the rows."""

from datetime import date
from hashlib import sha512
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from marketmill.cleaning.geolocation import clean_geolocation
from marketmill.cleaning.tables import clean_payments, open_cleaned
from marketmill.features.orders import order_features
from marketmill.features.products import catalogue
from marketmill.model import RAW_SCHEMAS
from marketmill.operators.frames import create_literal_df
from marketmill.operators.joins import lookup_join
from marketmill.operators.reconcile import Check, Total, reconcile
from marketmill.operators.slices import (
    GROUP_LIMIT_SETTING,
    SLICE,
    assign_range_slices,
    split_skewed_groups,
)
from marketmill.quality import queries as quality
from marketmill.quality.findings import collect_violations
from marketmill.quality.rules import in_range, no_duplicate_rows, primary_key
from marketmill.reports import queries as reports
from marketmill.reports.export import ReportData, export_reports
from marketmill.reports.population import Selection
from marketmill.session import session_settings
from marketmill.sources.csv_tables import read_csv
from marketmill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
    materialize_with_cleanup,
)
from marketmill.warehouse import queries as warehouse
from marketmill.warehouse.star import refresh_star
from tests.support import (
    to_csv_bytes,
    assert_close,
    bytes_shuffled,
    executions,
    get_final_plan,
    records_read,
    rows,
    rows_scanned,
)

SKEWED_KEY_EXPR = "md5(string(IF(id % 3 = 0, 0, id)))"

# Spark's default skew handling, with size thresholds scaled down to the test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


@pytest.fixture
def huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 90_000, 1, 8)


def test_lookup_join_between_aggregations_uses_skew_join(huge):
    facts_df = huge.selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "sha2(string(id), 256) AS filler"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg({"filler": "max", "count": "max"}).limit(1)
    )


def test_clean_payments_uses_skew_join_for_skewed_order(huge):
    payments_df = huge.selectExpr(
        f"{SKEWED_KEY_EXPR} AS order_id",
        "id + 2 AS payment_sequential",
        "1 AS payment_installments",
        "sha2(string(id), 256) AS x",
    )
    assert "skew=true" in get_final_plan(
        clean_payments(payments_df).selectExpr(
            "max(x)", "max(flag_missing_first_payment)"
        )
    )


def test_skewed_group_is_split_into_small_range_slices(huge):
    regular_df, skewed_df = split_skewed_groups(
        huge.selectExpr(f"{SKEWED_KEY_EXPR} AS key", "id"), ["key"], 10_000
    )
    sizes = [
        size
        for _, size in assign_range_slices(skewed_df, ["key"], ["id"], ["id"])
        .groupBy(SLICE)
        .count()
        .collect()
    ]
    assert (regular_df.count(), sum(sizes)) == (60_000, 30_000)
    assert max(sizes) < 10_000


def test_reviews_are_partially_deduplicated_before_shuffle(spark, sound_dir):
    plan = get_final_plan(open_cleaned(spark, sound_dir)["reviews"])
    assert (
        "Partial"
        in plan.partition("Exchange")[2]
        .partition("WindowGroupLimit")[2]
        .splitlines()[0]
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sound_dir, clean):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        sales_plan = get_final_plan(reports.product_sales(spark, sound_dir))
        filter_plan = get_final_plan(
            Selection(None, date(2023, 1, 1), date(2023, 1, 31)).of(clean["orders"])
        )
    assert "EqualTo(order_status,delivered)" in sales_plan
    assert "review_comment" not in sales_plan and "order_approved_at" not in sales_plan
    assert "LessThanOrEqual(order_purchase_timestamp" in filter_plan


@pytest.mark.parametrize(
    "query", [reports.enriched_items, reports.dashboard_period_panels]
)
def test_purchase_date_filter_is_pushed_down_to_raw_orders_scan(
    spark, sound_dir, query
):
    plan = get_final_plan(query(spark, sound_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2023-01-01)" in plan
    assert "LessThanOrEqual(order_purchase_timestamp,2023-12-31 23:59:59)" in plan


def test_star_report_skips_customer_and_seller_surrogate_keys(spark, sound_dir):
    with executions(spark) as sql_executions:
        warehouse.star_month_category(spark, sound_dir).collect()
    plans = "".join(execution.physicalPlanDescription() for execution in sql_executions)
    assert (
        "product_key" in plans
        and "customer_key" not in plans
        and "seller_key" not in plans
    )


def test_order_features_scan_each_table_once(spark, sound_dir):
    assert (
        get_final_plan(order_features(open_cleaned(spark, sound_dir))).count("FileScan")
        == 6
    )


def test_row_rules_share_one_scan_per_table(spark, sound_dir):
    assert (
        get_final_plan(quality.check_value_ranges(spark, sound_dir)).count("FileScan")
        == 5
    )


@pytest.mark.parametrize("query", [warehouse.dim_customer, reports.repeat_customers])
def test_global_row_numbering_avoids_single_partition(spark, sound_dir, query):
    assert "SinglePartition" not in get_final_plan(query(spark, sound_dir))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(
        spark
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    source_df = materialize(spark.range(3))
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(
            materialize_with_cleanup(lambda: source_df.filter("id > 0"))
        )
        return intermediate_dfs[0].filter("id > 1")

    assert (materialize_with_cleanup(build_result).count(), source_df.count()) == (1, 3)
    assert not any(
        Path(urlparse(path).path).exists() for path in intermediate_dfs[0].inputFiles()
    )


def test_read_csv_shuffles_text_only_for_multiline_records(spark, tmp_path):
    fillers = [
        "".join(sha512(f"{row}/{part}".encode()).hexdigest() for part in range(8))
        for row in range(1000)
    ]
    records = [
        (str(row), filler + ("\n\nmore" if row % 100 == 63 else ""))
        for row, filler in enumerate(fillers)
    ]
    file_size = (tmp_path / "notes.csv").write_bytes(
        to_csv_bytes([("id", "note"), *records])
    )
    with executions(spark) as sql_executions:
        assert rows(read_csv(spark, str(tmp_path / "notes.csv"), None).rows) == sorted(
            records
        )
    assert bytes_shuffled(spark, sql_executions) < file_size / 4


def test_unique_composite_key_is_validated_without_shuffling_key_columns(spark):
    items_df = spark.range(5000).selectExpr(
        "sha2(string(id), 512) AS order_id", "1 AS order_item_id"
    )
    rules = primary_key("items", "order_id", "order_item_id")
    with executions(spark) as sql_executions:
        assert collect_violations({"items": items_df}, rules) == []
    assert bytes_shuffled(spark, sql_executions) < 5000 * 32
    (violation,) = collect_violations(
        {"items": items_df.union(items_df.limit(2))}, rules
    )
    assert (violation.check_name, violation.finding_count) == ("unique_values", 2)


@pytest.mark.parametrize(
    "key_rules", [primary_key("t", "key"), [no_duplicate_rows("t", ["key", "id"])]]
)
def test_row_rules_and_key_rules_share_one_scan(spark, key_rules):
    df = materialize(spark.range(100).selectExpr("string(id) AS key", "id"))
    with executions(spark) as sql_executions:
        (violation,) = collect_violations(
            {"t": df}, [*key_rules, in_range("t", "id", 10)]
        )
    assert (violation.finding_count, records_read(spark, sql_executions)) == (10, 100)


def test_clean_geolocation_detects_skew_without_extra_scan(spark):
    points = [(1, -n / 100, -50.0, None if n else "Vila", None) for n in range(101)]
    raw_df = create_literal_df(
        spark,
        [*points, *points, (None, -1.0, -50.0, "x", "y")],
        RAW_SCHEMAS["geolocation"],
    )
    with executions(spark) as sql_executions:
        assert rows(clean_geolocation(raw_df)) == [("00001", -0.5, -50.0, "vila", None)]
    assert records_read(spark, sql_executions) < 3 * len(points)
    for limit, is_skewed in (("101", False), ("100", True)):
        with session_settings(spark, {GROUP_LIMIT_SETTING: limit}), executions(
            spark
        ) as sql_executions:
            assert rows(clean_geolocation(raw_df)) == [
                ("00001", -0.5, -50.0, "vila", None)
            ]
        assert (
            any(
                "LeftAnti" in execution.physicalPlanDescription()
                for execution in sql_executions
            )
            == is_skewed
        )


def test_fact_table_is_verified_and_reconciled_in_one_scan(spark, clean, store):
    with executions(spark) as sql_executions:
        star_tables = refresh_star(clean, store)
    assert (
        rows_scanned(spark, sql_executions, "/fact_order_items")
        == star_tables["fact_order_items"].count()
        > 0
    )


@pytest.mark.parametrize("values", [[], [None], [2, 2, None, -7]])
def test_totals_from_write_verification_match_separate_scan(spark, store, values):
    checks = [
        Check("sum", Total("t", "sum(n) / 4"), Total("t")),
        Check("known", Total("t", "count(n)"), Total("t")),
    ]
    with store.replacing() as draft:
        stored_tables = draft.write(
            {"t": create_literal_df(spark, zip(values), "n int")}, checks=checks
        )
    assert rows(reconcile(spark, {}, checks, draft.totals).report) == rows(
        reconcile(spark, stored_tables, checks).report
    )


def test_order_features_avoid_expand_unless_an_order_is_skewed(spark, clean):
    regular_df = order_features(clean)
    with session_settings(spark, {GROUP_LIMIT_SETTING: "2"}):
        skewed_df = order_features(clean)
    assert "Expand" not in get_final_plan(
        regular_df
    ) and "collect_set" not in get_final_plan(skewed_df)
    assert (regular_df.schema, rows(regular_df)) == (skewed_df.schema, rows(skewed_df))


def test_export_reports_repartitions_items_by_order_unless_skewed(spark, clean, store):
    data = ReportData(
        materialize(order_features(clean)),
        clean["items"],
        catalogue(clean),
        clean["sellers"],
    )
    reports_by_limit = {}
    for limit, expected_count in (("3", 3), ("2", 0)):
        with session_settings(spark, {GROUP_LIMIT_SETTING: limit}), executions(
            spark
        ) as sql_executions:
            reports_by_limit[limit] = export_reports(data, Selection(), store)
        assert (
            sum(
                "REPARTITION_BY_COL" in execution.physicalPlanDescription()
                for execution in sql_executions
            )
            == expected_count
        )
    for name in ("category_sales", "product_sales", "seller_performance"):
        assert_close(
            rows(reports_by_limit["3"][name]), rows(reports_by_limit["2"][name])
        )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_stored_tables_use_zstd_unless_session_overrides_codec(
    spark, store, settings, codec
):
    with session_settings(spark, settings):
        store.replace({"ids": spark.range(0, 10, 1, 1)})
    (file,) = Path(store.folder.path).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
