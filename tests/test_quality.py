from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from marketmill.errors import DataError, SourceError
from marketmill.model import TABLES, source_name
from marketmill.operators.frames import create_literal_df
from marketmill.quality import queries, rulebook, rules
from marketmill.quality.categories import category_findings
from marketmill.quality.columns import ColumnSet
from marketmill.quality.findings import count_violations, find_violations
from marketmill.quality.gates import run_quality_gate
from marketmill.quality.outliers import outlier_findings
from marketmill.quality.profile import approximate_profile, profile
from marketmill.sources.tables import read_raw_tables, table_path
from tests import market
from tests.support import collect_by_key, rows


def test_nulls_violate_only_null_checks(spark):
    records = [
        ("a", -1.0),
        ("a", -1.0),
        ("lost", 5.0),
        (None, market.NAN),
        (None, None),
        ("lost", 5.5),
    ]
    tables = {
        "child": create_literal_df(spark, records, "id string, n double"),
        "parent": create_literal_df(spark, [("a",), ("a",), ("unused",)], "key string"),
    }
    checks = [
        rules.not_null("child", "n"),
        rules.no_duplicate_rows("child", ["id", "n"]),
        *rules.primary_key("child", "id"),
        rules.in_range("child", "n", 0, 5),
        rules.references("child", "id", "parent", "key"),
        rules.not_null("parent", "key"),
    ]
    findings = collect_by_key(find_violations(tables, checks), "check_name")
    assert {name: row.finding_count for name, row in findings.items()} == {
        "missing_values": 2,
        "duplicates": 2,
        "null_key": 2,
        "unique_values": 3,
        "invalid_range": 3,
        "referential_integrity": 2,
    }
    assert findings["null_key"].percent == Decimal("33.33")
    assert (
        findings["invalid_range"].message
        == "child (n), invalid_range: 3 of 6 rows have a value < 0 or > 5"
    )


@pytest.mark.parametrize(
    "export", [market.sound(), market.awkward(), dict.fromkeys(TABLES, [])]
)
def test_row_and_key_rule_counts_match_when_run_together_or_separately(spark, export):
    tables, checks = market.frames(spark, export), [
        *rulebook.gate_rules(False),
        *rulebook.timestamp_format_rules(),
    ]
    checks = [
        rule
        for rule in checks
        if rule.check != rules.DUPLICATES or not TABLES[rule.table].keyed_when_raw
    ]
    row_violations_df, key_violations_df = (
        count_violations(
            tables, [rule for rule in checks if isinstance(rule, rule_type)]
        )
        for rule_type in (rules.RowRule, rules.KeyRule)
    )
    assert rows(count_violations(tables, checks)) == rows(
        row_violations_df.union(key_violations_df)
    )


@pytest.mark.parametrize(
    "kind, keys",
    [("string", ["#1", "#2", "##1", "#", ""]), ("bigint", [1, 2, 3, 4, 5])],
)
def test_key_values_are_not_counted_as_row_rule_violations(spark, kind, keys):
    df = create_literal_df(
        spark, [(key, -1) for key in (*keys, keys[0], None, None)], f"id {kind}, n int"
    )
    violations_df = count_violations(
        {"t": df}, [*rules.primary_key("t", "id"), rules.in_range("t", "n", 0)]
    )
    assert rows(violations_df.select("check_name", "finding_count", "row_count")) == [
        ("invalid_range", 8, 8),
        ("null_key", 2, 8),
        ("unique_values", 2, 8),
    ]


def test_detects_spelling_variants_and_disallowed_values(spark):
    values = [" Vila É", "vila e", "vila e", None, *"gfedcba"]
    columns = ColumnSet({"t": create_literal_df(spark, zip(values), "city string")})
    findings_df = category_findings(columns, {"city": ["vila e", " Vila É", "b"]})
    assert rows(
        findings_df.select("check_name", "finding_count", "value_count", "examples")
    ) == [
        ("inconsistent_category", 3, 1, None),
        ("invalid_category", 6, 6, ["a", "c", "d", "e", "f"]),
    ]


def test_amount_equal_to_iqr_fence_is_not_an_outlier(spark):
    cents = [10, 10, 10, 20, 20, 20, 70, 160, 161]
    amounts_df = create_literal_df(
        spark, [(Decimal(value) / 100,) for value in cents], "amount decimal(18,2)"
    )
    (finding,) = outlier_findings(ColumnSet({"t": amounts_df})).collect()
    assert (finding.finding_count, finding.q1, finding.q3, finding.upper_fence) == (
        1,
        0.1,
        0.7,
        1.6,
    )


def test_profile_counts_distinct_bigints_without_precision_loss(spark):
    df = create_literal_df(
        spark, [(2**60,), (2**60 + 1,), (2**60,), (None,)], "n bigint"
    )
    (stats,) = profile({"t": df}).collect()
    assert (
        stats.row_count,
        stats.duplicate_rows,
        stats.null_count,
        stats.distinct_count,
    ) == (4, 1, 1, 2)


def test_warnings_pass_quality_gate(spark, store):
    result = run_quality_gate(
        market.frames(spark, market.sound()), store, cleaned=False
    )
    result.enforce()
    assert result.passed and {row.severity for row in result.findings.collect()} == {
        "warning"
    }


def test_errors_fail_quality_gate_and_are_stored(spark, store):
    tables = market.sound()
    tables["orders"] *= 2
    tables["payments"].append(market.payment(None, 1, "1.00"))
    with pytest.raises(
        DataError, match=r"raw_orders \(order_id\), unique_values: 3 of 6 rows"
    ):
        run_quality_gate(market.frames(spark, tables), store, cleaned=False).enforce()
    findings = collect_by_key(
        store.published()["findings"], "table_name", "check_name", "column_name"
    )
    assert findings["raw_orders", "duplicates", "all"].finding_count == 3
    assert findings["raw_payments", "null_foreign_key", "order_id"].severity == "error"
    assert store.current().notes == {"passed": False}


def test_quality_gate_rejects_missing_tables_and_columns(spark, store):
    tables = market.frames(spark, market.sound())
    tables["items"] = tables["items"].drop("price")
    del tables["sellers"]
    with pytest.raises(
        SourceError, match="items.price is missing; table sellers is missing"
    ):
        run_quality_gate(tables, store, cleaned=False)


def test_missing_values_check_omits_columns_below_threshold(spark, sound_dir):
    findings_df = queries.check_missing_values(spark, sound_dir, above_percent=50)
    assert set(collect_by_key(findings_df, "column_name")) == {
        "review_comment_title",
        "review_comment_message",
    }


def test_exploratory_report_includes_every_finding_type(spark, tmp_path, store):
    report_df = queries.exploratory_quality_report(
        spark, market.write(market.awkward(), tmp_path), store.folder.path
    )
    counts = {
        (row.table_name, row.check_name, row.column_name): row.finding_count
        for row in report_df.collect()
    }
    expected = {
        ("raw_products", "missing_values", "product_weight_g"): 1,
        ("raw_reviews", "duplicates", "all"): 1,
        ("raw_reviews", "unique_values", "review_id"): 3,
        ("raw_sellers", "data_type", "seller_zip_code_prefix"): 4,
        ("raw_products", "missing_column", "product_name_length"): 5,
        ("raw_geolocation", "invalid_range", "geolocation_lat"): 1,
        ("raw_payments", "inconsistent_category", "payment_type"): 2,
        ("raw_orders", "invalid_category", "order_status"): 1,
        (
            "raw_reviews",
            "date_order",
            "review_creation_date, review_answer_timestamp",
        ): 2,
        ("raw_payments", "outliers", "payment_value"): 1,
        ("raw_items", "referential_integrity", "seller_id"): 1,
    }
    assert expected.items() <= counts.items()
    assert store.published()["findings"].where("message IS NULL").isEmpty()


def test_approximate_distinct_counts_are_within_tolerance_and_deterministic(
    spark, sample_data
):
    raw_tables = read_raw_tables(spark, sample_data / "sf0.1")
    profiles = collect_by_key(
        approximate_profile(raw_tables), "table_name", "column_name"
    )
    for name in TABLES:
        for column, values in pd.read_parquet(
            table_path(sample_data / "sf0.1", name)
        ).items():
            row = profiles[source_name(name), column]
            assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
            assert row.approx_distinct == pytest.approx(
                values.nunique(), rel=0.05, abs=2
            )
            assert row.approx_distinct <= values.count()
    repartitioned_profile_df = approximate_profile(
        {"geolocation": raw_tables["geolocation"].repartition(7)}
    )
    assert (
        collect_by_key(repartitioned_profile_df, "table_name", "column_name").items()
        <= profiles.items()
    )


def test_approximate_fences_use_quartiles_within_rank_tolerance(spark, sample_data):
    fences = queries.approx_outlier_fences(spark, sample_data / "sf0.1").collect()
    assert len(fences) == 4
    for row in fences:
        table = pd.read_parquet(table_path(sample_data / "sf0.1", row.table_name))
        values = table[row.column_name].dropna().to_numpy(float)
        assert row.value_count == len(values)
        for probability, quartile in ((0.25, row.q1), (0.75, row.q3)):
            assert np.sum(values < quartile) <= (probability + 0.001) * len(values) + 1
            assert np.sum(values <= quartile) >= (probability - 0.001) * len(values) - 1
        assert row.outlier_count == np.sum(
            (values < row.lower_fence) | (values > row.upper_fence)
        )
