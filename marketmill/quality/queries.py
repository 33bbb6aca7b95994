"""Data quality checks, profiles and anomaly reports for a directory of raw tables."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.cleaning.tables import cleaned_tables, open_cleaned
from marketmill.model import RESENT_ORDERS, TABLES, source_name
from marketmill.operators.cardinality import analyze_join_cardinality
from marketmill.operators.compare import compare_by_key
from marketmill.operators.frames import create_literal_df, union_all
from marketmill.operators.grouping import most_frequent
from marketmill.operators.ordering import top_n_rows
from marketmill.quality import anomalies, rulebook
from marketmill.quality.categories import (
    category_findings,
    group_spelling_variants,
    count_spellings,
)
from marketmill.quality.column_types import check_types, type_findings
from marketmill.quality.columns import ColumnSet
from marketmill.quality.findings import (
    FINDING_COLUMNS,
    FINDINGS_SCHEMA,
    find_violations,
    collect_violations,
)
from marketmill.quality.gates import FINDINGS, run_quality_gate
from marketmill.quality.outliers import (
    IQR_MULTIPLIER,
    approximate_fences,
    outlier_findings,
)
from marketmill.quality.profile import approximate_profile, profile
from marketmill.session import run_concurrently
from marketmill.sources.store import Store
from marketmill.sources.tables import (
    Tables,
    read_validated_raw_tables,
    read_raw_tables,
    read_table,
    read_tables_with_inferred_schema,
)

log = logging.getLogger(__name__)

TABLES_WITH_RESENT_ORDERS = (*TABLES, RESENT_ORDERS)


def raw_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gate on the raw export, persist the result and return its findings. Any error fails the gate."""
    return _gate_findings(
        read_validated_raw_tables(spark, data_dir),
        Store.at(spark, output_dir, "raw-gate"),
        cleaned=False,
    )


def clean_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gate on the cleaned tables and return its findings. Also checks two more keys and ZIP prefix formats."""
    tables = cleaned_tables(read_validated_raw_tables(spark, data_dir))
    return _gate_findings(
        tables, Store.at(spark, output_dir, "clean-gate"), cleaned=True
    )


def _gate_findings(tables: Tables, store: Store, cleaned: bool) -> DataFrame:
    result = run_quality_gate(tables, store, cleaned)
    if not result.passed:
        log.error("The gate has failed; its findings are in %s", store.folder.path)
    return result.findings.select(*FINDING_COLUMNS)


def exploratory_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all exploratory checks on the nine raw tables and persist one report with a message per finding."""
    raw = read_raw_tables(spark, data_dir)
    rules = [
        *rulebook.completeness_rules(),
        *rulebook.duplicate_row_rules(),
        *rulebook.CANDIDATE_KEY_RULES,
        *rulebook.PLAUSIBLE_RANGE_RULES,
        *rulebook.TIMESTAMP_ORDER_RULES,
        *rulebook.REFERENTIAL_COVERAGE_RULES,
    ]
    categorical_columns = ColumnSet(raw, rulebook.CATEGORICAL_COLUMNS)
    numeric_columns = ColumnSet(raw, rulebook.OUTLIER_COLUMNS)
    checks = {
        "rules": lambda: collect_violations(
            raw, [rule for rule in rules if rule.table in raw]
        ),
        "types": lambda: type_findings(
            read_tables_with_inferred_schema(spark, data_dir), rulebook.EXPECTED_TYPES
        ).collect(),
        "spellings": lambda: category_findings(
            categorical_columns, rulebook.ALLOWED_VALUES
        ).collect(),
        "outliers": lambda: outlier_findings(numeric_columns).collect(),
    }
    findings = chain.from_iterable(run_concurrently(spark, checks).values())
    report_rows = [
        [finding[name] for name in (*FINDING_COLUMNS, "message")]
        for finding in findings
    ]
    report = create_literal_df(spark, sorted(report_rows), FINDINGS_SCHEMA)
    return Store.at(spark, output_dir, "quality-report").replace({FINDINGS: report})[
        FINDINGS
    ]


def check_missing_values(
    spark: SparkSession, data_dir: str, above_percent: float = 0
) -> DataFrame:
    """Report raw columns whose percentage of null or NaN values exceeds `above_percent`."""
    violations = find_violations(
        read_raw_tables(spark, data_dir), rulebook.completeness_rules()
    )
    return violations.filter(
        F.col("finding_count") * 100 > F.col("row_count") * above_percent
    ).select(*FINDING_COLUMNS)


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw tables with exact duplicate rows. Counts exclude the first occurrence."""
    return find_violations(
        read_raw_tables(spark, data_dir), rulebook.duplicate_row_rules()
    ).select(*FINDING_COLUMNS)


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate keys with null or duplicate values."""
    raw = read_raw_tables(spark, data_dir, TABLES_WITH_RESENT_ORDERS)
    return find_violations(raw, rulebook.CANDIDATE_KEY_RULES).select(*FINDING_COLUMNS)


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with values outside their plausible range."""
    return find_violations(
        read_raw_tables(spark, data_dir), rulebook.PLAUSIBLE_RANGE_RULES
    ).select(*FINDING_COLUMNS)


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp column pairs that are out of order in some rows. Unparsable strings are skipped."""
    raw = read_raw_tables(spark, data_dir, TABLES_WITH_RESENT_ORDERS)
    return find_violations(raw, rulebook.TIMESTAMP_ORDER_RULES).select(*FINDING_COLUMNS)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table relationships with unmatched rows: orphan records and coverage gaps."""
    raw = read_raw_tables(spark, data_dir, TABLES_WITH_RESENT_ORDERS)
    return find_violations(raw, rulebook.REFERENTIAL_COVERAGE_RULES).select(
        *FINDING_COLUMNS, "parent_table"
    )


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact size of eight common left joins of raw tables, and whether each right side is a safe lookup."""
    raw = read_raw_tables(spark, data_dir, TABLES_WITH_RESENT_ORDERS)
    return union_all(
        analyze_join_cardinality(raw[left], left_key, raw[right], right_key).select(
            F.lit(source_name(left)).alias("left_table"),
            F.lit(source_name(right)).alias("right_table"),
            "*",
        )
        for left, left_key, right, right_key in rulebook.COMMON_JOINS
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored types of ZIP prefixes, timestamps and measures, and count the rows that would fail to cast."""
    tables = read_tables_with_inferred_schema(
        spark, data_dir, dict.fromkeys(table for table, _ in rulebook.EXPECTED_TYPES)
    )
    return check_types(tables, rulebook.EXPECTED_TYPES).drop("stored_type", "row_count")


def check_categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical columns with inconsistent spellings, and invalid order statuses."""
    columns = ColumnSet(
        read_raw_tables(spark, data_dir, TABLES_WITH_RESENT_ORDERS),
        rulebook.CATEGORICAL_COLUMNS,
    )
    return category_findings(columns, rulebook.ALLOWED_VALUES).drop("message")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that have multiple spellings, with the most frequent spelling and its row count."""
    columns = ColumnSet(read_raw_tables(spark, data_dir), rulebook.CATEGORICAL_COLUMNS)
    top_spelling_aggs = {
        "usual_spelling": most_frequent("spelling", "row_count"),
        "usual_rows": "max(row_count)",
    }
    return columns.with_names(
        group_spelling_variants(count_spellings(columns), **top_spelling_aggs)
    )


def check_outliers(
    spark: SparkSession, data_dir: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report outliers in amounts and weights, using IQR fences from exact quartiles."""
    return outlier_findings(
        ColumnSet(read_raw_tables(spark, data_dir), rulebook.OUTLIER_COLUMNS), factor
    ).drop("message")


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return approximate IQR fences for amounts and weights, with the exact count of values outside them."""
    return approximate_fences(
        ColumnSet(read_raw_tables(spark, data_dir), rulebook.OUTLIER_COLUMNS), factor
    )


def priciest_items(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-priced order items, to help assess whether price outliers are real sales."""
    priced_items = (
        read_table(spark, data_dir, "items")
        .filter("price IS NOT NULL")
        .drop("shipping_limit_date")
    )
    return top_n_rows(
        priced_items, [F.desc("price"), "order_id", "order_item_id"], count
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts, statistics and most frequent values for every column of the nine raw tables."""
    return profile(read_raw_tables(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for every column of the nine raw tables."""
    return approximate_profile(read_raw_tables(spark, data_dir))


def compare_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that are duplicated, missing, added or changed in the later export, with the changed columns."""
    exports = (read_table(spark, data_dir, name) for name in rulebook.ORDER_EXPORTS)
    differences = compare_by_key(*exports, ["order_id"]).filter("outcome != 'equal'")
    return differences.selectExpr(
        "order_id", "outcome", "after_rows AS resent_rows", "changed_columns"
    )


def date_gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders with out-of-order timestamps by anomaly, gap length and status."""
    return anomalies.bucket_timestamp_anomalies(open_cleaned(spark, data_dir)["orders"])


def status_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing approval, carrier and delivery timestamps by order status, with totals."""
    return anomalies.count_missing_timestamps_by_status(
        open_cleaned(spark, data_dir)["orders"]
    )


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment sequence numbers are not consecutive starting at 1."""
    return anomalies.find_payment_sequence_gaps(read_table(spark, data_dir, "payments"))


def doubtful_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no installments, no value or a placeholder type, along with their order status."""
    raw = read_raw_tables(spark, data_dir)
    return anomalies.doubtful_payments(raw["payments"], raw["orders"])


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate review IDs and orders with multiple reviews, and whether their scores conflict."""
    return anomalies.find_duplicate_reviews(read_table(spark, data_dir, "reviews"))


def free_shipping_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sellers with zero-freight items, to distinguish free shipping policies from data errors."""
    return anomalies.summarize_free_shipping(read_table(spark, data_dir, "items"))
