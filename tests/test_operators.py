import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmill.errors import DataError, SourceError
from marketmill.operators.compare import Tolerance, compare_by_key, find_unmatched_keys
from marketmill.operators.fingerprint import fingerprint
from marketmill.operators.frames import create_literal_df
from marketmill.operators.histogram import histogram
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import add_row_numbers, add_running_sums
from marketmill.operators.quantiles import describe, exact_medians, value_counts
from marketmill.operators.reconcile import Check, Total, reconcile
from marketmill.operators.slices import GROUP_LIMIT_SETTING
from marketmill.session import session_settings
from tests.support import collect_by_key, rows


@pytest.fixture(params=["40", "100000"], ids=["crowded", "ordinary"])
def group_limit(request, spark):
    with session_settings(spark, {GROUP_LIMIT_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def samples() -> dict:
    """Return sample values by group: a large skewed group, a large null-key group and two small groups."""
    rng = random.Random(1)
    return {
        "hot": [7.5] * 300 + [rng.uniform(-50, 50) for _ in range(600)],
        None: [1e9 + rng.random() for _ in range(101)],
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    records = [(group, value) for group, values in samples.items() for value in values]
    return create_literal_df(spark, records, "g string, value double")


def test_statistics_are_exact(sample_rows, samples, group_limit):
    actual = collect_by_key(describe(value_counts(sample_rows, ["g"]), ["g"]), "g")
    for group, values in samples.items():
        row = actual[group]
        assert (row.value_count, row.negative_count) == (
            len(values),
            sum(value < 0 for value in values),
        )
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert [
            row.min_value,
            row.q1,
            row.median,
            row.q3,
            row.max_value,
        ] == pytest.approx(quantiles, rel=1e-15)
        assert row.mean == pytest.approx(np.mean(values), rel=1e-12)
        assert row.std_dev == (
            pytest.approx(np.std(values, ddof=1), rel=1e-9) if len(values) > 1 else None
        )


def test_medians_are_exact_per_group_and_column(sample_rows, samples, group_limit):
    actual = collect_by_key(
        exact_medians(
            sample_rows.selectExpr("*", "abs(value) AS size"), ["g"], ["value", "size"]
        ),
        "g",
    )
    expected = {
        group: (group, np.median(values), np.median(np.abs(values)))
        for group, values in samples.items()
    }
    assert {group: tuple(row) for group, row in actual.items()} == expected


def test_running_sums_continue_across_nulls_and_slice_boundaries(spark, group_limit):
    rng = random.Random(2)
    records = [
        (
            rng.choice(["hot", "hot", None, str(step % 50)]),
            step,
            rng.choice([None, step]) if step > 200 else None,
        )
        for step in range(700)
    ]
    amounts_by_group, expected = defaultdict(list), {}
    for group, step, amount in records:
        amounts_by_group[group].append(amount)
        non_null_amounts = [
            value for value in amounts_by_group[group] if value is not None
        ]
        expected[step] = (
            len(amounts_by_group[group]),
            sum(non_null_amounts) if non_null_amounts else None,
        )
    rng.shuffle(records)
    df = create_literal_df(spark, records, "g string, step int, amount int")
    actual = collect_by_key(
        add_running_sums(df, ["g"], ["step"], {"number": "1", "total": "amount"}),
        "step",
    )
    assert {step: (row.number, row.total) for step, row in actual.items()} == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("md5(string(id)) AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, [F.desc("text")], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert [number for _, number in rows(numbered_df)] == list(range(3000, 0, -1))


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_literal_df(
        spark, [(None, "x"), ("", "empty"), ("a", "y")], "key string, found string"
    )
    assert rows(lookup_join(df.select("key"), df, "key")) == [
        ("", "empty"),
        ("a", "y"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-3, -1, 0, 6, None], [(1, -3.0, 0.0, 2), (2, 0.0, 3.0, 1), (3, 3.0, 6.0, 1)]),
        ([4, 4], [(1, 4.0, 4.0, 2)]),
        ([None], []),
    ],
)
def test_histogram_edges(spark, values, expected):
    assert (
        rows(histogram(create_literal_df(spark, zip(values), "n bigint"), "n", 3))
        == expected
    )


def test_fingerprint_ignores_ordering_but_detects_content_changes(spark):
    def fingerprint_rows(*records, schema="a string, b string"):
        return fingerprint(create_literal_df(spark, records, schema).repartition(2))

    first, second = ("x", None), ("yz", "")
    assert (
        fingerprint_rows(first, second)
        == fingerprint_rows(second, first)
        == fingerprint_rows(first[::-1], second[::-1], schema="b string, a string")
    )
    variants = [(None, "x"), ("x", ""), ("X", None), ("x ", None)]
    fingerprints = [
        fingerprint_rows(first, second),
        fingerprint_rows(first, second, second, second),
        fingerprint_rows(first, ("y", "z")),
        fingerprint_rows(),
        fingerprint_rows(first, first),
    ]
    fingerprints += [fingerprint_rows(variant, second) for variant in variants]
    assert len({result.digest for result in fingerprints}) == len(fingerprints)


def test_compare_by_key_detects_null_changes_and_applies_tolerance(spark):
    schema = "id int, x double, text string"
    before_df = create_literal_df(
        spark, [(1, 1.0, None), (2, 1.0, ""), (3, 1.0, "a"), (4, 0.0, "a")], schema
    )
    after_df = create_literal_df(
        spark,
        [(1, 1 + 1e-10, None), (2, None, None), (3, 1.1, "a"), (5, 0.0, "a")],
        schema,
    )
    diff_df = compare_by_key(
        before_df, after_df, ["id"], Tolerance(absolute=1e-8)
    ).select("id", "outcome", "changed_columns")
    assert rows(diff_df) == [
        (1, "equal", []),
        (2, "changed", ["text", "x"]),
        (3, "changed", ["x"]),
        (4, "removed", []),
        (5, "added", []),
    ]
    assert rows(find_unmatched_keys(before_df, after_df, ["id"])) == [(4,), (5,)]
    with pytest.raises(SourceError, match="text"):
        compare_by_key(before_df, after_df.drop("text"), ["id"])


def test_null_total_reconciles_only_with_null(spark):
    tables = {
        "t": create_literal_df(
            spark,
            [(Decimal("0.01"), None)],
            "cent decimal(18,2), unknown decimal(18,2)",
        )
    }
    cent_total, zero_total, null_total = (
        Total("t", f"sum({value})") for value in ("cent", "0", "unknown")
    )
    checks = [
        Check("a", null_total, null_total),
        Check("b", null_total, zero_total),
        Check("c", cent_total, zero_total),
        Check("d", cent_total, zero_total, Decimal("0.01")),
    ]
    result = reconcile(spark, tables, checks)
    assert [row[-1] for row in rows(result.report)] == [True, False, False, True]
    with pytest.raises(DataError, match="c is 0.01, not 0.00"):
        result.enforce()
