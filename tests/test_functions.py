import json
import unicodedata
import uuid
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from marketmill.functions import json_text, numbers, times
from marketmill.functions.sql import literal, with_pushdown_barrier, with_named
from marketmill.functions.text import normalise_text, pad_zip
from marketmill.operators.frames import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each input in a Spark task, not in the optimiser."""

    def evaluate_expression(
        expression: str, inputs: list, schema: str = "x string"
    ) -> list:
        records = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = create_literal_df(spark, records, schema).coalesce(1)
        return [value for (value,) in df.selectExpr(expression).collect()]

    return evaluate_expression


def folded(text: str) -> str:
    return "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", text.strip().lower()))
    )


def test_literal_preserves_special_characters(evaluate):
    text = 'it\'s \\n, "${spark.app.name}"\n😀'
    assert evaluate(literal(text), [""]) == [text]


def test_pad_zip_pads_without_truncating(evaluate):
    assert evaluate(pad_zip("x"), [0, 123, 123456, None], "x bigint") == [
        "00000",
        "00123",
        "123456",
        None,
    ]
    assert evaluate(pad_zip("x"), [-5, -12345], "x bigint") == ["-0005", "-12345"]


def test_normalise_text_matches_nfkd_ascii_folding_for_all_characters(evaluate):
    assigned_chars = "".join(
        c
        for c in map(chr, range(0x110000))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    )
    texts = [
        assigned_chars[start : start + 5000]
        for start in range(0, len(assigned_chars), 5000)
    ]
    texts += [
        "\u00a0 São\u00a0 Tomé\t",
        "Sa\u0303o",
        "d´Oeste´",
        "İ ﬁ ½ ™",
        "",
        " ",
        "中",
    ]
    assert evaluate(normalise_text("x"), [*texts, None]) == [*map(folded, texts), None]


def test_parse_time_accepts_only_valid_timestamps_in_export_format(evaluate):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-01-01",
        "2023-01-01T00:00:00",
    ]
    invalid += [
        "2023-01-01 00:00:00\n",
        " 2023-01-01 00:00:00",
        "2023-01-01 00:00:00Z",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    assert evaluate(times.parse_time("x"), invalid) == [None] * len(invalid)
    assert evaluate(times.parse_time("x"), ["2024-02-29 23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_elapsed_days_ignores_dst_transitions(evaluate):
    span = (datetime(2023, 3, 11, 12), datetime(2023, 3, 12, 12))
    assert evaluate(
        times.elapsed_days("a", "b"),
        [span, span[::-1]],
        "a timestamp_ntz, b timestamp_ntz",
    ) == [1, -1]


def test_iso_text_includes_fractional_seconds_only_when_nonzero(evaluate):
    timestamps = [
        datetime(2023, 1, 2, 3, 4, 5),
        datetime(2023, 1, 2, 3, 4, 5, 120_000),
        datetime(987, 1, 1),
    ]
    assert evaluate(times.iso_text("x"), timestamps, "x timestamp_ntz") == [
        ts.isoformat() for ts in timestamps
    ]


def test_percent_rounds_half_to_even(evaluate):
    cases = [(count, total) for total in (3, 800, 4000) for count in range(4)] + [
        (10**12 + 1, 8 * 10**14)
    ]
    expected = [
        (Decimal(100 * count) / total).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for count, total in cases
    ]
    assert (
        evaluate(numbers.percent("n", "total"), cases, "n bigint, total bigint")
        == expected
    )


def test_great_circle_km_matches_quarter_equator_distance(evaluate):
    assert evaluate(numbers.great_circle_km("0", "0", "0", "90"), [""]) == [
        pytest.approx(10007.54, abs=0.01)
    ]


def test_json_string_escaping_matches_stdlib(evaluate):
    texts = [
        "plain/id",
        "",
        "".join(map(chr, range(0x180))),
        "😀\u2028\uffff",
        "\\u00E9 $0",
    ]
    assert evaluate(json_text.json_string("x"), texts) == list(map(json.dumps, texts))


def test_uuid5_matches_stdlib(evaluate):
    names = [f"name é {number}" for number in range(80)]
    uuid_expr = json_text.uuid5(json_text.uuid5_digest(uuid.NAMESPACE_URL, "x"))
    assert evaluate(uuid_expr, names) == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names
    ]


def test_pushdown_barrier_prevents_filter_from_duplicating_expression(spark):
    hashed_df = with_pushdown_barrier(
        with_named(spark.range(5), digest="sha1(string(id))"), ["digest"]
    )
    plan = (
        hashed_df.filter("digest > '1' AND digest < 'f'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("sha1(") == 1
