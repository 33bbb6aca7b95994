"""Load CSV deliveries from many small shops in a single job, accepting or rejecting each one atomically.

Every delivery goes through the batch steps: type casting, the raw quality gate, cleaning and the clean quality
gate. Each step runs once across all deliveries, with the delivery id included in every key, so the number of
Spark jobs is independent of the number of deliveries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from marketmill.cleaning.tables import cleaned_tables_by_export
from marketmill.functions.csv_text import parse_exact_number
from marketmill.functions.numbers import count_sum, money_sum
from marketmill.functions.sql import Sql, literal, named, with_named
from marketmill.model import CLEAN_SCHEMAS, RAW_SCHEMAS, TABLES, TEXT
from marketmill.operators.frames import union_all
from marketmill.operators.joins import lookup_join
from marketmill.quality import rulebook
from marketmill.quality.findings import find_violations
from marketmill.quality.rules import ERROR, RowRule, Rule
from marketmill.session import run_concurrently
from marketmill.sources.deliveries import (
    HEADER,
    check_deliveries,
    read_records,
    split_into_records,
)
from marketmill.sources.scratch import materialize
from marketmill.sources.store import Store
from marketmill.sources.tables import LazyTables, Tables

DELIVERY_ID = "delivery_id"
OUTCOMES, REFUSALS = "outcomes", "refusals"

# Rejection reasons in priority order. A delivery is assigned the first one that applies.
REJECTION_REASONS = ("files", "schema", "raw_gate", "time", "clean_gate")

_NUMERIC_CAST_RULES = [
    RowRule(
        name,
        "schema",
        "all",
        ERROR,
        "hold a number that does not fit its column",
        "has_bad_value",
    )
    for name in TABLES
]


def load_deliveries(files: DataFrame, store: Store) -> Tables:
    """Incrementally load new deliveries and return all tables in the store.

    These are the nine cleaned tables with a `delivery_id`, each delivery's outcome, and the error messages for
    each rejection. A rejected delivery writes no data rows; the shop must resubmit it under a new id.
    """
    base_version = store.current()
    if base_version.number:
        files = files.join(store.published()[OUTCOMES], DELIVERY_ID, "left_anti")
        if files.isEmpty():
            return store.published()
    raw, errors = _read_and_validate(files)
    deliveries = files.select(DELIVERY_ID).distinct()
    valid_deliveries = materialize(deliveries.join(errors, DELIVERY_ID, "left_anti"))
    clean = _materialize_tables(
        cleaned_tables_by_export(
            _filter_by_deliveries(raw, valid_deliveries), valid_deliveries
        )
    )
    errors = errors.unionByName(
        _find_errors(clean, rulebook.gate_rules(cleaned=True), "'clean_gate'")
    )

    priority = (
        f"array_position(array({', '.join(map(literal, REJECTION_REASONS))}), outcome)"
    )
    rejections = errors.groupBy(DELIVERY_ID).agg(
        *named(outcome=f"min_by(outcome, {priority})")
    )
    with store.draft() as draft:
        outcomes = draft.write_one(
            OUTCOMES, deliveries.join(rejections, DELIVERY_ID, "left").fillna("loaded")
        )
        loaded = _filter_by_deliveries(clean, outcomes.filter("outcome = 'loaded'"))
        tables = {
            name: loaded[name].select(DELIVERY_ID, *CLEAN_SCHEMAS[name].names)
            for name in TABLES
        }
        draft.write(
            {
                **tables,
                REFUSALS: errors.join(outcomes, [DELIVERY_ID, "outcome"], "left_semi"),
            }
        )
    store.publish(
        {
            name: [*base_version.tables.get(name, ()), *parts]
            for name, parts in draft.parts.items()
        },
        base_version,
    )
    return store.published()


def summarize_deliveries(tables: Tables) -> DataFrame:
    """Return each delivery's outcome with its stored row counts and monetary totals."""
    count_sources = {
        "order_count": "orders",
        "item_count": "items",
        "review_count": "reviews",
        "zip_count": "geolocation",
    }
    count_dfs = [
        with_named(tables[table], **{name: "1"})
        for name, table in count_sources.items()
    ]
    combined = union_all(
        [tables[OUTCOMES], *count_dfs, tables["payments"]], fill_missing=True
    )
    return combined.groupBy(DELIVERY_ID).agg(
        *named(
            outcome="max(outcome)",
            **{name: count_sum(name) for name in count_sources},
            item_revenue=money_sum("price"),
            payments=money_sum("payment_value"),
        )
    )


def _read_and_validate(files: DataFrame) -> tuple[Tables, DataFrame]:
    """Return the typed rows of all readable files and every error detectable before cleaning."""
    expected = files.filter(files["file_name"].isin([f"{name}.csv" for name in TABLES]))
    readable = (
        split_into_records(expected)
        .filter("fault IS NULL")
        .select(DELIVERY_ID, "records", "fault", "file_name")
    )
    file_records = materialize(readable, "file_name")
    by_table = {
        name: file_records.filter(f"file_name = '{name}.csv'") for name in TABLES
    }
    raw = _materialize_tables(
        {
            name: read_records(by_table[name], RAW_SCHEMAS[name], _strict_cast)
            for name in TABLES
        }
    )

    def find_missing_columns(name: str) -> DataFrame:
        missing = f"explode(array_except(array({', '.join(map(literal, RAW_SCHEMAS[name].names))}), {HEADER}))"
        message = "concat(file_name, ' lacks the column ', absent)"
        return with_named(by_table[name], absent=missing).select(
            DELIVERY_ID, *named(outcome="'schema'", message=message)
        )

    unreadable = check_deliveries(files).filter("fault IS NOT NULL")
    rules = [
        *_NUMERIC_CAST_RULES,
        *rulebook.gate_rules(cleaned=False),
        *rulebook.timestamp_format_rules(),
    ]
    errors = [
        unreadable.select(
            DELIVERY_ID,
            *named(outcome="'files'", message="concat(dataset, '.csv ', fault)"),
        ),
        *map(find_missing_columns, TABLES),
        _find_errors(
            raw,
            rules,
            "decode(check_name, 'schema', 'schema', 'unparsable_time', 'time', 'raw_gate')",
        ),
    ]
    typed = {
        name: raw[name].select(DELIVERY_ID, *RAW_SCHEMAS[name].names) for name in TABLES
    }
    return typed, materialize(union_all(errors))


def _strict_cast(text: Sql, kind: DataType) -> Sql:
    return text if kind == TEXT else parse_exact_number(text, kind)


def _find_errors(tables: Tables, rules: Sequence[Rule], outcome: Sql) -> DataFrame:
    violations = find_violations(
        tables, [rule for rule in rules if rule.severity == ERROR], [DELIVERY_ID]
    )
    return materialize(
        violations.select(DELIVERY_ID, *named(outcome=outcome), "message")
    )


def _filter_by_deliveries(tables: Tables, deliveries: DataFrame) -> Tables:
    return LazyTables(
        tables,
        lambda name: lookup_join(
            tables[name], deliveries.select(DELIVERY_ID), DELIVERY_ID, "left_semi"
        ),
    )


def _materialize_tables(tables: Tables) -> Tables:
    def materialize_table(name: str) -> DataFrame:
        return materialize(tables[name])

    return run_concurrently(
        tables["orders"].sparkSession,
        {name: partial(materialize_table, name) for name in tables},
    )
