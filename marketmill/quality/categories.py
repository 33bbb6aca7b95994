"""Check categorical columns for spelling variants and values outside an allowed list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketmill.functions.sql import (
    any_of,
    identifier,
    is_one_of,
    literal,
    named,
    with_named,
)
from marketmill.functions.text import normalise_text
from marketmill.operators.grouping import top_n_per_key
from marketmill.quality.columns import COLUMN_ID, ColumnSet
from marketmill.quality.findings import as_findings
from marketmill.quality.rules import ERROR, WARNING
from marketmill.sources.scratch import materialize

MAX_EXAMPLES = 5


def category_findings(
    columns: ColumnSet, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return findings with `value_count` and `examples`. `allowed_values` is keyed by column name and may omit columns."""
    spellings = materialize(count_spellings(columns))
    violations = _find_inconsistent_spellings(spellings).unionByName(
        _find_disallowed_values(spellings, columns, allowed_values),
        allowMissingColumns=True,
    )
    row_counts = spellings.groupBy(COLUMN_ID).agg(*named(row_count="sum(row_count)"))
    return as_findings(
        columns.with_names(violations.join(row_counts, COLUMN_ID)),
        "value_count",
        "examples",
    )


def count_spellings(columns: ColumnSet) -> DataFrame:
    """Count rows per column and spelling. Aggregating first means each spelling is normalised only once."""
    unpivoted = columns.cells(
        lambda field: {"spelling": f"CAST({identifier(field.name)} AS string)"}
    )
    return unpivoted.groupBy(COLUMN_ID, "spelling").agg(*named(row_count="count(*)"))


def group_spelling_variants(spellings: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row per column and normalised value that has multiple spellings, including any `extra_aggs`."""
    normalised = with_named(
        spellings.filter("spelling IS NOT NULL"),
        folded_value=normalise_text("spelling"),
    )
    agg_exprs = named(
        spelling_count="count(*)", row_count="sum(row_count)", **extra_aggs
    )
    return (
        normalised.groupBy(COLUMN_ID, "folded_value")
        .agg(*agg_exprs)
        .filter("spelling_count > 1")
    )


def _find_inconsistent_spellings(spellings: DataFrame) -> DataFrame:
    agg_exprs = named(
        check_name="'inconsistent_category'",
        severity=literal(WARNING),
        problem="concat('hold one of ', count(*), ' values that are spelt in several ways')",
        finding_count="sum(row_count)",
        value_count="count(*)",
    )
    return group_spelling_variants(spellings).groupBy(COLUMN_ID).agg(*agg_exprs)


def _find_disallowed_values(
    spellings: DataFrame,
    columns: ColumnSet,
    allowed_values: Mapping[str, Sequence[str]],
) -> DataFrame:
    disallowed = spellings.filter(
        any_of(
            f"{COLUMN_ID} = {column_id} AND NOT {is_one_of('spelling', allowed_values[field.name])}"
            for column_id, (_, field) in enumerate(columns.fields)
            if field.name in allowed_values
        )
    )
    totals = disallowed.groupBy(COLUMN_ID).agg(
        *named(finding_count="sum(row_count)", value_count="count(*)")
    )
    example_rows = top_n_per_key(disallowed, [COLUMN_ID], "spelling", MAX_EXAMPLES)
    examples = example_rows.groupBy(COLUMN_ID).agg(
        *named(examples="sort_array(collect_list(spelling))")
    )
    return with_named(
        totals.join(examples, COLUMN_ID),
        check_name="'invalid_category'",
        severity=literal(ERROR),
        problem="concat('hold a value that is not allowed, such as ', to_json(examples))",
    )
