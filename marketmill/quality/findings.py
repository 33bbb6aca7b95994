"""Evaluate many validation rules in few passes over the data.

All rules on the same key, such as the order id, share one key-count aggregation: the number of rows in
each table for each key value. Duplicates and orphans in any direction are derived from these counts. No
join is needed, and partial aggregation reduces a hot key to one row per task before the shuffle.

All row rules for a table share one scan. If a key-count aggregation or duplicate-row check already reads
the table, they are evaluated in that pass.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketmill.errors import DataError
from marketmill.functions.numbers import count_sum, nan_to_null, percent
from marketmill.functions.sql import (
    Sql,
    explode_records,
    identifier,
    literal,
    named,
    with_named,
)
from marketmill.model import source_name
from marketmill.operators.frames import union_all
from marketmill.operators.slices import may_be_skewed
from marketmill.quality.rules import (
    DUPLICATES,
    ERROR,
    UNIQUE_VALUES,
    Key,
    KeyRule,
    RowRule,
    Rule,
)
from marketmill.session import run_concurrently
from marketmill.sources.tables import LazyTables, Tables

FINDING_COLUMNS = (
    "table_name",
    "check_name",
    "column_name",
    "finding_count",
    "percent",
    "severity",
)
FINDINGS_SCHEMA = (
    "table_name string, check_name string, column_name string, finding_count bigint, percent decimal(5,2),"
    " severity string, message string"
)

# In key counts, this prefix plus an index identifies a row rule. Real keys that start with it are escaped by
# doubling the prefix, to avoid collisions.
_VIOLATION_MARKER = "#"


def count_violations(
    tables: Tables, rules: Iterable[Rule], within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule, passed or failed, with `FINDING_COLUMNS`, `message`, `parent_table` and `row_count`.

    If `within` is given, rows are grouped by those columns and each group is validated as a separate export.
    """
    counts = union_all(
        build() for build in _plan_validation_passes(tables, rules, within)
    )
    return as_findings(counts, "parent_table", "row_count", *within)


def find_violations(
    tables: Tables, rules: Iterable[Rule], within: Sequence[str] = ()
) -> DataFrame:
    """Like `count_violations`, but return only rules with at least one violation."""
    return count_violations(tables, rules, within).filter("finding_count > 0")


def collect_violations(tables: Tables, rules: Sequence[Rule]) -> list[Row]:
    """Collect the findings to the driver, at most one per rule, so the caller can act on them.

    A table with a unique key has no duplicate rows. The duplicate-row check shuffles whole rows, so it is
    deferred until the table's uniqueness rules have run, and skipped if any of them passes.
    """
    uniqueness_rules = [rule for rule in rules if rule.check == UNIQUE_VALUES]
    deferred_rules = [
        rule
        for rule in rules
        if rule.check == DUPLICATES
        and any(key_rule.table == rule.table for key_rule in uniqueness_rules)
    ]
    findings = _collect_concurrently(
        tables, [rule for rule in rules if rule not in deferred_rules]
    )
    non_unique_keys = {
        (row.table_name, row.column_name)
        for row in findings
        if row.check_name == UNIQUE_VALUES
    }
    unique_key_tables = {
        key_rule.table
        for key_rule in uniqueness_rules
        if (source_name(key_rule.table), key_rule.column) not in non_unique_keys
    }
    return findings + _collect_concurrently(
        tables, [rule for rule in deferred_rules if rule.table not in unique_key_tables]
    )


def raise_on_errors(findings: Iterable[Row]) -> None:
    """Raise a single `DataError` listing all violations with severity 'error', if there are any."""
    if errors := [
        finding.message
        for finding in findings
        if finding.severity == ERROR and finding.finding_count
    ]:
        raise DataError("; ".join(sorted(errors)))


def enforce_rules(tables: Tables, rules: Sequence[Rule]) -> None:
    """Raise if the tables violate any rule with severity 'error'."""
    raise_on_errors(collect_violations(tables, rules))


def as_findings(counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert counts to the findings schema. The input must include the table's `row_count` and the rule's `problem`."""
    message = """concat(table_name, ' (', column_name, '), ', check_name, ': ',
                        finding_count, ' of ', row_count, ' rows ', problem)"""
    findings = with_named(
        counts, percent=percent("finding_count", "row_count"), message=message
    )
    return findings.select(*FINDING_COLUMNS, "message", *extra_columns)


def _collect_concurrently(tables: Tables, rules: Sequence[Rule]) -> list[Row]:
    if not rules:
        return []

    def collect_findings(build: Callable[[], DataFrame]) -> list[Row]:
        return as_findings(build().filter("finding_count > 0")).collect()

    def check_uniqueness(rule: KeyRule) -> list[Row]:
        may_have_duplicates = may_be_skewed(
            nan_to_null(tables[rule.table]), rule.key.columns, limit=1
        )
        return (
            collect_findings(*_plan_validation_passes(tables, [rule]))
            if may_have_duplicates
            else []
        )

    # No foreign key rule shares a composite key's aggregation, so run it only if there are duplicate key hashes.
    composite_key_rules = [
        rule
        for rule in rules
        if rule.check == UNIQUE_VALUES and len(rule.key.columns) > 1
    ]
    passes = _plan_validation_passes(
        tables, [rule for rule in rules if rule not in composite_key_rules]
    )
    checks = [
        *(partial(collect_findings, build) for build in passes),
        *(partial(check_uniqueness, rule) for rule in composite_key_rules),
    ]
    jobs = {str(index): check for index, check in enumerate(checks)}
    return [
        row
        for findings in run_concurrently(
            tables[rules[0].table].sparkSession, jobs
        ).values()
        for row in findings
    ]


def _plan_validation_passes(
    tables: Tables, rules: Iterable[Rule], within: Sequence[str] = ()
) -> list[Callable[[], DataFrame]]:
    """Return a builder per scan and key-count aggregation. Row rules reuse a pass over their table where possible."""
    normalised_tables = LazyTables(tables, lambda name: nan_to_null(tables[name]))
    rules, rules_by_pass = list(rules), defaultdict(list)
    for rule in (rule for rule in rules if isinstance(rule, KeyRule)):
        is_full_row_check = rule.check == DUPLICATES and {
            *within,
            *rule.key.columns,
        } == set(tables[rule.table].columns)
        rules_by_pass[
            (
                (_count_row_violations, rule.table)
                if is_full_row_check
                else (_count_key_violations, (rule.parent or rule.key).columns)
            )
        ].append(rule)

    pass_by_table = {}
    for (count_fn, target), pass_rules in rules_by_pass.items():
        if count_fn is _count_row_violations:
            pass_by_table[target] = count_fn, target
        # Markers are strings, so the keys must be too. With `within`, a key-count aggregation would report
        # row rules even for exports with no rows in the rule's table.
        elif not within and all(
            _is_string_key(tables, key) for key in _distinct_keys(pass_rules)
        ):
            pass_by_table = {
                key.table: (count_fn, target) for key in _distinct_keys(pass_rules)
            } | pass_by_table
    for rule in (rule for rule in rules if isinstance(rule, RowRule)):
        rules_by_pass[
            pass_by_table.get(rule.table, (_count_row_violations, rule.table))
        ].append(rule)
    return [
        partial(count_fn, normalised_tables, pass_rules, within)
        for (count_fn, _), pass_rules in rules_by_pass.items()
    ]


def _distinct_keys(rules: Iterable[Rule]) -> list[Key]:
    pairs = ((rule.key, rule.parent) for rule in rules if isinstance(rule, KeyRule))
    return list(dict.fromkeys(key for pair in pairs for key in pair if key))


def _is_string_key(tables: Tables, key: Key) -> bool:
    types = dict(tables[key.table].dtypes)
    return [types.get(column) for column in key.columns] == ["string"]


def _count_row_violations(
    tables: Tables, rules: Sequence[Rule], within: Sequence[str]
) -> DataFrame:
    """Count row rule violations in one table.

    When also checking for duplicates, each distinct row is evaluated once and weighted by its occurrence count.
    """
    df, weight = tables[rules[0].table], "1"
    if any(isinstance(rule, KeyRule) for rule in rules):
        df, weight = (
            df.groupBy(*map(identifier, df.columns)).agg(*named(_copies="count(*)")),
            "_copies",
        )

    def build_result_exprs(rule: Rule) -> dict[str, Sql]:
        violations = (
            f"IF({rule.broken}, {weight}, 0)"
            if isinstance(rule, RowRule)
            else f"{weight} - 1"
        )
        return _rule_result_exprs(rule, count_sum(violations), count_sum(weight))

    return df.groupBy(*within).agg(
        F.expr(explode_records(map(build_result_exprs, rules)))
    )


def _count_key_violations(
    tables: Tables, rules: Sequence[Rule], within: Sequence[str]
) -> DataFrame:
    """Count violations of rules that share a key, and of row rules on the tables they scan.

    A row that violates a row rule is counted an extra time, with that rule's marker in place of its key.
    """
    keys = _distinct_keys(rules)
    count_columns = {key: f"rows_{index}" for index, key in enumerate(keys)}
    value_columns = [f"value_{index}" for index in range(len(keys[0].columns))]
    markers = {
        rule: literal(f"{_VIOLATION_MARKER}{index}")
        for index, rule in enumerate(rules)
        if isinstance(rule, RowRule)
    }
    key_by_table = {key.table: key for key in keys}

    def select_key_values(index: int, key: Key) -> DataFrame:
        df = tables[key.table]
        if markers:
            df = _with_violation_markers(
                df,
                key,
                {
                    rule: marker
                    for rule, marker in markers.items()
                    if key_by_table[rule.table] == key
                },
            )
        key_exprs = {
            alias: identifier(column)
            for alias, column in zip(value_columns, key.columns, strict=True)
        }
        return df.select(*named(**key_exprs, source=str(index)), *within)

    key_values = union_all(
        select_key_values(index, key) for index, key in enumerate(keys)
    )
    key_counts = key_values.groupBy(*within, *value_columns).agg(
        *named(
            **{
                column: f"count_if(source = {index})"
                for index, column in enumerate(count_columns.values())
            }
        )
    )
    key_counts = with_named(
        key_counts,
        is_mark=f"value_0 IN ({', '.join(markers.values())})" if markers else "false",
    )
    row_count_exprs = {
        key: f"IF(is_mark, 0, {column})" for key, column in count_columns.items()
    }

    def build_result_exprs(rule: Rule) -> dict[str, Sql]:
        if isinstance(rule, RowRule):
            key = key_by_table[rule.table]
            violations = (
                f"IF(is_mark AND value_0 = {markers[rule]}, {count_columns[key]}, 0)"
            )
            return _rule_result_exprs(
                rule, count_sum(violations), count_sum(row_count_exprs[key])
            )
        row_count = row_count_exprs[rule.key]
        if rule.parent is None:
            return _rule_result_exprs(
                rule, count_sum(f"greatest({row_count} - 1, 0)"), count_sum(row_count)
            )
        orphans = f"IF({count_columns[rule.parent]} = 0 AND value_0 IS NOT NULL, {row_count}, 0)"
        return _rule_result_exprs(
            rule,
            count_sum(orphans),
            count_sum(row_count),
            source_name(rule.parent.table),
        )

    return key_counts.groupBy(*within).agg(
        F.expr(explode_records(map(build_result_exprs, rules)))
    )


def _with_violation_markers(
    df: DataFrame, key: Key, markers: Mapping[RowRule, Sql]
) -> DataFrame:
    """Explode the key column into each row's escaped key value plus a marker for every rule the row violates."""
    (column,) = map(identifier, key.columns)
    escaped_key = f"IF(startswith({column}, '{_VIOLATION_MARKER}'), concat('{_VIOLATION_MARKER}', {column}), {column})"
    entries = ", ".join(
        [
            escaped_key,
            *(f"IF({rule.broken}, {marker}, NULL)" for rule, marker in markers.items()),
        ]
    )
    exploded = df.selectExpr(f"posexplode(array({entries})) AS (_place, {column})")
    return exploded.filter(f"_place = 0 OR {column} IS NOT NULL").drop("_place")


def _rule_result_exprs(
    rule: Rule, violation_count: Sql, row_count: Sql, parent_table: str | None = None
) -> dict[str, Sql]:
    return {
        "table_name": literal(source_name(rule.table)),
        "check_name": literal(rule.check),
        "column_name": literal(rule.column),
        "severity": literal(rule.severity),
        "problem": literal(rule.problem),
        "parent_table": literal(parent_table),
        "finding_count": violation_count,
        "row_count": row_count,
    }
