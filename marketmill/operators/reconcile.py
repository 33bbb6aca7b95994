"""Reconciliation of derived tables against their sources using control totals."""

from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession

from marketmill.errors import DataError
from marketmill.functions.numbers import as_money
from marketmill.functions.sql import Sql, literal, named
from marketmill.operators.frames import create_literal_df, union_all
from marketmill.sources.tables import Tables

REPORT_SCHEMA = (
    "check_name string, actual decimal(18,2), expected decimal(18,2), passed boolean"
)


@dataclass(frozen=True)
class Total:
    """An aggregate over an entire table."""

    table: str
    aggregate: Sql = "count(*)"


Totals = Mapping[Total, Decimal | None]


@dataclass(frozen=True)
class Check:
    """Two totals that must match within `tolerance`. A null total matches only another null."""

    name: str
    actual: Total
    expected: Total
    tolerance: Decimal = Decimal(0)

    def passes(self, actual: Decimal | None, expected: Decimal | None) -> bool:
        if actual is None or expected is None:
            return actual is expected
        return abs(actual - expected) <= self.tolerance


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation results: a report with one row per check, and a message for each failed check."""

    report: DataFrame
    failures: Sequence[str]

    def enforce(self) -> None:
        if self.failures:
            raise DataError(f"Reconciliation failed: {'; '.join(self.failures)}")


class TotalsObserver:
    """Collects the totals required by `checks` as a side effect of an action that fully scans `tables`.

    Totals must not use DISTINCT aggregates, which Spark cannot observe.
    """

    def __init__(self, tables: Tables, checks: Sequence[Check]):
        self._wanted = {
            table: totals
            for table, totals in _group_totals_by_table(checks).items()
            if table in tables
        }
        self._observations = {table: Observation() for table in self._wanted}
        self.tables = dict(tables)
        for table, totals in self._wanted.items():
            aggs = named(
                **{
                    f"total_{i}": as_money(total.aggregate)
                    for i, total in enumerate(totals)
                }
            )
            self.tables[table] = tables[table].observe(self._observations[table], *aggs)

    def result(self) -> Totals:
        """Block until the action on `tables` finishes, then return the observed totals."""
        total_values = {}
        for table, totals in self._wanted.items():
            metrics = self._observations[table].get
            total_values |= {
                total: metrics[f"total_{i}"] for i, total in enumerate(totals)
            }
        return total_values


def reconcile(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[Check],
    precomputed: Totals | None = None,
) -> Reconciliation:
    """Evaluate all checks, computing any totals not in `precomputed` with one single-row aggregation per table."""
    total_values = dict(precomputed or {})
    pending_totals = _group_totals_by_table(checks, without=total_values)

    def aggregate_totals(table: str) -> DataFrame:
        aggs = ", ".join(as_money(total.aggregate) for total in pending_totals[table])
        return tables[table].selectExpr(
            f"{literal(table)} AS name", f"array({aggs}) AS totals"
        )

    computed = (
        union_all(map(aggregate_totals, pending_totals)).collect()
        if pending_totals
        else []
    )
    total_values |= {
        total: value
        for name, values in computed
        for total, value in zip(pending_totals[name], values, strict=True)
    }
    report_rows = []
    for check in checks:
        actual, expected = total_values[check.actual], total_values[check.expected]
        report_rows.append(
            (check.name, actual, expected, check.passes(actual, expected))
        )
    failures = [
        f"{name} is {actual}, not {expected}"
        for name, actual, expected, passed in report_rows
        if not passed
    ]
    return Reconciliation(
        create_literal_df(spark, report_rows, REPORT_SCHEMA), failures
    )


def _group_totals_by_table(
    checks: Sequence[Check], without: Container[Total] = ()
) -> dict[str, list[Total]]:
    totals_by_table = defaultdict(list)
    for total in dict.fromkeys(
        total for check in checks for total in (check.actual, check.expected)
    ):
        if total not in without:
            totals_by_table[total.table].append(total)
    return totals_by_table
