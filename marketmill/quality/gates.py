"""Data quality gates that run before and after cleaning in a batch run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from marketmill.errors import DataError
from marketmill.model import CLEAN_SCHEMAS, RAW_SCHEMAS
from marketmill.operators.frames import create_literal_df
from marketmill.quality import rulebook
from marketmill.quality.findings import (
    FINDINGS_SCHEMA,
    collect_violations,
    raise_on_errors,
)
from marketmill.quality.rules import ERROR, Rule
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables, validate_schemas

FINDINGS, DEFERRED = "findings", "deferred"


@dataclass(frozen=True)
class GateResult:
    """The persisted findings of a quality gate. `passed` is true if and only if none has error severity."""

    findings: DataFrame
    passed: bool

    def enforce(self) -> None:
        if not self.passed:
            raise_on_errors(self.findings.collect())


def run_quality_gate(
    tables: Tables, store: Store, cleaned: bool, for_later: Sequence[Rule] = ()
) -> GateResult:
    """Validate the nine raw or cleaned tables and persist the findings, whether or not the gate passes.

    Deferred rules (`for_later`) share the gate's scans but do not affect its result; see `enforce_deferred_rules`.
    """
    validate_schemas(tables, CLEAN_SCHEMAS if cleaned else RAW_SCHEMAS, typed=cleaned)
    rules = [
        *rulebook.gate_rules(cleaned),
        *(replace(rule, severity=DEFERRED) for rule in for_later),
    ]
    violations = collect_violations(tables, rules)
    passed = all(finding.severity != ERROR for finding in violations)
    findings = create_literal_df(
        store.spark,
        [row for row in violations if row.severity != DEFERRED],
        FINDINGS_SCHEMA,
    )
    metadata = (
        {
            DEFERRED: sorted(
                row.message for row in violations if row.severity == DEFERRED
            )
        }
        if for_later
        else {}
    )
    return GateResult(
        store.replace({FINDINGS: findings}, passed=passed, **metadata)[FINDINGS], passed
    )


def enforce_deferred_rules(store: Store) -> None:
    """Raise `DataError` if the gate that wrote to this store recorded any deferred rule violations."""
    if messages := store.current().notes[DEFERRED]:
        raise DataError("; ".join(messages))
