"""Table fingerprints that account for duplicate rows and are independent of ordering and partitioning."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from marketmill.functions.sql import Sql, identifier, named
from marketmill.operators.frames import union_all

_HASH_COLUMNS = ("_hash_a", "_hash_b")

# Each 64-bit hash is summed in chunks of this many bits, so no sum overflows below 2**47 rows.
_CHUNK_BITS = 16


@dataclass(frozen=True)
class Fingerprint:
    rows: int
    digest: str


class FingerprintObserver:
    """Computes a fingerprint as a side effect of an action on `frame`, such as a write.

    Row hashes are summed because XOR would cancel out pairs of duplicate rows. The sums are
    collected in the action's final stage, where Spark counts a retried task only once.
    """

    def __init__(self, df: DataFrame):
        fields = sorted(df.schema, key=lambda field: field.name)
        self._shape = ",".join(field.simpleString() for field in fields)
        self._observation = Observation()
        values = [identifier(field.name) for field in fields]
        hashed_df = df.select(
            "*", *named(**{name: _row_hash(name, values) for name in _HASH_COLUMNS})
        )
        chunk_sums = ", ".join(
            f"sum(shiftright({name}, {shift}) & {2**_CHUNK_BITS - 1})"
            for name in _HASH_COLUMNS
            for shift in range(0, 64, _CHUNK_BITS)
        )
        aggs = named(rows="count(*)", sums=f"concat_ws(',', {chunk_sums})")
        self.frame = hashed_df.observe(self._observation, *aggs).drop(*_HASH_COLUMNS)

    def result(self) -> Fingerprint:
        """Block until the action on `frame` finishes, then return the fingerprint."""
        metrics = self._observation.get
        payload = f"{self._shape}|{metrics['rows']}|{metrics['sums']}"
        return Fingerprint(
            metrics["rows"], hashlib.sha256(payload.encode()).hexdigest()
        )


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a fingerprint of the column names, types and rows in a single scan with no shuffle."""
    return compute_fingerprints({"": df})[""]


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, Fingerprint]:
    """Compute fingerprints for multiple tables in a single Spark job."""
    observers = {name: FingerprintObserver(df) for name, df in tables.items()}
    if observers:
        union_all(
            observer.frame.selectExpr("1") for observer in observers.values()
        ).write.format("noop").mode("append").save()
    return {name: observer.result() for name, observer in observers.items()}


def _row_hash(seed: str, values: list[Sql]) -> Sql:
    """Build a row hash expression with a null indicator before each value, since xxhash64 skips nulls.

    This distinguishes null from an empty string, and a value from the same value in another column.
    """
    return f"xxhash64('{seed}', {', '.join(f'isnull({value}), {value}' for value in values)})"
