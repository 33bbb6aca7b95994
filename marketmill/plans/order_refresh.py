"""Refresh only the orders table, behind a quality gate that protects readers of the current version."""

from pyspark.sql import DataFrame

from marketmill.model import ORDER_TIMESTAMP_COLUMNS
from marketmill.quality import rules
from marketmill.quality.findings import count_violations, raise_on_errors
from marketmill.quality.gates import FINDINGS
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables

ORDER_GATE_RULES = (
    *rules.primary_key("orders", "order_id"),
    *rules.foreign_key("orders", "customer_id", "customers"),
    rules.parsable_timestamps("orders", *ORDER_TIMESTAMP_COLUMNS),
    rules.references("items", "order_id", "orders", check="orphaned_items"),
)


def refresh_orders(new_orders: DataFrame, related: Tables, store: Store) -> None:
    """Validate `new_orders` against the `related` customers and items, then publish it as `orders` or raise.

    The gate validates the staged copy, which is what readers would see. Its findings, including zero counts,
    are saved to the `findings` child store whether it passes or fails.
    """
    with store.replacing() as draft:
        staged = draft.write({"orders": new_orders})
        counts = count_violations(
            {"customers": related["customers"], "items": related["items"], **staged},
            ORDER_GATE_RULES,
        )
        raise_on_errors(
            store.child(FINDINGS).replace({FINDINGS: counts})[FINDINGS].collect()
        )
