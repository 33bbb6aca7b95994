"""The relational layer: nine cleaned tables with enforced schemas and constraints, and the SQL views over them."""

from importlib.resources import files
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from marketmill.errors import StoreError
from marketmill.model import CLEAN_SCHEMAS
from marketmill.quality import rulebook
from marketmill.quality.findings import enforce_rules
from marketmill.sources.store import Store
from marketmill.sources.tables import LazyTables, Tables, validate_schemas
from marketmill.warehouse.schemas import RELATIONAL_SCHEMAS, RELATIONAL_SOURCES

ORDER_VIEW = "order_metrics"
REPORT_VIEWS = (
    "overview",
    "monthly_sales",
    "category_sales",
    "seller_performance",
    "customer_cohorts",
)


def load_relational(clean: Tables, store: Store, replace: bool = False) -> Tables:
    """Load all nine tables atomically, or raise and keep the current version. Overwriting rows requires `replace`.

    Each table is read back and compared with its input. Constraints are checked on these staged copies,
    so cleaning is computed once and readers see exactly the data that was validated.
    """
    validate_schemas(clean, CLEAN_SCHEMAS, typed=True)
    base_version = store.current()
    if not replace and (
        populated := [
            name for name in base_version.tables if base_version.row_count(name)
        ]
    ):
        raise StoreError(
            f"{store.folder.path} holds rows in {', '.join(populated)}; ask for replacement"
        )
    with store.draft() as draft:
        loaded = draft.write(to_relational_tables(clean))
        staged_tables = {
            source: loaded[name] for name, source in RELATIONAL_SOURCES.items()
        }
        enforce_rules(staged_tables, rulebook.relational_constraints())
    store.publish(draft.parts, base_version)
    return loaded


def to_relational_tables(clean: Tables) -> Tables:
    """Map the cleaned tables to their relational names, selecting exactly the declared columns."""
    return LazyTables(
        RELATIONAL_SOURCES,
        lambda name: clean[RELATIONAL_SOURCES[name]].select(
            *RELATIONAL_SCHEMAS[name].names
        ),
    )


def with_views(spark: SparkSession, relational: Tables) -> Tables:
    """Return the relational tables plus the order view and five SQL reports defined in `views/`."""

    def resolve_relation(name: str) -> DataFrame:
        if name in relational:
            return relational[name]
        query = (files(__package__) / "views" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        sources = {source for _, source, _, _ in Formatter().parse(query) if source}
        return spark.sql(
            query, **{source: tables_and_views[source] for source in sources}
        )

    tables_and_views = LazyTables(
        [*relational, ORDER_VIEW, *REPORT_VIEWS], resolve_relation
    )
    return tables_and_views


def register_views(tables: Tables) -> None:
    """Register each table as a temporary view, replacing `/` in its name with `_`."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name.replace("/", "_"))
