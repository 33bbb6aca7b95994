"""Query a store's published tables with SQL, given only the store's location."""

from pyspark.sql import DataFrame

from marketmill.sources.store import Store
from marketmill.sources.tables import layer
from marketmill.streaming.event_store import EVENT_STORE_TABLES, read_event_tables
from marketmill.warehouse.relational import register_views, with_views
from marketmill.warehouse.schemas import RELATIONAL_SOURCES


def query_store(store: Store, statement: str) -> DataFrame:
    """Register the store's current tables as temporary views and run a Spark SQL statement against them.

    Report views are also registered for relational tables, and all five event store relations for streaming
    tables. Neither the store nor the progress of its streams is modified.
    """
    tables = store.published()
    register_views(tables)
    relational = layer(tables, "relational") or tables
    if set(relational) == set(RELATIONAL_SOURCES):
        register_views(with_views(store.spark, relational))
    if any(table.name in tables for table in EVENT_STORE_TABLES):
        register_views(read_event_tables(store, store.current()))
    return store.spark.sql(statement)
